"""Exact medians of groups of any size. Spark's ``median`` holds all of a group's distinct values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazaflow.operators.joins import join_group_values
from plazaflow.operators.ordering import Ordering


def median_of_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Compute each group's exact median as ``output_col``, averaging the middle two values for an even count.

    ``histogram`` has one row per group and distinct value of ``value_col``, with its frequency in ``weight_col``. It
    is read more than once, so it should be materialized. Null values are ignored and decimals stay exact.
    """
    histogram = histogram.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, weight_col
    )
    cumulative = Ordering.fit(histogram, keys, [value_col]).look_back(
        histogram, total={"_below": F.col(weight_col)}
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum(weight_col).alias("_size"))
    is_middle_value = F.col("_size").between(
        2 * F.col("_below"), 2 * (F.col("_below") + F.col(weight_col))
    )
    return (
        join_group_values(cumulative, group_sizes, keys)
        .filter(is_middle_value)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
