"""Deduplicate append-only data, keeping the latest records.

Each task reduces its rows map-side first, so a frequently fetched plaza contributes only one row, or one page, per
task to the shuffle on its key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazaflow.operators.joins import join_group_values

FETCH_ORDER = ("fetched_at", "page_id")


def min_tiebreaker(column: str) -> Column:
    """Return a tiebreaker that ranks the smallest integer highest. Unlike negation, it cannot overflow."""
    return F.bitwise_not(column)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    then_by: Sequence[Column | str] = (),
    **extra_aggs: Column
) -> DataFrame:
    """Return the row per key with the greatest ``fetched_at``, ``page_id`` and ``then_by`` values, in that order.

    ``extra_aggs`` adds or replaces columns with aggregates over all rows of the key, computed in the same pass.
    """
    values = F.struct(
        *(name for name in df.columns if name not in (*keys, *extra_aggs))
    )
    latest_row = F.max_by(values, F.struct(*FETCH_ORDER, *then_by)).alias("_row")
    aggregates = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    return (
        df.groupBy(*keys)
        .agg(latest_row, *aggregates)
        .select(*keys, "_row.*", *extra_aggs)
    )


def get_latest_page_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of the latest page for each key."""
    latest_pages = get_latest_per_key(df.select(key, *FETCH_ORDER), [key])
    return join_group_values(
        df, latest_pages, [key, *FETCH_ORDER], "left_semi"
    ).distinct()


def upsert_latest_pages(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` into the previous result ``current``, equivalent to ``get_latest_page_rows`` on their union.

    Each input is read once. Spark applies the rank limit in every task, before the shuffle.
    """
    window = Window.partitionBy(key).orderBy(*map(F.desc, FETCH_ORDER))
    ranked = current.unionByName(batch.distinct()).withColumn(
        "_rank", F.rank().over(window)
    )
    return ranked.filter(F.col("_rank") == 1).drop("_rank").distinct()
