"""Avoid re-evaluating expensive per-row expressions, such as markup parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Spark inlines a column's expression into every downstream filter that uses it, unless a generator produced it.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
