"""List, filter and iterate over the crawls in a table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_crawl_ids(df: DataFrame) -> list[int]:
    """Return the distinct crawl IDs in ascending order. There is one per crawler run, regardless of data volume."""
    return sorted(row.crawl_id for row in df.select("crawl_id").distinct().collect())


def filter_by_crawl(df: DataFrame, crawl_id: int | None) -> DataFrame:
    """Return one crawl's rows using a filter that supports predicate pushdown. ``None`` matches no rows."""
    return df.filter(F.col("crawl_id") == crawl_id)


def iter_crawls(df: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per crawl, oldest first."""
    return (filter_by_crawl(df, crawl_id) for crawl_id in list_crawl_ids(df))
