"""Join the listing and revenue tables to build the merged table."""

from pyspark.sql import DataFrame, SparkSession

from plazaflow.errors import NoInputError, logging_refusal
from plazaflow.plans.merge import (
    NEEDED_FROM_LISTING,
    NEEDED_FROM_REVENUE,
    merge,
    merge_last_finished,
)
from plazaflow.sources import schemas
from plazaflow.sources.addresses import TableAddress, open_table
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import create_scratch_table
from plazaflow.sources.widening import read_widened


def merge_tables(
    spark: SparkSession,
    listing: TableAddress,
    revenue: TableAddress,
    fees: TableAddress,
    destination: TableAddress,
    strict: bool = False,
) -> None:
    """Overwrite the destination with the merged listing and revenue data from all crawls.

    Fails without writing if all three sources are empty or, with ``strict``, if any is. The fee table is used only
    for that check.
    """
    listing, revenue = open_table(spark, listing, schemas.LISTING), open_table(
        spark, revenue, schemas.REVENUE
    )
    fees = open_table(spark, fees, schemas.FEES)
    listing.require(NEEDED_FROM_LISTING)
    revenue.require(NEEDED_FROM_REVENUE)
    fees.require()
    is_empty = (table.read().isEmpty() for table in (listing, revenue, fees))
    if any(is_empty) if strict else all(is_empty):
        raise NoInputError(
            f"{'a source table is' if strict else 'all source tables are'} empty; nothing was merged"
        )
    open_table(spark, destination).overwrite(
        merge(read_widened(listing), read_widened(revenue))
    )


def merge_newest(
    spark: SparkSession,
    crawl_runs: TableAddress,
    listing: TableAddress,
    revenue: TableAddress,
    destination: TableAddress,
) -> None:
    """Overwrite the destination with merged data from only the latest finished crawl, one page per plaza."""
    merged_df = merge_last_finished(
        open_table(spark, crawl_runs, schemas.CRAWL_RUNS).read(),
        open_table(spark, listing, schemas.LISTING).read(),
        open_table(spark, revenue, schemas.REVENUE).read(),
    )
    open_table(spark, destination).overwrite(merged_df)


def merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged table from the source tables. If all are empty, log the error and return no rows."""
    dataset = Dataset(spark, data_dir)
    merged = create_scratch_table(spark, "merged", schemas.MERGED)
    with logging_refusal(NoInputError):
        merge_tables(spark, dataset.listing, dataset.revenue, dataset.fees, merged)
    return merged.read_or_empty()


def merge_newest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged table from the latest finished crawl, so repeated crawls don't produce duplicate plazas."""
    dataset = Dataset(spark, data_dir)
    merged = create_scratch_table(spark, "merged", schemas.MERGED)
    merge_newest(spark, dataset.crawl_runs, dataset.listing, dataset.revenue, merged)
    return merged.read()
