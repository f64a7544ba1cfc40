"""Publish derived tables for downstream systems. Each is fully rebuilt from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from plazaflow.plans.crawl_health import find_overdue_plazas
from plazaflow.plans.fees import build_rate_table
from plazaflow.plans.plazas import profiles
from plazaflow.plans.revenue import build_terms_history
from plazaflow.sources import schemas
from plazaflow.sources.addresses import TableAddress, open_table
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import create_scratch_table


def publish_rates(
    spark: SparkSession, fees: TableAddress, destination: TableAddress
) -> None:
    """Overwrite the destination with one typed rate per displayed fee."""
    open_table(spark, destination).overwrite(
        build_rate_table(open_table(spark, fees, schemas.FEES).read())
    )


def publish_history(
    spark: SparkSession, revenue: TableAddress, destination: TableAddress
) -> None:
    """Overwrite the destination with the version history of each plaza's name, type, operator and fee rule."""
    open_table(spark, destination).overwrite(
        build_terms_history(open_table(spark, revenue, schemas.REVENUE).read())
    )


def publish_profiles(
    spark: SparkSession,
    listing: TableAddress,
    revenue: TableAddress,
    fees: TableAddress,
    destination: TableAddress,
) -> None:
    """Overwrite the destination with one lookup row per listed plaza."""
    profiles_df = profiles(
        open_table(spark, listing, schemas.LISTING).read(),
        open_table(spark, revenue, schemas.REVENUE).read(),
        open_table(spark, fees, schemas.FEES).read(),
    )
    open_table(spark, destination).overwrite(profiles_df)


def publish_queue(
    spark: SparkSession,
    crawl_runs: TableAddress,
    listing: TableAddress,
    revenue: TableAddress,
    destination: TableAddress,
) -> None:
    """Overwrite the destination with the plazas that the next crawl should fetch first."""
    overdue_df = find_overdue_plazas(
        open_table(spark, crawl_runs, schemas.CRAWL_RUNS).read(),
        open_table(spark, listing, schemas.LISTING).read(),
        open_table(spark, revenue, schemas.REVENUE).read(),
    )
    open_table(spark, destination).overwrite(overdue_df)


def fee_rates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate table: fee strings parsed into amounts, with each ticket's equivalent number of single trips."""
    rates_table = create_scratch_table(spark, "rates")
    publish_rates(spark, Dataset(spark, data_dir).fees, rates_table)
    return rates_table.read()


def plaza_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each plaza's name, operation type, operator and fee rule, with validity periods."""
    history_table = create_scratch_table(spark, "history")
    publish_history(spark, Dataset(spark, data_dir).revenue, history_table)
    return history_table.read()


def plaza_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of listed plazas with their latest facts, contact and fee schedule."""
    dataset = Dataset(spark, data_dir)
    profiles_table = create_scratch_table(spark, "profiles")
    publish_profiles(
        spark, dataset.listing, dataset.revenue, dataset.fees, profiles_table
    )
    return profiles_table.read()


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refetch queue of plazas that completed crawls have missed."""
    dataset = Dataset(spark, data_dir)
    queue_table = create_scratch_table(spark, "queue")
    publish_queue(
        spark, dataset.crawl_runs, dataset.listing, dataset.revenue, queue_table
    )
    return queue_table.read()
