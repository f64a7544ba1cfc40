"""Load full crawls into the source tables, either by appending or with restartable per-crawl partition overwrites."""

import logging
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.jobs.steps import log_verdicts, together
from plazaflow.operators.crawls import list_crawl_ids, filter_by_crawl
from plazaflow.operators.joins import join_group_values, union_with_source
from plazaflow.plans.listing import extract_listed_plazas
from plazaflow.plans.pages import fee_rows, validate_pages, rejected_pages, revenue_rows
from plazaflow.sources import schemas
from plazaflow.sources.addresses import TableAddress, open_table
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import (
    materialize,
    create_scratch_folder,
    working_copy,
    workspace,
)
from plazaflow.sources.tables import CrawlTable
from plazaflow.sources.versioned import MarkerFileSet

log = logging.getLogger(__name__)


def load_sources(
    spark: SparkSession,
    responses: TableAddress,
    pages: TableAddress,
    listing: TableAddress,
    revenue: TableAddress,
    fees: TableAddress,
    quarantine: TableAddress,
    strip_thousands: bool = False,
) -> None:
    """For each landed crawl, overwrite the listing and append the fees and revenue of the listed plazas.

    Pages of unlisted plazas, and of crawls without a listing, are skipped regardless of content. The remaining pages
    are quarantined if they fail validation or their URL has no plaza number.
    Appending is not idempotent; use ``load_details`` where runs may be retried or interrupted.
    """
    listing, revenue, fees, quarantine = (
        open_table(spark, table) for table in (listing, revenue, fees, quarantine)
    )
    responses = open_table(spark, responses, schemas.RESPONSES).read()
    pages = open_table(spark, pages, schemas.PAGES).read()
    with workspace(spark) as scratch_dir:
        listing_df = materialize(
            extract_listed_plazas(responses), "crawl_id", under=scratch_dir
        )
        crawl_ids = list_crawl_ids(listing_df)
        validated_df = validate_pages(pages.filter(F.col("crawl_id").isin(crawl_ids)))
        validated_df = materialize(
            _drop_unlisted_pages(validated_df, listing_df),
            "crawl_id",
            under=scratch_dir,
        )
        log_verdicts(validated_df)
        quarantine.append(rejected_pages(validated_df))
        new_fees_df = fee_rows(validated_df)
        new_revenue_df = revenue_rows(validated_df, strip_thousands)
        for crawl_id in crawl_ids:
            listing.overwrite(
                filter_by_crawl(listing_df, crawl_id).select(*schemas.LISTING.names)
            )
            fees.append(filter_by_crawl(new_fees_df, crawl_id))
            revenue.append(filter_by_crawl(new_revenue_df, crawl_id))
            log.info("crawl %d is loaded", crawl_id)
    revenue.require()
    fees.require()


def _drop_unlisted_pages(validated_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Drop pages whose plaza number is not in their crawl's listing. Pages with a null plaza number are kept."""
    keys_df = listing_df.select(
        "crawl_id", F.col("toll_plaza_num").alias("plaza_num")
    ).distinct()
    flagged_df = join_group_values(
        validated_df,
        keys_df.withColumn("is_listed", F.lit(True)),
        keys_df.columns,
        "left",
    )
    return flagged_df.filter(F.col("is_listed") | F.col("plaza_num").isNull()).drop(
        "is_listed"
    )


class DetailStore:
    """Fee, revenue and quarantine tables under one directory, with durable completion markers for fully loaded crawls.

    Every write overwrites its crawl's partition, so an interrupted crawl can safely be reloaded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.fees = CrawlTable(spark, f"{folder}/fees", schemas.FEES)
        self.revenue = CrawlTable(spark, f"{folder}/revenue", schemas.REVENUE)
        self.quarantine = CrawlTable(spark, f"{folder}/quarantine", schemas.QUARANTINE)
        self.completed = MarkerFileSet(spark, f"{folder}/completed_crawls")

    def load_in_steps(
        self, pages: DataFrame, strip_thousands: bool = False
    ) -> Iterator[tuple[int, CrawlTable]]:
        """Load the crawls not yet marked complete, oldest first, yielding the crawl ID and table after each write."""
        for crawl_id in sorted(
            set(list_crawl_ids(pages)) - set(self.completed.entries())
        ):
            with workspace(pages.sparkSession) as scratch_dir:
                validated_df = materialize(
                    validate_pages(filter_by_crawl(pages, crawl_id)), under=scratch_dir
                )
                log_verdicts(validated_df)
                writes = (
                    (self.fees, fee_rows(validated_df)),
                    (self.revenue, revenue_rows(validated_df, strip_thousands)),
                    (self.quarantine, rejected_pages(validated_df)),
                )
                for table, df in writes:
                    table.replace_crawls(df, [crawl_id])
                    yield crawl_id, table
            self.completed.record(crawl_id)


def load_details(
    spark: SparkSession, pages: TableAddress, folder: str, strip_thousands: bool = False
) -> None:
    """Load the landed crawls not yet marked complete in ``folder``. Safe to interrupt at any point and restart.

    Completed crawls are never reprocessed, so only pass in a crawl after all its pages have landed.
    """
    pages_df = open_table(spark, pages, schemas.PAGES).read()
    for crawl_id, table in DetailStore(spark, folder).load_in_steps(
        pages_df, strip_thousands
    ):
        log.info("crawl %d is written to %s", crawl_id, table.name)


def source_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed crawls into working copies of the source tables, and count each table's rows per plaza."""
    dataset = Dataset(spark, data_dir)
    copy_tasks = (
        partial(working_copy, table)
        for table in (dataset.listing, dataset.revenue, dataset.fees)
    )
    listing, revenue, fees = together(spark, *copy_tasks)
    load_sources(
        spark,
        dataset.responses,
        dataset.pages,
        listing,
        revenue,
        fees,
        create_scratch_folder(spark, "quarantine"),
    )

    source = F.col("source")
    listing_df = listing.read().withColumnRenamed("toll_plaza_num", "plaza_num")
    return (
        union_with_source(listing=listing_df, revenue=revenue.read(), fee=fees.read())
        .groupBy("plaza_num")
        .agg(
            *(
                F.count_if(source == name).alias(f"{name}_rows")
                for name in ("listing", "revenue", "fee")
            ),
            F.max(F.when(source == "revenue", F.col("crawl_id"))).alias(
                "last_crawl_id"
            ),
        )
    )


def source_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt the detail load between the last crawl's fee and revenue writes, then restart it."""
    pages = Dataset(spark, data_dir).pages
    folder = create_scratch_folder(spark, "details")
    store = DetailStore(spark, folder)
    last_crawl_id = max(list_crawl_ids(pages.read()), default=None)
    steps = store.load_in_steps(pages.read())
    for step in steps:
        if step == (last_crawl_id, store.fees):
            steps.close()
    load_details(spark, pages, folder)

    source = F.col("source")
    tables = {
        "fees": store.fees,
        "revenue": store.revenue,
        "quarantine": store.quarantine,
    }
    return (
        union_with_source(
            **{name: table.read_or_empty() for name, table in tables.items()}
        )
        .groupBy("crawl_id")
        .agg(
            F.count_if(source == "fees").alias("fee_rows"),
            F.countDistinct(F.when(source == "fees", F.col("page_id"))).alias(
                "fee_pages"
            ),
            F.count_if(source == "revenue").alias("revenue_rows"),
            F.count_if(source == "quarantine").alias("quarantined_pages"),
        )
    )
