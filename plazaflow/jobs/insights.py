"""Publish per-state insights, either from the merged table or end to end from raw crawl data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.errors import ColumnCaseConflictError, logging_refusal
from plazaflow.jobs.steps import log_verdicts, together
from plazaflow.operators.crawls import list_crawl_ids
from plazaflow.plans.insights import (
    long_insights,
    type_totals,
    unpivot_insights,
    wide_insights,
)
from plazaflow.plans.listing import extract_listed_plazas
from plazaflow.plans.merge import merge
from plazaflow.plans.pages import fee_rows, validate_pages, rejected_pages, revenue_rows
from plazaflow.sources import schemas
from plazaflow.sources.addresses import TableAddress, open_table
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_table,
    workspace,
)
from plazaflow.sources.tables import CrawlTable


def build_insights(
    spark: SparkSession, merged: TableAddress, destination: TableAddress
) -> None:
    """Overwrite the destination with one row per state and one count column per operation type found.

    If count column names would differ only in case, raise an error listing them and write nothing.
    """
    totals_df = materialize(
        type_totals(open_table(spark, merged, schemas.MERGED).read())
    )
    open_table(spark, destination).overwrite(wide_insights(totals_df))


def crawl_to_insights(
    spark: SparkSession,
    responses: TableAddress,
    pages: TableAddress,
    folder: str,
    crawls: Sequence[int] | None = None,
    strip_thousands: bool = False,
) -> DataFrame:
    """Run the full pipeline on raw crawl data, write the tables under ``folder``, and return the insights.

    The tables are ``listing``, ``fees``, ``revenue``, ``quarantine``, ``merged`` and ``insights``, each partitioned by
    crawl. Only the given crawls are overwritten (by default, all in the input). Crawls are processed together, but
    never joined or aggregated with each other. Insights are in long format because operation types vary by crawl.
    """
    responses = open_table(spark, responses, schemas.RESPONSES).read()
    pages = open_table(spark, pages, schemas.PAGES).read()
    if crawls is None:
        crawls = list_crawl_ids(
            responses.select("crawl_id").union(pages.select("crawl_id"))
        )
    crawl_filter = F.col("crawl_id").isin(list(crawls))

    def overwrite_partitions(table_name: str, df: DataFrame) -> DataFrame:
        table = CrawlTable(spark, f"{folder}/{table_name}", df.schema)
        table.replace_crawls(df, crawls)
        return table.read_or_empty().filter(crawl_filter)

    def merge_and_aggregate(listing_df: DataFrame, revenue_df: DataFrame) -> DataFrame:
        merged_df = overwrite_partitions(
            "merged", merge(listing_df, revenue_df, within_crawl=True)
        )
        return overwrite_partitions(
            "insights",
            long_insights(
                materialize(type_totals(merged_df, ["crawl_id"])), ["crawl_id"]
            ),
        )

    with workspace(spark) as scratch_dir:
        listing_df, validated_df = together(
            spark,
            lambda: overwrite_partitions(
                "listing", extract_listed_plazas(responses.filter(crawl_filter))
            ),
            lambda: materialize(
                validate_pages(pages.filter(crawl_filter)), under=scratch_dir
            ),
        )
        log_verdicts(validated_df)
        insights_df, *_ = together(
            spark,
            lambda: merge_and_aggregate(
                listing_df,
                overwrite_partitions(
                    "revenue", revenue_rows(validated_df, strip_thousands)
                ),
            ),
            lambda: overwrite_partitions("fees", fee_rows(validated_df)),
            lambda: overwrite_partitions("quarantine", rejected_pages(validated_df)),
        )
    return insights_df


def insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide insights table and return it in long format, one row per state and count column.

    If count column names would differ only in case, log the error and compute the long format without the table.
    Fails if the number of operation types exceeds ``spark.sql.pivotMaxValues``.
    """
    merged = Dataset(spark, data_dir).merged
    insights = create_scratch_table(spark, "insights")
    with logging_refusal(ColumnCaseConflictError):
        build_insights(spark, merged, insights)
    if insights.exists():
        return unpivot_insights(insights.read())
    return long_insights(materialize(type_totals(merged.read())))


def crawl_to_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw responses and pages to per-state insights for each crawl."""
    dataset = Dataset(spark, data_dir)
    return crawl_to_insights(
        spark, dataset.responses, dataset.pages, create_scratch_folder(spark, "chain")
    )
