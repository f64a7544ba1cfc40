"""Load raw responses and pages into individual tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.errors import NoInputError, logging_refusal
from plazaflow.jobs.steps import log_verdicts
from plazaflow.plans.listing import (
    extract_listed_plazas,
    parse_responses,
    get_rejected_rows,
)
from plazaflow.plans.pages import fee_rows, validate_pages, rejected_pages, revenue_rows
from plazaflow.plans.recovery import has_clamped_spans, revalidate_quarantined_pages
from plazaflow.sources import schemas
from plazaflow.sources.addresses import TableAddress, open_table
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize, create_scratch_table, workspace


def load_listing(
    spark: SparkSession, responses: TableAddress, listing: TableAddress
) -> None:
    """Overwrite the listing table with the plazas in the responses.

    A response is usable if it contains a grid, even an empty one. If none is, fail and leave the table unchanged.
    """
    responses_df = open_table(spark, responses, schemas.RESPONSES).read()
    if parse_responses(responses_df).filter(F.col("verdict") == "ok").isEmpty():
        raise NoInputError(
            "no listing response is usable; the listing table was left untouched"
        )
    open_table(spark, listing).overwrite(extract_listed_plazas(responses_df))


def quarantine_listing_rows(
    spark: SparkSession, responses: TableAddress, quarantine: TableAddress
) -> None:
    """Append invalid grid rows to a quarantine table with their rejection reasons."""
    open_table(spark, quarantine).append(
        get_rejected_rows(open_table(spark, responses, schemas.RESPONSES).read())
    )


def load_revenue(
    spark: SparkSession,
    pages: TableAddress,
    revenue: TableAddress,
    strip_thousands: bool = False,
) -> None:
    """Append one row per valid page to the revenue table, creating it if needed."""
    open_table(spark, revenue).append(
        revenue_rows(_read_validated_pages(spark, pages), strip_thousands)
    )


def load_fees(spark: SparkSession, pages: TableAddress, fees: TableAddress) -> None:
    """Append the fee rows of every valid page to the fee table, creating it if needed."""
    open_table(spark, fees).append(fee_rows(_read_validated_pages(spark, pages)))


def quarantine_pages(
    spark: SparkSession, pages: TableAddress, quarantine: TableAddress
) -> None:
    """Append invalid pages to a quarantine table with their rejection reasons."""
    open_table(spark, quarantine).append(
        rejected_pages(_read_validated_pages(spark, pages))
    )


def rescue_pages(
    spark: SparkSession,
    pages: TableAddress,
    quarantine: TableAddress,
    revenue: TableAddress,
    fees: TableAddress,
    strip_thousands: bool = False,
) -> None:
    """Load quarantined pages that pass validation when their malformed tables are parsed leniently, as in a browser.

    Each table skips pages it already contains, so the job is idempotent and safe to interrupt. The quarantine table
    is left unchanged as a record of what the strict load rejected.
    """
    pages_df = open_table(spark, pages, schemas.PAGES).read()
    quarantined_df = open_table(spark, quarantine, schemas.QUARANTINE).read()
    fees = open_table(spark, fees, schemas.FEES)
    revenue = open_table(spark, revenue, schemas.REVENUE)
    with workspace(spark) as scratch_dir:
        validated_df = materialize(
            revalidate_quarantined_pages(pages_df, quarantined_df), under=scratch_dir
        )
        log_verdicts(validated_df)
        for table, df in (
            (fees, fee_rows(validated_df)),
            (revenue, revenue_rows(validated_df, strip_thousands)),
        ):
            table.append(df.join(table.read_or_empty(), "page_id", "left_anti"))


def _read_validated_pages(spark: SparkSession, pages: TableAddress) -> DataFrame:
    return validate_pages(open_table(spark, pages, schemas.PAGES).read())


def listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing table from the raw responses. If none is usable, log the error and return no rows."""
    listing = create_scratch_table(spark, "listing", schemas.LISTED)
    with logging_refusal(NoInputError):
        load_listing(spark, Dataset(spark, data_dir).responses, listing)
    return listing.read_or_empty()


def listing_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid listing grid rows and return them with their rejection reasons."""
    quarantine = create_scratch_table(spark, "listing-quarantine")
    quarantine_listing_rows(spark, Dataset(spark, data_dir).responses, quarantine)
    return quarantine.read()


def detail_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue table: one cleaned row of revenue, traffic, operator and contact fields per page."""
    revenue = create_scratch_table(spark, "revenue", schemas.REVENUE)
    load_revenue(spark, Dataset(spark, data_dir).pages, revenue)
    return revenue.read()


def detail_fee_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fee table: each page's fee rows, tagged with the plaza's name and number."""
    fees = create_scratch_table(spark, "fees", schemas.FEES)
    load_fees(spark, Dataset(spark, data_dir).pages, fees)
    return fees.read()


def detail_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid detail pages and return them with their rejection reasons."""
    quarantine = create_scratch_table(spark, "quarantine", schemas.QUARANTINE)
    quarantine_pages(spark, Dataset(spark, data_dir).pages, quarantine)
    return quarantine.read()


def quarantine_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the quarantined pages and report what was recovered from each.

    ``has_clamped_spans`` flags pages where a cell's span exceeded the HTML limit and was clamped.
    """
    pages = Dataset(spark, data_dir).pages
    quarantine = create_scratch_table(spark, "quarantine", schemas.QUARANTINE)
    revenue = create_scratch_table(spark, "revenue", schemas.REVENUE)
    fees = create_scratch_table(spark, "fees", schemas.FEES)
    quarantine_pages(spark, pages, quarantine)
    rescue_pages(spark, pages, quarantine, revenue, fees)
    recovered_df = revenue.read().select(
        "page_id", F.lit(True).alias("is_rescued"), "plaza_num", "plaza_name"
    )
    fee_counts_df = fees.read().groupBy("page_id").agg(F.count("*").alias("fee_rows"))
    report_df = (
        quarantine.read()
        .drop("url")
        .join(recovered_df, "page_id", "left")
        .join(fee_counts_df, "page_id", "left")
    )
    clamped_df = (
        pages.read()
        .filter(has_clamped_spans(F.col("html")))
        .select("page_id")
        .distinct()
    )
    report_df = report_df.join(
        clamped_df.withColumn("has_clamped_spans", F.lit(True)), "page_id", "left"
    )
    return report_df.fillna(
        {"is_rescued": False, "fee_rows": 0, "has_clamped_spans": False}
    )
