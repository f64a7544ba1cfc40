"""Streaming jobs that load, merge and join incoming rows exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plazaflow.operators.joins import union_with_source
from plazaflow.plans.merge import merge
from plazaflow.plans.pages import fee_rows, validate_pages, rejected_pages, revenue_rows
from plazaflow.sources import schemas
from plazaflow.sources.addresses import TableAddress, open_table
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.schemas import LONG, TEXT, TIME, build_schema
from plazaflow.sources.scratch import create_scratch_folder
from plazaflow.sources.versioned import BatchLog
from plazaflow.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    start_append_stream,
)

_FEE_SIDE_FIELDS = {
    "page_id": LONG,
    "row_index": LONG,
    "plaza_num": LONG,
    "fetched_at": TIME,
    "vehicle_type": TEXT,
    "single_fee": TEXT,
}
_TERMS_FIELDS = {
    "date_of_fee_notification": TEXT,
    "fee_rule": TEXT,
    "concessionaire": TEXT,
}


class DetailLogs:
    """The output tables of ``stream_details``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.fees = BatchLog(spark, f"{folder}/fees", schemas.FEES)
        self.revenue = BatchLog(spark, f"{folder}/revenue", schemas.REVENUE)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", schemas.QUARANTINE)


def stream_details(
    spark: SparkSession,
    pages: str,
    folder: str,
    pace: Pace = AVAILABLE_NOW,
    strip_thousands: bool = False,
) -> StreamingQuery:
    """Load incoming pages into ``fees``, ``revenue`` and ``quarantine`` under ``folder``."""
    logs = DetailLogs(spark, folder)

    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        logs.fees.append(fee_rows(validated_df), batch_id)
        logs.revenue.append(revenue_rows(validated_df, strip_thousands), batch_id)
        logs.quarantine.append(rejected_pages(validated_df), batch_id)

    return start_append_stream(
        validate_pages(read_stream(spark, pages, schemas.PAGES, pace)),
        write_batch,
        folder,
        pace,
    )


class MergeLogs:
    """The output tables of ``stream_merged``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.merged = BatchLog(spark, f"{folder}/merged", schemas.MERGED)
        self.unmatched = BatchLog(spark, f"{folder}/unmatched", schemas.REVENUE)


def stream_merged(
    spark: SparkSession,
    listing: TableAddress,
    revenue: str,
    folder: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join incoming revenue rows to the current listing; write matches to ``merged`` and the rest to ``unmatched``."""
    logs, listing = MergeLogs(spark, folder), open_table(
        spark, listing, schemas.LISTING
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        logs.merged.append(merge(listing.read(), batch_df), batch_id)
        # Anti-join against the stored batch, since the listing may have changed by the time a batch is retried.
        logs.unmatched.append(
            batch_df.join(logs.merged.read_batch(batch_id), "page_id", "left_anti"),
            batch_id,
        )

    deduplicated_df = read_stream(spark, revenue, schemas.REVENUE, pace).dropDuplicates(
        ["page_id"]
    )
    return start_append_stream(deduplicated_df, write_batch, folder, pace)


def open_pair_log(spark: SparkSession, folder: str) -> BatchLog:
    """Open the output table of ``stream_pairs`` under ``folder``."""
    return BatchLog(
        spark, f"{folder}/pairs", build_schema(**_FEE_SIDE_FIELDS, **_TERMS_FIELDS)
    )


def stream_pairs(
    spark: SparkSession,
    fees: str,
    revenue: str,
    folder: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join each fee row to its page's terms and append it to ``pairs`` as soon as both sides have arrived.

    Either side may be arbitrarily late, so both stay in the state store, where a new row looks up only its join key.
    """
    join_keys = ["page_id", "fetched_at"]
    fees_df = (
        read_stream(spark, fees, schemas.FEES, pace)
        .select(*_FEE_SIDE_FIELDS)
        .dropDuplicates(["page_id", "row_index"])
    )
    terms_df = (
        read_stream(spark, revenue, schemas.REVENUE, pace)
        .select(*join_keys, *_TERMS_FIELDS)
        .dropDuplicates(["page_id"])
    )
    return start_append_stream(
        fees_df.join(terms_df, join_keys),
        open_pair_log(spark, folder).append,
        folder,
        pace,
    )


def stream_detail_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the detail pages into fee, revenue and quarantine tables, and return the outcome for each page."""
    folder = create_scratch_folder(spark, "stream")
    stream_details(
        spark, Dataset(spark, data_dir).pages.name, folder
    ).awaitTermination()
    return summarize_page_outcomes(DetailLogs(spark, folder))


def summarize_page_outcomes(logs: DetailLogs) -> DataFrame:
    """Return each page's outcome ("loaded" or its rejection reason) and its revenue and fee row counts."""
    source = F.col("source")
    fees = logs.fees.read().select("page_id", "crawl_id")
    return (
        union_with_source(
            revenue=logs.revenue.read(), fee=fees, quarantine=logs.quarantine.read()
        )
        .groupBy("page_id", "crawl_id")
        .agg(
            F.coalesce(F.min("reason"), F.lit("loaded")).alias("outcome"),
            F.min("plaza_num").alias("plaza_num"),
            F.min("plaza_name").alias("plaza_name"),
            *(
                F.count_if(source == name).alias(f"{name}_rows")
                for name in ("revenue", "fee")
            ),
        )
    )


def stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the revenue rows through the merge with the stored listing, and return the merged table."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "stream")
    stream_merged(
        spark, dataset.listing, dataset.revenue.name, folder
    ).awaitTermination()
    return MergeLogs(spark, folder).merged.read()


def stream_fee_revenue_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fees and revenue, joining each page's notification date, fee rule and operator to its fee rows."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "stream")
    stream_pairs(
        spark, dataset.fees.name, dataset.revenue.name, folder
    ).awaitTermination()
    return open_pair_log(spark, folder).read()
