"""Monitor a running crawl for hourly failures and repeatedly fetched URLs.

Neither monitor shuffles page contents. Each deduplicates by page id, updates aggregates in the state store, and
writes only the aggregates that changed in a batch.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plazaflow.functions.dates import epoch_seconds, hour_start, seconds_between
from plazaflow.functions.numbers import safe_divide
from plazaflow.sources import schemas
from plazaflow.sources.dataset import Dataset
from plazaflow.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    run_available_now,
    read_stream,
    start_upsert_stream,
)

HTTP_OK = 200
LATE_AFTER_SECONDS = 3600
BURST_GAP_SECONDS = 300

FAILURE_COLUMNS = ("timeouts", "http_errors", "empty_pages")
HOUR_KEYS = ["crawl_id", "hour_start"]
SLOT_KEYS = ["url", "slot"]


def classify_fetches(pages: DataFrame) -> DataFrame:
    """Return each fetch with its hour and a 0/1 indicator for each failure type and for late arrival."""
    status = F.col("http_status")
    flags = {
        "fetches": F.lit(True),
        "timeouts": status.isNull(),
        "http_errors": status != HTTP_OK,
        "empty_pages": (status == HTTP_OK) & (F.coalesce("html", F.lit("")) == ""),
        "late_pages": seconds_between(F.col("fetched_at"), F.col("landed_at"))
        > LATE_AFTER_SECONDS,
    }
    indicators = (
        F.when(flag, 1).otherwise(0).cast("bigint").alias(name)
        for name, flag in flags.items()
    )
    return pages.select(
        "page_id",
        "crawl_id",
        hour_start(F.col("fetched_at")).alias("hour_start"),
        *indicators
    )


def aggregate_hourly_health(fetches: DataFrame) -> DataFrame:
    """Sum the output of ``classify_fetches`` per crawl and hour, and add the failure rate."""
    hourly = fetches.groupBy(*HOUR_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("fetches", *FAILURE_COLUMNS, "late_pages")
        )
    )
    return hourly.withColumn(
        "failure_rate", safe_divide(sum(map(F.col, FAILURE_COLUMNS)), "fetches")
    )


def aggregate_fetches_by_slot(pages: DataFrame) -> DataFrame:
    """Aggregate fetches per URL and time ``slot``. A slot is too short to contain a gap between bursts."""
    failed = ~F.col("http_status").eqNullSafe(HTTP_OK)
    fetches = pages.select(
        "page_id", "url", "fetched_at", failed.alias("failed")
    ).dropDuplicates(["page_id"])
    slot = F.floor(epoch_seconds(F.col("fetched_at")) / BURST_GAP_SECONDS).cast(
        "bigint"
    )
    return fetches.groupBy("url", slot.alias("slot")).agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count("*").alias("fetches"),
        F.count_if("failed").alias("failures"),
    )


def sessionize_bursts(slots: DataFrame) -> DataFrame:
    """Merge slot aggregates into bursts of two or more fetches. The window reads one row per slot, not per fetch."""
    url_window = Window.partitionBy("url").orderBy("slot")
    follows_gap = (
        seconds_between(F.lag("last_at").over(url_window), F.col("first_at"))
        > BURST_GAP_SECONDS
    )
    sessionized = slots.withColumn("follows_gap", follows_gap).withColumn(
        "burst", F.count_if("follows_gap").over(url_window)
    )
    bursts = sessionized.groupBy("url", "burst").agg(
        F.min("first_at").alias("burst_start"),
        F.max("last_at").alias("burst_end"),
        F.sum("fetches").alias("fetches"),
        F.sum("failures").alias("failures"),
    )
    return bursts.filter(F.col("fetches") > 1).drop("burst")


def stream_health(
    spark: SparkSession, pages: str, folder: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert fetch and failure counts per crawl and hour into ``current`` under ``folder``."""
    fetches = classify_fetches(
        read_stream(spark, pages, schemas.PAGES, pace)
    ).dropDuplicates(["page_id"])
    return start_upsert_stream(
        aggregate_hourly_health(fetches), HOUR_KEYS, folder, pace
    )


def stream_bursts(
    spark: SparkSession, pages: str, folder: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert fetch and failure counts per URL and five-minute slot into ``current`` under ``folder``.

    ``sessionize_bursts`` derives bursts from that table. A late page updates one row, even if it merges two long bursts.
    """
    return start_upsert_stream(
        aggregate_fetches_by_slot(read_stream(spark, pages, schemas.PAGES, pace)),
        SLOT_KEYS,
        folder,
        pace,
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages into hourly counts of fetches, timeouts, errors, empty pages and late arrivals."""
    return run_available_now(stream_health, Dataset(spark, data_dir).pages)


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages into bursts of repeated fetches of the same URL, to detect retry storms and over-polling."""
    return sessionize_bursts(
        run_available_now(stream_bursts, Dataset(spark, data_dir).pages)
    )
