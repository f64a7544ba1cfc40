"""Live tables of totals and min/max values: streaming aggregations whose changed rows are upserted after each batch.

Partial aggregation runs before the shuffle, so a frequently fetched plaza costs only one state update per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plazaflow.functions.plazas import type_name
from plazaflow.operators.newest import FETCH_ORDER
from plazaflow.plans.insights import figures
from plazaflow.plans.listing import extract_listing_observations
from plazaflow.plans.revenue import parse_numeric_readings
from plazaflow.sources import schemas
from plazaflow.sources.dataset import Dataset
from plazaflow.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    run_available_now,
    read_stream,
    start_upsert_stream,
)


def build_plaza_registry(responses: DataFrame) -> DataFrame:
    """Return when each plaza number was first and last seen in a listing response, with its latest name and state."""
    sort_key = F.struct("fetched_at", "response_id", "row_pos")
    return (
        extract_listing_observations(responses)
        .groupBy("toll_plaza_num")
        .agg(
            F.min("fetched_at").alias("first_seen_at"),
            F.min_by("crawl_id", sort_key).alias("first_crawl_id"),
            F.max("fetched_at").alias("last_seen_at"),
            F.max_by(F.struct("toll_plaza_name", "state_name"), sort_key).alias("last"),
        )
        .select("*", "last.*")
        .drop("last")
    )


def aggregate_live_totals(merged: DataFrame) -> DataFrame:
    """Compute counts and totals per crawl, state and operation type. A new type adds rows, never columns."""
    grouped = merged.groupBy(
        "crawl_id", "state_name", type_name(F.col("operation_type")).alias("type_name")
    )
    return grouped.agg(*figures(), F.max("fetched_at").alias("last_fetched_at"))


def compute_revenue_drops(revenue: DataFrame) -> DataFrame:
    """Return each plaza's latest and peak cumulative revenue, and the drop from the peak."""
    plaza_stats = (
        parse_numeric_readings(revenue, {"value": "cumulative_toll_revenue_cr"})
        .groupBy("plaza_num")
        .agg(
            F.max(F.struct(*FETCH_ORDER, "value")).alias("latest"),
            F.min_by("fetched_at", F.struct(-F.col("value"), "fetched_at")).alias(
                "peak_at"
            ),
            F.max("value").alias("peak_cr"),
        )
    )
    return plaza_stats.select(
        "plaza_num",
        "latest.page_id",
        F.col("latest.fetched_at").alias("latest_at"),
        F.col("latest.value").alias("latest_cr"),
        "peak_at",
        "peak_cr",
        (F.col("peak_cr") - F.col("latest.value")).alias("drop_cr"),
    )


def stream_register(
    spark: SparkSession, responses: str, folder: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a registry of every plaza number ever listed in ``current`` under ``folder``."""
    registry = build_plaza_registry(
        read_stream(spark, responses, schemas.RESPONSES, pace)
    )
    return start_upsert_stream(registry, ["toll_plaza_num"], folder, pace)


def stream_totals(
    spark: SparkSession, merged: str, folder: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert totals per crawl, state and operation type into ``current`` under ``folder``."""
    totals = aggregate_live_totals(read_stream(spark, merged, schemas.MERGED, pace))
    return start_upsert_stream(
        totals, ["crawl_id", "state_name", "type_name"], folder, pace
    )


def stream_alerts(
    spark: SparkSession, revenue: str, folder: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain open revenue alerts in ``current`` under ``folder``; an alert clears once revenue is back at its peak."""
    drops = compute_revenue_drops(read_stream(spark, revenue, schemas.REVENUE, pace))
    return start_upsert_stream(
        drops, ["plaza_num"], folder, pace, keep=F.col("drop_cr") > 0
    )


def stream_plaza_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing responses into a plaza registry, so that new plazas can be fetched immediately."""
    return run_available_now(stream_register, Dataset(spark, data_dir).responses)


def stream_state_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the merged rows into live counts and totals per crawl, state and operation type."""
    return run_available_now(stream_totals, Dataset(spark, data_dir).merged)


def stream_revenue_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the revenue rows into alerts for plazas whose cumulative revenue is below its peak."""
    return run_available_now(stream_alerts, Dataset(spark, data_dir).revenue)
