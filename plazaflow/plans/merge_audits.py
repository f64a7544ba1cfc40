"""Audit the merge for silently dropped rows, join fan-out and values coerced to zero."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions.numbers import is_decimal, safe_divide, truncated_int
from plazaflow.operators.joins import join_group_values, union_with_source
from plazaflow.operators.newest import min_tiebreaker
from plazaflow.plans.listing import extract_listed_plazas
from plazaflow.plans.merge import MEASURES, merge
from plazaflow.plans.pages import validate_pages, revenue_rows
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

JOIN_KEYS = ("plaza_num", "plaza_name")


def _rename_join_keys(listing: DataFrame) -> DataFrame:
    return listing.withColumnsRenamed(
        {"toll_plaza_num": "plaza_num", "toll_plaza_name": "plaza_name"}
    )


def find_unmatched_keys(listing: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return the unmatched join keys on each side, with their row counts and the reason for the mismatch."""
    is_listed = F.col("is_listed")
    combined = (
        _rename_join_keys(listing)
        .select(*JOIN_KEYS, F.lit(True).alias("is_listed"))
        .union(revenue.select(*JOIN_KEYS, F.lit(False)))
    )
    key_counts = combined.groupBy(*JOIN_KEYS).agg(
        F.count_if(is_listed).alias("listed"), F.count_if(~is_listed).alias("loaded")
    )

    def flag_shared_values(key: str) -> DataFrame:
        return combined.groupBy(key).agg(
            (F.min(is_listed) != F.max(is_listed)).alias(f"shared_{key}")
        )

    has_no_name = F.col("plaza_name").isNull()
    unmatched = (
        key_counts.filter(has_no_name | (F.least("listed", "loaded") == 0))
        .unpivot(
            list(JOIN_KEYS),
            [F.col("listed").alias("listing"), F.col("loaded").alias("revenue")],
            "side",
            "lost_rows",
        )
        .filter(F.col("lost_rows") > 0)
    )
    for key in JOIN_KEYS:
        unmatched = join_group_values(unmatched, flag_shared_values(key), [key])
    reason = (
        F.when(has_no_name, "null_name")
        .when(F.col("shared_plaza_num"), "name_differs")
        .when(F.col("shared_plaza_name"), "number_differs")
        .otherwise("absent")
    )
    return unmatched.select("side", *JOIN_KEYS, reason.alias("reason"), "lost_rows")


def compute_fanout_by_state(listing: DataFrame, revenue: DataFrame) -> DataFrame:
    """Compute merged rows per plaza by state. Both sides are pre-aggregated by key to avoid a many-to-many join."""
    listing_counts = (
        _rename_join_keys(listing)
        .groupBy(*JOIN_KEYS, "state_name")
        .agg(F.count("*").alias("listed"))
    )
    page_counts = revenue.groupBy(*JOIN_KEYS, "page_id").count()
    revenue_counts = page_counts.groupBy(*JOIN_KEYS).agg(
        F.sum("count").alias("loaded"), F.count("*").alias("pages")
    )
    plaza_fanout = (
        join_group_values(
            listing_counts.filter(F.col("plaza_name").isNotNull()),
            revenue_counts,
            JOIN_KEYS,
        )
        .groupBy("state_name", "plaza_num")
        .agg(
            F.sum(F.col("listed") * F.col("loaded")).alias("pairs"),
            F.sum("pages").alias("pages"),
        )
    )
    return plaza_fanout.groupBy("state_name").agg(
        F.sum("pairs").alias("merged_rows"),
        F.sum("pages").alias("pages"),
        F.count("*").alias("plazas"),
        safe_divide(F.sum("pairs"), F.count("*")).alias("inflation"),
        F.max_by("plaza_num", F.struct("pairs", min_tiebreaker("plaza_num"))).alias(
            "worst_plaza_num"
        ),
        F.max("pairs").alias("worst_rows"),
    )


def count_cast_outcomes(revenue: DataFrame) -> DataFrame:
    """Count the values that the merge's integer cast preserves, truncates or cannot convert, per crawl and measure."""
    text = F.col("text")
    conditions = {
        "null_values": text.isNull(),
        "unreadable_values": ~is_decimal(text),
        "overflow_values": truncated_int(text).isNull(),
        "cut_values": text.rlike(r"\.0*+[1-9]"),
        "kept_values": F.lit(True),
    }
    outcome = F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    measure_columns = list(MEASURES.values())
    return (
        revenue.select("page_id", "crawl_id", *measure_columns)
        .distinct()
        .unpivot("crawl_id", measure_columns, "measure", "text")
        .withColumn("outcome", outcome)
        .groupBy("crawl_id", "measure")
        .agg(
            F.count("*").alias("pages"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in conditions),
        )
    )


def compute_separator_losses(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Compare the pipeline's published totals with those using ``strip_thousands``, per crawl, state and measure.

    A thousands separator truncates revenue and traffic to their leading digits, and turns cost and capacity into 0.
    ``commas_read_total`` corrects only that; a value such as ``Rs. 540.97`` is 0 in both totals.
    """
    listing = materialize(extract_listed_plazas(responses))
    validated_pages = materialize(validate_pages(pages).drop("fee_table"))
    group_keys = ["crawl_id", "state_name"]

    def compute_totals(strip_thousands: bool) -> DataFrame:
        merged = merge(
            listing, revenue_rows(validated_pages, strip_thousands), within_crawl=True
        )
        return merged.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )

    return (
        union_with_source(
            published_total=compute_totals(False),
            commas_read_total=compute_totals(True),
        )
        .unpivot([*group_keys, "source"], list(MEASURES), "measure", "total")
        .groupBy(*group_keys, "measure")
        .pivot("source", ["published_total", "commas_read_total"])
        .sum("total")
        .withColumn(
            "lost_share", 1 - safe_divide("published_total", "commas_read_total")
        )
    )


def merge_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which plazas the merge drops from either side, and why."""
    data = Dataset(spark, data_dir)
    return find_unmatched_keys(data.listing.read(), data.revenue.read())


def merge_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the join fan-out per state caused by repeated crawls, refetches and duplicate listings."""
    data = Dataset(spark, data_dir)
    return compute_fanout_by_state(data.listing.read(), data.revenue.read())


def measure_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the measure values per crawl that the merge preserves, truncates or coerces to zero."""
    return count_cast_outcomes(Dataset(spark, data_dir).revenue.read())


def thousands_separator_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each state's totals are understated because of values with thousands separators."""
    data = Dataset(spark, data_dir)
    return compute_separator_losses(data.responses.read(), data.pages.read())
