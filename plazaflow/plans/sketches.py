"""Sketch-based approximations for queries whose exact result would require a full-table shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions.numbers import safe_divide
from plazaflow.plans.fees import get_single_trip_fees
from plazaflow.sources.dataset import Dataset

DISTINCT_COUNT_COLUMNS = {
    "plazas": "plaza_num",
    "pages": "page_id",
    "operators": "name_of_operator",
}
# 2**14 registers give a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p50_fee": 0.5, "p90_fee": 0.9, "p99_fee": 0.99}
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2000


def build_hll_sketches(merged_df: DataFrame) -> DataFrame:
    """Compute the row count, ``digest`` and HyperLogLog sketches of ``DISTINCT_COUNT_COLUMNS`` per crawl and state."""
    # Hash the values first because HLL sketches ignore empty strings.
    sketch_aggs = (
        F.hll_sketch_agg(
            F.when(F.col(source).isNotNull(), F.xxhash64(source)), HLL_LG_CONFIG_K
        ).alias(name)
        for name, source in DISTINCT_COUNT_COLUMNS.items()
    )
    group_cols = ("crawl_id", "state_name")
    digest = F.sum(
        F.xxhash64(*group_cols, *DISTINCT_COUNT_COLUMNS.values()).cast("decimal(20,0)")
    ).alias("digest")
    return merged_df.groupBy(*group_cols).agg(
        F.count("*").alias("merged_rows"), digest, *sketch_aggs
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge ``build_hll_sketches`` output across crawls to estimate distinct counts per state and nationwide."""
    level = (
        F.when(F.grouping("state_name") == 0, "state")
        .otherwise("total")
        .alias("level_name")
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    )
    rollup_df = sketches_df.rollup("state_name").agg(
        level, F.sum("merged_rows").alias("merged_rows"), *estimates
    )
    return rollup_df.select(
        "level_name", "state_name", "merged_rows", *DISTINCT_COUNT_COLUMNS
    )


def estimate_fee_quantiles(fees_df: DataFrame) -> DataFrame:
    """Compute the exact range and approximate ``QUANTILES`` of single-trip fees per crawl and vehicle type."""
    quantiles = F.percentile_approx("fee", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        get_single_trip_fees(fees_df)
        .groupBy("crawl_id", "vehicle_type")
        .agg(
            F.count("*").alias("fee_rows"),
            F.min("fee").alias("min_fee"),
            F.max("fee").alias("max_fee"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_plazas(fees_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the plazas that account for at least ``min_share`` of all rows.

    A fixed-size frequent-items sketch finds the candidates, and a second scan counts only those. Each task
    emits at most ``2 / min_share`` counts, regardless of the number of plazas.
    """
    candidates = fees_df.freqItems(["plaza_num"], min_share / 2).first()[0]
    counts_df = (
        fees_df.filter(F.col("plaza_num").isin(candidates))
        .groupBy("plaza_num")
        .agg(
            F.count("*").alias("estimated_rows"),
            F.lit(fees_df.count()).cast("bigint").alias("total_rows"),
        )
    )
    return counts_df.filter(safe_divide("estimated_rows", "total_rows") >= min_share)


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of the stored single-trip fees per crawl and vehicle type."""
    return estimate_fee_quantiles(Dataset(spark, data_dir).fees.read())


def approx_most_loaded_plazas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plazas whose repeated loads make up 1% or more of the fee table."""
    return find_heavy_hitter_plazas(Dataset(spark, data_dir).fees.read())
