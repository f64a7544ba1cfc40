"""Build plaza profiles and resolve plaza identities across tables, crawls, names and numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.operators.graphs import connected_components
from plazaflow.operators.joins import join_group_values
from plazaflow.operators.newest import (
    FETCH_ORDER,
    get_latest_page_rows,
    get_latest_per_key,
)
from plazaflow.plans.fees import CAR
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

PROFILE_FACTS = ("operation_type", "concessionaire", "contact_name", "contact_phone")
IDENTITY_COLUMNS = ("plaza_name", "commercial_operation_data")


def profiles(listing: DataFrame, revenue: DataFrame, fees: DataFrame) -> DataFrame:
    """Return one row per listed plaza with its latest facts and a summary of its latest fee schedule.

    All three inputs are first aggregated to one row per plaza number, which leaves them partitioned by the join key.
    """
    listed_plazas = listing.groupBy(F.col("toll_plaza_num").alias("plaza_num")).agg(
        F.min("toll_plaza_name").alias("toll_plaza_name"),
        F.array_join(F.sort_array(F.collect_set("state_name")), "|").alias(
            "state_names"
        ),
    )
    latest_facts = get_latest_per_key(
        revenue.select("plaza_num", *FETCH_ORDER, *PROFILE_FACTS), ["plaza_num"]
    ).select("plaza_num", F.col("fetched_at").alias("facts_at"), *PROFILE_FACTS)
    single_fees = fees.select(
        "plaza_num", *FETCH_ORDER, "row_index", "vehicle_type", "single_fee"
    )
    car_row_index = F.when(F.col("vehicle_type") == CAR, F.col("row_index"))
    fee_summaries = (
        get_latest_page_rows(single_fees, "plaza_num")
        .groupBy("plaza_num")
        .agg(
            F.max("fetched_at").alias("fees_at"),
            F.count("*").alias("fee_rows"),
            F.min_by("single_fee", car_row_index).alias("car_fee"),
        )
    )
    joined = listed_plazas.join(latest_facts, "plaza_num", "left").join(
        fee_summaries, "plaza_num", "left"
    )
    return joined.fillna(0, ["fee_rows"]).withColumnRenamed(
        "plaza_num", "toll_plaza_num"
    )


def resolve_plaza_identities(revenue: DataFrame) -> DataFrame:
    """Group the plaza numbers that shared a name and an opening date, directly or transitively.

    Each number gets an edge only to the smallest number with the same name and date. This yields the same
    connected components as linking all pairs, with one edge per number.
    """
    match_keys = revenue.select("plaza_num", *IDENTITY_COLUMNS).distinct()
    for name in IDENTITY_COLUMNS:
        match_keys = match_keys.filter(F.col(name) != "")
    min_plaza_nums = match_keys.groupBy(*IDENTITY_COLUMNS).agg(
        F.min("plaza_num").alias("b")
    )
    edges = join_group_values(
        match_keys.withColumnRenamed("plaza_num", "a"), min_plaza_nums, IDENTITY_COLUMNS
    ).filter(F.col("a") != F.col("b"))
    plaza_components = materialize(
        get_latest_per_key(revenue.select("plaza_num", *FETCH_ORDER), ["plaza_num"])
        .join(connected_components(edges), F.col("plaza_num") == F.col("node"), "left")
        .select(
            "plaza_num",
            *FETCH_ORDER,
            F.coalesce("component", "plaza_num").alias("component")
        )
    )
    identity_groups = plaza_components.groupBy("component").agg(
        F.min("plaza_num").alias("identity_num"),
        F.count("*").alias("group_size"),
        F.max_by("plaza_num", F.struct(*FETCH_ORDER)).alias("current_num"),
    )
    return join_group_values(
        plaza_components.drop(*FETCH_ORDER), identity_groups, ["component"]
    ).drop("component")


def plaza_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable identity to all numbers of a plaza, across renumberings and renames."""
    return resolve_plaza_identities(Dataset(spark, data_dir).revenue.read())
