"""Recover plazas that the merge drops because the listing and the page spell a name differently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions.plazas import folded_name
from plazaflow.operators.edit_distance import join_by_edit_distance
from plazaflow.operators.joins import join_group_values, force_shuffle_join
from plazaflow.plans.merge import same_plaza
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize


def match_normalized_names(listing: DataFrame, revenue: DataFrame) -> DataFrame:
    """Join pages to listing entries on plaza number and normalized name.

    Each name is normalized once per plaza, not once per page.
    """
    entries = (
        listing.select(
            F.col("toll_plaza_num").alias("plaza_num"), "toll_plaza_name", "state_name"
        )
        .dropna(subset=["toll_plaza_name"])
        .distinct()
        .withColumn("folded_name", folded_name(F.col("toll_plaza_name")))
    )
    plaza_keys = ["plaza_num", "plaza_name"]
    page_names = (
        revenue.select(*plaza_keys)
        .distinct()
        .withColumn("folded_name", folded_name(F.col("plaza_name")))
    )
    matches = join_group_values(entries, page_names, ["plaza_num", "folded_name"])
    return join_group_values(
        revenue.select("page_id", *plaza_keys).distinct(), matches, plaza_keys
    ).select(
        "page_id",
        "toll_plaza_name",
        "state_name",
        "plaza_num",
        "plaza_name",
        "folded_name",
        (F.col("plaza_name") == F.col("toll_plaza_name")).alias("is_exact"),
    )


def suggest_listing_matches(listing: DataFrame, revenue: DataFrame) -> DataFrame:
    """Suggest the best listing entry within a name edit distance of two for each unmatched plaza number and name.

    Candidates are ranked by matching plaza number, then edit distance, then lowest number and name. The search
    runs on distinct lowercase names, so a name shared by many plazas is compared once.
    """
    entries = listing.select("toll_plaza_num", "toll_plaza_name").dropna().distinct()
    unmatched = (
        revenue.select("plaza_num", "plaza_name")
        .distinct()
        .join(force_shuffle_join(entries), same_plaza(), "left_anti")
    )
    unmatched = materialize(unmatched.withColumn("probe", F.lower("plaza_name")))
    entries = entries.withColumn("target", F.lower("toll_plaza_name"))
    candidate_pairs = materialize(
        join_by_edit_distance(
            unmatched.select("probe").distinct(), entries.select("target").distinct()
        )
    )

    entry = F.struct(
        F.col("toll_plaza_num").alias("suggested_num"),
        F.col("toll_plaza_name").alias("suggested_name"),
    )
    closest_match = F.min(F.struct("distance", "entry"))
    entries_by_name = entries.groupBy("target").agg(
        F.count("*").alias("entries"), F.min(entry).alias("entry")
    )
    any_number_matches = (
        join_group_values(
            candidate_pairs, force_shuffle_join(entries_by_name), ["target"]
        )
        .groupBy("probe")
        .agg(F.sum("entries").alias("candidates"), closest_match.alias("any_number"))
    )
    entries_by_number = entries.groupBy(
        F.col("toll_plaza_num").alias("plaza_num"), "target"
    ).agg(F.min(entry).alias("entry"))
    same_number_matches = (
        join_group_values(
            unmatched.join(force_shuffle_join(candidate_pairs), "probe"),
            force_shuffle_join(entries_by_number),
            ["plaza_num", "target"],
        )
        .groupBy("plaza_num", "plaza_name")
        .agg(closest_match.alias("same_number"))
    )
    unmatched = unmatched.join(
        force_shuffle_join(same_number_matches), ["plaza_num", "plaza_name"], "left"
    )
    return (
        join_group_values(
            unmatched, force_shuffle_join(any_number_matches), ["probe"], "left"
        )
        .withColumn("best", F.coalesce("same_number", "any_number"))
        .select(
            "plaza_num", "plaza_name", "candidates", "best.entry.*", "best.distance"
        )
        .fillna(0, ["candidates"])
    )


def merge_tolerant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match revenue rows to the listing, ignoring name differences in case, spacing, entities or Unicode form."""
    data = Dataset(spark, data_dir)
    return match_normalized_names(data.listing.read(), data.revenue.read())


def name_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a listing entry for each misspelled or renumbered plaza."""
    data = Dataset(spark, data_dir)
    return suggest_listing_matches(data.listing.read(), data.revenue.read())
