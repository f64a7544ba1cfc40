"""Break down changes in state totals between crawls by cause. Most are data artifacts rather than real changes."""

from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.operators.newest import FETCH_ORDER
from plazaflow.plans.merge import MEASURES, finished_crawls
from plazaflow.sources.dataset import Dataset


def build_change_bridge(crawl_runs: DataFrame, merged: DataFrame) -> DataFrame:
    """Compare totals per state and measure across consecutive finished crawls, splitting each change into five parts.

    Each plaza is represented by its latest row per crawl. Its change is ``gained`` or ``lost`` if it appears in only
    one crawl, ``unknown`` if either value is 0, and ``real`` otherwise. The remainder comes from duplicate loads.
    """
    crawl_ids = finished_crawls(crawl_runs, merged)
    crawl_pairs = list(pairwise(crawl_ids))
    previous_crawl_map, next_crawl_map = (
        F.create_map(*map(F.lit, chain(*pairs))).cast("map<bigint,bigint>")
        for pairs in (map(reversed, crawl_pairs), crawl_pairs)
    )

    def aggregate_measure(name: str) -> Column:
        return F.struct(
            F.sum(name).alias("total"),
            F.max_by(name, F.struct(*FETCH_ORDER, name)).alias("value"),
        )

    plaza_keys = ["state_name", "plaza_num"]
    per_crawl = (
        merged.filter(F.col("crawl_id").isin(crawl_ids))
        .groupBy(F.col("crawl_id").alias("seen_in"), *plaza_keys)
        .agg(F.array(*map(aggregate_measure, MEASURES)).alias("figures"))
    )
    is_current = F.col("seen_in") == F.col("crawl_id")
    compared = (
        per_crawl.withColumn(
            "crawl_id",
            F.explode(F.array("seen_in", F.try_element_at(next_crawl_map, "seen_in"))),
        )
        .filter(F.col("crawl_id").isin(crawl_ids[1:]))
        .groupBy("crawl_id", *plaza_keys)
        .agg(
            F.max(F.when(~is_current, F.col("figures"))).alias("previous"),
            F.max(F.when(is_current, F.col("figures"))).alias("current"),
        )
        .select("*", F.posexplode(F.lit(list(MEASURES))).alias("position", "measure"))
    )

    previous, current = (F.get(side, "position") for side in ("previous", "current"))
    change = F.zeroifnull(current["value"]).cast("bigint") - F.zeroifnull(
        previous["value"]
    )
    change_type = (
        F.when(previous.isNull(), "gained")
        .when(current.isNull(), "lost")
        .when((previous["value"] == 0) | (current["value"] == 0), "unknown")
        .otherwise("real")
    )
    previous_total = F.zeroifnull(previous["total"])
    current_total = F.zeroifnull(current["total"])
    previous_crawl_id = F.try_element_at(previous_crawl_map, "crawl_id").alias(
        "previous_crawl_id"
    )
    return compared.groupBy("crawl_id", "state_name", "measure", previous_crawl_id).agg(
        F.sum(previous_total).alias("previous_total"),
        F.sum(current_total).alias("current_total"),
        *(
            F.sum(F.when(change_type == name, change).otherwise(0)).alias(
                f"{name}_change"
            )
            for name in ("gained", "lost", "unknown", "real")
        ),
        F.sum(current_total - previous_total - change).alias("repeats_change"),
    )


def insights_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each change in state totals into plazas gained and lost, unknown values, duplicates and real change."""
    dataset = Dataset(spark, data_dir)
    return build_change_bridge(dataset.crawl_runs.read(), dataset.merged.read())
