"""Tests for physical plans: column pruning, predicate pushdown, parse and shuffle counts, and skew handling."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from plazaflow.operators.crawls import filter_by_crawl
from plazaflow.operators.joins import join_group_values
from plazaflow.operators.newest import upsert_latest_pages
from plazaflow.plans import fees, listing, pages, states
from plazaflow.plans.name_matching import name_match_suggestions
from plazaflow.plans.roads import cheapest_toll_routes, road_networks
from plazaflow.settings import overridden
from plazaflow.sources.dataset import Dataset
from tests.helpers import at, get_physical_plan, write_dataset


@pytest.fixture
def data(spark, sample_dir):
    """Yield the sample dataset, raising the metadata length limit so scan details in plans are not truncated."""
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        yield Dataset(spark, sample_dir)


@pytest.fixture
def small_skew_limits(spark):
    """Lower AQE thresholds and disable auto-broadcast so that kilobytes of data trigger skew join handling."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.shuffle.partitions": 64,
    }
    with overridden(spark, overrides):
        yield


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_broadcast_join_keys(*plans: str) -> set[str]:
    return set(re.findall(r"BroadcastHashJoin \[.*?(\w+)#", "".join(plans)))


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall("ReadSchema: struct<(.*)>", plan)
    ]


def make_skewed_plaza_df(spark):
    plaza_num = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    return spark.range(0, 90_000, 1, 12).select(
        F.xxhash64("id").alias("page_id"), plaza_num.alias("plaza_num")
    )


@pytest.mark.parametrize(
    "rows_for_table", [pages.revenue_rows, pages.fee_rows, pages.rejected_pages]
)
def test_pages_are_parsed_once_in_jvm_before_single_shuffle(data, rows_for_table):
    plan = get_physical_plan(rows_for_table(pages.validate_pages(data.pages.read())))
    after_shuffle, before_shuffle = plan.split("Exchange ")
    assert (
        before_shuffle.count("<(?i:table)")
        == before_shuffle.count(f"<(?i:{pages.HEADING_TAG})")
        == 1
    )
    assert not re.search("html#|markup#", after_shuffle)
    assert "Python" not in plan and "from_json" not in plan


def test_identify_pages_skips_table_parsing_and_prunes_columns(data):
    plan = get_physical_plan(pages.identify_pages(data.pages.read()))
    assert pages.TABLE_CLASS not in plan
    assert get_scanned_columns(plan) == [{"page_id", "url", "html"}]


def test_listing_responses_are_parsed_and_shuffled_once(data):
    plan = get_physical_plan(listing.extract_listed_plazas(data.responses.read()))
    assert plan.count("from_json") == plan.count("Exchange ") == 1


def test_crawl_and_vehicle_type_filters_are_pushed_down(data):
    assert "EqualTo(crawl_id,15)" in get_physical_plan(
        pages.validate_pages(filter_by_crawl(data.pages.read(), 15))
    )
    assert "EqualTo(vehicle_type,Car)" in get_physical_plan(
        fees.get_car_fees(data.fees.read())
    )


def test_window_group_limit_is_applied_before_shuffle(data):
    merged_df = data.merged.read()
    for df in (
        states.rank_top_plazas(merged_df),
        upsert_latest_pages(merged_df, merged_df, "plaza_num"),
    ):
        assert re.search("WindowGroupLimit .*Partial", get_physical_plan(df))


@pytest.mark.usefixtures("small_skew_limits")
def test_join_group_values_uses_skew_join_for_hot_key(spark):
    df = make_skewed_plaza_df(spark)
    joined_df = join_group_values(df, df.groupBy("plaza_num").count(), ["plaza_num"])
    assert len(joined_df.toArrow()) == 90_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_name_suggestions_do_not_broadcast_signatures_or_names(
    spark, tmp_path, stored_plans
):
    listing_rows = [{"toll_plaza_num": 1, "toll_plaza_name": "Tavo"}]
    revenue_rows = [{"plaza_num": 1, "plaza_name": "Tavoo"}]
    suggestions_df = name_match_suggestions(
        spark,
        write_dataset(tmp_path, toll_summary=listing_rows, toll_revenue=revenue_rows),
    )
    assert suggestions_df.collect() == [(1, "Tavoo", 1, 1, "Tavo", 1)]
    assert stored_plans and not get_broadcast_join_keys(
        *stored_plans, get_physical_plan(suggestions_df)
    )


@pytest.mark.parametrize("query", [cheapest_toll_routes, road_networks])
def test_road_queries_do_not_broadcast_towns_or_plazas(
    spark, tmp_path, stored_plans, query
):
    stretches = [
        {"toll_plaza_num": n, "section_stretch": f"Town {n} - Town {n + 1}"}
        for n in range(5)
    ]
    fee_template = {
        "fetched_at": at(),
        "row_index": 0,
        "vehicle_type": "Car",
        "single_fee": "10",
    }
    fee_rows = [fee_template | {"plaza_num": n, "page_id": n} for n in range(5)]
    towns_df = query(
        spark, write_dataset(tmp_path, toll_summary=stretches, toll_fees=fee_rows)
    )
    assert len(towns_df.collect()) == 6
    assert stored_plans and get_broadcast_join_keys(
        *stored_plans, get_physical_plan(towns_df)
    ) <= {"block"}
