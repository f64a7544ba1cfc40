"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal

from plazaflow.jobs.publish import plaza_terms_history
from plazaflow.plans.bridge import insights_change_bridge
from plazaflow.plans.fees import fee_outliers, fee_price_index
from plazaflow.plans.revenue import revenue_forecast
from plazaflow.plans.states import state_month_end_totals
from tests import site
from tests.helpers import assert_same_rows, at, write_dataset


def test_price_index_chains_geometric_means_of_matched_plazas(spark, tmp_path):
    prices_by_crawl = {
        1: {1: 100, 2: 50},
        2: {1: 200, 2: 400, 3: 10},
        5: {3: 5, 4: 999},
    }
    fee_rows = [
        site.fee_row(
            10 * crawl_id + plaza, plaza, crawl_id=crawl_id, single_fee=str(price)
        )
        for crawl_id, prices_by_plaza in prices_by_crawl.items()
        for plaza, price in prices_by_plaza.items()
    ]
    expected = [
        ("Car", 1, 0, 1.0, 100.0),
        ("Car", 2, 2, 4.0, 400.0),
        ("Car", 5, 1, 0.5, 200.0),
    ]
    assert_same_rows(
        fee_price_index(spark, write_dataset(tmp_path, toll_fees=fee_rows)), expected
    )


def test_fee_outliers_exceed_six_median_absolute_deviations(spark, tmp_path):
    # The median fee is 100. The absolute deviations are 0, 5, 10, 10, 20, 60 and 61, so the MAD is 10.
    fee_rows = [
        site.fee_row(i, i, single_fee=str(fee))
        for i, fee in enumerate([40, 90, 95, 100, 110, 120, 161])
    ]
    outliers_df = fee_outliers(spark, write_dataset(tmp_path, toll_fees=fee_rows))
    assert_same_rows(outliers_df, [(1, "Car", 6, Decimal(161), 100.0, 10.0)])


def test_month_end_totals_forward_fill_months_without_a_crawl(spark, tmp_path):
    readings = [(1, 4, 10), (2, 30, 200), (1, 59, 15)]
    merged_rows = [
        site.merged_row(
            day, plaza, fetched_at=at(days=day), cumulative_toll_revenue=value
        )
        for plaza, day, value in readings
    ]
    assert_same_rows(
        state_month_end_totals(
            spark, write_dataset(tmp_path, toll_merged=merged_rows)
        ).drop("state_name"),
        [
            (date(2023, 1, 1), 2, 0, 210, 8),
            (date(2023, 2, 1), 2, 2, 210, 8),
            (date(2023, 3, 1), 2, 1, 215, 8),
        ],
    )


def test_reverting_to_earlier_terms_creates_new_version(spark, tmp_path):
    revenue_rows = [
        site.revenue_row(i, 7, fee_rule=rule)
        for i, rule in enumerate(["2008", "2008", None, "2008"])
    ]
    history_df = plaza_terms_history(
        spark, write_dataset(tmp_path, toll_revenue=revenue_rows * 2)
    )
    v2_start, v3_start = at(minutes=2), at(minutes=3)
    assert_same_rows(
        history_df.select("version_no", "fee_rule", "valid_from", "valid_to", "pages"),
        [
            (1, "2008", at(), v2_start, 2),
            (2, None, v2_start, v3_start, 1),
            (3, "2008", v3_start, None, 1),
        ],
    )


def test_revenue_forecast_extrapolates_least_squares_fit_by_one_year(spark, tmp_path):
    # The fitted line has slope 2 and passes through the mean (120 on day 10). The forecast is for day 385, 375 days later.
    revenue_rows = [
        site.revenue_row(
            day,
            7,
            crawl_id=day,
            fetched_at=at(days=day),
            cumulative_toll_revenue_cr=str(value),
        )
        for day, value in [(0, 95), (10, 130), (20, 135)]
    ]
    forecast_df = revenue_forecast(
        spark, write_dataset(tmp_path, toll_revenue=revenue_rows)
    )
    assert_same_rows(forecast_df, [(7, 3, at(days=20), 2.0, 870.0)])


def test_change_bridge_breaks_down_change_by_cause(spark, tmp_path):
    before = [(1, 10), (2, 20), (3, 0)]
    unfinished = [(1, 999)]
    after = [(1, 11), (1, 13), (3, 300), (4, 4_000)]
    merged_rows = [
        site.merged_row(10 * crawl_id + i, plaza, crawl_id=crawl_id, traffic=traffic)
        for crawl_id, rows in enumerate([before, unfinished, after])
        for i, (plaza, traffic) in enumerate(rows)
    ]
    crawl_runs = [
        {"crawl_id": crawl_id, "finished_at": None if crawl_id == 1 else at()}
        for crawl_id in range(3)
    ]
    bridge_df = insights_change_bridge(
        spark, write_dataset(tmp_path, crawl_runs=crawl_runs, toll_merged=merged_rows)
    )
    expected = [(2, "Orvessa", "traffic", 0, 30, 4_324, 4_000, -20, 300, 3, 11)]
    assert_same_rows(bridge_df.filter("measure = 'traffic'"), expected)
