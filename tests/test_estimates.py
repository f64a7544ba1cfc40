"""Compare sketch estimates with exact counts, and models with simple baselines on held-out plazas."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plazaflow.jobs.upkeep import approx_state_distincts, update_sketches
from plazaflow.models.operation_type import (
    operation_type_classifier,
    predict_types,
    evaluate_type_predictions,
)
from plazaflow.models.segments import plaza_segments, segment_plazas
from plazaflow.models.traffic import (
    predict_traffic,
    evaluate_traffic_predictions,
    traffic_imputation,
)
from plazaflow.plans.fees import get_single_trip_fees
from plazaflow.plans.sketches import (
    approx_fee_quantiles,
    approx_most_loaded_plazas,
    find_heavy_hitter_plazas,
)
from plazaflow.sources import schemas
from plazaflow.sources.dataset import Dataset
from tests import site
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_table,
    to_sorted_tuples,
    write_table,
)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    merged_rows = read_table(data_dir, "toll_merged")
    estimates = approx_state_distincts(spark, data_dir).collect()
    assert {row.state_name for row in estimates} == {
        row["state_name"] for row in merged_rows
    } | {None}
    for level, state, count, *distinct_counts in estimates:
        rows = [
            row for row in merged_rows if level == "total" or row["state_name"] == state
        ]
        assert count == len(rows)
        for estimate, column in zip(
            distinct_counts, ["plaza_num", "page_id", "name_of_operator"], strict=True
        ):
            assert estimate == pytest.approx(
                len({row[column] for row in rows} - {None}), rel=0.03
            )


def test_new_crawl_is_merged_into_stored_sketches(spark, tmp_path):
    first_batch = write_table(
        tmp_path / "first",
        schemas.MERGED,
        [site.merged_row(1, 1), site.merged_row(2, 2)],
    )
    second_batch = write_table(
        tmp_path / "second",
        schemas.MERGED,
        [site.merged_row(3, 2, crawl_id=2, name_of_operator="")],
    )
    for batch in (first_batch, second_batch, second_batch):
        estimates_df = update_sketches(spark, batch, str(tmp_path / "sketches"))
    assert to_sorted_tuples(estimates_df) == [
        ("state", "Orvessa", 3, 2, 3, 1),
        ("total", None, 3, 2, 3, 1),
    ]


def test_sketch_update_merges_late_rows_and_is_idempotent(spark, tmp_path):
    first_batch = write_table(
        tmp_path / "first", schemas.MERGED, [site.merged_row(n, n) for n in range(100)]
    )
    late_row = site.merged_row(100, 1)
    new_row = site.merged_row(101, 1, crawl_id=2)
    second_batch = write_table(tmp_path / "second", schemas.MERGED, [late_row, new_row])
    totals = [
        update_sketches(spark, batch, f"{tmp_path}/sketches").first().merged_rows
        for batch in (first_batch, second_batch) * 2
    ]
    assert totals == [100, 102, 102, 102]


def test_fee_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    fees_by_group = defaultdict(list)
    for row in get_single_trip_fees(Dataset(spark, data_dir).fees.read()).collect():
        fees_by_group[row.crawl_id, row.vehicle_type].append(row.fee)
    estimates = approx_fee_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(fees_by_group)
    for crawl_id, vehicle_type, count, min_fee, max_fee, *quantiles in estimates:
        fees = fees_by_group[crawl_id, vehicle_type]
        assert (count, min_fee, max_fee) == (len(fees), min(fees), max(fees))
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            assert estimate in fees
            assert sum(fee < estimate for fee in fees) / count <= probability + 0.002
            assert sum(fee <= estimate for fee in fees) / count >= probability - 0.002


def test_heavy_hitters_are_plazas_with_at_least_one_percent_of_rows(spark, data_dir):
    counts = Counter(row["plaza_num"] for row in read_table(data_dir, "toll_fees"))
    expected = [
        (plaza_num, count, counts.total())
        for plaza_num, count in counts.items()
        if 100 * count >= counts.total()
    ]
    assert_same_rows(approx_most_loaded_plazas(spark, data_dir), expected)


def test_finds_heavy_hitter_spread_across_partitions_at_exact_threshold(spark):
    plaza_num = (
        F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id")).alias("plaza_num")
    )
    assert to_sorted_tuples(
        find_heavy_hitter_plazas(spark.range(0, 200_000, 1, 40).select(plaza_num))
    ) == [(-1, 2_000, 200_000)]


def test_traffic_model_beats_median_baseline_on_held_out_plazas(spark, sample_dir):
    score = evaluate_traffic_predictions(
        predict_traffic(Dataset(spark, sample_dir).revenue.read())
    )
    assert score.plazas >= 50 and score.model <= 0.7 * score.baseline


def test_type_model_beats_majority_class_baseline_on_held_out_plazas(spark, sample_dir):
    score = evaluate_type_predictions(
        predict_types(Dataset(spark, sample_dir).revenue.read())
    )
    assert score.plazas >= 50 and score.model >= score.baseline + 0.1


@pytest.mark.parametrize("query", [traffic_imputation, operation_type_classifier])
def test_model_reports_held_out_and_baseline_scores(spark, sample_dir, capsys, query):
    score = query(spark, sample_dir).schema[-1].metadata["held_out_score"]
    assert (
        f"held-out plazas: model {score['model']}, baseline {score['baseline']}"
        in capsys.readouterr().err
    )


@pytest.mark.parametrize(
    ("predict", "answer", "wrong", "known"),
    [
        (predict_traffic, "traffic_pcu_day", "1", "traffic"),
        (predict_types, "operation_type", "Other", "known_type"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, predict, answer, wrong, known
):
    revenue_df = Dataset(spark, sample_dir).revenue.read()
    mislabelled_df = revenue_df.withColumn(
        answer, F.when(F.col("plaza_num") % 5 == 0, wrong).otherwise(F.col(answer))
    )
    assert_same_rows(
        predict(mislabelled_df).drop(known), predict(revenue_df).drop(known)
    )


def test_all_edge_case_plazas_get_valid_predictions(spark, awkward_dir):
    revenue_df = Dataset(spark, awkward_dir).revenue.read()
    plaza_count = revenue_df.select("plaza_num").distinct().count()
    traffic_rows = predict_traffic(revenue_df).collect()
    type_rows = predict_types(revenue_df).collect()
    assert len(traffic_rows) == len(type_rows) == plaza_count
    assert all(0 <= row.predicted_traffic < math.inf for row in traffic_rows)
    assert {row.predicted_type for row in type_rows} <= {
        row.known_type for row in type_rows if not row.held_out
    } - {None}


@pytest.mark.parametrize(
    ("numbers", "traffic", "operation_type"),
    [([5, 10], None, None), ([1, 5], 70.0, "BOT")],
)
def test_models_handle_zero_or_one_training_plaza(
    spark, numbers, traffic, operation_type
):
    revenue_df = make_df(
        spark,
        schemas.REVENUE,
        (site.revenue_row(n, n, traffic_pcu_day="70") for n in numbers),
    )
    assert_same_rows(
        predict_traffic(revenue_df).select("predicted_traffic"), [(traffic,)] * 2
    )
    assert_same_rows(
        predict_types(revenue_df).select("predicted_type"), [(operation_type,)] * 2
    )


def test_segments_are_compact_and_stable(spark, data_dir):
    plazas = np.array(plaza_segments(spark, data_dir).collect(), dtype=float)
    log_features = np.log(plazas[:, 1:4])
    segments = plazas[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    distances = np.stack(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(points)), segments]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert assigned_distances.sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    "sizes", [[7], [7, 8], [7] * 200 + [8, 9, 10, 2**31 - 1], [1, 2, 3, 4, 5, 6]]
)
def test_segment_count_matches_distinct_points_up_to_five(spark, sizes):
    merged_df = make_df(
        spark,
        schemas.MERGED,
        (site.merged_row(n, n, traffic=size) for n, size in enumerate(sizes)),
    )
    assignments = to_sorted_tuples(
        segment_plazas(merged_df).select("traffic", "segment").distinct()
    )
    assert len(assignments) == len(set(sizes))
    assert {segment for _, segment in assignments} == set(
        range(min(5, len(set(sizes))))
    )
