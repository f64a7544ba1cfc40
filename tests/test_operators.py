"""Test skew-resistant operators against reference implementations on inputs dominated by a hot key."""

import random
import statistics
from collections import Counter
from itertools import count, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plazaflow.operators import graphs
from plazaflow.operators.edit_distance import (
    SHORT_TEXT_LENGTH,
    find_candidate_pairs,
    join_by_edit_distance,
)
from plazaflow.operators.graphs import find_shortest_paths, connected_components
from plazaflow.operators.medians import median_of_histogram
from plazaflow.operators.ordering import Ordering, with_row_number
from plazaflow.settings import EDGES_PER_BLOCK, ROWS_PER_BLOCK, overridden
from tests import brute_force
from tests.helpers import assert_same_rows, to_sorted_tuples

SKEWED_KEYS = ["hot"] * 6 + ["a", "z", "", None]


@pytest.mark.parametrize("rows_per_block", [1, 13, 10_000])
def test_look_back_matches_window_functions_for_any_block_size(spark, rows_per_block):
    rng = random.Random(rows_per_block)
    rows = [
        (rng.choice(SKEWED_KEYS), rng.randrange(3), n, rng.choice([None] * 20 + [n]))
        for n in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, time int, id int, value int")
    with overridden(spark, {ROWS_PER_BLOCK.key: rows_per_block}):
        ordering = Ordering.fit(df, ["key"], ["time", "id"])
    filtered_df = df.filter("id < 100 or id > 400")
    window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_cols = {"known": F.col("value"), "before": F.col("id")}
    sum_cols = {"sum": F.col("value")}
    last_value, prev_id, running_sum = (
        agg.over(window)
        for agg in (F.last("value", True), F.last("id"), F.sum("value"))
    )
    expected_df = filtered_df.select(
        "*", last_value, prev_id, F.zeroifnull(running_sum)
    )
    assert_same_rows(ordering.look_back(filtered_df, last_cols, sum_cols), expected_df)


def test_hot_key_is_split_evenly_when_timestamps_are_tied(spark):
    df = spark.range(60_000).select(
        F.greatest("id", F.lit(40_000)).alias("key"), F.lit(0).alias("time"), "id"
    )
    with overridden(spark, {ROWS_PER_BLOCK.key: 2_000}):
        block = Ordering.fit(df, ["key"], ["time", "id"]).block()
    assert max(size for *_, size in df.groupBy("key", block).count().collect()) < 4_000


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_from_one(spark):
    numbered_df = with_row_number(
        spark.range(300).withColumn("down", -F.col("id")), ["down"], "position"
    )
    assert_same_rows(
        numbered_df.select("id", "position"), [(n, 300 - n) for n in range(300)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        key: [rng.randrange(50) for _ in range(size)]
        for key, size in enumerate([1, 2, 3, 4, 10, 11, 500, 501])
    }
    groups[None] = [1, 1, 5, 5]
    counts = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter([*values, None]).items()
    ]
    histogram_df = spark.createDataFrame(counts, "key int, value int, count long")
    assert_same_rows(
        median_of_histogram(histogram_df, ["key"], "value", "count", "median"),
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )


def make_mixed_graph() -> list[tuple[int, int, int]]:
    """Return weighted edges for a long chain, a star, a random cyclic graph and a self-loop. Some weights are zero."""
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *((1_000, 1_001 + n) for n in range(100)),
        (2**62, 2**62),
    ]
    edges += [(2_000 + rng.randrange(60), 2_000 + rng.randrange(60)) for _ in range(90)]
    return [(a, b, rng.randrange(4)) for a, b in edges]


@pytest.mark.parametrize("edges_per_block", [60, EDGES_PER_BLOCK.default])
def test_components_and_shortest_paths_match_brute_force(spark, edges_per_block):
    edges = make_mixed_graph()
    expected_components = set(
        brute_force.find_connected_components((a, b) for a, b, _ in edges).values()
    )
    origins = [min(component) for component in expected_components]
    edges_df = spark.createDataFrame(edges, "a long, b long, cost long")
    with overridden(spark, {EDGES_PER_BLOCK.key: edges_per_block}):
        components_df = connected_components(edges_df)
        paths_df = find_shortest_paths(
            edges_df, spark.createDataFrame(origins, "long").toDF("node"), components_df
        )
    members = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(
        map(sorted, expected_components)
    )
    assert_same_rows(
        paths_df,
        [
            (node, *path)
            for node, path in brute_force.bellman_ford(edges, origins).items()
        ],
    )


def test_connected_components_converge_in_few_iterations_on_long_chain(spark):
    chain_df = spark.range(20_000).select(
        F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b")
    )
    components_df = connected_components(chain_df)
    num_nodes, num_components, iterations = components_df.agg(
        F.count("*"), F.countDistinct("component"), F.max(F.size("leaders"))
    ).first()
    assert (num_nodes, num_components) == (20_001, 1)
    assert iterations <= 12


@pytest.mark.parametrize(("width", "height"), [(6_000, 1), (55, 55)])
def test_shortest_path_iterations_scale_with_blocks_not_edges(
    spark, monkeypatch, width, height
):
    rng = random.Random(0)
    nodes = rng.sample(range(width * height), width * height)
    grid = [nodes[start : start + width] for start in range(0, len(nodes), width)]
    edges = [
        (a, b, rng.randrange(200))
        for line in [*grid, *zip(*grid, strict=True)]
        for a, b in pairwise(line)
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long, cost long")
    origin = nodes[0]
    iteration_counter = count(1)
    original_extend = graphs._extend_in_blocks

    def extend_with_iteration_limit(*args):
        assert next(iteration_counter) <= 12
        return original_extend(*args)

    monkeypatch.setattr(graphs, "_extend_in_blocks", extend_with_iteration_limit)
    with overridden(spark, {EDGES_PER_BLOCK.key: 2_000}):
        paths_df = find_shortest_paths(
            edges_df,
            spark.createDataFrame([(origin,)], "node long"),
            connected_components(edges_df),
        )
    assert_same_rows(
        paths_df,
        [
            (node, *path)
            for node, path in brute_force.bellman_ford(edges, [origin]).items()
        ],
    )


def test_small_graph_blocks_contain_at_most_half_the_edges(spark):
    rng = random.Random(0)
    edges = [(node, rng.choice([0, rng.randrange(node)]), 1) for node in range(1, 900)]
    edges_df = spark.createDataFrame(edges, "a long, b long, cost long")
    block_sizes = (
        graphs._partition_edges(edges_df, connected_components(edges_df))
        .groupBy("block")
        .count()
        .collect()
    )
    assert max(size for _, size in block_sizes) <= len(edges) / 2


@pytest.mark.parametrize("length", [2, 7, SHORT_TEXT_LENGTH, SHORT_TEXT_LENGTH + 2, 90])
def test_edit_distance_join_matches_brute_force(spark, length):
    rng, alphabet = random.Random(length), "aab𝒵"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(3)):
            position = rng.choice(
                [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
            )
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return text

    base_texts = ["".join(rng.choices(alphabet, k=length)) for _ in range(2)]
    probes, targets = (
        {apply_random_edits(rng.choice(base_texts)) for _ in range(70)}
        for _ in range(2)
    )
    pairs = [
        (probe, target, brute_force.bounded_edit_distance(probe, target))
        for probe in probes
        for target in targets
    ]
    matches_df = join_by_edit_distance(
        *(spark.createDataFrame(sorted(texts), "string") for texts in (probes, targets))
    )
    assert to_sorted_tuples(matches_df) == to_sorted_tuples(
        pair for pair in pairs if pair[2] is not None
    )


def test_edit_distance_join_compares_long_strings_without_truncation(spark):
    base_text = "".join(random.Random(0).choices("abcdefgh", k=20_000))
    probes_df = spark.createDataFrame(
        ["x" + base_text + "y", base_text + "xyz"], "string"
    )
    assert to_sorted_tuples(
        join_by_edit_distance(probes_df, spark.createDataFrame([base_text], "string"))
    ) == [("x" + base_text + "y", base_text, 2)]


def test_candidate_pairs_scale_linearly_for_long_strings_with_common_prefix(spark):
    rng = random.Random(0)
    prefix = "a very long name that many plazas on one highway share, no "
    pair_counts = []
    for size in (150, 600):
        targets = sorted(
            {
                prefix + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
                for _ in range(size)
            }
        )
        probes = [target[:-5] + "?" + target[-4:] for target in targets]
        dfs = [spark.createDataFrame(texts, "string") for texts in (probes, targets)]
        pairs = to_sorted_tuples(find_candidate_pairs(*dfs))
        assert set(zip(probes, targets, strict=True)) <= set(pairs)
        pair_counts.append(len(pairs))
    assert pair_counts[1] <= 5 * pair_counts[0] <= 5 * 2 * 150
