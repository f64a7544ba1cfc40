"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plazaflow.llm import edit_similarity, line_dedup, parcels
from plazaflow.llm.alignment import Aligner
from plazaflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    iter_range_pairs,
)
from plazaflow.llm.edit_similarity import (
    are_similar,
    find_spanning_pairs,
    edit_distance,
    similar_side_by_side,
)
from plazaflow.llm.line_bands import band_match_matrix, sketches
from plazaflow.llm.line_dedup import (
    _bucket_by_blocks,
    are_candidates,
    dedup_lines,
    normalize_lines,
    compute_signatures,
)
from plazaflow.llm.simhash import set_fingerprints
from plazaflow.llm.tiles import ITEMS_PER_BLOCK, connect_items_in_buckets
from plazaflow.llm.words import Hashes, compute_rolling_hashes
from plazaflow.operators import joins
from plazaflow.settings import overridden
from plazaflow.sources.scratch import get_shared_folder
from tests import brute_force
from tests.helpers import to_sorted_tuples
from tests.llm.texts import (
    clashing_columns_preserved,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)


def brute_force_line_dedup(texts: list[str]) -> list[tuple[int, str]]:
    def normalize(line: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", re.sub("[0-9]", "0", line.lower())))

    lines = sorted(
        {normalize(line) for text in texts for line in text.split("\n")} - {""}
    )
    pairs = combinations(lines, 2)
    components = brute_force.find_connected_components(
        (a, b) for a, b in pairs if 5 * edit_distance(a, b) <= max(len(a), len(b))
    )
    seen, deduped_texts = set(), []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            if not normalize(line) or normalize(line) not in seen:
                kept_lines.append(line)
            seen |= components.get(normalize(line), {normalize(line)})
        deduped_texts.append("\n".join(kept_lines))
    return list(enumerate(deduped_texts))


def test_edit_distance_and_similarity_match_brute_force():
    rng = random.Random(0)
    for _ in range(400):
        left = "".join(rng.choices("ab𝒵 ", k=rng.randrange(70)))
        right = "".join(
            rng.choice([*[char] * 12, "", "b", char + "a"]) for char in left
        )
        distance = brute_force.edit_distance(left, right)
        assert edit_distance(left, right) == distance
        assert are_similar(left, right, 0.8) == (
            5 * distance <= max(len(left), len(right))
        )
    assert are_similar("abcde", "abcdx", 0.8) and not are_similar("abcd", "abcx", 0.8)


@pytest.mark.parametrize("columns", [1, 7, edit_similarity.COLUMNS_AT_ONCE])
def test_banded_edit_distance_is_exact_up_to_max_distance(monkeypatch, columns):
    monkeypatch.setattr(edit_similarity, "COLUMNS_AT_ONCE", columns)
    rng = random.Random(columns)
    for _ in range(150):
        left, shift = "".join(rng.choices("abc𝒵 ", k=rng.randrange(200))), rng.choice(
            [0, 3, 20]
        )
        right = "".join(
            rng.choice([*[char] * 30, "", "b", char + "a"])
            for char in left[shift:] + left[:shift]
        )
        distance = brute_force.edit_distance(left, right)
        for max_distance in (
            0,
            distance // 2,
            max(distance - 1, 0),
            distance,
            distance + 1,
            500,
        ):
            assert min(
                edit_distance(left, right, max_distance), max_distance + 1
            ) == min(distance, max_distance + 1)


def test_edit_distance_exits_early_for_long_dissimilar_lines():
    assert (
        100
        < edit_distance("ab" * 50_000, "cd" * 50_000, 100)
        <= 100 + edit_similarity.COLUMNS_AT_ONCE
    )


def test_long_lines_with_scattered_edits_skip_quadratic_edit_distance(monkeypatch):
    monkeypatch.setattr(
        edit_similarity, "edit_distance", lambda *_: pytest.fail("the table was needed")
    )
    lines = [generate_text(n, 2_000) for n in range(60)]
    assert all(
        are_similar(line, replace_random_words(line, n, 100), 0.8)
        for n, line in enumerate(lines)
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("length", [5, 64, 130, 400])
def test_batched_similarity_matches_per_pair_similarity(length, threshold):
    rng = random.Random(length)
    base = "".join(rng.choices("abcd𝒵 ", k=length))
    lines = [base]
    for trim in (
        max(1, length // divisor + delta)
        for divisor in (5, 10, 20)
        for delta in (-1, 0, 1)
    ):
        lines += [
            base[trim:],
            base[:-trim],
            base[trim:] + "x" * trim,
            "x" * trim + base[:-trim],
            "x" * trim + base[trim:],
        ]
    for _ in range(15):
        lines.append(
            "".join(
                rng.choice([*[char] * 20, "", "b", char + "𝒵"])
                for char in rng.choice(lines)
            )
            or "a"
        )
    pairs = np.array(np.triu_indices(len(lines), 1))
    expected = [are_similar(lines[a], lines[b], threshold) for a, b in pairs.T]
    assert similar_side_by_side(lines, pairs, threshold).tolist() == expected
    assert [
        similar_side_by_side(lines, pairs[:, [n]], threshold)[0] for n in range(45)
    ] == expected[:45]


@pytest.mark.parametrize("masks", [2_000, edit_similarity.MASKS_AT_ONCE])
def test_batched_similarity_handles_mixed_lengths_and_aligner_has_no_false_positives(
    monkeypatch, masks
):
    monkeypatch.setattr(edit_similarity, "MASKS_AT_ONCE", masks)
    rng, lines = random.Random(0), ["", "a"]
    for _ in range(300):
        line, keep_weight = "".join(
            rng.choices("abcš𝒵 ", k=rng.randint(1, 500))
        ), rng.choice([9, 10, 11, 200])
        lines += [
            line,
            "".join(
                rng.choice([*[char] * keep_weight, "", "b", char + "𝒵"])
                for char in line
            ),
        ]
    pairs = np.arange(len(lines)).reshape(-1, 2).T
    expected = np.array(
        [
            5 * edit_distance(lines[a], lines[b]) <= max(map(len, lines[a : b + 1]))
            for a, b in pairs.T
        ]
    )
    assert (
        np.array_equal(similar_side_by_side(lines, pairs, 0.8), expected)
        and 0.3 < expected.mean() < 0.95
    )
    aligned = Aligner(lines).aligned(pairs, 0.8)
    assert expected[aligned].all() and aligned.mean() > 0.15


def test_near_duplicates_are_linked_without_per_pair_calls(monkeypatch):
    for name in "_edits_at_most", "edit_distance", "similar_side_by_side":
        monkeypatch.setattr(
            edit_similarity,
            name,
            lambda *_: pytest.fail("the pairs were not aligned together"),
        )
    lines = [
        line
        for n in range(300)
        for line in (
            generate_text(n, 80),
            replace_random_words(generate_text(n, 80), n, 2),
        )
    ]
    pairs = np.arange(len(lines)).reshape(-1, 2).T
    assert np.array_equal(
        find_spanning_pairs(lines, [None] * len(lines), *pairs, 0.8), pairs
    )


@pytest.mark.parametrize("length", [4, 10, 45])
def test_spanning_pairs_preserve_connected_components(monkeypatch, length):
    monkeypatch.setattr(edit_similarity, "CHARACTERS_AT_ONCE", 300)
    rng = random.Random(length)
    lines = ["".join(rng.choices("ab𝒵 ", k=length))]
    for _ in range(90):
        lines.append(
            "".join(
                rng.choice([*[char] * 7, "", "b", char + "𝒵"])
                for char in rng.choice(lines)
            )
            or "a"
        )
    pairs = [pair for pair in combinations(range(len(lines)), 2) if rng.random() < 0.7]
    similar_pairs = [(a, b) for a, b in pairs if are_similar(lines[a], lines[b], 0.8)]
    spanning_pairs = find_spanning_pairs(
        lines, [None] * len(lines), *np.array(pairs).T, 0.8
    )
    assert (
        brute_force.find_connected_components(np.transpose(spanning_pairs).tolist())
        == brute_force.find_connected_components(similar_pairs)
        != {}
    )


def test_separates_near_duplicate_clusters_without_per_pair_edit_distance(monkeypatch):
    compared = []
    original_common_lengths = edit_similarity.common_lengths
    monkeypatch.setattr(
        edit_similarity, "edit_distance", lambda *_: pytest.fail("the table was needed")
    )
    monkeypatch.setattr(
        edit_similarity,
        "common_lengths",
        lambda a, b: compared.extend(b) or original_common_lengths(a, b),
    )
    lines = [
        replace_random_words(
            f"{generate_text('shared', 40)} {generate_text(n % 2, 40)}", n
        )
        for n in range(200)
    ]
    left, right = find_spanning_pairs(
        lines, [None] * len(lines), *np.triu_indices(len(lines), 1), 0.8
    )
    assert len(left) == len(lines) - 2 and np.array_equal(left % 2, right % 2)
    assert len(compared) <= 2 * len(lines)


def test_large_cluster_is_connected_without_cross_block_tiles(spark, tmp_path):
    items = [number.to_bytes(2) for number in range(600)]
    texts_df = spark.createDataFrame(
        pa.table({"item": items, "text": range(len(items))})
    ).withColumn("copies", F.lit(1))

    def compare(tile):
        ids = tile.rows["text"].to_numpy()
        left = ids[tile.left, None]
        right = ids[tile.right]
        return tile.pairs(
            (np.maximum(left, right) < 597)
            | (left * right == 596 * 597)
            | (left * right == 598 * 599)
        )

    members_df = texts_df.select(
        F.lit(0).alias("bucket"), "item", F.lit(9).alias("bytes")
    )
    with overridden(spark, {ITEMS_PER_BLOCK.key: 20}):
        edges = to_sorted_tuples(
            connect_items_in_buckets(members_df, texts_df, compare, str(tmp_path))
        )
    assert set(brute_force.find_connected_components(edges).values()) == {
        frozenset(items[:598]),
        frozenset(items[598:]),
    }
    assert len(edges) <= 2 * len(items)


def test_small_tiles_are_batched_without_missing_same_bucket_pairs(spark, tmp_path):
    pairs = [(2 * n, 2 * n + 1) for n in range(400)] + [(0, 2), (0, 4), (7, 8)]
    items = np.ravel(pairs)
    members = pa.table(
        {
            "bucket": np.arange(len(items)) // 2,
            "item": items,
            "buckets": np.bincount(items)[items],
        }
    )
    texts_df = spark.range(800).selectExpr("id AS item", "'' AS text", "1 AS copies")
    call_count = spark.sparkContext.accumulator(0)

    def compare(tiles):
        call_count.add(1)
        return np.hstack(list(iter_range_pairs(*tiles.partners())))

    members = spark.createDataFrame(members).withColumn("bytes", F.lit(9))
    edges = to_sorted_tuples(
        connect_items_in_buckets(
            members, texts_df, compare, str(tmp_path), batched=True
        )
    )
    assert brute_force.find_connected_components(
        edges
    ) == brute_force.find_connected_components(pairs)
    assert 0 < call_count.value < len(pairs) // 10


def test_normalization_lowercases_strips_punctuation_and_masks_digits():
    lines = pa.array(["  Page 12, of «ÉTÉ»!\r", "---", "a\xa0b"])
    assert normalize_lines(lines).to_pylist() == ["page 00 of été", "", "a b"]


def test_fingerprints_are_bitwise_majority_of_distinct_word_hashes():
    rng = np.random.default_rng(0)
    distinct_words = [
        rng.integers(0, 2**64, size, np.uint64)
        for size in (1, 2, 14, 15, 16, 255, 256, 3, 511, 4_000, 8)
    ]
    texts = [
        rng.permutation(np.append(words, rng.choice(words, 40)))
        for words in distinct_words
    ]
    fingerprints = set_fingerprints(
        Hashes(np.concatenate(texts), counts_to_offsets(list(map(len, texts)))), 3
    )
    for words, fingerprint in zip(distinct_words, fingerprints, strict=True):
        hashes = mix64(
            (words >> 32 << 32)[:, None]
            + np.arange(1, 4, dtype=np.uint64) * GOLDEN_GAMMA
        )
        bit_counts = np.unpackbits(hashes.view(np.uint8), axis=1).sum(axis=0)
        assert np.array_equal(
            np.packbits(bit_counts > len(words) // 2).view(np.uint64), fingerprint
        )


@pytest.mark.parametrize("count", [0, 3, 40])
def test_rolling_hashes_match_per_window_hashes(count):
    values = np.random.default_rng(0).integers(0, 2**64, count, np.uint64)
    for size in range(1, 14):
        padded = np.append(values, np.zeros(size, np.uint64))
        combined = np.zeros(count, np.uint64)
        for shift in range(size):
            combined = combined * GOLDEN_GAMMA + padded[shift : shift + count]
        assert np.array_equal(compute_rolling_hashes(values, size), mix64(combined))


def test_sketch_is_independent_of_other_lines_in_batch():
    lines = [generate_text(n, 1 + n * n) + " été 𝒵" * (n % 2) for n in range(20)] + [
        "a",
        "é",
    ]
    positions, line_sketches = sketches(pa.array(lines), 0.8)
    for position, line in enumerate(lines):
        assert np.array_equal(
            line_sketches[positions == position], sketches(pa.array([line]), 0.8)[1]
        )


def test_fingerprints_within_ten_bits_are_always_candidates():
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2**64, (3_000, 4), np.uint64)
    flips = np.zeros((len(signatures), 256), bool)
    np.put_along_axis(
        flips, rng.random((len(signatures), 192)).argsort()[:, :10], True, axis=1
    )
    assert are_candidates(
        signatures, signatures ^ np.packbits(flips, axis=1).view(np.uint64)
    ).all()


@pytest.mark.parametrize(
    ("words", "share"), [(15, 0.5), (30, 0.85), (60, 0.97), (600, 1.0)]
)
def test_candidates_include_most_one_word_edits_and_exclude_unrelated_lines(
    words, share
):
    lines = [generate_text(n, words) for n in range(300)]
    originals, edited = (
        compute_signatures(pa.array(batch))[1]
        for batch in (lines, [replace_random_words(line, line) for line in lines])
    )
    assert are_candidates(originals, edited).mean() >= share
    assert not are_candidates(originals[1:], edited[:-1]).any()


@pytest.mark.parametrize("items_per_block", [6, ITEMS_PER_BLOCK.default])
def test_keeps_first_line_of_each_connected_component(spark, items_per_block):
    rng = random.Random(0)
    edit_chain = [generate_text("drift", 80)]
    for step in range(40):
        edit_chain.append(replace_random_words(edit_chain[-1], step))
    pool = (
        edit_chain
        + [
            replace_random_words(generate_text("hot", 40), n, 1 + n % 4)
            for n in range(70)
        ]
        + [generate_text(n, 12) for n in range(90)]
    )
    pool += [
        " ".join(rng.sample(generate_text("same words", 20).split(), 20))
        for _ in range(20)
    ]
    pool += [
        "",
        "* * *",
        "Share this page!",
        "share  this PAGE",
        "Page 12",
        "Page 47",
        "Page 7",
    ] * 6
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(90)]
    with overridden(spark, {ITEMS_PER_BLOCK.key: items_per_block}):
        assert to_sorted_tuples(
            dedup_lines(documents(spark, texts))
        ) == to_sorted_tuples(brute_force_line_dedup(texts))


def test_removes_short_reworded_and_misspelled_near_duplicates(spark):
    # The lines and their typos are synthetic.
    def add_typos(line: str) -> str:
        return "".join("q" if i % 15 == 7 else char for i, char in enumerate(line))

    cases = []
    for n_words, n_edits in (
        (5, 1),
        (8, 1),
        (15, 1),
        (30, 4),
        (100, 15),
        (3, 0),
        (30, 0),
    ):
        lines = [generate_text((n_words, n_edits, n), n_words) for n in range(150)]
        pairs = [
            (
                line,
                (
                    replace_random_words(line, line, n_edits)
                    if n_edits
                    else add_typos(line)
                ),
            )
            for line in lines
        ]
        cases.append([pair for pair in pairs if are_similar(*pair, 0.8)])
    texts = ["\n".join(lines) for pairs in cases for lines in zip(*pairs, strict=True)]
    removed_counts = dict(
        dedup_lines(documents(spark, texts), count_as="n")
        .select("doc_id", "n")
        .collect()
    )
    for case_index, pairs in enumerate(cases):
        assert removed_counts[2 * case_index] == 0 and removed_counts[
            2 * case_index + 1
        ] >= 0.95 * len(pairs)


def test_lines_repeating_different_phrases_have_no_band_matches():
    positions, line_sketches = sketches(
        pa.array([f"{generate_text(n, 4)} " * 30 for n in range(100)]), 0.8
    )
    left, right = np.nonzero(band_match_matrix(line_sketches, line_sketches))
    assert np.array_equal(positions[left], positions[right])


def test_hot_bucket_is_split_without_losing_pairs(spark, tmp_path):
    signatures = np.random.default_rng(0).integers(0, 2**16, (1_000, 16), np.uint16)
    signatures[:, :2] = 7
    items_df = spark.createDataFrame(
        pa.table({"item": [row.tobytes() for row in signatures]})
    )
    with overridden(spark, {ITEMS_PER_BLOCK.key: 128}):
        buckets = (
            _bucket_by_blocks(items_df, str(tmp_path))
            .groupBy("key")
            .agg(F.collect_list(F.hex("item")))
            .collect()
        )
    candidates_by_item = {}
    for _, members in buckets:
        for member in members:
            candidates_by_item.setdefault(member, set()).update(members)
    assert [len(candidates) for candidates in candidates_by_item.values()] == [
        len(signatures)
    ] * len(signatures)
    assert max(len(members) for _, members in buckets) <= 3 * 128


def test_finds_all_duplicates_when_buckets_exceed_shard_size(spark, monkeypatch):
    monkeypatch.setattr(parcels, "BLOCKS_PER_SHARD", 1)
    texts = [
        f"{replace_random_words(generate_text(n % 2, 200), n)}\n{replace_random_words(generate_text(('pair', n // 2), 40), n)}"
        for n in range(60)
    ]
    with overridden(spark, {ITEMS_PER_BLOCK.key: 16}):
        assert to_sorted_tuples(
            dedup_lines(documents(spark, texts))
        ) == to_sorted_tuples(brute_force_line_dedup(texts))


def test_signature_files_are_deleted_after_search(spark, monkeypatch):
    scratch_bytes = []
    original_connected_components = line_dedup.connected_components

    def record_disk_usage(links_df):
        files = Path(get_shared_folder(spark)).glob("plazaflow-work-*/*/*.parquet")
        scratch_bytes.append(sum(file.stat().st_size for file in files))
        return original_connected_components(links_df)

    monkeypatch.setattr(line_dedup, "connected_components", record_disk_usage)
    lines = [generate_text(n, 30) for n in range(5_000)]
    dedup_lines(documents(spark, ["\n".join(lines)]))
    assert 0 < scratch_bytes[0] < 8 * len(lines)


def test_deduplicates_across_partitions_and_shards_without_materializing_a_row_per_line(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = line_dedup.materialize

    def record_row_count(df, **options):
        df = original_materialize(df, **options)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(line_dedup, "materialize", record_row_count)
    bodies = [
        "\n".join(generate_text((doc_id, n), 30) for n in range(100))
        for doc_id in range(30)
    ]
    texts = [
        f"Top\n{body}\n{replace_random_words(generate_text('footer', 80), doc_id)}"
        for doc_id, body in enumerate(bodies)
    ]
    docs = documents(spark, texts)
    with overridden(spark, {ITEMS_PER_BLOCK.key: 16}):
        deduped_rows = to_sorted_tuples(dedup_lines(docs.union(docs).repartition(5)))
    assert deduped_rows == to_sorted_tuples(list(enumerate([texts[0], *bodies[1:]])))
    assert max(row_counts) < 1_500


def test_small_search_uses_one_task_per_pass_regardless_of_partition_count(
    spark, monkeypatch, as_if_large
):
    task_counts = []
    original_uncrowded_groups = line_dedup.uncrowded_groups

    def record_task_count(*args):
        groups_df = original_uncrowded_groups(*args)
        task_counts.append(groups_df.rdd.getNumPartitions())
        return groups_df

    monkeypatch.setattr(line_dedup, "uncrowded_groups", record_task_count)
    texts = [replace_random_words(generate_text(n // 2, 40), n) for n in range(40)]
    assert to_sorted_tuples(
        dedup_lines(documents(spark, texts).repartition(8))
    ) == to_sorted_tuples(brute_force_line_dedup(texts))
    assert set(task_counts) == {1}


def test_line_count_estimate_is_within_a_few_shards_on_skewed_input(spark):
    docs = documents(spark, ["one\ntwo\nthree"] * 5_000 + [None, "", "a\n" * 50_000])
    with overridden(spark, {ITEMS_PER_BLOCK.key: 16}):
        assert abs(
            line_dedup._estimate_line_count(docs) - 65_000
        ) < 8 * parcels.get_shard_size(spark)


@pytest.mark.parametrize(("words", "most"), [(1, 5_000), (joins.SIEVE_WORDS, 250)])
def test_prefilter_of_any_size_keeps_each_matching_row_once(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    kept_ids = [
        row.id
        for row in joins.prefilter_by_keys(
            spark.range(5_000), F.col("id"), spark.range(0, 5_000, 50)
        ).collect()
    ]
    assert (
        set(kept_ids) >= set(range(0, 5_000, 50))
        and len(set(kept_ids)) == len(kept_ids) <= most
    )


def test_bitmask_join_propagates_every_bit_to_rows_with_matching_key(spark):
    key_bits_df = spark.range(3_000).selectExpr("id", "id + 1")
    bitmasks = dict(
        joins.join_bitmasks(spark.range(9_000), F.col("id"), key_bits_df).collect()
    )
    assert (
        all(bitmasks[key] >> (key + 1) % 64 & 1 for key in range(3_000))
        and -(2**63) in bitmasks.values()
    )


def test_handles_very_long_lines_and_large_line_counts_without_truncation(spark):
    long_line = generate_text("long", 100_000)
    docs = documents(
        spark,
        [
            long_line,
            f"top\n{replace_random_words(long_line, 0, 5)}\nend",
            "again\n" * 100_000 + "last",
        ],
        [3, None, 5],
    )
    assert to_sorted_tuples(dedup_lines(docs, count_as="n")) == [
        (3, long_line, 0),
        (5, "again\nlast", 99_999),
        (None, "top\nend", 1),
    ]


def test_preserves_text_and_columns_of_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "removed")
    deduped_df = dedup_lines(docs, count_as="removed")
    expected = {
        (doc_id, text, 0) for doc_id, text in make_edge_case_rows() if doc_id != 11
    } | {(11, "line one\r\n\n\nend\n", 1)}
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text", "removed")
    ) == to_sorted_tuples(expected)
    assert deduped_df.columns == docs.columns and clashing_columns_preserved(deduped_df)


@pytest.mark.parametrize("texts", [[], [None, "", "\n--\n--"]])
def test_corpus_without_words_is_unchanged(spark, texts):
    assert to_sorted_tuples(dedup_lines(documents(spark, texts))) == list(
        enumerate(texts)
    )
