"""Decontamination tests: injected benchmark items and fingerprint search vs. brute force. All data is synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plazaflow.llm.decontamination import (
    WINDOW_BATCH_SIZE,
    WORDS_PER_INDEX,
    drop_contaminated,
    find_leaks,
)
from plazaflow.llm.simhash import HammingIndex, window_fingerprints
from plazaflow.settings import overridden
from tests.helpers import get_physical_plan, to_sorted_tuples
from tests.llm.texts import (
    clashing_columns_preserved,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def generate_contaminated_corpus(sizes, copies):
    """Generate synthetic items (some sharing a prompt) and texts quoting them with trims, edits or repeated words."""
    rng, items, texts = random.Random(0), [], []
    for size in sizes:
        prompt = (
            generate_text("prompt", 8).split() if size > 12 and size % 3 == 0 else []
        )
        words = prompt + generate_text(size, size - len(prompt)).split()
        items.append(" ".join(words))
        for _ in range(copies):
            trim, pos = rng.randint(1, size // 5), rng.randrange(size)
            edits = [
                words[:pos] + new + words[pos + 1 :]
                for new in (["changed"], [], words[pos : pos + 6] + [words[pos]])
            ]
            for quoted in words[trim:], words[:-trim], *edits:
                prefix, suffix = (
                    generate_text(rng.random(), rng.choice((0, 2, 30)))
                    for _ in range(2)
                )
                texts.append(" ".join((prefix, *quoted, suffix)))
    return items, texts


def brute_force_passage_matches(items, texts):
    def get_shingles(words):
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    items = [(len(item.split()), get_shingles(item.split())) for item in items]
    shingle_counts = Counter(
        shingle for _, item_shingles in items for shingle in item_shingles
    )

    def sum_idf(shingles):
        return math.fsum(
            math.log1p(len(items) / shingle_counts[shingle]) for shingle in shingles
        )

    for doc_id, words in enumerate(map(str.split, texts)):
        doc_shingles = get_shingles(words)
        for item_id, (size, item_shingles) in enumerate(items):
            starts = (
                range(max(len(words) - size, 0) + 1)
                if item_shingles & doc_shingles
                else ()
            )
            scores = [
                round(
                    sum_idf(item_shingles & get_shingles(words[i : i + size]))
                    / sum_idf(item_shingles),
                    9,
                )
                for i in starts
            ]
            if (best_score := max(scores, default=0)) >= 0.8:
                yield doc_id, item_id, pytest.approx(best_score), scores.index(
                    best_score
                ), min(size, len(words))


@pytest.mark.parametrize("sizes", [[1, 6, 255], [40, 700]])
def test_rolling_fingerprints_match_per_window_simhash(sizes):
    word_hashes = (
        np.random.default_rng(0)
        .integers(0, 2**64, 900, np.uint64)
        .repeat([300, *[1] * 899])
    )
    bits = np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64)
    for size, fingerprints in zip(
        sizes, window_fingerprints(word_hashes, sizes), strict=True
    ):
        bit_counts = np.array(
            [
                bits[start : start + size].sum(axis=0)
                for start in range(len(word_hashes) - size + 1)
            ]
        )
        assert np.array_equal(
            fingerprints, np.packbits(2 * bit_counts > size).view(np.uint64)
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 150, np.uint64).repeat(2)
    probes = rng.choice(indexed, 5_000) ^ np.packbits(
        rng.random(5_000 * 64) < 0.08
    ).view(np.uint64)
    matches = {
        pair
        for batch in HammingIndex(indexed, radius).near(probes)
        for pair in zip(*batch, strict=True)
    }
    assert matches and matches == set(
        zip(
            *np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius),
            strict=True,
        )
    )


@pytest.mark.parametrize("words_per_index", [900, WORDS_PER_INDEX.default])
def test_finds_items_of_varying_length_at_correct_offsets(spark, words_per_index):
    sizes = [*range(5, 62), 300]
    items = [generate_text(("item", size), size) for size in sizes]
    reformatted = [
        item.upper().replace(" ", "!!\n") if n % 2 else item
        for n, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(n, n % 7)} {item} {generate_text(-n, n % 3)}"
        for n, item in enumerate(reformatted)
    ]
    docs = documents(
        spark, texts + [generate_text(("clean", n), 200) for n in range(50)]
    ).coalesce(2)
    with overridden(spark, {WORDS_PER_INDEX.key: words_per_index}):
        leaks_df = find_leaks(docs, benchmark(spark, items))
        clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert to_sorted_tuples(leaks_df) == to_sorted_tuples(
        (n, n, 1.0, n % 7, size) for n, size in enumerate(sizes)
    )
    assert to_sorted_tuples(clean_df.agg(F.min("doc_id"), F.count("*"))) == [
        (len(items), 50)
    ]
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_finds_edited_items_with_exact_similarity(spark):
    items = [generate_text(n, 54) for n in range(60)]
    edited = [
        " ".join([*item.split()[:20], "changed", *item.split()[21:]]) for item in items
    ]
    texts = [f"{generate_text('before', 30)} {text}" for text in edited] + [
        replace_random_words(item, 0, 15) for item in items
    ]
    leaks = find_leaks(documents(spark, texts), benchmark(spark, items)).collect()
    assert len(leaks) >= 57 and all(
        row.doc_id == row.item_id and row.similarity == pytest.approx(0.9)
        for row in leaks
    )


def test_leaks_match_brute_force_for_trimmed_and_edited_items(spark):
    items, texts = generate_contaminated_corpus([*range(5, 62), 300], copies=2)
    leaks_df = find_leaks(documents(spark, texts).coalesce(2), benchmark(spark, items))
    assert sorted(map(tuple, leaks_df.collect())) == list(
        brute_force_passage_matches(items, texts)
    )


def test_sharded_benchmark_uses_one_index_at_a_time(spark):
    items = [generate_text(n, 30) for n in range(12)]
    with overridden(spark, {WORDS_PER_INDEX.key: 200}):
        leaks_df = find_leaks(
            documents(spark, items).coalesce(1), benchmark(spark, items)
        )
    assert get_physical_plan(leaks_df).count("ArrowEvalPython") == 1
    assert to_sorted_tuples(leaks_df) == to_sorted_tuples(
        (n, n, 1.0, 0, 30) for n in range(12)
    )


def test_ignores_shared_prompts_reordered_words_and_items_split_across_documents(spark):
    prompt = generate_text("prompt", 60)
    item_words = generate_text("lone", 40).split()
    items = [f"{prompt} {generate_text(n, 8)}" for n in range(30)] + [
        " ".join(item_words)
    ]
    texts = [
        f"{prompt} {generate_text('other', 8)}",
        *map(" ".join, (sorted(item_words), item_words[:20], item_words[20:])),
        items[3],
    ]
    leaks_df = find_leaks(documents(spark, texts).coalesce(1), benchmark(spark, items))
    assert to_sorted_tuples(leaks_df.select("doc_id", "item_id")) == [(4, 3)]


def test_handles_edge_case_documents_and_items(spark):
    docs = make_edge_case_documents(spark, "similarity")
    long_doc_words = dict(make_edge_case_rows())[-5].split()
    boundary_item = " ".join(long_doc_words[WINDOW_BATCH_SIZE - 5 :][:30])
    tail_item = " ".join(long_doc_words[-30:])
    texts = [
        None,
        "",
        "one",
        boundary_item,
        tail_item,
        tail_item.upper(),
        generate_text("twice", 30),
        generate_text("no id", 25),
    ]
    items_df = benchmark(spark, texts, [0, 1, 2, 3, 4, 4, None, 6])
    expected = [
        (-5, 3, WINDOW_BATCH_SIZE - 5),
        (-5, 4, len(long_doc_words) - 30),
        (2**62, None, 0),
        (2**62, None, 0),
        (None, 6, 0),
    ]
    assert to_sorted_tuples(
        find_leaks(docs, items_df).select("doc_id", "item_id", "first_word")
    ) == to_sorted_tuples(expected)
    clean_df = drop_contaminated(docs, items_df)
    assert (
        clean_df.count() == len(make_edge_case_rows()) - 4
        and clean_df.columns == docs.columns
        and clashing_columns_preserved(clean_df)
    )
    assert (
        find_leaks(docs.limit(0), items_df).count()
        == find_leaks(docs, items_df.limit(0)).count()
        == 0
    )
