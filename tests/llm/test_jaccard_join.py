"""Test the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plazaflow.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_classes,
)
from plazaflow.llm.tiles import ITEMS_PER_BLOCK, link_items_in_buckets
from plazaflow.settings import overridden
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


def brute_force_jaccard_clusters(texts: list[str]) -> list[tuple[int, int, int]]:
    def get_ngrams(text: str) -> set:
        words = text.lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    pairs = combinations(enumerate(map(get_ngrams, texts)), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    components = brute_force.find_connected_components(edges)
    return [
        (n, min(components.get(n, [n])), sum(n in edge for edge in edges))
        for n in range(len(texts))
    ]


def test_banding_meets_recall_with_max_rows_within_hash_budget():
    assert SimilarityConfig().banding() == (23, 6)
    bands, rows = SimilarityConfig(threshold=0.5, recall=0.99, max_hashes=300).banding()
    assert (
        bands * rows <= 300
        and 1 - (1 - 0.5**rows) ** (bands - 1) < 0.99 <= 1 - (1 - 0.5**rows) ** bands
    )
    with pytest.raises(ValueError, match="more hashes"):
        SimilarityConfig(threshold=0.1, max_hashes=5).banding()


@pytest.mark.parametrize("items_per_block", [7, ITEMS_PER_BLOCK.default])
def test_classes_and_link_counts_match_brute_force(spark, items_per_block):
    chain_words = generate_text("chain", 400).split()
    threshold_words = generate_text("tie", 54).split()
    long_text = generate_text("long", 60_000)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        replace_random_words(generate_text("hot", 120), n, 1 + n % 3) for n in range(90)
    ] + [generate_text("hot", 120)] * 40
    texts += [
        f"{generate_text('shared passage', 60)} {generate_text(n, 15)}"
        for n in range(30)
    ] + [generate_text(n, 50) for n in range(30)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:44]),
        " ".join(threshold_words[11:]),
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 200),
        "Two words",
        "two  WORDS",
    ]
    with overridden(spark, {ITEMS_PER_BLOCK.key: items_per_block}):
        assert to_sorted_tuples(
            similarity_classes(documents(spark, texts))
        ) == to_sorted_tuples(brute_force_jaccard_clusters(texts))


def test_links_are_counted_once_when_some_blocks_are_empty(spark):
    texts = [replace_random_words(generate_text("family", 200), n) for n in range(12)]
    with overridden(spark, {ITEMS_PER_BLOCK.key: 1}):
        assert to_sorted_tuples(
            similarity_classes(documents(spark, texts))
        ) == to_sorted_tuples((n, 0, 11) for n in range(12))


def test_assigns_class_to_every_edge_case_row(spark):
    expected = [
        (doc_id, doc_id, int(doc_id == 2**62)) for doc_id, _ in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        similarity_classes(make_edge_case_documents(spark, "class_id"))
    ) == to_sorted_tuples(expected)
    assert similarity_classes(documents(spark, [])).count() == 0


def test_dedup_keeps_one_document_per_class_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    near_duplicate_df = docs.filter("doc_id = -5").withColumn(
        "text", F.concat("text", F.lit(" and more"))
    )
    deduped_df = drop_near_duplicates(
        docs.union(
            near_duplicate_df.withColumn(
                "doc_id", F.explode(F.array(F.lit(900), F.lit(None)))
            )
        )
    )
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == to_sorted_tuples(
        set(make_edge_case_rows())
    )
    assert deduped_df.columns == docs.columns and clashing_columns_preserved(deduped_df)


def test_same_bucket_pairs_are_compared_once_and_hot_buckets_are_split(spark, tmp_path):
    def match_same_bucket_pairs(tile):
        assert len(tile.rows) < 100
        ids = np.array(tile.rows["text"].to_pylist(), int)
        left = ids[tile.left, None]
        right = ids[tile.right]
        return tile.pairs((left // 300 == right // 300) | (left % 150 == right % 150))

    items_df = spark.range(600).select(
        "id", F.col("id").cast("string").cast("binary").alias("item")
    )
    members_df = items_df.selectExpr(
        "explode(array(id div 300, 10 + id % 150)) AS bucket", "item", "1 AS bytes"
    )
    texts_df = items_df.select(
        "item", F.col("id").cast("string").alias("text"), F.lit(1).alias("copies")
    )
    with overridden(spark, {ITEMS_PER_BLOCK.key: 25}):
        links_df = link_items_in_buckets(
            members_df,
            lambda requested_items: texts_df,
            match_same_bucket_pairs,
            str(tmp_path),
        )
    assert to_sorted_tuples(
        links_df.groupBy("a")
        .agg(F.sum("links").alias("links"))
        .groupBy("links")
        .count()
    ) == [(301, 600)]
