"""Test cross-entropy difference scores against leave-one-out bigram models built in plain Python."""

import math
import random
from collections import Counter

import pytest

from plazaflow.llm.cross_entropy import (
    BYTES_PER_BUNDLE,
    Smoothing,
    cross_entropy_difference,
)
from plazaflow.settings import overridden
from tests.helpers import assert_same_rows, to_sorted_tuples
from tests.llm.texts import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def generate_styled_text(style: int, seed: int) -> str:
    """Generate text in one of two styles that share a unigram distribution but differ in their bigrams."""
    rng, words, position = random.Random(seed), generate_text("words", 31).split(), seed
    return " ".join(
        words[(position := position + rng.choice([1, 2] if style else [5, 9])) % 31]
        for _ in range(40)
    )


def reference_cross_entropy(texts: list[str], target_ids: set[int]) -> list[tuple]:
    tokens = [[*text.lower().split(), None] for text in texts]
    vocab_size = len({word for doc in tokens for word in doc})
    target_size = sum(len(tokens[n]) for n in target_ids)

    def compute_loss(doc_id: int, train_ids: set[int]) -> float:
        scale = target_size / sum(len(tokens[n]) for n in train_ids)
        bigrams = Counter(
            bigram
            for n in train_ids - {doc_id}
            for bigram in zip([None, *tokens[n]], tokens[n], strict=False)
        )
        contexts, unigrams = (
            Counter(bigram[position] for bigram in bigrams.elements())
            for position in (0, 1)
        )
        bits = 0.0
        for context, word in zip([None, *tokens[doc_id]], tokens[doc_id], strict=False):
            unigram_prob = (scale * unigrams[word] + 0.5) / (
                scale * unigrams.total() + 0.5 * vocab_size
            )
            bigram_prob = (scale * bigrams[context, word] + 20 * unigram_prob) / (
                scale * contexts[context] + 20
            )
            bits -= math.log2(0.7 * bigram_prob + 0.3 * unigram_prob)
        return bits / len(tokens[doc_id])

    losses = [
        (compute_loss(n, target_ids), compute_loss(n, set(range(len(texts)))))
        for n in range(len(texts))
    ]
    return [
        (n, len(tokens[n]), target_loss, general_loss, target_loss - general_loss)
        for n, (target_loss, general_loss) in enumerate(losses)
    ]


@pytest.mark.parametrize("bytes_per_bundle", [700, BYTES_PER_BUNDLE.default])
def test_scores_match_reference_regardless_of_bundle_size(spark, bytes_per_bundle):
    texts = (
        [generate_styled_text(n % 2, n) for n in range(30)]
        + [generate_text(n, 20) for n in range(8)]
        + ["", "A a A", "copy", "copy"]
    )
    target_ids = {*range(1, 20, 2), 31, 38, 40}
    with overridden(spark, {BYTES_PER_BUNDLE.key: bytes_per_bundle}):
        scores = cross_entropy_difference(
            documents(spark, texts),
            ids(spark, [*target_ids, 1, None, *range(100, 200)]),
        )
    assert_same_rows(scores, reference_cross_entropy(texts, target_ids))


def test_unseen_in_domain_documents_score_lowest(spark):
    docs = documents(spark, [generate_styled_text(n % 2, n) for n in range(200)])
    scores = (
        cross_entropy_difference(docs, ids(spark, range(1, 100, 2)))
        .filter("doc_id >= 100")
        .collect()
    )
    out_of_domain, in_domain = (
        [row.score for row in scores if row.doc_id % 2 == style] for style in (0, 1)
    )
    assert max(in_domain) < 0 < min(out_of_domain)


def test_probabilities_sum_to_one():
    bigram_counts = [3, 0, 1, 0]
    unigram_counts = [10, 5, 2, 0]
    probs = (
        Smoothing().probability(bigram, 4, unigram, 17, 4)
        for bigram, unigram in zip(bigram_counts, unigram_counts, strict=True)
    )
    assert sum(probs) == pytest.approx(1)


def test_edge_case_rows_get_finite_scores(spark):
    docs = make_edge_case_documents(spark, "score", "bundle")
    scores = cross_entropy_difference(docs, ids(spark, [0, 77])).collect()
    expected = [
        (doc_id, len((text or "").encode().split()) + 1)
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(row[:2] for row in scores) == to_sorted_tuples(expected)
    assert all(math.isfinite(row.score) and row.target_loss > 0 for row in scores)
    assert all(
        abs(row.score) < 1e-9
        for row in cross_entropy_difference(docs, ids(spark, [])).collect()
    )
    assert cross_entropy_difference(docs.limit(0), ids(spark, [1])).count() == 0
