"""Test quality metrics against a pure-Python reference, and host filtering on hosts with known failure rates."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plazaflow.llm.quality import (
    METRIC_NAMES,
    drop_low_quality,
    fit_beta_prior,
    evaluate_hosts,
    evaluate_quality,
)
from tests.helpers import to_sorted_tuples
from tests.llm.texts import (
    clashing_columns_preserved,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def measures(text: str | None) -> tuple[int, ...]:
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_re.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_host_documents(spark, **host_counts: tuple[int, int]):
    """Build a documents DataFrame from the (failing, passing) document counts of each host."""
    rows = [
        (host, "x" if n < n_fail else generate_text(n, 12))
        for host, (n_fail, n_pass) in host_counts.items()
        for n in range(n_fail + n_pass)
    ]
    return documents(
        spark, [text for _, text in rows], source=[host for host, _ in rows]
    )


def test_metrics_match_python_reference(spark):
    ngram = "a b c d e"
    texts = [f"{ngram} {ngram}", f"{ngram} x y {ngram} z", ngram, ngram, "a " * 6]
    texts += ["#a $$\n \n#a $$\n \n#a $$ \n<|>", "é\xa0é"]
    evaluated_df = evaluate_quality(documents(spark, texts, source=["s"] * len(texts)))
    assert to_sorted_tuples(
        evaluated_df.select("text", *METRIC_NAMES)
    ) == to_sorted_tuples((text, *measures(text)) for text in texts)


def test_evaluates_all_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark, "kept", "n_words", "verdict").withColumn(
        "source", F.lit(None).cast("string")
    )
    evaluated_df = evaluate_quality(docs)
    expected = [
        (doc_id, *measures(text), measures(text)[0] >= 10)
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        evaluated_df.select("doc_id", *METRIC_NAMES, "kept")
    ) == to_sorted_tuples(expected)
    assert clashing_columns_preserved(evaluated_df)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and to_sorted_tuples(
        filtered_df.select("kept").distinct()
    ) == [("mine",)]
    assert filtered_df.count() == sum(row[-1] for row in expected)
    assert evaluate_quality(docs.limit(0)).count() == 0


def test_document_exactly_at_threshold_passes(spark):
    repeated_ngram = "a b c d e a b c d e "
    texts = [
        generate_text(0, 10),
        generate_text(0, 9),
        repeated_ngram + generate_text(0, 40),
        repeated_ngram + generate_text(0, 39),
    ]
    evaluated_df = evaluate_quality(documents(spark, texts, source=[None] * 4))
    assert [
        kept for _, kept in to_sorted_tuples(evaluated_df.select("doc_id", "kept"))
    ] == [True, False, True, False]


def test_rejects_entire_spam_host_but_not_small_host_with_one_failure(spark):
    docs = make_host_documents(
        spark,
        spam=(80, 20),
        tiny=(1, 0),
        hot=(50, 950),
        **{f"fine{n}": (n % 3, 30) for n in range(20)},
    )
    host_stats = {row.host: row for row in evaluate_hosts(docs).collect()}
    assert [host for host, row in host_stats.items() if row.rejected] == ["spam"]
    assert host_stats["tiny"].failure_rate < 0.5 < host_stats["spam"].failure_rate < 0.8
    assert to_sorted_tuples(
        evaluate_quality(docs)
        .filter("not base_failed and not kept")
        .groupBy("source")
        .count()
    ) == [("spam", 20)]


def test_beta_prior_reflects_variance_between_hosts(spark):
    def fit_prior(*failure_counts: int) -> tuple[float, float]:
        return fit_beta_prior(
            spark.createDataFrame(
                [(n, 100) for n in failure_counts], "failures long, documents long"
            )
        )

    concentration = 0.99 / (0.01 / 0.16 - 0.01) - 1
    assert fit_prior(10, 20, 30) == pytest.approx(
        (0.2 * concentration, 0.8 * concentration)
    )
    assert fit_prior(20, 20, 21, 19) == pytest.approx((2_000, 8_000))
