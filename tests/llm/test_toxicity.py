"""Held-out accuracy of the compression-based toxicity classifier. The insults are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from plazaflow.llm.toxicity import _sample_texts_by_label, fit_toxicity, score_toxicity
from tests.helpers import get_physical_plan, to_sorted_tuples
from tests.llm.texts import (
    clashing_columns_preserved,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

INSULTS = ["quix", "wyrmhead", "jackwhiff", "chuckwit", "hoxcomb"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 40 + seed % 150).split()
    for _ in range(2 + len(words) // 60):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            generate_toxic_text(n) if n % 7 == 0 else generate_text(n, 40 + n % 150)
            for n in range(900)
        ],
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    train_labels = [(n, int(n % 7 == 0)) for n in range(600)]
    return fit_toxicity(
        corpus, labels(spark, [*train_labels, *train_labels, (None, 1), (601, None)])
    )


def test_classifies_held_out_documents(corpus, model):
    scored_df = score_toxicity(corpus.filter("doc_id >= 600"), model)
    assert scored_df.filter("predicted != int(doc_id % 7 = 0)").count() <= 3
    assert "Exchange" not in get_physical_plan(scored_df)


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 30_000)
    scored_df = score_toxicity(
        documents(
            spark,
            [
                long_text,
                f"{long_text} {generate_toxic_text(140).upper()} {generate_toxic_text(141)}",
            ],
        ),
        model,
    )
    assert to_sorted_tuples(scored_df.select("doc_id", "predicted")) == [(0, 0), (1, 1)]


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_df = score_toxicity(
        make_edge_case_documents(spark, "score", "predicted"), model
    )
    non_toxic_df = scored_df.filter("score between 0 and 0.5 and predicted = 0")
    assert to_sorted_tuples(non_toxic_df.select("doc_id", "text")) == to_sorted_tuples(
        make_edge_case_rows()
    )
    assert (
        scored_df.filter(F.coalesce("text", F.lit("")) == "")
        .select("score")
        .distinct()
        .count()
        == 1
    )
    assert clashing_columns_preserved(scored_df)
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "rows", [[], [(0, 0), (4, 0), (77, 0)], [(0, 1), (77, 1), (77, 0)]]
)
def test_fits_model_with_few_or_no_labels(spark, rows):
    docs_df = make_edge_case_documents(spark, "toxic", "lot", long_words=10)
    scores = [
        row.score
        for row in score_toxicity(
            docs_df, fit_toxicity(docs_df, labels(spark, rows))
        ).collect()
    ]
    assert all(
        0 < score < (1 if any(label for _, label in rows) else 0.5) for score in scores
    )


def test_sample_respects_document_and_byte_limits(spark, corpus):
    labels_df = spark.range(900).select(
        F.col("id").alias("doc_id"), F.expr("id % 7 = 0 AS toxic")
    )
    assert [
        len(texts)
        for texts in _sample_texts_by_label(corpus, labels_df, 20, 10**6).values()
    ] == [20, 20]
    assert all(
        0 < len("".join(texts).encode()) <= 3_000
        for texts in _sample_texts_by_label(corpus, labels_df, 20, 3_000).values()
    )
