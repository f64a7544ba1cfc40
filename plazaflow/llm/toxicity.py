"""Score documents for toxicity by compression distance.

Each window of a text is compressed with two dictionaries, trained on toxic and non-toxic text. A window is flagged
if its compression gain from the toxic dictionary exceeds that of nearly all non-toxic windows. Logistic regression maps
the flagged window counts to a probability. The thresholds and model are calibrated on out-of-fold gains.

Fitting uses a bounded sample of the labelled documents. Scoring is one scan, with a broadcast of a few kilobytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazaflow.llm.dictionaries import CompressionGainScorer, train_dictionaries
from plazaflow.llm.tasks import WorkerResource, apply_text_udf, text_or_empty
from plazaflow.llm.words import hash_ngrams, tokenize_words
from plazaflow.sources.scratch import materialize, workspace

NUM_FOLDS = 4
# Each rate defines a gain threshold exceeded by at most that fraction of non-toxic windows.
FALSE_POSITIVE_RATES = (0.1, 0.01, 0.003, 0.001, 0.0003, 0.0001)
RIDGE_PENALTY = 1.0
NEWTON_STEPS = 30


class Calibration(NamedTuple):
    """Window gain thresholds, their false positive rates, and the logistic regression weights."""

    thresholds: np.ndarray
    false_alarms: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def fit(
        cls, gains: list[np.ndarray], is_toxic: np.ndarray, sample_weights: np.ndarray
    ) -> "Calibration":
        non_toxic_gains = np.concatenate(
            [[0], *(gains[row] for row in np.flatnonzero(~is_toxic))]
        )
        thresholds = np.unique(
            np.quantile(
                non_toxic_gains, 1 - np.array(FALSE_POSITIVE_RATES), method="higher"
            )
        )
        unfitted = cls(thresholds, (non_toxic_gains[:, None] > thresholds).mean(axis=0))
        features = unfitted._features(gains)
        weights = np.zeros(features.shape[1])
        for _ in range(NEWTON_STEPS):
            probs = _sigmoid(features @ weights)
            hessian = (
                features.T * sample_weights * probs * (1 - probs)
            ) @ features + RIDGE_PENALTY * np.eye(len(weights))
            weights -= np.linalg.solve(
                hessian,
                features.T @ (sample_weights * (probs - is_toxic))
                + RIDGE_PENALTY * weights,
            )
        return unfitted._replace(weights=weights)

    def _features(self, gains: list[np.ndarray]) -> np.ndarray:
        """Build features from the smoothed z-score and density of the flagged window count at each threshold."""
        flagged_counts = np.array(
            [(doc_gains[:, None] > self.thresholds).sum(axis=0) for doc_gains in gains]
        )
        window_counts = np.array([[len(doc_gains)] for doc_gains in gains])
        expected = window_counts * self.false_alarms
        z_scores = (flagged_counts - expected) / np.sqrt(expected + 0.25)
        density = 100 * flagged_counts / (window_counts + 1)
        return np.column_stack(
            (np.ones(len(gains)), np.arcsinh(z_scores), np.log1p(density))
        )

    def scores(self, gains: list[np.ndarray]) -> np.ndarray:
        return _sigmoid((self._features(gains) * self.weights).sum(axis=1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class ToxicityModel(NamedTuple):
    dictionaries: tuple[bytes, bytes]
    calibration: Calibration


def _deduplicate_by_minhash(texts: list[str]) -> list[str]:
    """Deduplicate by minimum n-gram hash, which near-duplicates usually share, to avoid overweighting their words."""
    ngrams = hash_ngrams(tokenize_words(pa.array(texts, pa.string())).hashes(), 8)
    texts_with_hashes = zip(
        texts, np.split(ngrams.values, ngrams.offsets[1:]), strict=False
    )
    return list(
        {
            hashes.min() if len(hashes) else text: text
            for text, hashes in texts_with_hashes
        }.values()
    )


def _sample_texts_by_label(
    docs: DataFrame, labels: DataFrame, sample_docs: int, sample_bytes: int
) -> dict[bool, list[str]]:
    """Return a deterministic sample of texts for each label, within the document and byte limits."""
    sort_keys = F.xxhash64("doc_id"), F.col("doc_id")
    toxic, non_toxic = (
        labels.filter(condition).orderBy(*sort_keys).limit(sample_docs)
        for condition in ("toxic", "NOT toxic")
    )
    with workspace(docs.sparkSession) as scratch_dir:
        texts = docs.select("doc_id", text_or_empty()).join(
            F.broadcast(toxic.union(non_toxic)), "doc_id"
        )
        row_hash = F.xxhash64("doc_id", "toxic", "text").alias("lot")
        candidates = materialize(
            texts.select(row_hash, "toxic", "text"), under=scratch_dir
        )
        remaining_bytes = {True: sample_bytes, False: sample_bytes}
        selected_hashes = []
        sizes = (
            candidates.select("lot", "toxic", F.octet_length("text"))
            .distinct()
            .orderBy("lot")
            .limit(2 * sample_docs)
        )
        for row_hash, label, size in sizes.collect():
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_hashes.append(f"{row_hash}L")
        rows = sorted(
            candidates.filter(f"lot IN ({', '.join(['NULL', *selected_hashes])})")
            .distinct()
            .collect()
        )
    return {
        label: _deduplicate_by_minhash([row.text for row in rows if row.toxic == label])
        for label in remaining_bytes
    }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 2_000,
    sample_bytes: int = 6_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 1 or 0).

    Samples at most ``sample_docs`` untruncated texts and ``sample_bytes`` bytes per class, weighted to match the class
    distribution of all labels. Label rows with nulls are dropped and duplicates count once. An empty text is always
    added as a non-toxic example, so with no labels every document scores below 0.5.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna().distinct()
    sample = _sample_texts_by_label(docs, labels, sample_docs, sample_bytes)
    label_counts = dict(labels.groupBy("toxic").count().collect())
    sample[False].append("")
    texts = pa.array(sample[True] + sample[False])
    is_toxic = np.arange(len(texts)) < len(sample[True])
    fold_ids = np.arange(len(texts)) % NUM_FOLDS

    def train_on_subset(mask: np.ndarray | bool) -> tuple[bytes, bytes]:
        return train_dictionaries(
            texts.filter(mask & is_toxic), texts.filter(mask & ~is_toxic)
        )

    gains = [
        doc_gains
        for fold in range(NUM_FOLDS)
        for doc_gains in CompressionGainScorer(*train_on_subset(fold_ids != fold))(
            texts.filter(fold_ids == fold)
        )
    ]
    labels_by_fold = is_toxic[np.argsort(fold_ids, kind="stable")]
    sample_weights = np.array(
        [
            label_counts.get(label, 1) / len(sample[label])
            for label in labels_by_fold.tolist()
        ]
    )
    return ToxicityModel(
        train_on_subset(True),
        Calibration.fit(gains, labels_by_fold, sample_weights / sample_weights.mean()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Scores depend only on the text. All rows are preserved, including duplicates and null ids. Null or empty text is
    scored as having no flagged windows, and empty input gives empty output. Existing output columns are overwritten.
    """
    gain_scorer = WorkerResource(
        docs.sparkSession, CompressionGainScorer, *model.dictionaries
    )
    calibration = model.calibration
    score = apply_text_udf(
        lambda texts: pa.array(calibration.scores(gain_scorer.get()(texts))), "double"
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
