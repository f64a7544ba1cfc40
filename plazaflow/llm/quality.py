"""Rule-based quality filtering for documents and for hosts with a high failure rate.

Three failures in three documents is weaker evidence of a bad host than 900 in 1,000. Each host's failure rate is
therefore shrunk towards the mean across hosts, using a beta prior fitted to the per-host rates (empirical Bayes).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazaflow.llm.arrays import (
    GOLDEN_GAMMA,
    get_byte_buffers,
    offsets_to_row_indices,
    run_start_mask,
)
from plazaflow.llm.corpus import unique_column_name, with_struct_fields
from plazaflow.llm.tasks import apply_text_udf
from plazaflow.llm.words import Hashes, is_whitespace, hash_ngrams, split_on_whitespace
from plazaflow.sources.scratch import materialize
from plazaflow.sources.tables import literal_column

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Minimum and maximum weight of the prior, as an effective sample size in documents.
PRIOR_WEIGHTS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document and host quality checks.

    The base rules (word count and repetition) reject a document. All rules, including the symbol and duplicate line
    limits, count towards its host's failure rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_lines: int = 10
    max_host_failure_rate: float = 0.5

    def base_failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )

    def any_failed(self, metrics: Column) -> Column:
        too_many_symbols = (
            100 * metrics["n_symbols"] > self.max_symbol_percent * metrics["word_chars"]
        )
        return (
            self.base_failed(metrics)
            | too_many_symbols
            | (metrics["n_dup_lines"] > self.max_dup_lines)
        )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    def count_duplicates(text: bytes) -> int:
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    return np.fromiter(
        map(count_duplicates, texts.cast(pa.large_binary()).to_pylist()), np.int64
    )


def _count_repeated_words(words: Hashes) -> np.ndarray:
    ngrams = hash_ngrams(words, REPEAT_WINDOW)
    text_indices = offsets_to_row_indices(ngrams.offsets)
    keys = ngrams.values + text_indices.view(np.uint64) * GOLDEN_GAMMA
    sorted_keys = np.sort(keys)
    repeated = np.flatnonzero(
        pc.is_in(keys, pa.array(sorted_keys[~run_start_mask(sorted_keys)]))
    )
    # N-grams overlap, so count only the words not covered by the previous repeated n-gram in the same text.
    new_word_counts = np.minimum(np.diff(repeated, prepend=0), REPEAT_WINDOW)
    new_word_counts[run_start_mask(text_indices[repeated])] = REPEAT_WINDOW
    return np.bincount(
        text_indices[repeated], new_word_counts, len(words.offsets) - 1
    ).astype(np.int64)


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    data, offsets = get_byte_buffers(texts)
    words = split_on_whitespace(texts).hashes()

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    word_chars = pc.utf8_length(texts).to_numpy() - count_per_text(is_whitespace(data))
    n_symbols = count_per_text(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    columns = (
        np.diff(words.offsets),
        word_chars,
        n_symbols,
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    )
    return pa.StructArray.from_arrays(columns, METRIC_NAMES)


def text_metrics() -> Column:
    """Return a struct column of metrics for the full ``text``, with words split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the ``SYMBOLS``, ``n_dup_lines`` the non-blank lines
    that duplicate an earlier line, and ``n_repeat_words`` the words covered by any 5-gram that occurs more than once.
    """
    return apply_text_udf(
        _compute_metrics, ", ".join(f"{name} bigint" for name in METRIC_NAMES)
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the per-host ``failures`` and ``documents`` counts and return ``(alpha, beta)``.

    Uses the method of moments, corrected for sampling variance. Hosts are weighted equally so that a very large host
    does not dominate its own prior.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inv_size = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    mean, (min_weight, max_weight) = mean or 0.0, PRIOR_WEIGHTS
    weight = max_weight
    if variance and mean_inv_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inv_size) / (
            1 - mean_inv_size
        )
        weight = max(1 / max(correlation, 1 / (max_weight + 1)) - 1, min_weight)
    return mean * weight, (1 - mean) * weight


def evaluate_hosts(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures``, the smoothed ``failure_rate`` and ``rejected`` for each non-null ``host``."""
    host_docs = docs.select(literal_column(host_col).alias("host"), "text").filter(
        F.col("host").isNotNull()
    )
    counts = F.count("*").alias("documents"), F.count_if(
        rules.any_failed(F.col("measures"))
    ).alias("failures")
    host_stats = materialize(
        host_docs.select("host", text_metrics().alias("measures"))
        .groupBy("host")
        .agg(*counts)
    )
    alpha, beta = fit_beta_prior(host_stats)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_stats.withColumns(
        {"failure_rate": rate, "rejected": rate > rules.max_host_failure_rate}
    )


def _with_quality_result(
    docs: DataFrame, result_col: str, host_col: str, rules: QualityRules
) -> DataFrame:
    """Add the quality metrics and flags as a single struct column.

    Only the rejected hosts are joined back. Spark broadcasts them if their table is small, and otherwise splits the
    skewed partitions of large hosts.
    """
    join_key = unique_column_name(docs, "rejected_host")
    host_results = evaluate_hosts(docs, host_col, rules)
    rejected = materialize(
        host_results.filter("rejected").select(F.col("host").alias(join_key))
    )
    joined = docs.withColumn(result_col, text_metrics()).join(
        rejected, literal_column(host_col) == F.col(join_key), "left"
    )
    base_failed = rules.base_failed(F.col(result_col))
    host_rejected = F.col(join_key).isNotNull()
    result = (
        F.col(result_col)
        .withField("base_failed", base_failed)
        .withField("kept", ~base_failed & ~host_rejected)
        .withField("host_rejected", host_rejected)
    )
    return joined.withColumn(result_col, result).drop(join_key)


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``text_metrics`` fields, ``base_failed``, ``host_rejected`` and ``kept`` (true if neither flag is set).

    All rows are counted and returned, including duplicates and null ids. A null or empty text has no words and fails.
    Documents with a null host skip the host check. A rate equal to its threshold passes. Empty input gives empty
    output. Texts are never truncated, and existing columns with the same names as the added ones are overwritten.
    """
    result_col = unique_column_name(docs, "verdict")
    return with_struct_fields(
        _with_quality_result(docs, result_col, host_col, rules), F.col(result_col)
    ).drop(result_col)


def drop_low_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with the input columns unchanged."""
    result_col = unique_column_name(docs, "verdict")
    return (
        _with_quality_result(docs, result_col, host_col, rules)
        .filter(F.col(result_col)["kept"])
        .drop(result_col)
    )
