"""Score documents by the cross-entropy difference between a target and a background model (Moore and Lewis, 2010).

Both are bigram models over the full corpus vocabulary, matched in smoothing and size: background counts are scaled to
the target's token count. Scoring is leave-one-out: a document's own n-grams are excluded from both models, as
otherwise the score would only indicate whether it belongs to the target.

The models are exact and fully distributed. Documents are hash-partitioned into *bundles* and n-grams into *shards*,
both of bounded size. Each bundle sends its partial counts to each shard as one row of arrays; the shard sums them and
returns the totals. This avoids skew, since even the most frequent n-gram is shuffled only once per bundle.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazaflow.llm.arrays import (
    GOLDEN_GAMMA,
    get_byte_buffers,
    list_offsets,
    mix64,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    to_list_array,
)
from plazaflow.llm.tasks import text_or_empty
from plazaflow.llm.words import pad_hashes, split_on_whitespace
from plazaflow.settings import TuningSetting
from plazaflow.sources.scratch import materialize

BYTES_PER_BUNDLE = TuningSetting("spark.plazaflow.bytesPerBundle", 1 << 22)
MODELS = ("target", "background")
# An n-gram hash's high bits select its shard, and this many low bytes form its key there. The lowest bit flags bigrams.
KEY_BYTES = 6
COUNTS_SCHEMA = (
    "bundle bigint, shard bigint, target array<bigint>, background array<bigint>"
)
SIZE_COLUMNS = ("vocabulary", "target_tokens", "background_tokens")
SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: ``added`` is the pseudocount per word, ``prior`` is the strength of each context's
    Dirichlet prior (the unigram distribution), and ``bigram_weight`` is the bigram estimate's interpolation weight.
    """

    added: float = 0.5
    prior: float = 20.0
    bigram_weight: float = 0.7

    def probability(
        self,
        bigram_count: np.ndarray,
        context_count: np.ndarray,
        unigram_count: np.ndarray,
        num_tokens: np.ndarray,
        vocab_size: int,
    ) -> np.ndarray:
        unigram_prob = (unigram_count + self.added) / (
            num_tokens + self.added * vocab_size
        )
        bigram_prob = (bigram_count + self.prior * unigram_prob) / (
            context_count + self.prior
        )
        return (
            self.bigram_weight * bigram_prob + (1 - self.bigram_weight) * unigram_prob
        )


class Bundle(NamedTuple):
    """Tokenized documents. ``places`` holds the index in ``grams`` of each token's unigram (row 0) and bigram (row 1)."""

    doc_ids: pa.Array
    in_target: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Bundle":
        """Build a bundle. A row with null text is not a document, but marks its id as part of the target."""
        docs = rows.filter(rows["text"].is_valid())
        target_ids = rows["doc_id"].filter(rows["text"].is_null())
        words = split_on_whitespace(
            pc.utf8_lower(docs["text"].combine_chunks())
        ).hashes()
        # The zero after a document's words is its end token, and the context of the next document's first word.
        tokens, offsets = pad_hashes(words, np.diff(words.offsets) + 1)
        hashes = np.stack(
            (
                mix64(tokens) & ~np.uint64(1),
                mix64(np.roll(tokens, 1) * GOLDEN_GAMMA + tokens) | np.uint64(1),
            )
        )
        in_target = pc.is_in(docs["doc_id"], target_ids.combine_chunks()).to_numpy()
        return cls(
            docs["doc_id"], in_target, offsets, *np.unique(hashes, return_inverse=True)
        )


def _partition_counts(rows: pa.Table, num_shards: int) -> pa.Table:
    bundle = Bundle.of(rows)
    shard_ids = ((bundle.grams >> 32) * np.uint64(num_shards) >> 32).view(np.int64)
    offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids))
    target_ngram_idx = bundle.places[
        :, bundle.in_target[offsets_to_row_indices(bundle.offsets)]
    ]
    counts = [
        np.bincount(idx.reshape(-1), minlength=len(shard_ids))
        for idx in (target_ngram_idx, bundle.places)
    ]
    keys = bundle.grams.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()
    buffers = [
        None,
        pa.py_buffer((KEY_BYTES * offsets).astype(np.int32)),
        pa.py_buffer(keys),
    ]
    return pa.table(
        {
            "bundle": pa.repeat(rows["bundle"][0], len(offsets) - 1),
            "shard": shard_ids[offsets[:-1]],
            **{
                model: to_list_array(values, offsets)
                for model, values in zip(MODELS, counts, strict=True)
            },
            "keys": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
        }
    )


def _aggregate_shard_counts(rows: pa.Table) -> pa.Table:
    """For each row of a shard, return the total counts of its n-grams and its contribution to ``SIZE_COLUMNS``."""
    keys = np.pad(
        get_byte_buffers(rows["keys"].combine_chunks())[0].reshape(-1, KEY_BYTES),
        ((0, 0), (0, 8 - KEY_BYTES)),
    )
    keys = keys.view("<i8").reshape(-1)
    offsets = list_offsets(rows["target"].combine_chunks())
    ngram_idx = pa.array(keys).dictionary_encode().indices.to_numpy()
    is_unigram = keys & 1 == 0
    is_first = run_start_mask(np.maximum.accumulate(ngram_idx))
    totals = {}
    sizes = {"vocabulary": row_sums(is_unigram & is_first, offsets)}
    for model in MODELS:
        counts = pc.list_flatten(rows[model]).to_numpy()
        totals[model] = to_list_array(
            np.bincount(ngram_idx, counts).astype(np.int64)[ngram_idx], offsets
        )
        sizes[f"{model}_tokens"] = row_sums(counts * is_unigram, offsets)
    return pa.table(
        {"bundle": rows["bundle"], "shard": rows["shard"], **totals, **sizes}
    )


def _score_bundle(
    rows: pa.Table, totals: pa.Table, sizes: dict[str, int], smoothing: Smoothing
) -> pa.Table:
    bundle = Bundle.of(rows)
    totals = totals.sort_by("shard")
    doc_idx = offsets_to_row_indices(bundle.offsets)
    lengths = np.diff(bundle.offsets)
    prev_idx = np.arange(len(doc_idx)) - 1
    prev_idx[bundle.offsets[:-1]] = bundle.offsets[1:] - 1

    def count_within_document(ngram_idx: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(
            doc_idx * len(bundle.grams) + ngram_idx,
            return_inverse=True,
            return_counts=True,
        )
        return counts[inverse]

    in_doc_counts = np.stack(
        [count_within_document(ngram_idx) for ngram_idx in bundle.places]
    )
    losses = {}
    for model, is_member in zip(MODELS, (bundle.in_target[doc_idx], True), strict=True):
        scale = sizes["target_tokens"] / max(sizes[f"{model}_tokens"], 1)
        unigram_count, bigram_count = scale * (
            pc.list_flatten(totals[model]).to_numpy()[bundle.places]
            - in_doc_counts * is_member
        )
        num_tokens = scale * (sizes[f"{model}_tokens"] - lengths[doc_idx] * is_member)
        bits = -np.log2(
            smoothing.probability(
                bigram_count,
                unigram_count[prev_idx],
                unigram_count,
                num_tokens,
                sizes["vocabulary"],
            )
        )
        losses[f"{model}_loss"] = np.bincount(doc_idx, bits, len(lengths)) / lengths
    score = losses["target_loss"] - losses["background_loss"]
    return pa.table(
        {"doc_id": bundle.doc_ids, "n_tokens": lengths, **losses, "score": score}
    )


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, each model's loss in bits per token, and ``score`` for every row.

    The score is target loss minus background loss, so lower means more similar to the target. The background is all of
    ``docs``, and the target is the subset whose ``doc_id`` is in ``target``. To use an external corpus, add it to
    ``docs`` with its own ids. Text is lower-cased, split on whitespace and followed by an end token; a null or empty
    text has only the end token.

    Every row is counted and returned, including duplicates. A null id is never in the target, and unknown or duplicate
    target ids have no effect. With an empty target, both models are uniform and all scores are 0. Empty input gives
    empty output. Texts are never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    target_markers = (
        target.select(F.col("doc_id").cast("bigint"))
        .dropna()
        .distinct()
        .withColumn("text", F.lit(None))
    )
    (total_bytes,) = texts.agg(F.zeroifnull(F.sum(F.octet_length("text") + 1))).first()
    num_buckets = max(1, math.ceil(total_bytes / BYTES_PER_BUNDLE.get(spark)))
    doc_hash = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    bundles = (
        texts.union(target_markers)
        .withColumn("bundle", F.pmod(doc_hash, F.lit(num_buckets)))
        .groupBy("bundle")
    )

    counts = bundles.applyInArrow(
        lambda rows: _partition_counts(rows, num_buckets),
        f"{COUNTS_SCHEMA}, keys binary",
    )
    totals_schema = ", ".join(
        [COUNTS_SCHEMA, *(f"{name} bigint" for name in SIZE_COLUMNS)]
    )
    totals = materialize(
        counts.groupBy("shard").applyInArrow(_aggregate_shard_counts, totals_schema)
    )
    sizes = (
        totals.agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in SIZE_COLUMNS))
        .first()
        .asDict()
    )
    cogrouped = bundles.cogroup(totals.drop(*SIZE_COLUMNS).groupBy("bundle"))
    return cogrouped.applyInArrow(
        lambda rows, bundle_totals: _score_bundle(
            rows, bundle_totals, sizes, smoothing
        ),
        SCORES_SCHEMA,
    )
