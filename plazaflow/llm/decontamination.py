"""Detect benchmark contamination map-side, as the documents are scanned.

An item-sized window slides over every word of every document. An exact multi-index search finds the windows whose
SimHash is within a Hamming radius of the item's, and those passages are compared with the item on weighted shingles.

Window sizes follow a geometric series, so the cost does not grow with the number of distinct item lengths. Each item
uses the largest size that fits it, at least four fifths of its length, and all its windows of that size are indexed.
Verification always compares against the whole item.

No radius covers every truncated or edited quotation, so each item also has *anchors*: enough of its highest-weighted
shingles that the rest sum to less than the threshold. Every leak therefore contains an anchor, and all passages around
an anchor are scored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazaflow.llm.arrays import (
    GOLDEN_GAMMA,
    list_offsets,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_slices,
    run_start_mask,
    to_list_array,
)
from plazaflow.llm.corpus import unique_column_name
from plazaflow.llm.simhash import HammingIndex, window_fingerprints
from plazaflow.llm.tasks import WorkerResource, apply_text_udf, map_texts
from plazaflow.llm.words import (
    Hashes,
    hash_ngrams,
    tokenize_words,
    compute_rolling_hashes,
)
from plazaflow.operators.joins import join_group_values
from plazaflow.settings import TuningSetting
from plazaflow.sources.scratch import materialize

# Word limit per broadcast index, exceeded by at most one item. A larger benchmark takes several scans.
WORDS_PER_INDEX = TuningSetting("spark.plazaflow.benchmarkWordsPerIndex", 1_000_000)
# Items are hash-partitioned into shards with this average fill, so that few shards overflow.
SHARD_FILL_FACTOR = 0.9
WINDOW_GROWTH_FACTOR = 1.25
WINDOW_BATCH_SIZE = 1 << 15
SHINGLE_BATCH_SIZE = 1 << 19
# Size of the single-hash Bloom filter that rejects most shingles before the anchor lookup.
ANCHOR_FLAGS = 1 << 22
# Similarities are rounded to this many decimals, so that summation order cannot push one below the threshold.
DECIMALS = 12
LEAKS_TYPE = "array<struct<item_id: bigint, similarity: double, first_word: bigint, words: bigint>>"
ITEMS_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "words": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection parameters.

    A passage is a leak if it contains at least ``threshold`` of the total weight of an item's distinct shingles.
    Words are lower-cased alphanumeric runs, and a shingle is ``shingle`` words. Shingles are weighted by inverse
    document frequency (IDF) across items, so that a prompt shared by many items contributes little. A passage is as
    long as the item. ``radius`` is a Hamming distance out of 64 bits; leaks beyond it are found through anchors.
    """

    shingle: int = 5
    threshold: float = 0.8
    radius: int = 7


class BenchmarkIndex:
    """Per-worker search index over one shard of benchmark items."""

    def __init__(self, config: MatchConfig, items: pa.RecordBatch):
        self._matching = config
        self._item_ids = items["item_id"]
        words = Hashes(
            items["words"].flatten().to_numpy().view(np.uint64),
            list_offsets(items["words"]),
        )
        self._lengths = np.diff(words.offsets)

        item_idx = offsets_to_row_indices(list_offsets(items["shingles"]))
        keys = self._keys(
            items["shingles"].flatten().to_numpy().view(np.uint64), item_idx
        )
        order = np.argsort(keys)
        self._shingles = keys[order]
        self._weights = items["weights"].flatten().to_numpy()[order]
        self._totals = np.bincount(item_idx[order], self._weights)
        self._units = np.rint(
            self._weights / self._totals[item_idx[order]] * 2**60
        ).astype(np.int64)

        weights = items["weights"].flatten().to_numpy()
        is_anchor = np.zeros(len(item_idx), bool)
        for start, stop in pairwise(list_offsets(items["shingles"]).tolist()):
            weight_order = start + np.argsort(weights[start:stop])
            cum_weights = np.cumsum(weights[weight_order])
            is_anchor[weight_order] = (
                cum_weights / cum_weights[-1] >= config.threshold - 1e-9
            )
        anchors = items["shingles"].flatten().to_numpy().view(np.uint64)[is_anchor]
        order = np.argsort(anchors)
        self._anchors = anchors[order]
        self._anchor_items = item_idx[is_anchor][order]
        self._flags = np.zeros(ANCHOR_FLAGS, bool)
        self._flags[anchors & (ANCHOR_FLAGS - 1)] = True

        self._ladder, size = {}, config.shingle
        while size <= self._lengths.max(initial=0):
            next_size = math.ceil(size * WINDOW_GROWTH_FACTOR)
            if len(
                bucket_items := np.flatnonzero(
                    (self._lengths >= size) & (self._lengths < next_size)
                )
            ):
                texts = (
                    words.values[words.offsets[i] : words.offsets[i + 1]]
                    for i in bucket_items
                )
                fingerprints = np.concatenate(
                    [next(window_fingerprints(text, [size])) for text in texts]
                )
                counts = self._lengths[bucket_items] - size + 1
                index = HammingIndex(fingerprints, config.radius)
                self._ladder[size] = (
                    index,
                    np.repeat(bucket_items, counts),
                    concat_ranges(0, counts),
                )
            size = next_size

    @staticmethod
    def _keys(shingles: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        return shingles + item_idx.view(np.uint64) * GOLDEN_GAMMA

    def _candidates(self, words: Hashes, batch_start: int) -> np.ndarray:
        """Return the distinct SimHash candidates in one batch of windows, as columns of (text, item, passage start)."""
        sizes, candidates = list(self._ladder), [np.zeros((3, 0), np.int64)]
        batch_words = words.values[
            batch_start : batch_start + WINDOW_BATCH_SIZE + max(sizes)
        ]
        for size, fingerprints in zip(
            sizes, window_fingerprints(batch_words, sizes), strict=True
        ):
            index, items, window_offsets = self._ladder[size]
            for window_idx, match_idx in index.near(fingerprints[:WINDOW_BATCH_SIZE]):
                start = batch_start + window_idx
                text_idx = np.searchsorted(words.offsets, start, "right") - 1
                in_bounds = start + size <= words.offsets[text_idx + 1]
                candidates.append(
                    np.stack(
                        (text_idx, items[match_idx], start - window_offsets[match_idx])
                    )[:, in_bounds]
                )
        candidates = np.concatenate(candidates, axis=1)
        candidates = candidates[:, np.lexsort(candidates)]
        return candidates[
            :, np.logical_or.reduce([run_start_mask(row) for row in candidates])
        ]

    def _anchored(self, shingles: Hashes, batch_start: int) -> Iterator[np.ndarray]:
        """Yield the best passages around the anchors in one batch, as columns of (text, item, passage start)."""
        values = shingles.values[batch_start : batch_start + WINDOW_BATCH_SIZE]
        size = self._matching.shingle
        probes = np.flatnonzero(self._flags[values & (ANCHOR_FLAGS - 1)])
        low, high = (
            np.searchsorted(self._anchors, values[probes], side)
            for side in ("left", "right")
        )
        probe_texts = (
            np.searchsorted(shingles.offsets, batch_start + probes, "right") - 1
        )
        counts = (high - low) * (
            batch_start + probes + size <= shingles.offsets[probe_texts + 1]
        )
        for chunk in row_slices(counts_to_offsets(counts), SHINGLE_BATCH_SIZE):
            item_idx = self._anchor_items[concat_ranges(low[chunk], counts[chunk])]
            hits = np.stack(
                (
                    item_idx,
                    np.repeat(probe_texts[chunk], counts[chunk]),
                    batch_start + np.repeat(probes[chunk], counts[chunk]),
                )
            )
            item_idx, text_idx, anchor_pos = hits[:, np.argsort(item_idx, stable=True)]
            text_start = shingles.offsets[text_idx]
            text_end = shingles.offsets[text_idx + 1]
            length = np.minimum(self._lengths[item_idx], text_end - text_start)
            min_start = np.maximum(anchor_pos + size - length, text_start)
            max_start = np.minimum(anchor_pos, text_end - length)
            is_range_start = (
                run_start_mask(item_idx)
                | run_start_mask(text_idx)
                | (min_start > np.roll(max_start, 1))
            )
            ranges = np.stack((item_idx, min_start, max_start, length - size + 1))[
                :, is_range_start
            ]
            ranges[2], text_idx = (
                max_start[np.roll(is_range_start, -1)],
                text_idx[is_range_start],
            )
            for subchunk in row_slices(
                counts_to_offsets(ranges[2] - ranges[1] + ranges[3]), SHINGLE_BATCH_SIZE
            ):
                yield np.stack(
                    (
                        text_idx[subchunk],
                        ranges[0, subchunk],
                        self._best_starts(shingles, ranges[:, subchunk]),
                    )
                )

    def _best_starts(self, shingles: Hashes, ranges: np.ndarray) -> np.ndarray:
        """Return the earliest top-scoring start for each column of (item, min start, max start, shingles per passage)."""
        item_idx, min_start, max_start, num_shingles = ranges
        offsets = counts_to_offsets(max_start - min_start + num_shingles)
        range_idx = offsets_to_row_indices(offsets)
        keys = self._keys(
            shingles.values[concat_ranges(min_start, np.diff(offsets))],
            item_idx[range_idx],
        )
        shingle_idx = np.searchsorted(self._shingles, keys) % len(self._shingles)
        hits = np.flatnonzero(self._shingles[shingle_idx] == keys)
        hits = hits[np.argsort(shingle_idx[hits], stable=True)]
        # Only a shingle's first occurrence in a passage counts. Fixed-point weights sum without rounding error.
        after_previous = np.where(
            run_start_mask(shingle_idx[hits]), 0, np.roll(hits, 1) + 1
        )
        first_start = np.maximum.reduce(
            (
                after_previous,
                hits + 1 - num_shingles[range_idx[hits]],
                offsets[range_idx[hits]],
            )
        )
        deltas = np.zeros(len(keys) + 1, np.int64)
        np.add.at(deltas, first_start, self._units[shingle_idx[hits]])
        np.subtract.at(deltas, hits + 1, self._units[shingle_idx[hits]])
        return (
            min_start
            + np.lexsort((-np.cumsum(deltas[:-1]), range_idx))[offsets[:-1]]
            - offsets[:-1]
        )

    def _verified(
        self, candidates: np.ndarray, shingles: Hashes
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text, item, similarity, first word, word count) arrays for the candidates that meet the threshold."""
        text_idx, item_idx, start = candidates
        length = np.minimum(
            self._lengths[item_idx],
            shingles.offsets[text_idx + 1] - shingles.offsets[text_idx],
        )
        clipped_start = np.clip(
            start, shingles.offsets[text_idx], shingles.offsets[text_idx + 1] - length
        )
        counts = length - self._matching.shingle + 1
        for chunk in row_slices(counts_to_offsets(counts), SHINGLE_BATCH_SIZE):
            passage_idx = offsets_to_row_indices(counts_to_offsets(counts[chunk]))
            keys = self._keys(
                shingles.values[concat_ranges(clipped_start[chunk], counts[chunk])],
                item_idx[chunk][passage_idx],
            )
            shingle_idx = np.searchsorted(self._shingles, keys) % len(self._shingles)
            matches = np.sort(
                (passage_idx * len(self._shingles) + shingle_idx)[
                    self._shingles[shingle_idx] == keys
                ]
            )
            passage_idx, shingle_idx = np.divmod(
                matches[run_start_mask(matches)], len(self._shingles)
            )
            similarity = (
                np.bincount(
                    passage_idx, self._weights[shingle_idx], len(item_idx[chunk])
                )
                / self._totals[item_idx[chunk]]
            )
            similarity = similarity.round(DECIMALS)
            columns = (
                text_idx[chunk],
                item_idx[chunk],
                similarity,
                clipped_start[chunk] - shingles.offsets[text_idx[chunk]],
                length[chunk],
            )
            yield tuple(
                column[similarity >= self._matching.threshold] for column in columns
            )

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """For each text, return the most similar passage for each leaked item. Ties go to the earliest passage."""
        words = tokenize_words(texts).hashes()
        shingles = Hashes(
            compute_rolling_hashes(words.values, self._matching.shingle), words.offsets
        )
        best = tuple(
            np.zeros(0, dtype)
            for dtype in (np.int64, np.int64, np.float64, np.int64, np.int64)
        )
        for batch_start in range(
            0, len(words.values) if self._ladder else 0, WINDOW_BATCH_SIZE
        ):
            candidates = np.hstack(
                (
                    self._candidates(words, batch_start),
                    *self._anchored(shingles, batch_start),
                )
            )
            for matches in self._verified(candidates, shingles):
                text_idx, item_idx, similarity, start, _ = best = tuple(
                    map(np.concatenate, zip(best, matches, strict=True))
                )
                order = np.lexsort((start, -similarity, item_idx, text_idx))
                best = tuple(
                    column[
                        order[
                            run_start_mask(text_idx[order])
                            | run_start_mask(item_idx[order])
                        ]
                    ]
                    for column in best
                )
        text_idx, item_idx, *rest = best
        fields = "item_id", "similarity", "first_word", "words"
        leaks = pa.StructArray.from_arrays(
            [self._item_ids.take(item_idx), *rest], fields
        )
        return to_list_array(
            leaks, counts_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        )


def _build_weighted_items(benchmark: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``ITEMS_SCHEMA`` rows for items with at least one shingle, with IDF weights over the whole benchmark."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_words(batch["text"]).hashes()
        arrays = [
            to_list_array(hashes.values.view(np.int64), hashes.offsets)
            for hashes in (words, hash_ngrams(words, shingle_size))
        ]
        return pa.record_batch(
            [batch["item_id"], *arrays], ["item_id", "words", "shingles"]
        )

    texts = benchmark.select(F.col("item_id").cast("bigint"), "text")
    items = map_texts(
        texts, hash_batch, "item_id bigint, words array<bigint>, shingles array<bigint>"
    ).distinct()
    items = materialize(
        items.filter(F.size("shingles") > 0).withColumn(
            "item", F.xxhash64("item_id", "words")
        )
    )
    item_shingles = items.select(
        "item", F.explode("shingles").alias("shingle")
    ).distinct()
    weights = item_shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    pairs = F.collect_list(F.struct("shingle", "weight")).alias("pairs")
    item_weights = (
        join_group_values(item_shingles, weights, ["shingle"])
        .groupBy("item")
        .agg(pairs)
    )
    return items.join(item_weights, "item").select(
        "item_id",
        "words",
        F.col("pairs.shingle").alias("shingles"),
        F.col("pairs.weight").alias("weights"),
    )


def _shard_items(items: DataFrame) -> list[DataFrame]:
    """Split the items into one or more shards of bounded size, each materialized in shared storage."""
    items, max_words = materialize(items), WORDS_PER_INDEX.get(items.sparkSession)
    total_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
    if total_words <= max_words:
        return [items]
    item_hash = F.xxhash64("item_id", "words")
    bucket = F.pmod(
        item_hash, F.lit(math.ceil(total_words / max_words / SHARD_FILL_FACTOR))
    )
    running_total = F.sum(F.size("words")).over(
        Window.partitionBy(bucket).orderBy(item_hash)
    )
    shard_key = F.format_string("lot%d-%d", bucket, F.ceil(running_total / max_words))
    sharded_df = materialize(items.withColumn("share", shard_key), "share")
    shard_ids = sorted(
        row.share for row in sharded_df.select("share").distinct().collect()
    )
    return [
        sharded_df.filter(F.col("share") == shard_id).drop("share")
        for shard_id in shard_ids
    ]


def _scan_for_leaks(
    docs: DataFrame,
    shard: DataFrame,
    config: MatchConfig,
    transform: Callable,
    eager: bool,
) -> DataFrame:
    """Apply ``transform`` to ``docs`` and their ``LEAKS_TYPE`` column. If ``eager``, materialize and release the index."""
    items = pa.record_batch(
        [
            column.combine_chunks()
            for column in shard.toArrow().cast(ITEMS_SCHEMA).columns
        ],
        schema=ITEMS_SCHEMA,
    )
    index = WorkerResource(docs.sparkSession, partial(BenchmarkIndex, config), items)
    result_df = transform(
        docs, apply_text_udf(lambda texts: index.get().leaks(texts), LEAKS_TYPE)
    )
    if eager:
        result_df = materialize(result_df)
        index.release()
    return result_df


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and each benchmark item (``item_id``, ``text``) that it contains.

    Rows have ``doc_id``, ``item_id`` and the best passage's ``similarity``, ``first_word`` (zero-based) and ``words``.
    The threshold is inclusive. Items and documents that are null, empty or shorter than a shingle never match.
    Duplicate items count once, duplicate documents are each reported, and null ids are preserved. If either table is
    empty, so is the result. Texts are never truncated, and other columns are ignored.
    """

    def explode_leaks(df: DataFrame, leaks: Column) -> DataFrame:
        return df.select("doc_id", leaks.alias("leaks")).select(
            "doc_id", F.inline("leaks")
        )

    shards = _shard_items(_build_weighted_items(benchmark, config.shingle))
    return reduce(
        DataFrame.union,
        (
            _scan_for_leaks(docs, shard, config, explode_leaks, shard is not shards[-1])
            for shard in shards
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks, with their columns unchanged."""
    leaks_col = unique_column_name(docs, "leaks")

    def filter_uncontaminated(df: DataFrame, leaks: Column) -> DataFrame:
        return (
            df.withColumn(leaks_col, leaks)
            .filter(F.size(leaks_col) == 0)
            .drop(leaks_col)
        )

    shards = _shard_items(_build_weighted_items(benchmark, config.shingle))
    for shard in shards:
        docs = _scan_for_leaks(
            docs, shard, config, filter_uncontaminated, shard is not shards[-1]
        )
    return docs
