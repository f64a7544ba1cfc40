"""Find similar items that share a key in any of many hash tables, without shuffling a row per item and table.

An item is a row of 64-bit words, the last of which is its ID (``name``). Each table is partitioned by key into *shards*
of bounded size. A task packs its items for a shard into one binary row, Spark groups the packed rows by shard, and the
items are compared within each shard. The few skewed buckets that would overflow a shard are excluded, and their items
are returned as individual rows.

Each input row holds many items from a single sample group (``lot``), which is derived from their IDs.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.llm.arrays import (
    get_byte_buffers,
    mix64,
    counts_to_offsets,
    concat_ranges,
    row_slices,
    run_start_mask,
    to_binary_array,
    union_components,
)
from plazaflow.llm.tiles import ITEMS_PER_BLOCK

GROUPS_SCHEMA = "bucket bigint, name bigint"
MEMBERS_SCHEMA = "shard bigint, members binary"
# Average shard size, in blocks of items. A bucket larger than half a shard counts as skewed.
BLOCKS_PER_SHARD = 64
# Starting a task costs more than searching a shard, so each task processes about this many shards.
SHARDS_PER_TASK = 16
# Expected number of items sampled from a full bucket when estimating bucket sizes.
SAMPLES_PER_BUCKET = 64
# That sample is sample group 0. The other groups are this many times as large, to keep the row count low.
SAMPLES_PER_GROUP = 8
# Skewed buckets are tracked by a hash prefix of this many bits (a *cell*), which bounds the size of the list.
CELL_BITS = 22
PACKED_BYTES = 1 << 23
PAIR_BATCH_SIZE = 1 << 14

SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class IndexSpec(NamedTuple):
    """Specification of a multi-table similarity index.

    Given a range of tables, ``columns`` lists the input columns they need, and ``entries`` converts a batch of those
    columns into items and their keys, one key of up to 32 bits per item and table. ``are_near`` compares items stored
    as array columns. If items must match on more than a table's key, ``finer_keys`` takes the table number and the
    items, and yields the key arrays of which they must match on at least one.
    """

    tables: int
    columns: Callable[[range], list[str]]
    entries: Callable[[pa.RecordBatch, range], tuple[np.ndarray, np.ndarray]]
    are_near: SimilarityPredicate
    finer_keys: Callable[[int, np.ndarray], Iterable[np.ndarray]] | None = None


def get_shard_size(spark: SparkSession) -> int:
    return ITEMS_PER_BLOCK.get(spark) * BLOCKS_PER_SHARD


def get_shard_count(spark: SparkSession, items: int) -> int:
    return max(1, math.ceil(items / get_shard_size(spark)))


def get_task_count(shards: int) -> int:
    return math.ceil(shards / SHARDS_PER_TASK)


def get_sampling_interval(spark: SparkSession) -> int:
    """Return N such that one in N items is sampled to estimate bucket sizes."""
    return max(1, get_shard_size(spark) // 2 // SAMPLES_PER_BUCKET)


def assign_sample_groups(
    item_ids: np.ndarray, sampling_interval: int
) -> tuple[np.ndarray, int]:
    """Return the sample group of each item ID, and the number of groups."""
    return (
        item_ids % sampling_interval + SAMPLES_PER_GROUP - 1
    ) // SAMPLES_PER_GROUP, math.ceil((sampling_interval - 1) / SAMPLES_PER_GROUP) + 1


def _find_duplicate_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicated keys (up to 32 bits each), sorted by key, and the offsets of each key's run.

    Keys sort much faster without their indices, so only those whose low bits match a duplicate are sorted with them.
    """
    keys = keys.astype(np.uint32, copy=False)
    sorted_keys = np.sort(keys)
    duplicate_filter = np.zeros(4 << len(keys).bit_length(), bool)
    duplicate_filter[
        sorted_keys[~run_start_mask(sorted_keys)] & len(duplicate_filter) - 1
    ] = True
    candidate_indices = np.flatnonzero(
        duplicate_filter.take(keys & len(duplicate_filter) - 1)
    )
    indexed_keys = np.sort(
        keys.take(candidate_indices).astype(np.uint64) << 32
        | candidate_indices.view(np.uint64)
    )
    is_run_start = run_start_mask(indexed_keys >> 32)
    duplicate_indices = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    return (indexed_keys.take(duplicate_indices) & 2**32 - 1).view(np.int64), np.append(
        np.flatnonzero(is_run_start[duplicate_indices]), len(duplicate_indices)
    )


def partition_by_shard(
    hashes: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty shard IDs, the indices that sort the hashes by shard, and each shard's offset into them."""
    assignments = (hashes & 2**32 - 1) * shards >> 32
    counts = np.bincount(assignments)
    # A stable sort on a narrow integer dtype runs in linear time.
    order = np.argsort(assignments.astype(np.min_scalar_type(shards)), kind="stable")
    shard_ids = np.flatnonzero(counts)
    return shard_ids, order, counts_to_offsets(counts[shard_ids])


def _find_near_pairs(
    items: np.ndarray, keys: np.ndarray, are_near: SimilarityPredicate
) -> Iterator[np.ndarray]:
    """Yield enough pairs to connect all similar items that share a key.

    The first item of each bucket is its pivot. Two items that both match the pivot are not compared with each other.
    """

    def take_fingerprints(rows: np.ndarray) -> np.ndarray:
        return items.take(rows, axis=0).T[:-1].copy()

    order, offsets = _find_duplicate_key_runs(keys)
    starts = offsets[:-1]
    non_pivot_counts = np.diff(offsets) - 1
    pivots, rows = order[starts], order[concat_ranges(starts + 1, non_pivot_counts)]
    fingerprints = take_fingerprints(rows)
    matches_pivot = are_near(
        take_fingerprints(pivots).repeat(non_pivot_counts, axis=1), fingerprints
    )
    yield np.array(
        [pivots.repeat(non_pivot_counts)[matches_pivot], rows[matches_pivot]]
    )

    bucket_ends = np.repeat(np.cumsum(non_pivot_counts), non_pivot_counts)
    unmatched_first_order = np.argsort(2 * bucket_ends + matches_pivot, kind="stable")
    rows, unmatched_indices = rows[unmatched_first_order], np.flatnonzero(
        ~matches_pivot[unmatched_first_order]
    )
    fingerprints = fingerprints.take(unmatched_first_order, axis=1)
    pair_counts = bucket_ends[unmatched_indices] - unmatched_indices - 1
    for chunk in row_slices(counts_to_offsets(pair_counts), PAIR_BATCH_SIZE):
        left = unmatched_indices[chunk]
        right = concat_ranges(unmatched_indices[chunk] + 1, pair_counts[chunk])
        is_near = are_near(
            fingerprints.take(left, axis=1).repeat(pair_counts[chunk], axis=1),
            fingerprints.take(right, axis=1),
        )
        if is_near.any():
            yield rows[
                np.array([left.repeat(pair_counts[chunk])[is_near], right[is_near]])
            ]


def find_near_groups(
    items: np.ndarray, key_arrays: Iterable[np.ndarray], are_near: SimilarityPredicate
) -> pa.RecordBatch:
    """Find the connected components of similar items that share a key, omitting singletons.

    Each output row has an item's ID as ``name`` and the minimum ID in its component as ``bucket``.
    """
    item_ids = items[:, -1].view(np.int64)
    roots = np.arange(len(items))
    for pair_batch in batch_by_size(
        pairs
        for keys in key_arrays
        for pairs in _find_near_pairs(items, keys, are_near)
    ):
        roots = union_components(roots, *np.hstack(pair_batch))
    member_indices = np.flatnonzero(np.bincount(roots)[roots] > 1)
    min_ids = item_ids.copy()
    np.minimum.at(min_ids, roots[member_indices], item_ids[member_indices])
    return pa.record_batch(
        {"bucket": min_ids[roots[member_indices]], "name": item_ids[member_indices]}
    )


def pack_members_by_shard(groups: pa.RecordBatch, shards: int) -> pa.RecordBatch:
    """Partition ``find_near_groups`` output by item ID into a row per ``shard``, with (ID, bucket) pairs as ``members``."""
    members = np.column_stack((groups["name"], groups["bucket"]))
    shard_ids, order, offsets = partition_by_shard(members[:, 0], shards)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "members": to_binary_array(members.take(order, axis=0), offsets),
        }
    )


def _hash_to_buckets(keys: np.ndarray, tables: Iterable[int] | int) -> np.ndarray:
    return mix64(keys.astype(np.uint64) | np.array(tables, np.uint64) << 32).view(
        np.int64
    )


def _are_skewed(buckets: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    return np.isin(buckets >> 64 - CELL_BITS, crowded)


def find_skewed_cells(rows: DataFrame, index: IndexSpec) -> np.ndarray:
    """Estimate the cells of skewed buckets from sample group 0. They affect how an item is routed, not what it matches."""
    spark = rows.sparkSession
    tables = range(index.tables)

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "bucket": _hash_to_buckets(
                        index.entries(batch, tables)[1], tables
                    ).reshape(-1)
                }
            )

    sample_df = (
        rows.filter(F.col("lot") == 0)
        .select(index.columns(tables))
        .mapInArrow(compute_buckets, "bucket bigint")
    )
    skewed_buckets = (
        sample_df.groupBy("bucket")
        .count()
        .filter(
            F.col("count") * get_sampling_interval(spark) > get_shard_size(spark) // 2
        )
    )
    return (
        skewed_buckets.select(F.shiftright("bucket", 64 - CELL_BITS))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )


def select_skewed_items(
    rows: DataFrame, index: IndexSpec, crowded: np.ndarray
) -> DataFrame:
    """Return each ``item`` that falls in a skewed bucket, with all its ``keys``."""
    tables = range(index.tables)

    def filter_skewed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, keys in _entries(batches, index, tables):
            is_skewed = _are_skewed(_hash_to_buckets(keys, tables), crowded).any(axis=1)
            yield pa.record_batch(
                {
                    "item": to_binary_array(items[is_skewed]),
                    "keys": to_binary_array(keys[is_skewed]),
                }
            )

    return rows.select(index.columns(tables)).mapInArrow(
        filter_skewed, "item binary, keys binary"
    )


def batch_by_size(chunks: Iterable) -> Iterator[list]:
    """Group chunks into lists whose total ``nbytes`` reaches ``PACKED_BYTES``. The last list may be smaller."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (buffered_bytes := buffered_bytes + chunk.nbytes) >= PACKED_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _entries(
    batches: Iterator[pa.RecordBatch], index: IndexSpec, tables: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield items and their keys in chunks whose size is independent of the input batch size."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = len(batch) * PACKED_BYTES // (batch.nbytes + 1) + 1
            yield from (
                batch[start : start + chunk_size]
                for start in range(0, len(batch), chunk_size)
            )

    return (
        index.entries(pa.concat_batches(chunks), tables)
        for chunks in batch_by_size(split_batches())
    )


def uncrowded_groups(
    rows: DataFrame, shards: int, index: IndexSpec, tables: range, crowded: np.ndarray
) -> DataFrame:
    """Find groups of similar items in the non-skewed buckets of ``tables``, in ``pack_members_by_shard`` format.

    ``shards`` is the number of shards per table.
    """

    def pack_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, keys in _entries(batches, index, tables):
            for table, table_keys in zip(
                tables, keys.T.astype(np.uint32, order="C"), strict=True
            ):
                buckets = _hash_to_buckets(table_keys, table)
                keep_indices = np.flatnonzero(~_are_skewed(buckets, crowded))
                shard_ids, order, offsets = partition_by_shard(
                    buckets.take(keep_indices), shards
                )
                keep_indices = keep_indices.take(order)
                columns = {
                    "shard": (shard_ids + (table - tables.start) * shards).astype(
                        np.int32
                    ),
                    "keys": to_binary_array(
                        table_keys.take(keep_indices)[:, None], offsets
                    ),
                    "items": to_binary_array(items.take(keep_indices, axis=0), offsets),
                }
                yield pa.record_batch(columns)

    def search_shard(packed_rows: pa.Table) -> pa.Table:
        keys = get_byte_buffers(packed_rows["keys"].combine_chunks())[0].view(np.uint32)
        items = (
            get_byte_buffers(packed_rows["items"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(len(keys), -1)
        )
        table = tables[packed_rows["shard"][0].as_py() // shards]
        key_arrays = index.finer_keys(table, items) if index.finer_keys else [keys]
        return pa.table(
            pack_members_by_shard(
                find_near_groups(items, key_arrays, index.are_near), shards
            )
        )

    num_tasks = get_task_count(shards * len(tables))
    projected_df = rows.select(index.columns(tables)).coalesce(num_tasks)
    packed_df = projected_df.mapInArrow(
        pack_items, "shard int, keys binary, items binary"
    ).repartitionById(num_tasks, "shard")
    return packed_df.groupBy("shard").applyInArrow(search_shard, MEMBERS_SCHEMA)
