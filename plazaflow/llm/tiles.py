"""Compare all texts that share a bucket, without producing a row per pair or loading a whole bucket into one task.

Each item is assigned an *anchor*: the minimum item hash across all its buckets. This co-locates near-duplicates
however many buckets they share. An anchor's items are partitioned into *blocks* of bounded size. The unit of work is a
*tile*: one block, or a pair of blocks. Each pair of items belongs to exactly one tile, and a text is shuffled once per
tile, not once per bucket or pair. A tile emits at most one row per item. Larger groups get more tiles, with no cap.

When only connected components are needed, a large group of near-duplicates can skip the tiles between its own blocks:
each block is first linked to the same representative item, and items already connected are not compared again.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazaflow.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    row_slices,
    row_sums,
    union_components,
)
from plazaflow.llm.tasks import rebatch_by_group
from plazaflow.operators.joins import join_group_values, prefilter_by_keys
from plazaflow.settings import TuningSetting
from plazaflow.sources.scratch import materialize

# Upper bounds on the average item count and text size of a block.
ITEMS_PER_BLOCK = TuningSetting("spark.plazaflow.itemsPerBlock", 1_024)
BLOCK_BYTES = 1 << 21
# Use blocks of EARLY_ITEMS until a group has EARLY_BLOCKS of them, so medium-sized groups also get good parallelism.
EARLY_BLOCKS, EARLY_ITEMS = 16, 256
# Small tiles are batched up to BATCH_BYTES and compared together, up to BATCH_PAIRS pairs at a time.
BATCH_BYTES, BATCH_PAIRS = 1 << 23, 1 << 20
# A bucket that fits in one block is used directly as a tile if none of its items is in more than this many buckets.
FEW_BUCKETS = 2

Pairs = tuple[np.ndarray, np.ndarray]


class Tile(NamedTuple):
    """Rows of ``item``, ``text`` and ``copies``, with the ``left`` and ``right`` slices to compare."""

    rows: pa.RecordBatch
    left: slice
    right: slice

    def pairs(self, matrix: np.ndarray) -> Pairs:
        """Return the row indices of the unique pairs marked in a left-by-right match matrix."""
        left, right = np.nonzero(
            np.triu(matrix, 1) if self.left == self.right else matrix
        )
        return left, right + self.right.start


class Tiles(NamedTuple):
    """A batch of tiles delimited by ``offsets``. ``splits`` gives the start of each tile's right side, if any."""

    rows: pa.RecordBatch
    offsets: np.ndarray
    splits: np.ndarray
    one_block: np.ndarray

    def partners(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each row, the start and stop indices of the subsequent rows to compare it with."""
        tile_indices = offsets_to_row_indices(self.offsets)
        next_rows = np.arange(1, len(self.rows) + 1)
        splits = self.splits[tile_indices]
        stops = self.offsets[tile_indices + 1]
        return (
            np.where(
                self.one_block[tile_indices],
                next_rows,
                np.where(next_rows <= splits, splits, stops),
            ),
            stops,
        )


def _compare_each_tile(compare: Callable[[Tile], Pairs], tiles: Tiles) -> Pairs:
    matches = []
    for i, (start, stop) in enumerate(pairwise(tiles.offsets.tolist())):
        split = int(tiles.splits[i]) - start
        right = slice(0 if tiles.one_block[i] else split, stop - start)
        matches.append(
            start
            + np.array(
                compare(Tile(tiles.rows[start:stop], slice(0, split), right)), np.int64
            )
        )
    return tuple(np.hstack(matches))


def _with_bucket_anchors(
    members: DataFrame, scratch_dir: str, *extra_aggs: Column
) -> DataFrame:
    """Keep members of multi-item buckets, adding the bucket's minimum item hash (``lot``) and any extra aggregates."""
    min_hash = F.min(F.xxhash64("item")).alias("lot")
    bucket_stats = members.groupBy("bucket").agg(
        min_hash, F.count("*").alias("items"), *extra_aggs
    )
    shared_buckets = materialize(
        bucket_stats.filter(F.col("items") > 1).drop("items"), under=scratch_dir
    )
    return materialize(members.join(shared_buckets, "bucket"), under=scratch_dir)


def _anchored(members: DataFrame) -> DataFrame:
    return members.groupBy("item").agg(
        F.min("lot").alias("anchor"), F.max("bytes").alias("bytes")
    )


def _with_propagated_anchors(members: DataFrame) -> DataFrame:
    """Set each bucket's ``lot`` to the minimum anchor of its items.

    Texts that share a passage fall into overlapping buckets. Without propagation, they would be spread over many
    anchors and replicated to the tiles of each.
    """
    anchored = members.select("bucket", "item").join(_anchored(members), "item")
    return join_group_values(
        members.drop("lot"),
        anchored.groupBy("bucket").agg(F.min("anchor").alias("lot")),
        ["bucket"],
    )


def _assign_blocks(anchored: DataFrame) -> DataFrame:
    """Add each item's ``block`` id and the number of blocks (``slices``) for its ``anchor``."""
    item_count = F.count("*")
    num_blocks = F.greatest(
        item_count / ITEMS_PER_BLOCK.get(anchored.sparkSession),
        F.sum(F.least("bytes", F.lit(BLOCK_BYTES))) / BLOCK_BYTES,
        F.least(item_count / EARLY_ITEMS, F.lit(EARLY_BLOCKS)),
    )
    with_block_counts = join_group_values(
        anchored,
        anchored.groupBy("anchor").agg(F.ceil(num_blocks).alias("slices")),
        ["anchor"],
    )
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("item"), F.col("slices")))
    return with_block_counts.withColumn("block", block_id)


def _explode_anchor_blocks() -> Column:
    block_indices = F.sequence(F.lit(0), F.col("slices") - 1)
    return F.explode(
        F.transform(block_indices, lambda index: F.xxhash64("anchor", index))
    )


def _assign_tiles(
    members: DataFrame, blocks: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Pair each item with the blocks of other anchors that share a bucket with it.

    Items in ``unresolved`` are also paired with every block of their own anchor.
    """
    same_anchor = unresolved.select(
        "item", "block", _explode_anchor_blocks().alias("other")
    )
    member_blocks = members.join(blocks, "item")
    bucket_blocks = member_blocks.select(
        "bucket", F.col("anchor").alias("other_anchor"), F.col("block").alias("other")
    ).distinct()
    cross_anchor = join_group_values(member_blocks, bucket_blocks, ["bucket"]).filter(
        F.col("anchor") != F.col("other_anchor")
    )
    assignments = same_anchor.union(
        cross_anchor.select("item", "block", "other")
    ).distinct()
    return assignments.select(
        "item",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).alias("on_right"),
    )


def _iter_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Tiles]:
    for batch, offsets in rebatch_by_group(batches, "low", "high", size=BATCH_BYTES):
        one_block = np.asarray(pc.equal(batch["low"], batch["high"]))[offsets[:-1]]
        right_counts = row_sums(np.asarray(batch["on_right"]), offsets)
        left_counts = np.diff(offsets) - right_counts
        pair_counts = np.where(
            one_block, left_counts * (left_counts - 1) // 2, left_counts * right_counts
        )
        # Tiles of long texts have few pairs, so include their byte size in the cost.
        costs = pair_counts + np.diff(offsets) * (
            batch.nbytes // (len(batch) + 1)
        ) * BATCH_PAIRS // (4 * BATCH_BYTES)
        for tile_slice in row_slices(counts_to_offsets(costs), BATCH_PAIRS):
            start = offsets[tile_slice.start]
            stop = offsets[tile_slice.stop]
            tile_offsets = offsets[tile_slice.start : tile_slice.stop + 1] - start
            yield Tiles(
                batch[start:stop],
                tile_offsets,
                tile_offsets[:-1] + left_counts[tile_slice],
                one_block[tile_slice],
            )


def _compute_spanning_edges(
    compare: Callable[[Tiles], Pairs], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in _iter_tile_batches(batches):
        batch, (left, right) = tiles.rows, compare(tiles)
        roots = union_components(np.arange(len(batch)), left, right)
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        order = pc.sort_indices(batch["item"]).to_numpy()
        min_ranks = np.full(len(batch), len(batch))
        np.minimum.at(min_ranks, roots[order], np.arange(len(batch)))
        star_edges = {
            "a": batch["item"],
            "b": batch["item"].take(order[min_ranks[roots]]),
            "links": link_counts,
        }
        yield pa.record_batch(star_edges).filter(link_counts > 0)


def _build_edges(
    assignments: DataFrame,
    texts: DataFrame,
    compare: Callable[[Tiles], Pairs],
    scratch_dir: str,
) -> DataFrame:
    # Range partitioning balances rows across tasks; hash partitioning could put several large tiles in one partition.
    tiles = (
        assignments.join(texts, "item")
        .repartitionByRange("low", "high")
        .sortWithinPartitions("low", "high", "on_right")
    )
    item_type = texts.schema["item"].dataType.simpleString()
    return materialize(
        tiles.mapInArrow(
            partial(_compute_spanning_edges, compare),
            f"a {item_type}, b {item_type}, links bigint",
        ),
        under=scratch_dir,
    )


def link_items_in_buckets(
    members: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    compare: Callable[[Tile], Pairs],
    scratch_dir: str,
) -> DataFrame:
    """Apply ``compare`` to all pairs of items that share a bucket, and reduce the matches to spanning edges.

    ``members`` has distinct rows of ``bucket``, a binary ``item`` and its text size in ``bytes``. ``fetch_texts`` takes
    the items that share a bucket with another, and returns one row of ``item``, ``text`` and ``copies`` for each. The
    result is materialized under ``scratch_dir``, with one row per tile and matched item ``a``: ``b`` is the smallest
    item in its connected component within that tile, and ``links`` is the sum of ``copies`` over its matches there.
    """
    members = _with_bucket_anchors(members, scratch_dir)
    blocks = materialize(_assign_blocks(_anchored(members)), under=scratch_dir)
    texts = materialize(fetch_texts(blocks.select("item")), under=scratch_dir)
    return _build_edges(
        _assign_tiles(members, blocks, blocks),
        texts,
        partial(_compare_each_tile, compare),
        scratch_dir,
    )


def connect_items_in_buckets(
    members: DataFrame,
    texts: DataFrame,
    compare: Callable[..., Pairs],
    scratch_dir: str,
    batched: bool = False,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as ``link_items_in_buckets``.

    For an anchor with multiple blocks, its smallest item (the *head*) is first replicated to each block. Items found to
    be connected to the head get a new anchor and are then compared only with other anchors. Tiles include a ``head``
    column, which is set for these items and null for the rest.

    ``texts`` must be materialized. Items may also be numeric. If ``batched``, ``compare`` receives a ``Tiles`` batch
    instead of one ``Tile``. If ``members`` has a ``buckets`` column with each item's bucket count, small buckets with
    little overlap skip anchor assignment.
    """
    compare = compare if batched else partial(_compare_each_tile, compare)
    null_head = F.lit(None).cast(texts.schema["item"].dataType)
    fits_in_block = (
        F.count("*") <= min(EARLY_ITEMS, ITEMS_PER_BLOCK.get(texts.sparkSession))
    ) & (F.sum("bytes") <= BLOCK_BYTES)
    is_tile = (
        fits_in_block & (F.max("buckets") <= FEW_BUCKETS)
        if "buckets" in members.columns
        else F.lit(False)
    )
    members = _with_bucket_anchors(members, scratch_dir, is_tile.alias("is_tile"))
    direct_assignments = members.filter("is_tile").selectExpr(
        "item", "bucket AS low", "bucket AS high", "false AS on_right"
    )
    members = members.filter("NOT is_tile")
    blocks = materialize(
        _assign_blocks(_anchored(_with_propagated_anchors(members))), under=scratch_dir
    )
    large_groups = blocks.filter(F.col("slices") > 1)
    if large_groups.isEmpty():
        assignments = _assign_tiles(members, blocks, blocks).union(direct_assignments)
        return _build_edges(
            assignments, texts.withColumn("head", null_head), compare, scratch_dir
        ).drop("links")

    heads = large_groups.groupBy("anchor", "slices").agg(F.min("item").alias("item"))
    assignments = (
        large_groups.select("item", "block")
        .union(heads.select("item", _explode_anchor_blocks()))
        .distinct()
    )
    assignments = assignments.selectExpr(
        "item", "block AS low", "block AS high", "false AS on_right"
    )
    large_group_texts = prefilter_by_keys(
        texts, F.col("item"), large_groups.select("item")
    )
    intra_block_edges = _build_edges(
        assignments,
        large_group_texts.withColumn("head", null_head),
        compare,
        scratch_dir,
    ).drop("links")

    resolved = join_group_values(
        intra_block_edges.toDF("item", "head"),
        heads.select(F.col("item").alias("head")),
        ["head"],
    )
    anchored = blocks.select("item", "anchor", "bytes").join(resolved, "item", "left")
    blocks = materialize(
        _assign_blocks(anchored.withColumn("anchor", F.xxhash64("anchor", "head"))),
        under=scratch_dir,
    )
    assignments = _assign_tiles(
        members, blocks, blocks.filter(F.col("head").isNull())
    ).join(blocks.select("item", "head"), "item")
    return intra_block_edges.union(
        _build_edges(
            assignments.union(direct_assignments.withColumn("head", null_head)),
            texts,
            compare,
            scratch_dir,
        ).drop("links")
    )
