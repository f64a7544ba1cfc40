"""SimHash (Charikar, 2002): each fingerprint bit is the majority vote of that bit across the feature hashes.

Vote counters are packed into narrow lanes of 64-bit words (SWAR), so one addition counts several bit positions.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from plazaflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_slices,
)
from plazaflow.llm.words import Hashes

# Fingerprints are split into blocks of this dtype.
BLOCK_DTYPE = np.dtype("<u2")
BLOCK_VALUES = 1 << 8 * BLOCK_DTYPE.itemsize
VOTES_PER_BYTE = 255
# Features per vote group: a sum of three votes fits in two bits, and a total of five such sums fits in four.
VOTE_GROUP_SIZE = 3 * 5
# Number of candidate fingerprint pairs compared per batch during a search.
PAIR_BATCH_SIZE = 1 << 18


def _unique_indices(values: np.ndarray) -> np.ndarray:
    """Return one index per distinct value, in ascending order. Hash collisions are resolved by rehashing."""
    keep_mask = np.zeros(len(values), bool)
    pending = np.arange(len(values))
    while len(pending):
        values = values * GOLDEN_GAMMA
        bits = len(pending).bit_length() + 1
        indices = np.arange(len(pending), dtype=np.uint32)
        slots = (values >> 64 - bits).view(np.int64)
        hash_table = np.empty(1 << bits, np.uint32)
        hash_table[slots] = indices
        stored_indices = hash_table.take(slots)
        keep_mask[pending] = stored_indices == indices
        collisions = np.flatnonzero(values.take(stored_indices) != values)
        pending = pending[collisions]
        values = values[collisions]
    return np.flatnonzero(keep_mask)


def _widen_lanes(lanes: np.ndarray, width: int) -> np.ndarray:
    """Split the even and odd ``width``-bit lanes along a new first axis, doubling the width of each lane."""
    widened = np.empty((2, *lanes.shape), np.uint64)
    np.bitwise_and(lanes, (2**64 - 1) // (2**width + 1), out=widened[0])
    np.bitwise_xor(lanes, widened[0], out=widened[1])
    widened[1] >>= width
    return widened


def _count_group_votes(hashes: np.ndarray) -> np.ndarray:
    """Count votes per group (one column of ``hashes``). Output row ``i`` holds the count for bit ``i`` of each byte."""
    triple_sums = _widen_lanes(hashes.reshape(3, -1), 1).sum(axis=1)
    group_sums = _widen_lanes(triple_sums.reshape(2, 5, -1), 2).sum(axis=2)
    return _widen_lanes(group_sums, 4).reshape(8, -1)


def set_fingerprints(words: Hashes, n_longs: int) -> np.ndarray:
    """Compute the SimHash of each text's distinct words, equally weighted, as a row of ``n_longs`` 64-bit integers.

    Every text must contain at least one word.
    """
    high_bits = words.values >> 32
    feature_indices = _unique_indices(
        (offsets_to_row_indices(words.offsets).view(np.uint64) << 32) | high_bits
    )
    n_features = np.diff(np.searchsorted(feature_indices, words.offsets))
    group_offsets = counts_to_offsets(-(-n_features // VOTE_GROUP_SIZE))
    padded = np.zeros(group_offsets[-1] * VOTE_GROUP_SIZE, np.uint64)
    padded[concat_ranges(group_offsets[:-1] * VOTE_GROUP_SIZE, n_features)] = (
        high_bits.take(feature_indices) << 32 | 1
    )
    padded = padded.reshape(-1, VOTE_GROUP_SIZE).T.copy()
    seeds = padded & 2**64 - 2
    valid_mask = -(padded & 1)

    # Count votes in chunks when a text has enough features to overflow a one-byte counter.
    chunk_offsets = counts_to_offsets(-(-n_features // VOTES_PER_BYTE))
    text_idx = offsets_to_row_indices(chunk_offsets)
    chunk_idx = concat_ranges(0, np.diff(chunk_offsets))
    starts = group_offsets[text_idx] + VOTES_PER_BYTE // VOTE_GROUP_SIZE * chunk_idx
    is_long = n_features > VOTES_PER_BYTE
    thresholds = (n_features // 2)[:, None]
    fingerprints = np.zeros((len(n_features), n_longs), np.uint64)
    byte_thresholds = np.repeat(thresholds.astype(np.uint8), 8, axis=1)
    shifts = np.arange(8, dtype=np.uint64)[:, None]
    for column in range(n_longs):
        seeds += GOLDEN_GAMMA
        counts = np.add.reduceat(
            _count_group_votes(mix64(seeds) & valid_mask), starts, axis=1
        )[:, :, None].view(np.uint8)
        has_majority = counts.take(chunk_offsets[:-1], axis=1) > byte_thresholds
        if is_long.any():
            long_chunks = np.flatnonzero(is_long[text_idx])
            votes = np.add.reduceat(
                counts[:, long_chunks],
                np.flatnonzero(chunk_idx[long_chunks] == 0),
                axis=1,
                dtype=np.int64,
            )
            has_majority[:, is_long] = votes > thresholds[is_long]
        fingerprints[:, column] = (has_majority.view(np.uint64)[:, :, 0] << shifts).sum(
            axis=0
        )
    return fingerprints


def window_fingerprints(
    words: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the 64-bit fingerprints of all sliding word windows of each size, reusing one prefix sum of the votes."""
    lane_dtype = np.min_scalar_type(max(window_sizes))
    bits = (
        np.unpackbits(words.view(np.uint8))
        .astype(lane_dtype, copy=False)
        .view(np.uint64)
        .reshape(len(words), -1)
    )
    # Lanes overflow into each other, but prefix sum differences are correct as long as a window's votes fit in a lane.
    prefix_sums = np.cumulative_sum(bits, axis=0, include_initial=True)
    for size in window_sizes:
        votes = (prefix_sums[size:] - prefix_sums[:-size]).view(lane_dtype)
        yield np.packbits(votes > size // 2).view(np.uint64)


def blocks_of(fingerprints: np.ndarray) -> np.ndarray:
    """Split 64-bit fingerprints into blocks, with one row per block position."""
    return fingerprints.view(BLOCK_DTYPE).reshape(-1, 8 // BLOCK_DTYPE.itemsize).T


class HammingIndex:
    """Finds all indexed 64-bit fingerprints within Hamming distance ``radius`` (Norouzi, Punjani and Fleet, 2012).

    Two matching fingerprints differ by at most ``radius // 4`` bits in at least one of their four blocks. Each block
    has a table that indexes a fingerprint under all values within that distance, so a query reads one bucket per table.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        blocks = blocks_of(fingerprints)
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // len(blocks)
        )
        for block in blocks:
            keys = (block[:, None] ^ flip_masks).reshape(-1)
            counts = np.bincount(keys, minlength=BLOCK_VALUES)
            postings = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (counts > 0, counts_to_offsets(counts).astype(np.int32), postings)
            )

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matches as (query indices, stored fingerprint indices). A pair may appear once per block."""
        for block, (occupied, offsets, postings) in zip(
            blocks_of(queries), self._tables, strict=True
        ):
            hits = np.flatnonzero(occupied.take(block))
            keys = block[hits].astype(np.intp)
            starts = offsets[keys]
            counts = offsets[keys + 1] - starts
            for batch in row_slices(counts_to_offsets(counts), PAIR_BATCH_SIZE):
                query_idx = np.repeat(hits[batch], counts[batch])
                stored_idx = postings[concat_ranges(starts[batch], counts[batch])]
                is_match = (
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints[stored_idx]
                    )
                    <= self._radius
                )
                if is_match.any():
                    yield query_idx[is_match], stored_idx[is_match]
