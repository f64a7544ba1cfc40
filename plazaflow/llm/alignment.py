"""Vectorized similarity check for line pairs, using a fast anchor-based alignment.

Common prefixes and suffixes are trimmed, the remainder is split at a shared anchor, and this repeats on each segment.
The alignment cost is an upper bound on the edit distance, so false negatives are possible but false positives are not.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plazaflow.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    concat_ranges,
    row_slices,
    run_start_mask,
)

# Anchor length in characters. An edit may overlap an anchor, so anchors are tried at several relative positions.
ANCHOR_LENGTH = 8
ANCHOR_POSITIONS = (1 / 2, 1 / 3, 2 / 3, 1 / 6, 5 / 6)
# Initial and maximum stride, in characters, for scanning matching runs. The stride doubles on each iteration.
FIRST_STRIDE, LONGEST_STRIDE = 32, 4_096
ALIGNMENT_BATCH_SIZE = 1 << 21


class Aligner:
    """Aligns lines stored in one concatenated buffer.

    Each *segment* of a line pair is one column of the ``(2, n)`` arrays ``starts`` and ``sizes``.
    """

    def __init__(self, lines: Sequence[str]):
        padding = " " * LONGEST_STRIDE
        self.lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self._starts = counts_to_offsets(self.lengths) + len(padding)
        code_points = np.frombuffer(
            "".join([padding, *lines, padding]).encode("utf-32-le"), "<u4"
        )
        self._forwards = code_points.astype(np.min_scalar_type(code_points.max()))
        self._backwards = self._forwards[::-1].copy()
        self._landmarks = _landmarks(self._forwards)

    def aligned(self, pairs: np.ndarray, threshold: float) -> np.ndarray:
        """Return a mask of the pairs whose alignment meets the similarity threshold.

        ``pairs`` is a ``(2, n)`` array of line indices. At least one line in each pair must be non-empty.
        """
        is_similar = np.zeros(pairs.shape[1], bool)
        for batch in row_slices(
            counts_to_offsets(self.lengths[pairs].max(axis=0)), ALIGNMENT_BATCH_SIZE
        ):
            is_similar[batch] = self._aligned(
                self._starts[pairs[:, batch]], self.lengths[pairs[:, batch]], threshold
            )
        return is_similar

    def _aligned(
        self, starts: np.ndarray, sizes: np.ndarray, threshold: float
    ) -> np.ndarray:
        max_lengths, pair_ids = sizes.max(axis=0), np.arange(sizes.shape[1])
        accrued_costs = np.zeros(len(max_lengths))
        is_similar = np.zeros(len(max_lengths), bool)
        while len(pair_ids):
            prefix_lengths = _common_prefix_lengths(
                self._forwards, starts, sizes.min(axis=0)
            )
            starts, sizes = starts + prefix_lengths, sizes - prefix_lengths
            sizes -= _common_prefix_lengths(
                self._backwards,
                len(self._backwards) - starts - sizes,
                sizes.min(axis=0),
            )
            costs = sizes.max(axis=0)
            is_similar |= (
                max_lengths
                - accrued_costs
                - np.bincount(pair_ids, costs, len(max_lengths))
            ) / max_lengths >= threshold
            min_costs = accrued_costs + np.bincount(
                pair_ids, np.abs(sizes[0] - sizes[1]), len(max_lengths)
            )
            is_undecided = ~is_similar & (
                (max_lengths - min_costs) / max_lengths >= threshold
            )
            splits = self._cuts(
                starts,
                sizes,
                np.flatnonzero(
                    is_undecided[pair_ids] & (sizes[0] >= 2 * ANCHOR_LENGTH)
                ),
            )
            is_split = splits[0] > 0
            accrued_costs += np.bincount(pair_ids, costs * ~is_split, len(max_lengths))
            pair_ids, starts, sizes, splits = (
                array.compress(is_split, -1)
                for array in (pair_ids, starts, sizes, splits)
            )
            starts, sizes = np.hstack((starts, starts + splits)), np.hstack(
                (splits, sizes - splits)
            )
            pair_ids = np.tile(pair_ids, 2)
        return is_similar

    def _cuts(
        self, starts: np.ndarray, sizes: np.ndarray, pending: np.ndarray
    ) -> np.ndarray:
        """Return the left and right offsets of a shared anchor in each ``pending`` segment.

        Offsets are zero for all other segments, and where no anchor is found.
        """
        splits = np.zeros_like(sizes)
        for fraction in ANCHOR_POSITIONS:
            if not len(pending):
                break
            (left_start, right_start), (left_size, right_size) = (
                starts[:, pending],
                sizes[:, pending],
            )
            anchor_offset = (fraction * left_size).astype(np.int64)
            search_radius = (
                np.abs(left_size - right_size)
                + anchor_offset // ANCHOR_LENGTH
                + ANCHOR_LENGTH
            )
            search_start = np.maximum(anchor_offset - search_radius, 0)
            counts = np.maximum(
                np.minimum(anchor_offset + search_radius, right_size - ANCHOR_LENGTH)
                + 1
                - search_start,
                0,
            )
            positions = concat_ranges(right_start + search_start, counts)
            matches = np.flatnonzero(
                self._landmarks.take(positions)
                == np.repeat(self._landmarks[left_start + anchor_offset], counts)
            )
            segments = np.searchsorted(np.cumsum(counts), matches, "right")
            matches = matches[run_start_mask(segments)]
            segments = segments[run_start_mask(segments)]
            splits[:, pending[segments]] = (
                anchor_offset[segments],
                positions[matches] - right_start[segments],
            )
            pending = np.delete(pending, segments)
        return splits


def _landmarks(code_points: np.ndarray) -> np.ndarray:
    """Return a 16-bit hash of the anchor at each position. Collisions are safe: they only raise the alignment cost."""
    hashes, width = code_points.astype(np.uint16), 1
    while width < ANCHOR_LENGTH:
        hashes = (
            hashes[:-width] * np.uint16(pow(int(GOLDEN_GAMMA), width, 2**16))
            + hashes[width:]
        )
        width *= 2
    return hashes


def _common_prefix_lengths(
    code_points: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of offsets in ``starts``, capped at ``limits``."""
    lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits)
    stride = FIRST_STRIDE
    while len(active):
        left, right = sliding_window_view(code_points, stride)[
            starts.take(active, axis=1) + lengths[active]
        ]
        mismatches = left != right
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lengths[active] += np.where(has_mismatch, first_mismatch, stride)
        active = active[~has_mismatch & (lengths[active] < limits[active])]
        stride = min(2 * stride, LONGEST_STRIDE)
    return np.minimum(lengths, limits)
