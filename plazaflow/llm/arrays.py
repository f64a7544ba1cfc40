"""Helpers for task-local ragged arrays, stored as flat ``values`` and ``offsets`` (each row's start, plus the end)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Masks that keep the lowest 0 to 8 bytes of a 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# 2**64 divided by the golden ratio, an odd multiplier that mixes bits well.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(
        np.cumulative_sum(values, dtype=dtype, include_initial=True)[offsets]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def row_slices(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield row slices containing at most ``batch_size`` values. A row over the limit gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + batch_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_range_pairs(
    starts: np.ndarray, stops: np.ndarray, batch_size: int = 1 << 14
) -> Iterator[np.ndarray]:
    """Yield all ``(i, j)`` with ``starts[i] <= j < stops[i]``, as ``(2, n)`` arrays of about ``batch_size`` pairs."""
    counts = stops - starts
    for batch in row_slices(counts_to_offsets(counts), batch_size):
        yield np.array(
            [
                np.repeat(np.arange(batch.start, batch.stop), counts[batch]),
                concat_ranges(starts[batch], counts[batch]),
            ]
        )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the edges ``(left, right)`` using vectorized union-find.

    Both ``roots`` and the result map each index to the smallest index in its component.
    """
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    matrix: np.ndarray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    """Pack each matrix row, or each range of rows between ``offsets``, into one Arrow binary value."""
    offsets = np.arange(len(matrix) + 1) if offsets is None else offsets
    byte_offsets = pa.array(
        offsets * matrix.itemsize * matrix.shape[1], pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(matrix.ravel())],
    )


def list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return the row offsets into ``list_array.flatten()``."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def get_byte_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 64-bit word starting at each byte offset, up to eight bytes past the end."""
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
