"""In-memory representation of line occurrences, and their shuffle format, which packs many occurrences per row."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from plazaflow.llm.arrays import (
    get_byte_buffers,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    to_binary_array,
)
from plazaflow.llm.line_bands import BINS
from plazaflow.llm.parcels import partition_by_shard

FINGERPRINT_LONGS = 3
# ``leads`` is true until an earlier occurrence with the same line hash (``name``) is found. Duplicates need no sketches.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8", FINGERPRINT_LONGS),
        ("name", "<i8"),
        ("id", "<i8"),
        ("hash", "<i8"),
        ("line", "<i4"),
        ("bytes", "<i4"),
        ("sketches", "u1"),
        ("leads", "?"),
    ]
)
SORT_KEYS = ("name", "id", "hash", "line")
PACKED_OCCURRENCES_SCHEMA = "shard bigint, facts binary, sketches binary"


def find_first_occurrences(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct occurrence, and whether it is still the first known for its line hash.

    An occurrence is returned once even if its document appears more than once in the input.
    """
    order = np.argsort(records["name"])
    is_run_start = run_start_mask(records["name"][order])
    tied_indices = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    keys = np.array([records[field][order[tied_indices]] for field in SORT_KEYS])
    tie_order = np.lexsort(keys[::-1])
    is_distinct = np.ones(len(order), bool)
    order[tied_indices] = order[tied_indices[tie_order]]
    is_distinct[tied_indices] = np.logical_or.reduce(
        [run_start_mask(key[tie_order]) for key in keys]
    )
    return order[is_distinct], (is_run_start & records["leads"][order])[is_distinct]


class Occurrences(NamedTuple):
    """One record per occurrence in ``facts``, with each record's sketch rows in the same order in ``sketches``."""

    facts: np.ndarray
    sketches: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable[Self]) -> Self:
        records, sketches = zip(*chunks, strict=True)
        return cls(
            np.concatenate([chunk.view(np.uint8) for chunk in records]).view(
                OCCURRENCE_DTYPE
            ),
            np.concatenate(sketches),
        )

    @classmethod
    def unpacked(cls, packed_rows: pa.Table) -> Self:
        records, sketches = (
            get_byte_buffers(packed_rows[name].combine_chunks())[0]
            for name in cls._fields
        )
        return cls(records.view(OCCURRENCE_DTYPE), sketches.reshape(-1, BINS))

    @property
    def nbytes(self) -> int:
        return self.facts.nbytes + self.sketches.nbytes

    def take(self, indices: np.ndarray, is_first: np.ndarray) -> Self:
        """Select the occurrences at ``indices``, keeping sketches only where ``is_first`` is true.

        ``is_first`` replaces the ``leads`` flag and must be false for occurrences already marked as duplicates.
        """
        records = self.facts.take(indices)
        records["leads"] = is_first
        records["sketches"] *= is_first
        sketch_indices = concat_ranges(
            counts_to_offsets(self.facts["sketches"])[indices], records["sketches"]
        )
        return Occurrences(records, self.sketches.take(sketch_indices, axis=0))

    def parcels(self, num_shards: int) -> pa.RecordBatch:
        """Pack a row per shard, partitioning first occurrences by line hash and duplicates by location to avoid skew."""
        indices, is_first = find_first_occurrences(self.facts)
        location_hashes = mix64(
            (self.facts["hash"] + self.facts["line"])[indices].view(np.uint64)
        ).view(np.int64)
        shard_ids, order, offsets = partition_by_shard(
            np.where(is_first, self.facts["name"][indices], location_hashes), num_shards
        )
        records, sketches = self.take(indices[order], is_first[order])
        return pa.record_batch(
            {
                "shard": shard_ids,
                "facts": to_binary_array(
                    records.view(np.uint8).reshape(-1, OCCURRENCE_DTYPE.itemsize),
                    offsets,
                ),
                "sketches": to_binary_array(
                    sketches, counts_to_offsets(records["sketches"])[offsets]
                ),
            }
        )
