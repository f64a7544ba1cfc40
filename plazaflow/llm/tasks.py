"""Run vectorized text operations inside Spark tasks, in batches of bounded size."""

import gc
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.llm.arrays import counts_to_offsets, row_slices, run_start_mask

# Bytes of text per slice, small enough for the intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Buffer narrow rows up to this size to amortize the per-call overhead of array operations.
GROUPED_BYTES = 1 << 21

Tool = TypeVar("Tool")


class WorkerResource(Generic[Tool]):
    """A resource that each Python worker builds lazily from broadcast data and reuses across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Tool], *data: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Tool:
        cache = self._shared.value
        if "tool" not in cache:
            cache["tool"] = self._build(*cache["data"])
        return cache["tool"]

    def release(self) -> None:
        """Destroy the broadcast variable. Only call this once nothing that uses the resource will run again."""
        self._shared.destroy()


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of at most ``size`` bytes each. Texts are never split; an oversized text gets its own slice."""
    return row_slices(counts_to_offsets(pc.binary_length(texts).to_numpy() + 1), size)


def _iter_with_memory_release(batches: Iterator) -> Iterator:
    """Yield batches, releasing unused Arrow memory after each one.

    Otherwise Arrow's memory pool would retain it while the worker is reused for later stages.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def exclude_loaded_modules_from_gc() -> None:
    """Exclude the objects a worker has loaded so far from the full garbage collection that runs after each task.

    That collection takes longer than a short task. Objects are frozen only once per worker, so later garbage is still
    collected.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF, treating nulls as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_with_memory_release(batches):
            for row_slice in text_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    # Mark the UDF nondeterministic so that Spark does not evaluate it twice when filtering on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        text_or_empty()
    )


def text_batches(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones using ``text_slices``. The ``text`` column must not contain nulls."""
    for batch in _iter_with_memory_release(batches):
        for row_slice in text_slices(batch["text"], size):
            yield batch[row_slice]


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to record batches with ``mapInArrow``, after replacing null ``text`` with an empty string."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, text_batches(batches))

    return df.withColumn("text", text_or_empty()).mapInArrow(process_batches, schema)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str, size: int = GROUPED_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by numeric ``keys`` so no group spans batches, yielding each batch with its group offsets."""

    def concat_and_find_groups(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(parts)
        return rows, np.flatnonzero(
            np.logical_or.reduce([run_start_mask(rows[key].to_numpy()) for key in keys])
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= size:
            batch, group_starts = concat_and_find_groups(buffered)
            buffered = [batch[group_starts[-1] :]]
            if len(group_starts) > 1:
                yield batch[: group_starts[-1]], group_starts
    if buffered:
        batch, group_starts = concat_and_find_groups(buffered)
        yield batch, np.append(group_starts, len(batch))
