"""Shared helpers for starting streaming queries and processing their micro-batches."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plazaflow.errors import JobError, MissingTableError
from plazaflow.settings import overridden
from plazaflow.sources.files import Location
from plazaflow.sources.scratch import (
    is_local_mode,
    materialize,
    create_scratch_folder,
    workspace,
)
from plazaflow.sources.tables import ParquetTable
from plazaflow.sources.versioned import UpsertLog

CHECKPOINT, CURRENT = "checkpoint", "current"
BATCH_BYTES_PER_CORE = 512 * 2**20

# Keep state on disk rather than on the heap and use changelog checkpointing, unless the session overrides these.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings: ``every`` is a processing-time interval such as "1 minute"; the default is available-now.

    ``batch_bytes`` limits the bytes read from each source per batch; remaining files are read by later batches.
    """

    every: str | None = None
    batch_bytes: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, path: str, schema: StructType, trigger: Pace
) -> DataFrame:
    """Read a folder of parquet files, or a single file, as a streaming DataFrame."""
    source = Location(spark, path)
    if not source.exists():
        raise MissingTableError(f"table {path} does not exist")
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=trigger.batch_bytes
        or spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE,
        # Use partition discovery only for schema columns; otherwise read recursively (e.g. another stream's batches).
        recursiveFileLookup=not any(
            child.split("=")[0] in schema.names for child in source.children()
        ),
    )
    # The file source only accepts folders and globs, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        re.sub(r"[^/]+\Z", r"{\g<0>}", source.path) if source.is_file() else source.path
    )


def start(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger: Pace,
    output_mode: str,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from the checkpoint in ``folder``."""
    spark = df.sparkSession
    entries = Location(spark, folder).children()
    if entries and CHECKPOINT not in entries:
        raise JobError(
            f"{folder} holds files but no checkpoint; batch numbers would start again and collide"
        )
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/{CHECKPOINT}"
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    with overridden(spark, _get_state_store_defaults(spark)):
        return writer.foreachBatch(process_batch).start()


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the configs that the session has not set. A query copies them at startup."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        # Each shuffle partition gets its own state store, and AQE cannot coalesce them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def start_append_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger: Pace,
) -> StreamingQuery:
    """Pass each batch of new rows to ``write_batch``, evaluating it exactly once as stateful operators require."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(df.sparkSession) as scratch_dir:
            materialize(batch_df, under=scratch_dir)
            # Read back in the outer session: the stream's session has AQE disabled, so it cannot split a skewed join.
            write_batch(
                df.sparkSession.read.schema(df.schema).parquet(
                    scratch_dir, recursiveFileLookup=True
                ),
                batch_id,
            )

    return start(df, process_batch, folder, trigger, "append")


def start_upsert_stream(
    df: DataFrame,
    key_columns: Sequence[str],
    folder: str,
    trigger: Pace,
    keep: Column | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``current`` under ``folder``, removing rows that don't satisfy ``keep``."""
    table = UpsertLog(df.sparkSession, f"{folder}/{CURRENT}")
    return start(
        df,
        lambda updates, batch_id: table.upsert(updates, batch_id, key_columns, keep),
        folder,
        trigger,
        "update",
    )


def run_available_now(
    job: Callable[[SparkSession, str, str], StreamingQuery], source: ParquetTable
) -> DataFrame:
    """Run a streaming job on all available data in a scratch folder and return its output table."""
    folder = create_scratch_folder(source.spark, "stream")
    job(source.spark, source.name, folder).awaitTermination()
    return UpsertLog(source.spark, f"{folder}/{CURRENT}").read()
