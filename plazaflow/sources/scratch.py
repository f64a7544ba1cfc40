"""Scratch storage in the cluster's shared directory, so that intermediate results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plazaflow.errors import JobError
from plazaflow.settings import overridden
from plazaflow.sources.files import Location, OwnFolder
from plazaflow.sources.tables import ParquetTable, Table, read_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise JobError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _create_unique_folder(spark: SparkSession, label: str) -> OwnFolder:
    return Location(spark, get_shared_folder(spark)).new_folder(
        f"plazaflow-{label}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scratch_dir = _create_unique_folder(spark, label)
    scratch_dir.remove_at_exit()
    return scratch_dir.path


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory in shared storage. It is deleted on exit, so results must not depend on it."""
    work_dir = _create_unique_folder(spark, "work")
    try:
        yield work_dir.path
    finally:
        work_dir.remove()


def create_scratch_table(
    spark: SparkSession, label: str, schema: StructType | None = None
) -> ParquetTable:
    """Return a Parquet table in scratch storage. The table doesn't exist until the first write."""
    return ParquetTable(spark, f"{create_scratch_folder(spark, label)}/rows", schema)


def working_copy(table: Table) -> ParquetTable:
    """Copy a table to scratch storage so that a job can modify the copy."""
    scratch_table = create_scratch_table(table.spark, "copy", table.schema)
    scratch_table.append(table.read())
    return scratch_table


def materialize(
    rows: DataFrame, *partition_by: str, under: str | None = None, compress: bool = True
) -> DataFrame:
    """Write ``rows`` to a scratch table, optionally ``under`` a workspace, and read them back.

    This truncates the lineage. Unlike a checkpoint, the table is columnar and has accurate size statistics, which
    enables column pruning and better join planning downstream. The upstream shuffle files are no longer needed, so
    Spark is told to clean them up immediately. Disable ``compress`` for incompressible data such as hashes.
    """
    spark = rows.sparkSession
    path = f"{under or create_scratch_folder(spark, 'step')}/{uuid.uuid4().hex}"
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.options(
            **({} if compress else UNCOMPRESSED_WRITE_OPTIONS)
        ).partitionBy(*partition_by).parquet(path)
    return read_parquet(spark, [path], rows.schema)
