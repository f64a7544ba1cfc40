"""Versioned Parquet tables with atomic commits.

Each write goes to its own directory and is committed by creating an empty marker file. Committed data is never
renamed or modified, so commits are also atomic on object stores. Each table supports only one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plazaflow.errors import WriteError
from plazaflow.sources.files import Location, OwnFolder
from plazaflow.sources.tables import (
    ParquetTable,
    Table,
    conform,
    create_empty_df,
    read_parquet,
)


class MarkerFileSet:
    """A persistent set of integers, each stored as an empty marker file named after its value."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Location(spark, path)

    def entries(self) -> list[int]:
        return sorted(
            int(name)
            for name in self._folder.children()
            if name.removeprefix("-").isdecimal()
        )

    def __contains__(self, marker_id: int) -> bool:
        return (self._folder / str(marker_id)).exists()

    def record(self, marker_id: int) -> None:
        (self._folder / str(marker_id)).touch()


class SnapshotTable(Table):
    """A table where each write creates a full snapshot, so a new version can be derived from the previous one.

    The last ``keep`` versions written by this instance are retained for in-flight readers. Versions
    written by other runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keep: int = 3,
    ):
        super().__init__(spark, path, schema)
        self._root = Location(spark, path)
        self._versions = MarkerFileSet(spark, f"{path}/_versions")
        self._keep = keep
        self._written: list[OwnFolder] = []

    def exists(self) -> bool:
        return bool(self._versions.entries())

    def _load(self, schema: StructType | None) -> DataFrame:
        return read_parquet(
            self.spark, [f"{self._root.path}/v{self._versions.entries()[-1]}"], schema
        )

    def _save(self, df: DataFrame, mode: str) -> None:
        if mode == "append" and self.exists():
            df = self.read().unionByName(df)
        allocated_versions = [
            int(name[1:])
            for name in self._root.children()
            if name[0] == "v" and name[1:].isdecimal()
        ]
        version = max(allocated_versions, default=0) + 1
        version_dir = self._root.new_folder(f"v{version}")
        df.write.mode("append").parquet(version_dir.path)
        self._versions.record(version)
        self._written.append(version_dir)
        if len(self._written) > self._keep:
            self._written.pop(0).remove()


class BatchLog:
    """An append-only table with one directory per batch, so replaying a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._batches = MarkerFileSet(spark, f"{path}/_batches")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless an earlier attempt already wrote it.

        A fully written but uncommitted directory is reused, since another stream may have read its files.
        """
        if batch_id not in self._batches:
            if not Location(self.spark, f"{self._folder(batch_id)}/_SUCCESS").exists():
                ParquetTable(self.spark, self._folder(batch_id)).overwrite(
                    df.select(*self.schema.names)
                )
            self._batches.record(batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches. Appends never need to read them."""
        paths = [self._folder(batch_id) for batch_id in self._batches.entries()]
        return (
            read_parquet(self.spark, paths, self.schema)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return read_parquet(self.spark, [self._folder(batch_id)], self.schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


class UpsertLog(Table):
    """A merge-on-read table for streaming upserts, whose write cost scales with the changes rather than table size.

    Each batch stores only its changed rows, and readers take the latest row per key. Every ``fold_every`` batches
    are compacted into one segment, every ``fold_every`` segments into a larger one, and so on, which keeps write
    and read amplification logarithmic. The individual batches are retained as a change feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        fold_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._fold_every = fold_every
        self._batches = MarkerFileSet(spark, f"{path}/changes/_batches")

    def upsert(
        self,
        updates_df: DataFrame,
        batch_id: int,
        key_cols: Sequence[str],
        keep: Column | None = None,
    ) -> None:
        """Upsert ``updates_df`` on ``key_cols``. A row that fails ``keep`` is a tombstone that deletes its key.

        Batch IDs must be consecutive, starting at 0.
        """
        if batch_id in self._batches:
            # The batch is already committed, but a streaming aggregation only saves its state if it is evaluated.
            updates_df.write.format("noop").mode("append").save()
            return
        for name in key_cols:
            updates_df = updates_df.withMetadata(name, {"is_key": True})
        metadata_cols = {
            "is_kept": F.lit(True) if keep is None else keep,
            "batch_id": F.lit(batch_id).cast("bigint"),
        }
        ParquetTable(self.spark, self._run(batch_id, 1)).overwrite(
            updates_df.withColumns(metadata_cols)
        )
        num_batches = 1
        while (batch_id + 1) % (num_batches * self._fold_every) == 0:
            segment_paths = [
                self._run(batch_id - index * num_batches, num_batches)
                for index in range(self._fold_every)
            ]
            num_batches *= self._fold_every
            ParquetTable(self.spark, self._run(batch_id, num_batches)).overwrite(
                self._newest(segment_paths)
            )
        self._batches.record(batch_id)

    def exists(self) -> bool:
        return 0 in self._batches

    def _load(self, schema: StructType | None) -> DataFrame:
        segment_paths = []
        last_batch_id = self._batches.entries()[-1]
        while last_batch_id >= 0:
            num_batches = MarkerFileSet(
                self.spark, f"{self.name}/changes/{last_batch_id}"
            ).entries()[-1]
            segment_paths.append(self._run(last_batch_id, num_batches))
            last_batch_id -= num_batches
        current_df = (
            self._newest(segment_paths).filter("is_kept").drop("is_kept", "batch_id")
        )
        return conform(current_df, schema) if schema else current_df

    def _save(self, df: DataFrame, mode: str) -> None:
        raise WriteError(
            f"table {self.name} is kept by a stream, and nothing else may write to it"
        )

    def _newest(self, segment_paths: list[str]) -> DataFrame:
        """Return the latest change per key. Keys are unique within a segment, so there are no hot keys."""
        df = self.spark.read.parquet(*segment_paths)
        key_cols = [field.name for field in df.schema if field.metadata.get("is_key")]
        row_num = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy(F.desc("batch_id"))
        )
        return (
            df.withColumn("_age", row_num).filter(F.col("_age") == 1).drop("_age")
            if len(segment_paths) > 1
            else df
        )

    def _run(self, last_batch_id: int, num_batches: int) -> str:
        """Return the path of the segment that covers ``num_batches`` batches ending at ``last_batch_id``."""
        return f"{self.name}/changes/{last_batch_id}/{num_batches}"
