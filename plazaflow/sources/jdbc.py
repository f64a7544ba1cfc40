"""Tables in a relational database, read and written in parallel over JDBC."""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructType

from plazaflow.errors import JobError, MissingColumnsError, WriteError
from plazaflow.sources.scratch import is_local_mode, materialize, workspace
from plazaflow.sources.tables import Table, conform

# SQLSTATE codes for "no such table" (ODBC and MySQL, PostgreSQL, Derby, DB2, SQL Server) and "database dropped".
_TABLE_NOT_FOUND_SQL_STATES = ("42S02", "42P01", "42X05", "42704", "S0002")
_DATABASE_DROPPED_SQL_STATE = "08006"

MAX_OVERWRITE_ATTEMPTS = 3
# Buckets per histogram. A bucket larger than MAX_BUCKET_FRACTION of the target partition size is subdivided.
HISTOGRAM_BUCKETS = 1_024
MAX_BUCKET_FRACTION = 0.1
# Maximum number of partition keys to try. The search stops early if no partition exceeds twice the target size.
MAX_CANDIDATE_KEYS = 8


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` go to Spark's JDBC source; ``connections`` limits concurrent tasks."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


class HistogramBucket(NamedTuple):
    """The row count for the inclusive key range ``low`` to ``high``. Both bounds occur in the data."""

    low: int
    high: int
    rows: int


class JdbcTable(Table):
    """A database table, read in range partitions of roughly equal row count, one per connection.

    The partition key is the ``split_by`` column, which should be indexed. It defaults to the first integer column
    that gives balanced partitions, falling back to the length of a string column.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType | None = None,
        split_by: str | None = None,
    ):
        super().__init__(spark, name, schema)
        self._connections = database.connections
        self._split_by = split_by
        self._options = {
            "url": database.url,
            "numPartitions": str(database.connections),
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            **database.options,
        }

    def exists(self) -> bool:
        try:
            return bool(self.stored_columns())
        except Py4JJavaError as error:
            if _get_sql_state(
                error
            ) in _TABLE_NOT_FOUND_SQL_STATES or "no such table" in str(
                error.java_exception
            ):
                return False
            raise

    def stored_columns(self) -> list[str]:
        return self.stored_schema().names

    def stored_schema(self) -> StructType:
        return self._reader().load(dbtable=self.name).schema

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return int(self._aggregate("COUNT(*)")[0])

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)

    def _aggregate(self, *aggregates: str) -> Row:
        """Push SQL aggregates down to the database. Spark would otherwise fetch all rows over a single connection."""
        columns = ", ".join(
            f"{aggregate} AS value_{index}"
            for index, aggregate in enumerate(aggregates)
        )
        return self._reader().load(query=f"SELECT {columns} FROM {self.name}").first()

    def _load(self, schema: StructType | None) -> DataFrame:
        candidate_splits = []
        for key in self._keys()[:MAX_CANDIDATE_KEYS]:
            candidate_splits.append(self._split(key))
            if candidate_splits[-1][0] <= 2:
                break
        _, predicates = min(candidate_splits, default=(1, ["1 = 1"]))
        options = {
            name: value for name, value in self._options.items() if name != "url"
        }
        df = self.spark.read.jdbc(
            self._options["url"], self.name, predicates=predicates, properties=options
        )
        return conform(df, schema) if schema else df

    def _keys(self) -> list[str]:
        """Return candidate partition keys as SQL expressions: integer columns first, then string lengths."""
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self._options["url"])
        integer_keys, length_keys = [], []
        for column in self.stored_schema():
            if column.name.lower() == (self._split_by or column.name).lower():
                if (
                    isinstance(column.dataType, IntegralType)
                    or getattr(column.dataType, "scale", None) == 0
                ):
                    integer_keys.append(dialect.quoteIdentifier(column.name))
                elif isinstance(column.dataType, StringType):
                    length_keys.append(
                        f"{{fn LENGTH({dialect.quoteIdentifier(column.name)})}}"
                    )
        if self._split_by and not integer_keys + length_keys:
            raise MissingColumnsError(
                f"table {self.name} has no column {self._split_by} of whole numbers or text"
            )
        return integer_keys + length_keys

    def _split(self, key: str) -> tuple[float, list[str]]:
        """Return the skew (largest partition size / target size) and predicates that cover each row exactly once."""
        row_count, non_null_count, low, high = self._aggregate(
            "COUNT(*)", f"COUNT({key})", f"MIN({key})", f"MAX({key})"
        )
        target_size = max(int(row_count) / self._connections, 1)
        bounds = []
        sizes = [int(row_count - non_null_count)]
        for bucket in self._histogram(
            key,
            HistogramBucket(int(low or 0), int(high or 0), int(non_null_count)),
            MAX_BUCKET_FRACTION * target_size,
        ):
            if (
                sizes[-1]
                and bucket.rows
                and sum(sizes) + bucket.rows / 2 > len(sizes) * target_size
            ):
                bounds.append(bucket.low)
                sizes.append(0)
            sizes[-1] += bucket.rows
        if not bounds:
            return max(sizes) / target_size, ["1 = 1"]
        inner_predicates = (
            f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(bounds)
        )
        return max(sizes) / target_size, [
            f"({key} < {bounds[0]} OR {key} IS NULL)",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def _histogram(
        self, key: str, bucket: HistogramBucket, max_bucket_rows: float
    ) -> Iterator[HistogramBucket]:
        """Subdivide a bucket with one GROUP BY query. Only dense key ranges need further, recursive queries."""
        if bucket.rows <= max_bucket_rows or bucket.low == bucket.high:
            yield bucket
            return
        width = (bucket.high - bucket.low) // HISTOGRAM_BUCKETS + 1
        subquery = (
            f"SELECT {key} AS key_value, FLOOR({key} / {width} - ({bucket.low // width})) AS key_slot "
            f"FROM {self.name} WHERE {key} BETWEEN {bucket.low} AND {bucket.high}"
        )
        aggregates = (
            "MIN(key_value) AS value_0, MAX(key_value) AS value_1, COUNT(*) AS value_2"
        )
        for row in sorted(
            self._reader()
            .load(query=f"SELECT {aggregates} FROM ({subquery}) s GROUP BY key_slot")
            .collect()
        ):
            yield from self._histogram(
                key, HistogramBucket(*map(int, row)), max_bucket_rows
            )

    def _save(self, df: DataFrame, mode: str) -> None:
        """Write the DataFrame and verify the row count.

        The data is materialized first, using the whole cluster, so a failed computation leaves existing rows intact.
        If an executor is lost just after a commit, the task retry duplicates its rows; an overwrite is then retried.
        """
        with workspace(self.spark) as staging_dir:
            df = materialize(df, under=staging_dir)
            expected_count = df.count() + (
                self.count() if mode == "append" and self.exists() else 0
            )
            for _ in range(MAX_OVERWRITE_ATTEMPTS if mode == "overwrite" else 1):
                self._send(df, mode)
                if (actual_count := self.count()) == expected_count:
                    return
        raise WriteError(
            f"table {self.name} holds {actual_count} rows after the write, and should hold {expected_count}"
        )

    def _send(self, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(**self._options, dbtable=self.name).mode(
            mode
        ).save()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit. Requires local mode and opens no port."""
    if not is_local_mode(spark):
        raise JobError(
            "executors cannot see an embedded database; give the address of a shared one"
        )
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:plazaflow_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby signals a successful drop by raising an exception.
            if _get_sql_state(error) != _DATABASE_DROPPED_SQL_STATE:
                raise


def _get_sql_state(error: Py4JJavaError) -> str | None:
    cause = error.java_exception
    while cause is not None and "getSQLState" not in dir(cause):
        cause = cause.getCause()
    return cause and cause.getSQLState()
