"""Resolve user-supplied table addresses to ``Table`` instances."""

from urllib.parse import parse_qsl

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from plazaflow.errors import JobError
from plazaflow.sources.jdbc import Database, JdbcTable
from plazaflow.sources.tables import CatalogTable, ParquetTable, Table
from plazaflow.sources.versioned import SnapshotTable, UpsertLog

TableAddress = str | Table


def open_table(
    spark: SparkSession, address: TableAddress, schema: StructType | None = None
) -> Table:
    """Open ``jdbc:<url>#<table>`` over JDBC, a path with a slash as Parquet, and any other name as a catalog table.

    A JDBC table name may be followed by ``?split=<column>&connections=<number>``. A directory that contains
    versioned snapshots or a stream's upsert log is read at its latest state.
    """
    if isinstance(address, Table):
        return address
    address = str(address)
    if address.startswith("jdbc:"):
        url, separator, table_name = address.rpartition("#")
        if not separator:
            raise JobError("a database table is written as jdbc:<url>#<table>")
        table_name, _, query_string = table_name.partition("?")
        options = dict(parse_qsl(query_string))
        database = Database(
            url, connections=int(options.get("connections", Database.connections))
        )
        return JdbcTable(spark, database, table_name, schema, options.get("split"))
    if "/" not in address:
        return CatalogTable(spark, address, schema)
    candidates = SnapshotTable(spark, address, schema), UpsertLog(
        spark, address, schema
    )
    return next(
        (table for table in candidates if table.exists()),
        ParquetTable(spark, address, schema),
    )
