"""Helpers for building small test inputs and comparing results regardless of row order."""

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plazaflow.sources import schemas

TABLE_SCHEMAS = {
    "crawl_runs": schemas.CRAWL_RUNS,
    "listing_responses": schemas.RESPONSES,
    "plaza_pages": schemas.PAGES,
    "toll_summary": schemas.LISTING,
    "toll_revenue": schemas.REVENUE,
    "toll_fees": schemas.FEES,
    "toll_merged": schemas.MERGED,
}
START_TIME = datetime(2023, 1, 1)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of 2023."""
    return START_TIME + timedelta(**offset)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(path: Path, schema: StructType, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all dataset tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(statement))


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert rows to tuples, sorted in an order that depends only on their values."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.5f}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, types and rows match."""
    table = actual.toArrow()
    assert (
        table.column_names == expected.column_names
    ), f"got {table.column_names}, expected {expected.column_names}"
    assert (
        table.schema.types == expected.schema.types
    ), f"got {table.schema.types}, expected {expected.schema.types}"
    assert_same_rows(table, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text: the final plan if ``df`` was collected, otherwise the initial plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]
