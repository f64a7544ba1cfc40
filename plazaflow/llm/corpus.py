"""Corpus table readers, plus helpers for document keys, deduplication and collision-free temporary columns."""

import os
from functools import partialmethod
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazaflow.errors import JobError
from plazaflow.sources.tables import ParquetTable

MAX_ID = 2**63 - 1
DOC_TYPE = "struct<id: bigint, hash: bigint>"


class Corpus:
    """Reader for the tables in a corpus directory, each a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return ParquetTable(self.spark, f"{self.data_dir}/{name}.parquet").read()

    documents = partialmethod(table, "documents")
    labels = partialmethod(table, "labels")
    benchmark = partialmethod(table, "benchmark")
    pages = partialmethod(table, "pages")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise JobError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir) / filename


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def doc_key_fields() -> tuple[Column, Column]:
    """Return the two fields of ``doc_key``. Spark sorts, groups and joins on them faster than on the struct."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID)), F.xxhash64(
        "doc_id", "text"
    )


def doc_key() -> Column:
    """Return a key that identifies and sorts documents despite null or duplicate ids: id (nulls last), text hash."""
    # Cast to the stored type up front, since a cast at join time would cost another shuffle of the texts.
    return F.struct(*doc_key_fields()).cast(DOC_TYPE)


def deduplicate_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep one arbitrary row per key. Rows are partially deduplicated before the shuffle."""
    row_number_col = unique_column_name(df, "copy")
    ranked_df = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols)),
    )
    return ranked_df.filter(F.col(row_number_col) == 1).drop(row_number_col)


def deduplicate_with_doc_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Add ``doc_key`` as the column ``key_col`` and deduplicate on it."""
    return deduplicate_by_key(docs.withColumn(key_col, doc_key()), key_col)
