"""A common interface for reading and writing tables across storage backends."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from plazaflow.errors import MissingColumnsError, MissingTableError, WriteError
from plazaflow.sources.files import Location


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(field: StructField) -> Column:
        source = source_fields.get(field.name.lower())
        if source and (source.name, source.dataType) == (field.name, field.dataType):
            return literal_column(field.name)
        return (
            (literal_column(source.name) if source else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
        )

    return df.select(*map(conform_column, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    typed_df = (
        spark.range(0)
        .select(F.lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
    )
    return typed_df.filter(F.lit(False))


class Table(ABC):
    """Base class for named tables. Reads use the declared ``schema`` if given, otherwise the stored schema."""

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.name = str(name)
        self.schema = schema

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""

    @abstractmethod
    def _load(self, schema: StructType | None) -> DataFrame:
        """Load an existing table with the given schema, defaulting to the stored one."""

    @abstractmethod
    def _save(self, df: DataFrame, mode: str) -> None:
        """Write in ``overwrite`` or ``append`` mode, creating the table if it is missing."""

    def stored_columns(self) -> list[str]:
        """Return the stored column names of an existing table, regardless of its declared schema."""
        return self._load(None).columns

    def stored_schema(self) -> StructType:
        """Return the stored schema, including columns that are present in only part of the data."""
        return self._load(None).schema

    def require(self, columns: Iterable[str] = ()) -> None:
        """Validate that the table exists and stores ``columns``, raising an error that names what is missing."""
        if not self.exists():
            raise MissingTableError(f"table {self.name} does not exist")
        if columns:
            stored_cols = {name.lower() for name in self.stored_columns()}
            if missing_cols := [
                name for name in columns if name.lower() not in stored_cols
            ]:
                raise MissingColumnsError(
                    f"table {self.name} lacks the columns {', '.join(missing_cols)}"
                )

    def read(self, schema: StructType | None = None) -> DataFrame:
        self.require()
        return self._load(schema or self.schema)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with the declared schema if it doesn't exist yet."""
        return (
            self._load(self.schema)
            if self.exists()
            else create_empty_df(self.spark, self.schema)
        )

    def overwrite(self, df: DataFrame) -> None:
        with self._reporting_failure():
            self._save(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        with self._reporting_failure():
            self._save(df, "append")

    @contextmanager
    def _reporting_failure(self) -> Iterator[None]:
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            raise WriteError(f"table {self.name} could not be written") from error


class ParquetTable(Table):
    """A table stored as a Parquet file or a directory of Parquet files."""

    def exists(self) -> bool:
        return Location(self.spark, self.name).exists()

    def stored_schema(self) -> StructType:
        return self.spark.read.parquet(self.name, mergeSchema=True).schema

    def _load(self, schema: StructType | None) -> DataFrame:
        return read_parquet(self.spark, [self.name], schema)

    def _save(self, df: DataFrame, mode: str) -> None:
        df.write.mode(mode).parquet(self.name)


class CrawlTable(ParquetTable):
    """A Parquet table partitioned by ``crawl_id``, so that each crawl can be read or reloaded independently."""

    def _save(self, df: DataFrame, mode: str) -> None:
        df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(
            "crawl_id"
        ).parquet(self.name)

    def replace_crawls(self, df: DataFrame, crawl_ids: Iterable[int]) -> None:
        """Overwrite only the partitions for ``crawl_ids``, emptying any that have no rows in ``df``."""
        crawl_ids = list(crawl_ids)
        df = df.filter(F.col("crawl_id").isin(crawl_ids))
        partition_dirs = Location(self.spark, self.name).children()
        reloaded_ids = {
            crawl_id
            for crawl_id in crawl_ids
            if f"crawl_id={crawl_id}" in partition_dirs
        }
        observation = Observation()
        with self._reporting_failure():
            writer = df.observe(
                observation, F.collect_set("crawl_id").alias("crawls")
            ).write.mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                "crawl_id"
            ).parquet(self.name)
            # Dynamic partition overwrite skips partitions with no new rows, so clear their stale data explicitly.
            for crawl_id in reloaded_ids and reloaded_ids - set(
                observation.get["crawls"]
            ):
                df.drop("crawl_id").limit(0).write.mode("overwrite").parquet(
                    f"{self.name}/crawl_id={crawl_id}"
                )


class CatalogTable(Table):
    """A table in the session catalog, such as ``tolls.revenue``."""

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _load(self, schema: StructType | None) -> DataFrame:
        df = self.spark.table(self.name)
        return conform(df, schema) if schema else df

    def _save(self, df: DataFrame, mode: str) -> None:
        df.write.mode(mode).saveAsTable(self.name)


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType | None
) -> DataFrame:
    """Read Parquet paths. Passing a schema skips schema inference and enforces the column order."""
    if schema is None:
        return spark.read.parquet(*paths)
    df = spark.read.schema(schema).parquet(*paths)
    return df if df.columns == schema.names else df.to(schema.toNullable())
