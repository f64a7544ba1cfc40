"""Access to the raw and processed tables in a data directory by their standard names."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from plazaflow.sources import schemas
from plazaflow.sources.tables import ParquetTable


class Dataset:
    """The tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        def get_table(name: str, schema: StructType) -> ParquetTable:
            return ParquetTable(spark, f"{data_dir}/{name}.parquet", schema)

        self.crawl_runs = get_table("crawl_runs", schemas.CRAWL_RUNS)
        self.responses = get_table("listing_responses", schemas.RESPONSES)
        self.pages = get_table("plaza_pages", schemas.PAGES)
        self.listing = get_table("toll_summary", schemas.LISTING)
        self.revenue = get_table("toll_revenue", schemas.REVENUE)
        self.fees = get_table("toll_fees", schemas.FEES)
        self.merged = get_table("toll_merged", schemas.MERGED)
