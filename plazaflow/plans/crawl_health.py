"""Health checks for crawls and loads: coverage, partially loaded pages and plazas due for a refetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions.numbers import safe_divide
from plazaflow.operators.joins import join_group_values
from plazaflow.operators.ordering import with_row_number
from plazaflow.plans.listing import extract_listing_observations
from plazaflow.plans.merge import finished_crawls
from plazaflow.plans.pages import validate_pages
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize


def coverage(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the listed plazas that were fetched, accepted and matched to the listing by name, per crawl and state."""
    plaza_keys = ["crawl_id", "plaza_num"]
    accepted_name = F.when(F.col("reason").isNull(), F.col("plaza_name")).alias("name")
    fetches = materialize(
        validate_pages(pages).select(*plaza_keys, accepted_name).distinct()
    )
    entries = extract_listing_observations(responses).select(
        "crawl_id",
        "state_name",
        F.col("toll_plaza_num").alias("plaza_num"),
        F.col("toll_plaza_name").alias("name"),
    )
    listed = (
        entries.distinct()
        .join(
            fetches.withColumn("is_matched", F.lit(True)), [*plaza_keys, "name"], "left"
        )
        .groupBy(*plaza_keys, "state_name")
        .agg(F.bool_or("is_matched").alias("is_matched"))
    )
    fetched = fetches.groupBy(*plaza_keys).agg(
        (F.count("name") > 0).alias("is_accepted")
    )
    return (
        join_group_values(listed, fetched, plaza_keys, "left")
        .groupBy("crawl_id", "state_name")
        .agg(
            F.count("*").alias("listed"),
            F.count("is_accepted").alias("fetched"),
            F.count_if("is_accepted").alias("accepted"),
            F.count_if("is_matched").alias("matched"),
        )
        .withColumn("coverage", safe_divide("matched", "listed"))
    )


def reconcile_pages(revenue: DataFrame, fees: DataFrame) -> DataFrame:
    """Return the pages that are missing from one of the two tables or duplicated in either."""
    revenue_counts = revenue.groupBy("page_id").agg(
        F.min("plaza_num").alias("revenue_plaza"), F.count("*").alias("revenue_rows")
    )
    # Count distinct row indexes with 64-bit bitmaps, so a page's rows are pre-aggregated before the shuffle.
    bucket = F.shiftright("row_index", 6)
    bit_mask = F.expr("shiftleft(1L, int(row_index & 63))")
    bitmaps = fees.groupBy("page_id", bucket).agg(
        F.min("plaza_num").alias("plaza_num"),
        F.count("*").alias("rows"),
        F.bit_or(bit_mask).alias("indexes"),
    )
    fee_counts = bitmaps.groupBy("page_id").agg(
        F.min("plaza_num").alias("fee_plaza"),
        F.sum("rows").alias("fee_rows"),
        F.sum(F.bit_count("indexes")).alias("distinct_fee_rows"),
    )
    count_columns = ["revenue_rows", "fee_rows", "distinct_fee_rows"]
    revenue_rows, fee_rows, distinct_fee_rows = map(F.col, count_columns)
    problem = (
        F.when(revenue_rows == 0, "no_revenue")
        .when(fee_rows == 0, "no_fees")
        .when((revenue_rows > 1) | (fee_rows > distinct_fee_rows), "doubled")
    )
    plaza_num = F.coalesce("revenue_plaza", "fee_plaza").alias("plaza_num")
    return (
        revenue_counts.join(fee_counts, "page_id", "full")
        .fillna(0, count_columns)
        .select("page_id", plaza_num, *count_columns, problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def find_overdue_plazas(
    crawl_runs: DataFrame, listing: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Return the listed plazas missed by finished crawls since their last load, ranked by most crawls missed."""
    latest_loads = revenue.groupBy(F.col("plaza_num").alias("toll_plaza_num")).agg(
        F.max("crawl_id").alias("last_crawl_id"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    finished_ids = F.lit(finished_crawls(crawl_runs, revenue)).cast("array<bigint>")
    last_crawl = F.col("last_crawl_id")
    missed_count = F.array_size(
        F.filter(
            finished_ids, lambda crawl_id: last_crawl.isNull() | (crawl_id > last_crawl)
        )
    )
    overdue = (
        listing.select("toll_plaza_num")
        .distinct()
        .join(latest_loads, "toll_plaza_num", "left")
        .withColumn("missed_crawls", missed_count.cast("bigint"))
        .filter(F.col("missed_crawls") > 0)
        .withColumn("patience", -F.col("missed_crawls"))
    )
    return with_row_number(
        materialize(overdue), ["patience", "toll_plaza_num"], "queue_pos"
    ).drop("patience")


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per crawl and state how many listed plazas were fetched, passed validation and match on the join keys."""
    data = Dataset(spark, data_dir)
    return coverage(data.responses.read(), data.pages.read())


def half_loaded_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fee and revenue tables to find partially loaded or duplicated pages."""
    data = Dataset(spark, data_dir)
    return reconcile_pages(data.revenue.read(), data.fees.read())
