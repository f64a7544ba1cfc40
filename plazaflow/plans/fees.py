"""Toll fee analysis: typed rates, state comparisons, changes over time and likely data entry errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazaflow.functions.numbers import money, safe_divide, parse_integer
from plazaflow.operators.joins import join_group_values
from plazaflow.operators.medians import median_of_histogram
from plazaflow.operators.newest import FETCH_ORDER, get_latest_per_key, min_tiebreaker
from plazaflow.operators.ordering import Ordering
from plazaflow.operators.parsing import with_computed
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

FEE_COLUMNS_BY_KIND = {
    "single": "single_fee",
    "return": "return_fee",
    "monthly": "monthly_fee",
    "local": "local_fee",
}
CAR = "Car"


def get_single_trip_fees(fees: DataFrame) -> DataFrame:
    """Return the fee rows that have a vehicle type and a parseable single-trip ``fee``."""
    parsed = with_computed(fees, "fee", money(F.col("single_fee")))
    rows = parsed.select(
        "crawl_id", "plaza_num", "vehicle_type", *FETCH_ORDER, "row_index", "fee"
    )
    return rows.filter(F.col("vehicle_type").isNotNull() & F.col("fee").isNotNull())


def get_car_fees(fees: DataFrame) -> DataFrame:
    """Return the single-trip fees for cars."""
    return get_single_trip_fees(fees).filter(F.col("vehicle_type") == CAR)


def get_latest_fees(parsed_fees: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``fee`` on the latest page per key, using the first row if the page repeats a vehicle type."""
    rows = parsed_fees.select(*keys, *FETCH_ORDER, "row_index", "fee")
    return get_latest_per_key(rows, keys, then_by=[min_tiebreaker("row_index")]).select(
        *keys, "fee"
    )


def build_rate_table(fees: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null fee, with its amount and the equivalent number of single trips."""
    id_columns = ["page_id", "row_index", "plaza_num", "vehicle_type"]
    rates = (
        fees.select(*id_columns, *FEE_COLUMNS_BY_KIND.values())
        .distinct()
        .withColumn("single_amount", money(F.col("single_fee")))
        .withColumnsRenamed(
            {source: kind for kind, source in FEE_COLUMNS_BY_KIND.items()}
        )
        .unpivot(
            [*id_columns, "single_amount"],
            list(FEE_COLUMNS_BY_KIND),
            "fee_kind",
            "fee_text",
        )
        .filter(F.col("fee_text").isNotNull())
        .withColumn("amount", money(F.col("fee_text")))
    )
    single_trips = safe_divide("amount", "single_amount").alias("single_trips")
    return rates.select(
        "page_id",
        "row_index",
        "fee_kind",
        "plaza_num",
        "vehicle_type",
        "fee_text",
        "amount",
        single_trips,
    )


def summarize_fees_by_state(listing: DataFrame, fees: DataFrame) -> DataFrame:
    """Compute summary statistics of current single-trip fees per state and vehicle type."""
    group_keys = ["state_name", "vehicle_type"]
    plaza_states = listing.select(
        F.col("toll_plaza_num").alias("plaza_num"), "state_name"
    ).distinct()
    latest_fees = get_latest_fees(
        get_single_trip_fees(fees), ["plaza_num", "vehicle_type"]
    )
    histogram = materialize(
        latest_fees.join(plaza_states, "plaza_num").groupBy(*group_keys, "fee").count()
    )
    stats = histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("plazas"),
        F.min("fee").alias("min_fee"),
        F.max("fee").alias("max_fee"),
        safe_divide(F.sum(F.col("fee") * F.col("count")), F.sum("count")).alias(
            "mean_fee"
        ),
    )
    medians = median_of_histogram(histogram, group_keys, "fee", "count", "median_fee")
    return stats.join(medians, group_keys).withColumn(
        "median_fee", F.col("median_fee").cast("double")
    )


def detect_fee_revisions(fees: DataFrame) -> DataFrame:
    """Return each single-trip fee that differs from the plaza's previous observation for that vehicle type."""
    series_keys = ["plaza_num", "vehicle_type"]
    first_row_aggs = (
        F.min_by(name, "row_index").alias(name) for name in ("fetched_at", "fee")
    )
    observations = (
        get_single_trip_fees(fees).groupBy(*series_keys, "page_id").agg(*first_row_aggs)
    )
    with_previous = Ordering.fit(fees, series_keys, FETCH_ORDER).look_back(
        observations, last={"old_fee": F.col("fee"), "old_at": F.col("fetched_at")}
    )
    return with_previous.filter(F.col("fee") != F.col("old_fee")).select(
        *series_keys,
        "page_id",
        F.col("fetched_at").alias("seen_at"),
        F.col("old_at").alias("previous_seen_at"),
        "old_fee",
        F.col("fee").alias("new_fee"),
        safe_divide("fee", "old_fee").alias("change_ratio"),
    )


def compute_chained_index(fees: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute a chained Jevons index per vehicle type. Each link is the geometric mean of matched price ratios.

    Only plazas priced in two consecutive crawls contribute to a link, so new and closed plazas don't move the index.
    Partitions of both windows hold at most one row per crawl.
    """
    prices = get_latest_fees(
        get_single_trip_fees(fees).filter(F.col("fee") > 0),
        ["vehicle_type", "plaza_num", "crawl_id"],
    )
    plaza_window = Window.partitionBy("vehicle_type", "plaza_num").orderBy("crawl_id")
    price_changes = prices.withColumns(
        {
            "since": F.lag("crawl_id").over(plaza_window),
            "growth": F.log(safe_divide("fee", F.lag("fee").over(plaza_window))),
        }
    )
    shortest_interval_changes = (
        price_changes.groupBy("vehicle_type", "crawl_id", "since")
        .agg(F.count("*").alias("plazas"), F.avg("growth").alias("growth"))
        .groupBy("vehicle_type", "crawl_id")
        .agg(F.max(F.struct("since", "plazas", "growth")).alias("move"))
    )
    vehicle_window = Window.partitionBy("vehicle_type").orderBy("crawl_id")
    link = F.when(
        F.col("move.since") == F.lag("crawl_id").over(vehicle_window), F.col("move")
    )
    log_growth = F.zeroifnull("link.growth")
    return shortest_interval_changes.withColumn("link", link).select(
        "vehicle_type",
        "crawl_id",
        F.zeroifnull("link.plazas").alias("matched_plazas"),
        F.exp(log_growth).alias("link_ratio"),
        (base * F.exp(F.sum(log_growth).over(vehicle_window))).alias("price_index"),
    )


def detect_fee_outliers(fees: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Return fees more than ``mad_threshold`` median absolute deviations from their crawl and vehicle type's median.

    Both medians are computed from a histogram of plazas per fee, and the comparison uses exact decimals.
    """
    group_keys = ["crawl_id", "vehicle_type"]
    latest_fees = materialize(
        get_latest_fees(get_single_trip_fees(fees), [*group_keys, "plaza_num"])
    )
    histogram = materialize(latest_fees.groupBy(*group_keys, "fee").count())
    abs_deviation = F.abs(F.col("fee") - F.col("median_fee"))
    keys_with_median = [*group_keys, "median_fee"]
    deviation_histogram = materialize(
        join_group_values(
            histogram,
            median_of_histogram(histogram, group_keys, "fee", "count", "median_fee"),
            group_keys,
        )
        .groupBy(*keys_with_median, abs_deviation.alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    group_stats = median_of_histogram(
        deviation_histogram, keys_with_median, "distance", "count", "median_deviation"
    )
    mad = F.col("median_deviation")
    outliers = join_group_values(
        latest_fees, group_stats.filter(mad > 0), group_keys
    ).filter(abs_deviation > mad_threshold * mad)
    return outliers.withColumns(
        {
            name: F.col(name).cast("double")
            for name in ("median_fee", "median_deviation")
        }
    )


def estimate_daily_revenue(revenue: DataFrame, fees: DataFrame) -> DataFrame:
    """Multiply each page's traffic by the latest car fee known when the page was fetched.

    This as-of join unions both sides into one timeline per plaza, with fees first on equal timestamps, and
    forward-fills the fee. Each reading matches at most one fee.
    """
    traffic = parse_integer(F.col("traffic_pcu_day")).alias("traffic")
    readings = revenue.select(
        "plaza_num", *FETCH_ORDER, traffic, F.lit(True).alias("is_reading")
    )
    fees_by_page = get_car_fees(fees).groupBy("plaza_num", *FETCH_ORDER)
    prices = fees_by_page.agg(
        F.min_by("fee", "row_index").alias("fee"), F.lit(False).alias("is_reading")
    )
    timeline = materialize(
        readings.distinct().unionByName(prices, allowMissingColumns=True)
    )
    forward_filled = Ordering.fit(
        timeline, ["plaza_num"], ["fetched_at", "is_reading", "page_id"]
    ).look_back(
        timeline,
        last={
            "fee_page_id": F.when(~F.col("is_reading"), F.col("page_id")),
            "car_fee": F.col("fee"),
        },
    )
    daily_revenue = (
        (F.col("traffic") * F.col("car_fee"))
        .cast("decimal(21,2)")
        .alias("daily_takings")
    )
    return forward_filled.filter("is_reading").select(
        "page_id",
        "plaza_num",
        "fetched_at",
        "traffic",
        "fee_page_id",
        "car_fee",
        daily_revenue,
    )


def state_fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current single-trip fees across states for each vehicle type."""
    data = Dataset(spark, data_dir)
    return summarize_fees_by_state(data.listing.read(), data.fees.read())


def fee_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change of a single-trip fee, with when it was seen and how large it was."""
    return detect_fee_revisions(Dataset(spark, data_dir).fees.read())


def fee_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track toll inflation per vehicle type from crawl to crawl."""
    return compute_chained_index(Dataset(spark, data_dir).fees.read())


def fee_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in single-trip fees across plazas as likely data entry errors."""
    return detect_fee_outliers(Dataset(spark, data_dir).fees.read())


def daily_takings_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily revenue for each reading from its traffic and the car fee as of its fetch time."""
    data = Dataset(spark, data_dir)
    return estimate_daily_revenue(data.revenue.read(), data.fees.read())
