"""Track each plaza's revenue, traffic and terms across crawls.

Most reports first deduplicate to one reading per plaza and crawl. This bounds each window partition by the number
of crawls, however often the plaza was fetched.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazaflow.functions.dates import DATE_TOKEN, days_between, site_date
from plazaflow.functions.numbers import money, safe_divide, parse_integer
from plazaflow.functions.plazas import normalize_operation_type
from plazaflow.functions.text import is_full_match
from plazaflow.operators.newest import FETCH_ORDER, get_latest_per_key
from plazaflow.operators.ordering import Ordering
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

TERMS_COLUMNS = ("plaza_name", "operation_type", "concessionaire", "fee_rule")
PERIOD_SEPARATOR = " to "


def parse_numeric_readings(
    revenue: DataFrame, metric_columns: Mapping[str, str]
) -> DataFrame:
    """Parse ``metric_columns`` (output name to source column) as integers, dropping rows where any fails to parse."""
    parsed_columns = (
        parse_integer(F.col(source)).alias(name)
        for name, source in metric_columns.items()
    )
    return revenue.select(
        "plaza_num", "crawl_id", *FETCH_ORDER, *parsed_columns
    ).dropna(subset=list(metric_columns))


def get_latest_readings_per_crawl(
    revenue: DataFrame, metric_columns: Mapping[str, str]
) -> DataFrame:
    """Return the latest ``parse_numeric_readings`` row for each plaza and crawl."""
    return get_latest_per_key(
        parse_numeric_readings(revenue, metric_columns), ["plaza_num", "crawl_id"]
    )


def _plaza_crawl_window():
    return Window.partitionBy("plaza_num").orderBy("crawl_id")


def compute_revenue_increments(revenue: DataFrame) -> DataFrame:
    """Compute revenue earned between a plaza's consecutive readings. The daily rate is null if the total decreased."""
    readings = get_latest_readings_per_crawl(
        revenue, {"revenue_cr": "cumulative_toll_revenue_cr"}
    )
    with_previous = readings.withColumn(
        "before",
        F.lag(F.struct("crawl_id", "fetched_at", "revenue_cr")).over(
            _plaza_crawl_window()
        ),
    )
    increment = F.col("revenue_cr") - F.col("before.revenue_cr")
    elapsed_days = days_between(F.col("before.fetched_at"), F.col("fetched_at"))
    return with_previous.filter(F.col("before").isNotNull()).select(
        "plaza_num",
        "crawl_id",
        F.col("before.crawl_id").alias("previous_crawl_id"),
        "revenue_cr",
        increment.alias("increment_cr"),
        (increment < 0).alias("has_fallen"),
        elapsed_days.alias("elapsed_days"),
        F.when(
            (increment >= 0) & (elapsed_days > 0), safe_divide(increment, elapsed_days)
        ).alias("revenue_per_day"),
    )


def compute_capital_recovery(revenue: DataFrame) -> DataFrame:
    """Compute each plaza's latest ratio of revenue to capital cost, and when it was first seen to break even."""
    cost = F.col("cost_cr")
    cumulative_revenue = F.col("revenue_cr")
    valid_readings = revenue.select(
        "plaza_num",
        *FETCH_ORDER,
        "operation_type",
        money(F.col("capital_cost_cr")).alias("cost_cr"),
        parse_integer(F.col("cumulative_toll_revenue_cr")).alias("revenue_cr"),
    ).filter((cost > 0) & cumulative_revenue.isNotNull())
    first_recovered = F.min(F.when(cumulative_revenue >= cost, F.col("fetched_at")))
    return get_latest_per_key(
        valid_readings, ["plaza_num"], first_recovered_at=first_recovered
    ).select(
        "plaza_num",
        "operation_type",
        cost,
        cumulative_revenue,
        safe_divide(cumulative_revenue, cost).alias("recovery_ratio"),
        "first_recovered_at",
    )


def find_shortfall_streaks(revenue: DataFrame, min_readings: int = 3) -> DataFrame:
    """Find streaks of at least ``min_readings`` consecutive readings with traffic below target."""
    readings = get_latest_readings_per_crawl(
        revenue, {"traffic": "traffic_pcu_day", "target": "target_traffic_pcu_day"}
    )
    shortfall = F.col("target") - F.col("traffic")
    # Gaps and islands: readings in the same streak share the same running count of met targets.
    with_streak_keys = readings.withColumns(
        {
            "targets_met": F.count_if(shortfall <= 0).over(_plaza_crawl_window()),
            "is_last": F.lead("crawl_id").over(_plaza_crawl_window()).isNull(),
        }
    )
    streaks = (
        with_streak_keys.filter(shortfall > 0)
        .groupBy("plaza_num", "targets_met")
        .agg(
            F.min("crawl_id").alias("first_crawl_id"),
            F.max("crawl_id").alias("last_crawl_id"),
            F.count("*").alias("readings"),
            F.max(shortfall).alias("worst_shortfall"),
            safe_divide(F.sum("traffic"), F.sum("target")).alias("attainment"),
            F.bool_or("is_last").alias("is_ongoing"),
        )
    )
    return streaks.filter(F.col("readings") >= min_readings).drop("targets_met")


def forecast_revenue(
    revenue: DataFrame, days_ahead: int = 365, min_readings: int = 3
) -> DataFrame:
    """Fit a least-squares line to each plaza's readings and extrapolate ``days_ahead`` past the latest one."""
    readings = get_latest_readings_per_crawl(
        revenue, {"value": "cumulative_toll_revenue_cr"}
    )
    # Measure days from the plaza's latest reading for numerical stability when readings are close together.
    day_offset = days_between(
        F.max("fetched_at").over(Window.partitionBy("plaza_num")), F.col("fetched_at")
    )
    slope = safe_divide(F.covar_pop("value", "day"), F.var_pop("day"))
    trends = (
        readings.withColumn("day", day_offset)
        .groupBy("plaza_num")
        .agg(
            F.count("*").alias("readings"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.when(F.min("value") == F.max("value"), 0.0)
            .otherwise(slope)
            .alias("slope_per_day"),
            F.avg("value").alias("mean_value"),
            F.avg("day").alias("mean_day"),
        )
        .filter((F.col("readings") >= min_readings) & (F.col("mean_day") < 0))
    )
    forecast = F.col("mean_value") + F.col("slope_per_day") * (
        days_ahead - F.col("mean_day")
    )
    return trends.withColumn("forecast_cr", forecast).drop("mean_value", "mean_day")


def _extract_period_tokens() -> Column:
    """Return the two date tokens of a concession period, or null for any other format, such as ``20 Years``."""
    period = F.col("concessions_period")
    return F.when(
        is_full_match(period, DATE_TOKEN + PERIOD_SEPARATOR + DATE_TOKEN),
        F.split(period, PERIOD_SEPARATOR),
    )


def parse_date_columns(revenue: DataFrame) -> DataFrame:
    """Parse each page's date strings, and count the non-null values that are not a valid date or period."""
    source_columns = {
        "fee_notified_on": "date_of_fee_notification",
        "opened_on": "commercial_operation_data",
        "concession_start": "concessions_period",
    }
    pages = revenue.select("page_id", "plaza_num", *source_columns.values()).distinct()
    parsed = pages.withColumn("tokens", _extract_period_tokens()).withColumns(
        {
            "fee_notified_on": site_date(F.col("date_of_fee_notification")),
            "opened_on": site_date(F.col("commercial_operation_data")),
            "start": site_date(F.get("tokens", 0)),
            "end": site_date(F.get("tokens", 1)),
        }
    )
    is_valid_period = F.col("start") <= F.col("end")
    validated = parsed.withColumns(
        {
            f"concession_{bound}": F.when(is_valid_period, F.col(bound))
            for bound in ("start", "end")
        }
    )
    invalid_count = sum(
        (F.col(source).isNotNull() & F.col(name).isNull()).cast("int")
        for name, source in source_columns.items()
    )
    return validated.select(
        "page_id",
        "plaza_num",
        *source_columns,
        "concession_end",
        invalid_count.alias("unreadable"),
    )


def build_concession_calendar(revenue: DataFrame) -> DataFrame:
    """Count active, starting and ending concessions per year and operation type, using each plaza's latest page."""
    fetches = revenue.select(
        "plaza_num", *FETCH_ORDER, "operation_type", "concessions_period"
    )
    latest = get_latest_per_key(fetches, ["plaza_num"])
    years = F.transform(
        _extract_period_tokens(), lambda token: F.substring(token, -4, 4).cast("int")
    )
    period_counts = latest.groupBy(
        normalize_operation_type(F.col("operation_type")).alias("operation_type"),
        years.alias("years"),
    ).count()
    year = F.col("calendar_year")
    start_year = F.get("years", 0)
    end_year = F.get("years", 1)
    count = F.col("count")
    return (
        period_counts.filter(start_year <= end_year)
        .withColumn("calendar_year", F.explode(F.sequence(start_year, end_year)))
        .groupBy(year, "operation_type")
        .agg(
            F.sum(count).alias("running_count"),
            F.sum(F.when(year == start_year, count).otherwise(0)).alias(
                "starting_count"
            ),
            F.sum(F.when(year == end_year, count).otherwise(0)).alias("ending_count"),
        )
    )


def build_terms_history(revenue: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each plaza's ``TERMS_COLUMNS``, with each version valid until the next starts.

    This uses every page rather than one per crawl, so a plaza's pages are processed in blocks. The first pass finds
    the version boundaries. In the second, each boundary closes the version opened by the previous boundary.
    """
    pages = (
        revenue.select("plaza_num", *FETCH_ORDER, *TERMS_COLUMNS)
        .distinct()
        .withColumn("terms", F.struct(*TERMS_COLUMNS))
    )
    with_previous = Ordering.fit(revenue, ["plaza_num"], FETCH_ORDER).look_back(
        pages.drop(*TERMS_COLUMNS),
        last={"terms_before": F.col("terms")},
        total={"pages_before": F.lit(1)},
    )
    version_starts = with_previous.filter(
        ~F.col("terms").eqNullSafe(F.col("terms_before"))
    ).drop("page_id", "terms_before")
    end_sentinels = pages.groupBy("plaza_num").agg(F.count("*").alias("pages_before"))
    boundaries = materialize(
        version_starts.unionByName(end_sentinels, allowMissingColumns=True)
    )
    versions = Ordering.fit(boundaries, ["plaza_num"], ["pages_before"]).look_back(
        boundaries,
        last={"start": F.struct("terms", "fetched_at", "pages_before")},
        total={"version_no": F.lit(1)},
    )
    return versions.filter(F.col("version_no") > 0).select(
        "plaza_num",
        F.col("version_no").cast("int"),
        "start.terms.*",
        F.col("start.fetched_at").alias("valid_from"),
        F.col("fetched_at").alias("valid_to"),
        (F.col("pages_before") - F.col("start.pages_before")).alias("pages"),
    )


def plaza_revenue_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative revenue to increments between crawls, and flag decreases."""
    return compute_revenue_increments(Dataset(spark, data_dir).revenue.read())


def capital_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of its capital cost that each plaza has recovered, and when it first broke even."""
    return compute_capital_recovery(Dataset(spark, data_dir).revenue.read())


def traffic_shortfall_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plazas whose traffic stayed below target for three or more consecutive readings."""
    return find_shortfall_streaks(Dataset(spark, data_dir).revenue.read())


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each plaza's cumulative revenue one year ahead from its own trend."""
    return forecast_revenue(Dataset(spark, data_dir).revenue.read())


def revenue_typed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the revenue table's date strings into dates, and count parse failures."""
    return parse_date_columns(Dataset(spark, data_dir).revenue.read())


def concessions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active, starting and expiring concessions in each year, by operation type."""
    return build_concession_calendar(Dataset(spark, data_dir).revenue.read())
