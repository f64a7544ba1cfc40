"""State-level reports on the merged table. Unlike the insights, they count each plaza once, not once per fetch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazaflow.functions.dates import epoch_seconds, month_start
from plazaflow.functions.numbers import safe_divide
from plazaflow.operators.joins import join_group_values
from plazaflow.operators.medians import median_of_histogram
from plazaflow.operators.newest import (
    FETCH_ORDER,
    get_latest_page_rows,
    get_latest_per_key,
)
from plazaflow.plans.insights import FIGURES, figures
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

SUBTOTAL_COLUMNS = ("state_name", "operation_type", "nh_no")
SUBTOTAL_LEVELS = {
    "state_type": ("state_name", "operation_type"),
    "state": ("state_name",),
    "type": ("operation_type",),
    "highway": ("nh_no",),
    "total": (),
}
REVENUE_COLUMN = "cumulative_toll_revenue"


def get_current_rows(merged_df: DataFrame) -> DataFrame:
    """Return the distinct rows of each plaza's latest page. A plaza with multiple listings has multiple rows."""
    return get_latest_page_rows(merged_df, "plaza_num")


def compute_subtotals(merged_df: DataFrame) -> DataFrame:
    """Aggregate the metrics of the current rows for each grouping set in ``SUBTOTAL_LEVELS``."""

    def get_grouping_id(group_cols: tuple[str, ...]) -> int:
        return int(
            "".join("0" if name in group_cols else "1" for name in SUBTOTAL_COLUMNS), 2
        )

    level_name = F.coalesce(
        *(
            F.when(F.col("level") == get_grouping_id(group_cols), name)
            for name, group_cols in SUBTOTAL_LEVELS.items()
        )
    )
    return (
        get_current_rows(merged_df)
        .groupingSets(list(SUBTOTAL_LEVELS.values()), *SUBTOTAL_COLUMNS)
        .agg(
            F.grouping_id().alias("level"),
            F.countDistinct("plaza_num").alias("plazas"),
            *figures(),
        )
        .select(level_name.alias("level_name"), *SUBTOTAL_COLUMNS, "plazas", *FIGURES)
    )


def compute_month_end_totals(merged_df: DataFrame) -> DataFrame:
    """Compute month-end revenue and traffic per state, forward-filling each plaza's latest values indefinitely.

    To avoid generating a row for every plaza and month, each plaza contributes deltas only for the months it was
    fetched, and these are summed cumulatively per state. Both windows have at most one row per month per partition.
    """
    fetches_df = merged_df.select(
        "state_name", "plaza_num", *FETCH_ORDER, REVENUE_COLUMN, "traffic"
    ).withColumn("month_start", month_start(F.col("fetched_at")))
    plaza_window = Window.partitionBy("state_name", "plaza_num").orderBy("month_start")
    plaza_deltas_df = get_latest_per_key(
        fetches_df,
        ["state_name", "plaza_num", "month_start"],
        then_by=[REVENUE_COLUMN, "traffic"],
    ).select(
        "state_name",
        "month_start",
        F.lit(1).alias("fetched"),
        (F.row_number().over(plaza_window) == 1).cast("int").alias("opened"),
        (
            F.col(REVENUE_COLUMN).cast("bigint")
            - F.lag(REVENUE_COLUMN, default=0).over(plaza_window)
        ).alias("revenue"),
        (
            F.col("traffic").cast("bigint")
            - F.lag("traffic", default=0).over(plaza_window)
        ).alias("traffic"),
    )
    state_window = Window.partitionBy("state_name").orderBy("month_start")
    last_month = fetches_df.agg(F.max("month_start")).scalar()
    state_deltas_df = plaza_deltas_df.groupBy("state_name", "month_start").agg(
        *(
            F.sum(name).alias(name)
            for name in ("fetched", "opened", "revenue", "traffic")
        )
    )
    periods_df = state_deltas_df.select(
        "state_name",
        "fetched",
        F.col("month_start").alias("since"),
        F.coalesce(
            F.add_months(F.lead("month_start").over(state_window), -1), last_month
        ).alias("until"),
        F.sum("opened").over(state_window).alias("plazas"),
        F.sum("revenue").over(state_window).alias("tot_revenue"),
        F.sum("traffic").over(state_window).alias("tot_traffic"),
    )
    months_df = periods_df.withColumn(
        "month_start",
        F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))),
    )
    carried_plazas = F.col("plazas") - F.when(
        F.col("month_start") == F.col("since"), F.col("fetched")
    ).otherwise(0)
    return months_df.select(
        "month_start",
        "state_name",
        "plazas",
        carried_plazas.alias("carried_plazas"),
        "tot_revenue",
        "tot_traffic",
    )


def rank_top_plazas(merged_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's top plazas by latest revenue, including ties, with their share of state revenue.

    Spark applies the rank limit in every task before the shuffle, so a large state sends few rows to the window.
    """
    # Strings cannot be negated, so invert the numeric sort keys instead; the minimum struct is then the latest row.
    sort_key = F.struct(
        -epoch_seconds(F.col("fetched_at")),
        F.bitwise_not("page_id"),
        F.bitwise_not(REVENUE_COLUMN),
        "toll_plaza_name",
    )
    plaza_revenue_df = (
        merged_df.groupBy("state_name", "plaza_num")
        .agg(
            F.min_by(F.struct("toll_plaza_name", REVENUE_COLUMN), sort_key).alias(
                "latest"
            )
        )
        .select("state_name", "plaza_num", "latest.*")
        .filter(F.col(REVENUE_COLUMN) > 0)
    )
    rank_window = Window.partitionBy("state_name").orderBy(F.desc(REVENUE_COLUMN))
    ranked_df = plaza_revenue_df.withColumn("revenue_rank", F.rank().over(rank_window))
    state_revenue_df = plaza_revenue_df.groupBy("state_name").agg(
        F.sum(REVENUE_COLUMN).alias("state_revenue")
    )
    top_df = join_group_values(
        ranked_df.filter(F.col("revenue_rank") <= top_n),
        state_revenue_df,
        ["state_name"],
    )
    return top_df.withColumn(
        "state_share", safe_divide(REVENUE_COLUMN, "state_revenue")
    ).drop("state_revenue")


def compute_capacity_utilization(merged_df: DataFrame) -> DataFrame:
    """Compute overall and median design capacity utilization and the overloaded plaza count per crawl and state."""
    group_cols = ["crawl_id", "state_name"]
    fetches_df = merged_df.select(
        *group_cols, "plaza_num", *FETCH_ORDER, "traffic", "design_capacity"
    )
    plazas_df = get_latest_per_key(
        fetches_df, [*group_cols, "plaza_num"], then_by=["traffic", "design_capacity"]
    )
    known_utilization = F.when(
        F.least("traffic", "design_capacity") > 0,
        safe_divide("traffic", "design_capacity"),
    )
    histogram_df = materialize(
        plazas_df.groupBy(*group_cols, known_utilization.alias("use")).agg(
            F.count("*").alias("count"),
            F.sum("traffic").alias("traffic"),
            F.sum("design_capacity").alias("capacity"),
        )
    )
    utilization = F.col("use")
    plaza_count = F.col("count")
    known_traffic, known_capacity = (
        F.sum(F.when(utilization.isNotNull(), F.col(name)))
        for name in ("traffic", "capacity")
    )
    states_df = histogram_df.groupBy(*group_cols).agg(
        F.sum(plaza_count).alias("plazas"),
        F.sum(F.when(utilization.isNull(), plaza_count).otherwise(0)).alias(
            "unknown_plazas"
        ),
        F.sum(F.when(utilization > 1, plaza_count).otherwise(0)).alias(
            "overloaded_plazas"
        ),
        safe_divide(known_traffic, known_capacity).alias("overall_use"),
    )
    return states_df.join(
        median_of_histogram(histogram_df, group_cols, "use", "count", "median_use"),
        group_cols,
        "left",
    )


def compute_operator_shares(merged_df: DataFrame) -> DataFrame:
    """Compute each operator's share of current state revenue and the state's Herfindahl concentration index."""
    current_df = get_current_rows(merged_df).withColumn(
        "operator_name", F.lower(F.trim("name_of_operator"))
    )
    operators_df = materialize(
        current_df.filter((F.col("operator_name") != "") & (F.col(REVENUE_COLUMN) > 0))
        .groupBy("state_name", "operator_name")
        .agg(
            F.countDistinct("plaza_num").alias("plazas"),
            F.sum(REVENUE_COLUMN).alias("tot_revenue"),
        )
    )
    states_df = operators_df.groupBy("state_name").agg(
        F.sum("tot_revenue").alias("state_revenue"),
        F.sum(F.pow("tot_revenue", 2)).alias("squares"),
    )
    return join_group_values(operators_df, states_df, ["state_name"]).select(
        *operators_df.columns,
        safe_divide("tot_revenue", "state_revenue").alias("revenue_share"),
        safe_divide("squares", F.pow("state_revenue", 2)).alias("state_concentration"),
    )


def insights_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current totals by state and type, by state, by type, by highway and nationwide in one table."""
    return compute_subtotals(Dataset(spark, data_dir).merged.read())


def state_month_end_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's month-end revenue and traffic, forward-filling plaza values between crawls."""
    return compute_month_end_totals(Dataset(spark, data_dir).merged.read())


def top_plazas_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's top ten plazas by revenue, with their share of the state total."""
    return rank_top_plazas(Dataset(spark, data_dir).merged.read())


def state_capacity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report capacity utilization and the number of overloaded plazas per crawl and state."""
    return compute_capacity_utilization(Dataset(spark, data_dir).merged.read())


def operator_state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's plaza count and revenue share per state, with the state's market concentration."""
    return compute_operator_shares(Dataset(spark, data_dir).merged.read())
