"""Extract detail page content beyond the declared columns, and detect changes between fetches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazaflow.functions import sheets
from plazaflow.functions.dates import DATE_TOKEN
from plazaflow.functions.numbers import safe_divide
from plazaflow.functions.text import extract_first_match
from plazaflow.operators.joins import join_group_values
from plazaflow.operators.newest import FETCH_ORDER
from plazaflow.operators.ordering import Ordering
from plazaflow.operators.parsing import with_computed
from plazaflow.plans.pages import (
    FACT_TABLE,
    FEE_TABLE,
    REVENUE_LABEL,
    TARGET_TRAFFIC_LABEL,
    TRAFFIC_LABEL,
    fee_header,
    only_table,
    parse_pages,
    deduplicate_pages,
    explode_fee_table,
)
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

AMOUNT_LABELS = {
    "revenue": REVENUE_LABEL,
    "traffic": TRAFFIC_LABEL,
    "target_traffic": TARGET_TRAFFIC_LABEL,
}
FULL_AMOUNT_PATTERN = r"[0-9]++(?:,[0-9]++)*+(?:\.[0-9]++)?"


def extract_all_facts(pages: DataFrame) -> DataFrame:
    """Return one row per page and label, declared or not, with its first value and occurrence count."""
    label, value = (sheets.value_of(F.get("cells", position)) for position in (0, 1))
    return (
        deduplicate_pages(
            parse_pages(pages, only_table(FACT_TABLE)), "plaza_num", "fact_table"
        )
        .select(
            "*",
            F.posexplode(sheets.rows_of(F.col("fact_table"))).alias("row_pos", "row"),
        )
        .transform(with_computed, "cells", sheets.cells_of(F.col("row")))
        .filter(label.isNotNull())
        .groupBy("page_id", label.alias("fact_label"), "plaza_num")
        .agg(
            F.min("row_pos").alias("row_pos"),
            F.min_by(value, "row_pos").alias("fact_value"),
            F.count("*").cast("int").alias("occurrences"),
        )
    )


def extract_all_fees(pages: DataFrame) -> DataFrame:
    """Return one row per non-empty fee cell with its column header, declared or not."""
    tables = deduplicate_pages(
        parse_pages(pages, only_table(FEE_TABLE)), "plaza_num", "fee_table"
    )
    rows = explode_fee_table(tables.withColumn("header", fee_header()))
    cells = rows.select("*", F.posexplode("cells").alias("cell_pos", "fee_text"))
    return cells.filter((F.col("cell_pos") > 0) & (F.col("fee_text") != "")).select(
        "page_id",
        "row_index",
        "cell_pos",
        "plaza_num",
        sheets.value_of(F.get("cells", 0)).alias("vehicle_type"),
        sheets.value_of(F.get("header", "cell_pos")).alias("fee_header"),
        "fee_text",
    )


def extract_full_amounts(pages: DataFrame) -> DataFrame:
    """Parse revenue and traffic amounts in full, handling thousands separators and decimals.

    The load keeps only the first digit run, so ``1,234.56`` is stored as 1; ``is_shortened`` flags such amounts.
    """
    fact_table = F.col("fact_table")
    measure_structs = (
        F.when(
            sheets.has_label(fact_table, label),
            F.struct(
                F.lit(measure).alias("measure"),
                sheets.lookup_value(fact_table, label).alias("value"),
            ),
        )
        for measure, label in AMOUNT_LABELS.items()
    )
    raw_values = deduplicate_pages(
        parse_pages(pages, only_table(FACT_TABLE)),
        F.array_compact(F.array(*measure_structs)).alias("shown"),
    )
    amounts = raw_values.select("page_id", F.inline("shown")).withColumn(
        "figure",
        extract_first_match(F.substring_index("value", "(", 1), FULL_AMOUNT_PATTERN),
    )
    return amounts.select(
        "page_id",
        "measure",
        F.replace("figure", F.lit(",")).cast("double").alias("amount"),
        F.col("figure").contains(",").eqNullSafe(True).alias("is_shortened"),
        extract_first_match(F.col("value"), DATE_TOKEN).alias("as_on"),
    )


def detect_label_drift(pages: DataFrame) -> DataFrame:
    """List each crawl's fee headers and fact labels with the share of pages using them, and flag new ones."""
    labels_by_kind = F.create_map(
        F.lit("header"),
        F.array_distinct(F.array_remove(fee_header(), "")),
        F.lit("label"),
        F.array_distinct(sheets.get_labels(F.col("fact_table"))),
    )
    page_labels = deduplicate_pages(
        parse_pages(pages), "crawl_id", labels_by_kind.alias("by_kind")
    ).select("crawl_id", F.explode("by_kind").alias("kind", "texts"))
    # A page has exactly one label at position 0 per kind, so counting those gives the page count in the same pass.
    label_counts = materialize(
        page_labels.select(
            "crawl_id", "kind", F.posexplode("texts").alias("position", "label_text")
        )
        .groupBy("crawl_id", "kind", "label_text")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("position") == 0).alias("led_pages"),
        )
    )
    page_counts = label_counts.groupBy("crawl_id", "kind").agg(
        F.sum("led_pages").alias("kind_pages")
    )
    first_seen_crawl = F.min("crawl_id").over(Window.partitionBy("kind", "label_text"))
    oldest_crawl = pages.agg(F.min("crawl_id")).scalar()
    return join_group_values(label_counts, page_counts, ["crawl_id", "kind"]).select(
        "crawl_id",
        "kind",
        "label_text",
        "pages",
        safe_divide("pages", "kind_pages").alias("page_share"),
        first_seen_crawl.alias("first_crawl_id"),
        (
            (first_seen_crawl == F.col("crawl_id")) & (F.col("crawl_id") > oldest_crawl)
        ).alias("is_new"),
    )


def _count_differing_cells(
    new: Column, old: Column, splitters: Sequence[Callable[[Column], Column]]
) -> Column:
    """Count the cells that differ between two string arrays, recursively splitting elements with ``splitters``."""

    def count_differences(left: Column, right: Column) -> Column:
        left = F.coalesce(left, F.lit(""))
        right = F.coalesce(right, F.lit(""))
        diff_count = (
            _count_differing_cells(
                splitters[0](left), splitters[0](right), splitters[1:]
            )
            if splitters
            else 1
        )
        return F.when(left == right, 0).otherwise(diff_count)

    return F.aggregate(
        F.zip_with(new, old, count_differences), F.lit(0), lambda acc, x: acc + x
    )


def detect_content_changes(pages: DataFrame) -> DataFrame:
    """Compare each fetch of a plaza with the previous one, by heading and cell text rather than by markup."""
    has_cells = F.exists("tables", lambda sheet: sheet.contains(sheets.CELL_END))
    contents = deduplicate_pages(
        parse_pages(pages), "plaza_num", "fetched_at", "heading", "tables"
    )
    contents = materialize(contents.filter(F.col("plaza_num").isNotNull() & has_cells))
    diff_count = _count_differing_cells(
        F.col("tables"), F.col("before.tables"), [sheets.rows_of, sheets.cells_of]
    )
    compared = (
        Ordering.fit(contents, ["plaza_num"], FETCH_ORDER)
        .look_back(contents, last={"before": F.struct("page_id", "heading", "tables")})
        .withColumn("changed_cells", F.when(F.col("before").isNotNull(), diff_count))
    )
    change_kind = (
        F.when(F.col("before").isNull(), "first")
        .when(
            (F.col("changed_cells") > 0)
            | ~F.col("heading").eqNullSafe(F.col("before.heading")),
            "changed",
        )
        .otherwise("same")
    )
    return compared.select(
        "page_id",
        "plaza_num",
        F.col("before.page_id").alias("previous_page_id"),
        "changed_cells",
        change_kind.alias("change_kind"),
    )


def page_facts_all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every label and value from the detail pages, including labels outside the revenue schema."""
    return extract_all_facts(Dataset(spark, data_dir).pages.read())


def page_fees_all_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every fee from the detail pages, including those under headers outside the fee schema."""
    return extract_all_fees(Dataset(spark, data_dir).pages.read())


def page_full_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse revenue and traffic amounts in full, and flag those that the load truncates at a comma."""
    return extract_full_amounts(Dataset(spark, data_dir).pages.read())


def page_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site layout changes from the headers and labels seen in each crawl."""
    return detect_label_drift(Dataset(spark, data_dir).pages.read())


def page_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch by whether its content changed since the plaza's previous fetch."""
    return detect_content_changes(Dataset(spark, data_dir).pages.read())
