"""Propagate every page label and header through the source tables and the merge as columns."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions import sheets
from plazaflow.operators.columns import column_values
from plazaflow.operators.crawls import iter_crawls
from plazaflow.operators.joins import union_with_source
from plazaflow.plans.merge import merge
from plazaflow.plans.pages import (
    FACT_SPECS,
    FEE_HEADERS,
    fee_header,
    fee_rows,
    validate_pages,
    revenue_rows,
)
from plazaflow.sources import schemas
from plazaflow.sources.addresses import TableAddress, open_table
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize, create_scratch_table, workspace
from plazaflow.sources.tables import literal_column
from plazaflow.sources.widening import (
    added_column,
    added_fields,
    append_widening,
    label_of,
    read_widened,
)


def merge_page_columns(
    spark: SparkSession,
    pages: TableAddress,
    listing: TableAddress,
    revenue: TableAddress,
    fees: TableAddress,
    merged: TableAddress,
) -> None:
    """Append each landed crawl to the fee and revenue tables with schema evolution, then overwrite the merged table.

    Each undeclared label or header becomes a column named after it, such as ``Night [1c5a7d9e]``, holding its first
    value on the page. Fails if a crawl has more undeclared labels or headers than ``spark.sql.pivotMaxValues``.
    """
    revenue = open_table(spark, revenue, schemas.REVENUE)
    fees = open_table(spark, fees, schemas.FEES)
    listing_df = read_widened(open_table(spark, listing, schemas.LISTING))
    validated_df = validate_pages(open_table(spark, pages, schemas.PAGES).read())
    with workspace(spark) as scratch_dir:
        accepted_df = materialize(
            validated_df.filter(F.col("reason").isNull()), "crawl_id", under=scratch_dir
        )
        for crawl_df in list(iter_crawls(accepted_df)) or [accepted_df]:
            headers = _find_undeclared_columns(
                crawl_df, fee_header(), FEE_HEADERS.values()
            )
            labels = _find_undeclared_columns(
                crawl_df,
                sheets.get_labels(F.col("fact_table")),
                {spec.label for spec in FACT_SPECS.values()},
            )
            append_widening(fees, fee_rows(crawl_df, added=headers))
            append_widening(revenue, revenue_rows(crawl_df, added=labels))
    open_table(spark, merged).overwrite(merge(listing_df, read_widened(revenue)))


def _find_undeclared_columns(
    pages: DataFrame, labels: Column, declared_labels: Collection[str]
) -> dict[str, str]:
    """Map generated column names to the undeclared labels or headers found in the pages."""
    undeclared_df = pages.select(F.explode(labels).alias("text")).filter(
        ~F.col("text").isin("", *declared_labels)
    )
    return {
        added_column(label): label
        for label in column_values(undeclared_df, "undeclared labels or headers")
    }


def unpivot_added_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per page, fee row and added column, with the source row count in ``stored_rows``."""
    column_names = [field.name for field in added_fields(df.schema)]
    row_index = (
        F.col("row_index") if "row_index" in df.columns else F.lit(None).cast("bigint")
    )
    values = (
        F.array(*map(literal_column, column_names))
        .cast("array<string>")
        .alias("values")
    )
    counts_df = df.groupBy(
        "page_id", row_index.alias("row_index"), "plaza_num", values
    ).count()
    values_by_label = F.map_from_arrays(
        F.lit(list(map(label_of, column_names))).cast("array<string>"), "values"
    )
    return counts_df.select(
        "page_id",
        "row_index",
        F.explode(values_by_label).alias("column_label", "column_value"),
        "plaza_num",
        F.col("count").alias("stored_rows"),
    )


def page_columns_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and merge the pages with all their labels and headers, and return the added columns in long format."""
    dataset = Dataset(spark, data_dir)
    table_schemas = {
        "revenue": schemas.REVENUE,
        "fees": schemas.FEES,
        "merged": schemas.MERGED,
    }
    tables = {
        name: create_scratch_table(spark, name, schema)
        for name, schema in table_schemas.items()
    }
    merge_page_columns(spark, dataset.pages, dataset.listing, **tables)
    unpivoted_dfs = {
        name: unpivot_added_columns(read_widened(table))
        for name, table in tables.items()
    }
    return union_with_source(**unpivoted_dfs).select(
        F.col("source").alias("table_name"), *unpivoted_dfs["fees"].columns
    )
