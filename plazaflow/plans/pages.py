"""Parse raw detail pages into revenue rows, fee rows and quarantined pages.

A page has a heading that names the plaza, a table of fees and a table of labelled facts. Pages are parsed in the
scan task and deduplicated afterwards, so only the columns a result needs are shuffled. The large expressions
take a second to build, so they are cached rather than rebuilt for every crawl or batch.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions import html, plazas, sheets
from plazaflow.functions.dates import DATE_TOKEN_ANY_SCRIPT
from plazaflow.functions.numbers import first_digit_run, without_thousands_separators
from plazaflow.functions.text import extract_first_match
from plazaflow.sources import schemas
from plazaflow.sources.dataset import Dataset

# Selectors for the site's detail pages. "lable" is the site's own spelling of the heading tag.
HEADING_CLASS, HEADING_TAG = "PA15", "lable"
TABLE_CLASS = "tollinfotbl"
FEE_TABLE, FACT_TABLE = 0, 1

# The site's fee headers and fact labels.
FEE_HEADERS = {
    "vehicle_type": "Type",
    "single_fee": "Single",
    "return_fee": "Return",
    "monthly_fee": "Monthly Pass",
    "local_fee": "Local",
}
REVENUE_LABEL = "Cumulative Toll Revenue (in Rs. Cr.)"
TRAFFIC_LABEL = "Traffic (PCU/day)"
TARGET_TRAFFIC_LABEL = "Target Traffic (PCU/day)"
CONTACT_LABEL = "Name / Contact Details of Incharge"

TableReader = Callable[[Column], Column]


def _identity(value: Column) -> Column:
    return value


def _extract_first_date(value: Column) -> Column:
    return extract_first_match(value, DATE_TOKEN_ANY_SCRIPT)


def _extract_before_slash(value: Column) -> Column:
    return F.when(value.contains("/"), F.trim(F.substring_index(value, "/", 1)))


@dataclass(frozen=True)
class FactSpec:
    """Source label and extraction rule for a revenue column. Pages missing a ``required`` label are rejected."""

    label: str
    keep: Callable[[Column], Column] = _identity
    required: bool = False
    is_figure: bool = False

    def value(self, fact_table: Column, strip_thousands: bool) -> Column:
        raw_value = sheets.lookup_value(fact_table, self.label)
        return self.keep(
            without_thousands_separators(raw_value)
            if strip_thousands and self.is_figure
            else raw_value
        )


FACT_SPECS = {
    "date_of_fee_notification": FactSpec(
        "Date of fee notification", _extract_first_date, required=True
    ),
    "commercial_operation_data": FactSpec("Commercial Operation Data"),
    "fee_rule": FactSpec("Fee Rule", first_digit_run, required=True),
    "capital_cost_cr": FactSpec("Capital Cost of Project (in Rs. Cr.)", is_figure=True),
    "cumulative_toll_revenue_cr": FactSpec(
        REVENUE_LABEL, first_digit_run, required=True, is_figure=True
    ),
    "concessions_period": FactSpec("Concessions Period"),
    "design_capacity_pcu": FactSpec("Design Capacity (PCU)", is_figure=True),
    "traffic_pcu_day": FactSpec(
        TRAFFIC_LABEL, first_digit_run, required=True, is_figure=True
    ),
    "target_traffic_pcu_day": FactSpec(
        TARGET_TRAFFIC_LABEL, first_digit_run, required=True, is_figure=True
    ),
    "concessionaire": FactSpec("Name of Concessionaire / OMT Contractor"),
    "contact_name": FactSpec(CONTACT_LABEL, _extract_before_slash, required=True),
    "contact_phone": FactSpec(CONTACT_LABEL, first_digit_run, required=True),
}


def strict_tables(markup: Column) -> Column:
    """Parse a page's information tables into sheets, ignoring unclosed tables, rows and cells."""
    return F.transform(html.elements(markup, "table", TABLE_CLASS), html.table_sheet)


@cache
def only_table(position: int) -> TableReader:
    """Return a reader like ``strict_tables`` that saves work by parsing only the table at ``position``."""

    def parse_if_selected(table: Column, index: Column) -> Column:
        return F.when(index == position, html.table_sheet(table))

    return lambda markup: F.transform(
        html.elements(markup, "table", TABLE_CLASS), parse_if_selected
    )


def preprocess_pages(pages: DataFrame) -> DataFrame:
    """Add ``plaza_num`` from the URL, ``markup`` with comments stripped, and ``heading`` to every fetch."""
    return pages.withColumn("markup", html.strip_comments(F.col("html"))).withColumns(
        _extract_number_and_heading()
    )


@cache
def _extract_number_and_heading() -> dict[str, Column]:
    prefix_patterns = [
        html.opening_tag_pattern(html.ANY_NAME, HEADING_CLASS),
        html.opening_tag_pattern("p"),
    ]
    return {
        "plaza_num": plazas.plaza_number(F.col("url")),
        "heading": html.inner_text(
            html.extract_element_after(F.col("markup"), prefix_patterns, HEADING_TAG)
        ),
    }


def parse_pages(
    pages: DataFrame, read_tables: TableReader = strict_tables
) -> DataFrame:
    """Apply ``preprocess_pages`` and add the information ``tables`` as sheets. Unused columns are never computed.

    ``fee_table`` and ``fact_table`` are the first two tables, and are empty if missing from the page.
    """
    positions = {"fee_table": FEE_TABLE, "fact_table": FACT_TABLE}
    table_columns = {
        name: F.coalesce(F.get("tables", position), F.lit(""))
        for name, position in positions.items()
    }
    return (
        preprocess_pages(pages)
        .withColumn("tables", _tables(read_tables))
        .withColumns(table_columns)
    )


@cache
def _tables(read_tables: TableReader) -> Column:
    return read_tables(F.col("markup"))


def deduplicate_pages(parsed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``page_id`` and the given columns, and deduplicate on ``page_id``."""
    return parsed.select("page_id", *columns).dropDuplicates(["page_id"])


def with_heading_fields(parsed: DataFrame) -> DataFrame:
    """Add ``operation_type`` and ``plaza_name``, parsed from the heading."""
    heading = F.col("heading")
    with_operation_type = parsed.withColumn(
        "operation_type", plazas.operation_type(heading)
    )
    return with_operation_type.withColumn(
        "plaza_name", plazas.plaza_name(heading, F.col("operation_type"))
    )


def validate_pages(
    pages: DataFrame, read_tables: TableReader = strict_tables
) -> DataFrame:
    """Return one row per page with its plaza, its two tables and a rejection ``reason`` if it is invalid.

    ``revenue_rows``, ``fee_rows`` and ``rejected_pages`` split the result into the three output tables.
    """
    metadata_columns = (
        "crawl_id",
        "fetched_at",
        "url",
        "plaza_num",
        "plaza_name",
        "operation_type",
    )
    parsed = with_heading_fields(parse_pages(pages, read_tables))
    return deduplicate_pages(
        parsed,
        *metadata_columns,
        "fee_table",
        "fact_table",
        _get_rejection_reason().alias("reason")
    )


@cache
def _get_rejection_reason() -> Column:
    required_labels = sorted(
        {spec.label for spec in FACT_SPECS.values() if spec.required}
    )
    return (
        F.when(F.col("plaza_num").isNull(), "no_id")
        .when(F.col("heading").isNull(), "no_heading")
        .when(
            ~sheets.has_values(sheets.drop_header(F.col("fee_table"))), "no_fee_table"
        )
        .when(
            ~reduce(
                and_,
                (
                    sheets.has_label(F.col("fact_table"), label)
                    for label in required_labels
                ),
            ),
            "missing_label",
        )
        .when(F.col("operation_type").isNull(), "no_type")
        .when(F.col("plaza_name").isNull(), "no_name")
    )


def revenue_rows(
    judged: DataFrame,
    strip_thousands: bool = False,
    added: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row of cleaned facts per valid page. Without ``strip_thousands``, ``16,250`` is truncated to 16.

    ``added`` maps extra column names to the labels whose raw values they hold.
    """
    valid_pages = judged.filter(F.col("reason").isNull())
    extra_columns = (
        sheets.lookup_value(F.col("fact_table"), label).alias(name)
        for name, label in (added or {}).items()
    )
    return valid_pages.withColumns(_extract_fact_values(strip_thousands)).select(
        *schemas.REVENUE.names, *extra_columns
    )


@cache
def _extract_fact_values(strip_thousands: bool) -> dict[str, Column]:
    return {
        name: spec.value(F.col("fact_table"), strip_thousands)
        for name, spec in FACT_SPECS.items()
    }


def explode_fee_table(pages: DataFrame) -> DataFrame:
    """Explode ``fee_table`` into non-blank data rows, with ``cells`` and a ``row_index`` that excludes the header."""
    rows = F.posexplode(sheets.rows_of(F.col("fee_table"))).alias("row_pos", "row")
    return (
        pages.select("*", rows)
        .filter((F.col("row_pos") > 0) & sheets.has_values(F.col("row")))
        .withColumns(
            {
                "row_index": (F.col("row_pos") - 1).cast("bigint"),
                "cells": sheets.cells_of(F.col("row")),
            }
        )
    )


def fee_header() -> Column:
    """Return the cells of the ``fee_table`` header row."""
    return sheets.cells_of(sheets.get_header(F.col("fee_table")))


def fee_rows(judged: DataFrame, added: Mapping[str, str] | None = None) -> DataFrame:
    """Return the fee rows of valid pages, mapped to the declared headers and tagged with their page and plaza.

    ``added`` maps extra column names to their headers.
    """
    valid_pages = judged.filter(F.col("reason").isNull())
    headers = {**FEE_HEADERS, **(added or {})}
    positions = F.array(
        *(
            sheets.find_cell_index(F.col("header"), header)
            for header in headers.values()
        )
    )
    rows = explode_fee_table(
        valid_pages.withColumn("header", fee_header()).withColumn(
            "positions", positions
        )
    )
    cells = {
        name: F.get("cells", F.col("positions")[index])
        for index, name in enumerate(headers)
    }
    values = (sheets.value_of(cell).alias(name) for name, cell in cells.items())
    return rows.select(
        *(name for name in schemas.FEES.names if name not in headers), *values
    )


def rejected_pages(judged: DataFrame) -> DataFrame:
    """Return the pages that failed validation, each with its first rejection reason."""
    return judged.filter(F.col("reason").isNotNull()).select(*schemas.QUARANTINE.names)


def identify_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with the plaza number from its URL and its heading fields."""
    return deduplicate_pages(
        with_heading_fields(preprocess_pages(pages)),
        "plaza_num",
        "heading",
        "operation_type",
        "plaza_name",
    )


def extract_all_cells(pages: DataFrame) -> DataFrame:
    """Return one row per cell of every information table, with its position."""
    return (
        deduplicate_pages(parse_pages(pages), "tables")
        .select("*", F.posexplode("tables").alias("table_pos", "sheet"))
        .select(
            "*", F.posexplode(sheets.rows_of(F.col("sheet"))).alias("row_pos", "row")
        )
        .select(
            "*", F.posexplode(sheets.cells_of(F.col("row"))).alias("cell_pos", "cell")
        )
        .select(
            "page_id",
            "table_pos",
            "row_pos",
            "cell_pos",
            sheets.value_of(F.col("cell")).alias("cell_text"),
        )
    )


def page_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each detail page by plaza number, operation type and plaza name."""
    return identify_pages(Dataset(spark, data_dir).pages.read())


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell of the detail pages' information tables, with its position and cleaned text."""
    return extract_all_cells(Dataset(spark, data_dir).pages.read())
