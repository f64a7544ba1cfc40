"""Parse malformed information tables leniently, as a browser would, to recover data that the strict load skips.

A cell or row ends where the next one starts, a table ends where the page is truncated, and a spanning cell is
repeated in every position that it covers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions import html, sheets
from plazaflow.functions.spans import fill_spans
from plazaflow.functions.text import (
    extract_all_groups,
    extract_first_group,
    is_full_match,
    evaluate_once,
)
from plazaflow.operators.parsing import with_computed
from plazaflow.plans.pages import (
    FACT_TABLE,
    FEE_HEADERS,
    FEE_TABLE,
    TABLE_CLASS,
    validate_pages,
    preprocess_pages,
)
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

# Span limits from the HTML standard. Larger spans are clamped to the limit and reported in the table's defects.
SPAN_LIMITS = {"colspan": 1000, "rowspan": 65534}
SPAN_VALUE_PATTERN = r"\s*+=\s*+[\"']?\s*+([0-9]+)"


def _extract_elements_leniently(
    markup: Column, tag: str, class_token: str | None = None
) -> Column:
    """Extract each matching element's outer HTML, up to its closing tag, its next sibling or the end of input."""
    start = html.opening_tag_pattern(tag, class_token)
    end = html.closing_tag_pattern(tag)
    return extract_all_groups(
        markup,
        rf"({start}{html.until_tag_pattern(f'(?:{html.opening_tag_pattern(tag)}|{end})')}(?:{end})?)",
    )


def has_clamped_spans(markup: Column) -> Column:
    """Check whether any cell's colspan or rowspan exceeds ``SPAN_LIMITS``."""
    colspan_exceeded, rowspan_exceeded = (
        F.array_max(
            extract_all_groups(markup, rf"(?i)\s{attribute}{SPAN_VALUE_PATTERN}").cast(
                "array<double>"
            )
        )
        > limit
        for attribute, limit in SPAN_LIMITS.items()
    )
    return (colspan_exceeded | rowspan_exceeded).eqNullSafe(True)


def _detect_table_defects(table: Column) -> Column:
    """Return the comma-separated defects that prevent strict parsing, or an empty string if there are none."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(table, F.lit(f"({pattern})"))

    defects = F.concat_ws(
        ",",
        F.when(~table.rlike(html.closing_tag_pattern("table")), "cut_off"),
        F.when(
            count_matches(html.opening_tag_pattern("t[rdh]"))
            != count_matches(html.closing_tag_pattern("t[rdh]")),
            "unclosed_tags",
        ),
        F.when(table.rlike(f"(?i)span{SPAN_VALUE_PATTERN}"), "spanning_cells"),
        F.when(has_clamped_spans(table), "clamped_spans"),
    )
    return F.when(
        is_full_match(table, f"[^>]*>{html.SIMPLE_ROWS_PATTERN}</table>"), ""
    ).otherwise(defects)


def _parse_cell_spans(cell: Column) -> Column:
    """Return a cell's colspan and rowspan as an array."""

    def parse_span(attribute: str) -> Column:
        digits = extract_first_group(
            cell, rf"(?i)\A<[^>]*?\s{attribute}{SPAN_VALUE_PATTERN}"
        )
        return F.least(
            F.coalesce(digits.cast("double"), F.lit(1)), F.lit(SPAN_LIMITS[attribute])
        ).cast("int")

    return F.array(*map(parse_span, SPAN_LIMITS))


def with_forgiving_sheets(pages: DataFrame, tables: Column) -> DataFrame:
    """Leniently parse ``tables`` into ``sheets`` of visible text. Spanning cells are cleaned once, then repeated."""

    def parse_table(table: Column) -> Column:
        def build_sheet_and_spans(rows: Column) -> Column:
            spans = F.when(
                table.rlike("(?i)span"),
                F.transform(rows, lambda cells: F.transform(cells, _parse_cell_spans)),
            )
            sheet = html.extract_visible_text(
                sheets.join_rows(F.transform(rows, sheets.join_cells))
            )
            return F.struct(sheet.alias("sheet"), spans.alias("spans"))

        without_truncated_tag = F.regexp_replace(
            html.replace_sheet_delimiters(table), r"<(?:/?[A-Za-z][^<>]*+|/)?\z", ""
        )
        cells = F.transform(
            _extract_elements_leniently(without_truncated_tag, "tr"),
            lambda row: _extract_elements_leniently(row, html.CELL),
        )
        return evaluate_once(cells, build_sheet_and_spans)

    pages = with_computed(pages, "sheets", F.transform(tables, parse_table))
    return pages.withColumn("sheets", fill_spans(F.col("sheets")))


def _is_last_row_truncated(markup: Column, table: Column) -> Column:
    """Check whether the page ends in the table's last row, with no closing tag for the row or an enclosing element."""
    last_row = F.try_element_at(_extract_elements_leniently(table, "tr"), F.lit(-1))
    closed_after_cell = rf"{html.closing_tag_pattern(html.CELL)}\s*+{html.closing_tag_pattern(html.ANY_NAME)}"
    row_end = (
        f"{html.closing_tag_pattern('tr|tbody|table|body|html')}|{closed_after_cell}"
    )
    return markup.endswith(table) & ~last_row.rlike(row_end)


def _parse_without_truncated_rows(markup: Column) -> Column:
    """Return a page's leniently parsed ``sheets``, dropping a truncated last row as its value may be incomplete."""

    def drop_truncated_row(table: Column, sheet: Column) -> Column:
        return F.when(
            _is_last_row_truncated(markup, table), sheets.drop_last_row(sheet)
        ).otherwise(sheet)

    return F.zip_with(
        _extract_elements_leniently(markup, "table", TABLE_CLASS),
        "sheets",
        drop_truncated_row,
    )


def revalidate_quarantined_pages(pages: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Revalidate pages quarantined for table errors, using the same rules with lenient parsing."""
    table_failures = quarantine.filter(
        F.col("reason").isin("no_fee_table", "missing_label")
    )
    pages = materialize(pages.join(table_failures, "page_id", "left_semi"))
    tables = _extract_elements_leniently(
        html.strip_comments(F.col("html")), "table", TABLE_CLASS
    )
    return validate_pages(
        with_forgiving_sheets(pages, tables), _parse_without_truncated_rows
    )


def recover_rows(pages: DataFrame) -> DataFrame:
    """Return the leniently parsed rows of every information table that has ``defects``.

    ``row_kind`` is ``fee``, ``fact`` or, for later tables, ``other``. Fee rows populate the fee columns and fact rows
    ``fact_label`` and ``fact_value``; ``row_text`` holds the full text of every row. ``is_recovered`` flags rows that
    the strict parser drops or parses differently. ``is_cut`` flags a row in which the page is truncated, whose last
    value may be incomplete.
    """

    def describe_if_malformed(table: Column, position: Column) -> Column:
        def build_details(defects: Column) -> Column:
            details = F.struct(
                position.alias("table_pos"),
                defects.alias("defects"),
                table.alias("table"),
                _is_last_row_truncated(F.col("markup"), table).alias(
                    "breaks_off_in_row"
                ),
            )
            return F.when(defects != "", details)

        return evaluate_once(_detect_table_defects(table), build_details)

    malformed_tables = F.array_compact(
        F.transform(
            _extract_elements_leniently(F.col("markup"), "table", TABLE_CLASS),
            describe_if_malformed,
        )
    )
    id_columns = ["page_id", "crawl_id", "plaza_num", "table_pos"]
    table = F.col("table")
    is_closed = ~F.col("defects").contains("cut_off")
    tables = (
        preprocess_pages(pages)
        .select("page_id", "crawl_id", "plaza_num", F.inline(malformed_tables))
        .dropDuplicates(["page_id", "table_pos"])
        .transform(with_forgiving_sheets, F.array(table))
        .select(
            *id_columns,
            "defects",
            sheets.rows_of(F.get("sheets", 0)).alias("rows"),
            F.when(is_closed, sheets.rows_of(html.table_sheet(table))).alias(
                "strict_rows"
            ),
            "breaks_off_in_row",
        )
        .withColumn("header", sheets.cells_of(F.get("rows", 0)))
    )

    def get_cell_value(position: Column | int) -> Column:
        return sheets.value_of(F.get("cells", position))

    row = F.col("row")
    is_fee = F.col("table_pos") == FEE_TABLE
    is_fact = F.col("table_pos") == FACT_TABLE
    rows = (
        tables.select("*", F.posexplode_outer("rows").alias("row_pos", "row"))
        .filter(sheets.has_values(row) & ~(is_fee & (F.col("row_pos") == 0)))
        .withColumn("cells", sheets.cells_of(row))
    )
    return rows.select(
        *id_columns,
        "row_pos",
        F.when(is_fee, "fee")
        .when(is_fact, "fact")
        .otherwise("other")
        .alias("row_kind"),
        *(
            F.when(
                is_fee, get_cell_value(sheets.find_cell_index(F.col("header"), header))
            ).alias(name)
            for name, header in FEE_HEADERS.items()
        ),
        F.when(is_fact, get_cell_value(0)).alias("fact_label"),
        F.when(is_fact, get_cell_value(1)).alias("fact_value"),
        F.array_join("cells", " | ").alias("row_text"),
        "defects",
        (~F.array_contains("strict_rows", row).eqNullSafe(True)).alias("is_recovered"),
        (
            F.col("breaks_off_in_row") & (F.col("row_pos") == F.array_size("rows") - 1)
        ).alias("is_cut"),
    )


def irregular_table_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover fee and fact rows from tables with unclosed tags, truncated markup or spanning cells."""
    return recover_rows(Dataset(spark, data_dir).pages.read())
