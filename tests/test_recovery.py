"""Tests for the lenient HTML table parser, using synthetic, deliberately malformed pages."""

import random
import re
import time

from pyspark.sql import functions as F

from plazaflow.jobs import extract
from plazaflow.plans.recovery import irregular_table_recovery, recover_rows
from plazaflow.sources import schemas
from tests import site
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_table,
    to_sorted_tuples,
    write_dataset,
)

FEE_COLUMNS = ["vehicle_type", "single_fee", "return_fee", "monthly_fee", "local_fee"]


def run_recovery(spark, *html_pages: str):
    return recover_rows(
        make_df(
            spark,
            schemas.PAGES,
            [site.page(n, html=html) for n, html in enumerate(html_pages)] * 2,
        )
    )


def test_well_formed_and_empty_pages_need_no_recovery(spark):
    assert run_recovery(spark, site.page_html(), "", None, "<h1>Busy</h1>").count() == 0


def test_recovers_original_rows_when_closing_tags_are_missing(spark):
    df = run_recovery(
        spark,
        *(
            re.sub(tags, "", site.page_html())
            for tags in ("</td>", "</t[dr]>", "</t(d|r|able)>")
        ),
    )
    facts = [
        (label, value.replace("&amp;", "&"))
        for label, value in site.PLAZA_DETAILS.items()
    ]
    assert to_sorted_tuples(
        df.filter("row_kind = 'fee'").select(*FEE_COLUMNS)
    ) == to_sorted_tuples(site.FEE_ROWS[1:] * 3)
    assert to_sorted_tuples(
        df.filter("row_kind = 'fact'").select("fact_label", "fact_value")
    ) == to_sorted_tuples(facts * 3)
    assert df.filter("not is_recovered").count() == 0


def test_recovers_complete_rows_and_flags_partial_row_at_any_truncation_point(spark):
    full_html = site.page_html()
    expected = {
        " | ".join(row).replace("&amp;", "&")
        for row in [*site.FEE_ROWS[1:], *site.PLAZA_DETAILS.items()]
    }
    rows = run_recovery(
        spark, *(full_html[:length] for length in range(len(full_html)))
    ).collect()
    assert {row.row_text for row in rows if not row.is_cut} == expected
    assert any(row.is_cut and row.single_fee == "8" for row in rows)
    assert not any("<" in row.row_text for row in rows)


def test_expands_rowspan_and_colspan_cells(spark):
    rng = random.Random(0)
    html_pages, expected = [], []
    for page_id in range(40):
        grid, markup = {}, ""
        for row in range(5):
            markup += "<tr>"
            for column in (column for column in range(5) if (row, column) not in grid):
                max_width = (
                    next((n for n in range(column, 5) if (row, n) in grid), 5) - column
                )
                height, width, label = (
                    rng.randint(1, 5 - row),
                    rng.randint(1, max_width),
                    f"c{row}{column}",
                )
                grid |= {
                    (row + dy, column + dx): label
                    for dy in range(height)
                    for dx in range(width)
                }
                markup += f"<td rowspan={height} COLSPAN='{width}'>{label}</td>"
            markup += "</tr>"
        html_pages.append(
            f'{site.page_html()}<table class="tollinfotbl">{markup}</table>'
        )
        expected += [
            (page_id, row, " | ".join(grid[row, column] for column in range(5)))
            for row in range(5)
        ]
    assert to_sorted_tuples(
        run_recovery(spark, *html_pages).select("page_id", "row_pos", "row_text")
    ) == to_sorted_tuples(expected)


def test_expands_wide_spans_quickly_and_flags_clamped_spans(spark, tmp_path):
    def make_page(page_id: int, width: int) -> dict:
        rows_html = (
            f"<tr><td>Type<td>Single<tr><td>Car<td colspan={width} rowspan=0>85"
            + "<tr><td>Bus" * 1_499
        )
        return site.page(
            page_id,
            html=site.page_html(fees=[]).replace("</table>", rows_html + "</table>", 1),
        )

    data_dir = write_dataset(
        tmp_path, plaza_pages=[make_page(1, 1_000), make_page(2, 1_001)]
    )
    start_time = time.monotonic()
    grouped = irregular_table_recovery(spark, data_dir).groupBy(
        "page_id", "defects", "single_fee", F.length("row_text")
    )
    assert to_sorted_tuples(grouped.count()) == [
        (1, "unclosed_tags,spanning_cells", "85", 5_003, 1_500),
        (2, "unclosed_tags,spanning_cells,clamped_spans", "85", 5_003, 1_500),
    ]
    recovered_df = extract.quarantine_rescue(spark, data_dir).select(
        "page_id", "fee_rows", "has_clamped_spans"
    )
    assert to_sorted_tuples(recovered_df) == [(1, 1_500, False), (2, 1_500, True)]
    assert time.monotonic() - start_time < 90


def test_recovers_facts_from_all_sample_pages_with_unclosed_fact_cells(
    spark, sample_dir
):
    raw_pages = read_table(sample_dir, "plaza_pages")
    malformed_ids = {
        row["page_id"] for row in raw_pages if "<td>Fee Rule<td>" in (row["html"] or "")
    }
    rules_df = irregular_table_recovery(spark, sample_dir).filter(
        "fact_label = 'Fee Rule' and is_recovered"
    )
    assert malformed_ids and malformed_ids <= {
        row.page_id for row in rules_df.collect()
    }


def test_rescue_pages_restores_original_rows_idempotently(spark, tmp_path):
    full_html = site.page_html()
    recoverable = [
        full_html.replace("</td>", ""),
        re.sub("</t(r|able)>", "", full_html),
        full_html.removesuffix("</table></div>"),
    ]
    unrecoverable = [full_html[: full_html.index("555000")], full_html[:200], None]
    malformed_dir = write_dataset(
        tmp_path,
        plaza_pages=[
            site.page(n, html=html)
            for n, html in enumerate(recoverable + unrecoverable)
        ]
        * 2,
    )
    originals_dir = write_dataset(
        tmp_path / "originals",
        plaza_pages=[site.page(n) for n in range(len(recoverable))],
    )
    pages = f"{malformed_dir}/plaza_pages.parquet"
    quarantine = f"{tmp_path}/quarantine"
    extract.quarantine_pages(spark, pages, quarantine)
    for _ in range(2):
        extract.rescue_pages(
            spark, pages, quarantine, f"{tmp_path}/revenue", f"{tmp_path}/fees"
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/revenue"),
        extract.detail_revenue_job(spark, originals_dir),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/fees"),
        extract.detail_fee_job(spark, originals_dir),
    )


def test_recovers_all_valid_sample_pages_after_removing_closing_cell_tags(
    spark, sample_dir, tmp_path
):
    fee_counts_df = (
        extract.detail_fee_job(spark, sample_dir)
        .groupBy("page_id", "plaza_num", "plaza_name")
        .count()
    )
    expected = {page_id: fields for page_id, *fields in fee_counts_df.collect()}
    valid_pages = (
        row
        for row in read_table(sample_dir, "plaza_pages")
        if row["page_id"] in expected
    )
    malformed_pages = [
        row | {"html": re.sub("(?i)</t[dh]>", "", row["html"])} for row in valid_pages
    ] + [site.page(-1, html="")]
    result_df = extract.quarantine_rescue(
        spark, write_dataset(tmp_path, plaza_pages=malformed_pages)
    ).drop("crawl_id")
    expected_recovered = [
        (page_id, "no_fee_table", True, *fields, False)
        for page_id, fields in expected.items()
    ]
    assert_same_rows(
        result_df,
        [*expected_recovered, (-1, "no_heading", False, None, None, 0, False)],
    )
