"""Tests for job write semantics: overwrite, append, input validation, failure recovery and idempotency."""

import threading
from contextlib import nullcontext
from itertools import count

import pytest

from plazaflow.errors import (
    ColumnCaseConflictError,
    MissingColumnsError,
    MissingTableError,
    NoInputError,
    TooManyColumnsError,
    WriteError,
)
from plazaflow.jobs import extract, upkeep
from plazaflow.jobs.insights import build_insights, crawl_to_insights, insights_job
from plazaflow.jobs.labelled import import_labelled
from plazaflow.jobs.merge import merge_tables
from plazaflow.jobs.page_columns import merge_page_columns
from plazaflow.jobs.retention import archive_old_crawls
from plazaflow.jobs.source_load import DetailStore, load_details, load_sources
from plazaflow.settings import overridden
from plazaflow.sources import schemas
from plazaflow.sources.tables import ParquetTable
from tests import site
from tests.helpers import (
    assert_same_rows,
    at,
    read_table,
    to_sorted_tuples,
    write_dataset,
    write_table,
)


@pytest.fixture
def table(tmp_path):
    """Return a function that writes rows to a named Parquet table and returns its path."""

    def write(name, schema, rows) -> str:
        write_table(tmp_path / name / "0.parquet", schema, rows)
        return str(tmp_path / name)

    return write


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads selected columns of an output table as sorted tuples."""
    return lambda name, *columns: to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/{name}").select(*columns)
    )


def list_parquet_files(directory) -> set:
    return set(directory.rglob("*.parquet"))


def test_load_listing_overwrites_unless_all_responses_are_invalid(
    spark, tmp_path, table, stored
):
    for plaza_num in (1, 2):
        responses = table(
            f"responses{plaza_num}",
            schemas.RESPONSES,
            [site.response_row(1, site.listed(plaza_num))],
        )
        extract.load_listing(spark, responses, f"{tmp_path}/listing")
    invalid_responses = table(
        "busy", schemas.RESPONSES, [site.response_row(1, body="Busy")]
    )
    with pytest.raises(NoInputError):
        extract.load_listing(spark, invalid_responses, f"{tmp_path}/listing")
    assert stored("listing", "toll_plaza_num") == [(2,)]
    extract.load_listing(
        spark,
        table("header_only", schemas.RESPONSES, [site.response_row(1)]),
        f"{tmp_path}/listing",
    )
    assert stored("listing", "toll_plaza_num") == []


@pytest.mark.parametrize(
    ("load", "rows"),
    [(extract.load_revenue, 1), (extract.load_fees, 2), (extract.quarantine_pages, 1)],
)
def test_detail_loads_create_table_then_append(
    spark, tmp_path, table, stored, load, rows
):
    pages = table("pages", schemas.PAGES, [site.page(1), site.page(2, html=None)])
    for run in (1, 2):
        load(spark, pages, f"{tmp_path}/output")
        assert len(stored("output", "page_id")) == run * rows


def test_load_sources_filters_to_listed_plazas_and_quarantines_invalid_pages(
    spark, tmp_path, table, stored
):
    responses = [
        site.response_row(1, site.listed(7), site.listed(7)),
        site.response_row(2, site.listed(8), crawl_id=2),
    ]
    pages = [site.page(1, 7), site.page(2, 8), site.page(3, 8, crawl_id=2)]
    pages += [site.page(4, 8, crawl_id=3), site.page(5, "x"), site.page(6, 7, html="")]
    pages += [
        site.page(7, 8, html=""),
        site.page(8, 8, crawl_id=3, html=""),
        site.page(9, "x", crawl_id=3),
    ]
    inputs = table("responses", schemas.RESPONSES, responses), table(
        "pages", schemas.PAGES, pages
    )
    load_sources(
        spark,
        *inputs,
        *(
            f"{tmp_path}/{name}"
            for name in ("listing", "revenue", "fees", "quarantine")
        ),
    )
    assert stored("listing", "toll_plaza_num") == [(8,)]
    assert stored("revenue", "page_id") == [(1,), (3,)]
    assert stored("fees", "page_id") == [(1,), (1,), (3,), (3,)]
    assert stored("quarantine", "page_id", "reason") == [
        (5, "no_id"),
        (6, "no_heading"),
    ]


def test_load_sources_reports_missing_output_table(spark, tmp_path, table):
    inputs = table("responses", schemas.RESPONSES, []), table(
        "pages", schemas.PAGES, []
    )
    outputs = [
        f"{tmp_path}/{name}" for name in ("listing", "revenue", "fees", "quarantine")
    ]
    with pytest.raises(MissingTableError, match="/revenue does not exist"):
        load_sources(spark, *inputs, *outputs)
    table("revenue", schemas.REVENUE, [])
    with pytest.raises(MissingTableError, match="/fees does not exist"):
        load_sources(spark, *inputs, *outputs)


@pytest.mark.parametrize("writes_before_stop", [1, 2, 3, 4])
def test_interrupted_detail_load_resumes_on_next_run(
    spark, tmp_path, table, stored, writes_before_stop
):
    pages = table(
        "pages",
        schemas.PAGES,
        [site.page(1), site.page(2, crawl_id=2), site.page(3, crawl_id=2, html="")],
    )
    steps = DetailStore(spark, f"{tmp_path}/store").load_in_steps(
        spark.read.parquet(pages)
    )
    for _ in range(writes_before_stop):
        next(steps)
    steps.close()
    load_details(spark, pages, f"{tmp_path}/store")
    assert stored("store/fees", "page_id") == [(1,), (1,), (2,), (2,)]
    assert stored("store/revenue", "page_id") == [(1,), (2,)]
    assert stored("store/quarantine", "page_id") == [(3,)]
    files_before_rerun = list_parquet_files(tmp_path)
    load_details(spark, pages, f"{tmp_path}/store")
    assert list_parquet_files(tmp_path) == files_before_rerun


@pytest.fixture
def sources(table):
    def write(listing=(), revenue=(), fees=()):
        return (
            table("listing", schemas.LISTING, listing),
            table("revenue", schemas.REVENUE, revenue),
            table("fees", schemas.FEES, fees),
        )

    return write


def test_merge_overwrites_fans_out_duplicates_and_joins_on_exact_keys(
    spark, tmp_path, sources, stored
):
    listing = [
        site.listing_row(1),
        site.listing_row(1),
        site.listing_row(2, "tavo"),
        site.listing_row(3, None),
    ]
    revenue = [
        site.revenue_row(n, n, capital_cost_cr="540.97", traffic_pcu_day="1,234")
        for n in (1, 2, 3)
    ]
    inputs = sources(listing, revenue)
    for _ in range(2):
        merge_tables(spark, *inputs, f"{tmp_path}/merged")
        assert (
            stored("merged", "plaza_num", "operation_type", "capital_cost", "traffic")
            == [(1, "BOT", 540, 0)] * 2
        )


@pytest.mark.parametrize(
    ("listing", "strict"), [([], False), ([site.listing_row(1)], True)]
)
def test_merge_writes_nothing_when_required_inputs_are_empty(
    spark, tmp_path, sources, listing, strict
):
    with pytest.raises(NoInputError):
        merge_tables(spark, *sources(listing), f"{tmp_path}/merged", strict=strict)
    assert not (tmp_path / "merged").exists()


def test_merge_allows_missing_optional_columns_but_requires_metrics(
    spark, tmp_path, sources, stored
):
    listing, revenue, fees = sources([site.listing_row(1)], [site.revenue_row(1, 1)])
    spark.read.parquet(listing).drop("sr_no").write.parquet(f"{tmp_path}/l2")
    spark.read.parquet(revenue).drop(
        "concessions_period", "concessionaire"
    ).write.parquet(f"{tmp_path}/r2")
    spark.read.parquet(revenue).drop("traffic_pcu_day").write.parquet(f"{tmp_path}/r3")
    merge_tables(spark, f"{tmp_path}/l2", f"{tmp_path}/r2", fees, f"{tmp_path}/merged")
    assert stored("merged", "plaza_num", "name_of_operator") == [(1, None)]
    with pytest.raises(MissingColumnsError, match="traffic_pcu_day"):
        merge_tables(spark, listing, f"{tmp_path}/r3", fees, f"{tmp_path}/merged")


def make_operation_type_rows(*states_and_types: tuple) -> list[dict]:
    return [
        site.merged_row(1, 1, state_name=state, operation_type=op_type)
        for state, op_type in states_and_types
    ]


def test_insights_are_pivoted_and_sorted(spark, tmp_path, table):
    merged = table(
        "merged",
        schemas.MERGED,
        make_operation_type_rows(
            ("C", "BOT"), ("A", "12.5"), ("A", None), ("B", "B OT")
        ),
    )
    build_insights(spark, merged, f"{tmp_path}/insights")
    insights_df = spark.read.parquet(f"{tmp_path}/insights")
    assert insights_df.columns == [
        *schemas.STATE_TOTALS.names,
        "TotNoOfBOT",
        "TotNoOfUnknown.Unknown",
    ]
    assert insights_df.collect() == [
        ("B", 1, 2, 3, 4, 5, 1, 1, 0),
        ("C", 1, 2, 3, 4, 5, 1, 1, 0),
        ("A", 2, 4, 6, 8, 10, 2, 0, 1),
    ]


def test_count_column_case_conflicts_are_reported_and_not_written(
    spark, tmp_path, caplog
):
    data_dir = write_dataset(
        tmp_path,
        toll_merged=make_operation_type_rows(("A", "BOT"), ("A", "bot"), ("B", "OMT")),
    )
    with pytest.raises(ColumnCaseConflictError, match="TotNoOfBOT / TotNoOfbot"):
        build_insights(spark, f"{data_dir}/toll_merged.parquet", f"{tmp_path}/insights")
    assert not (tmp_path / "insights").exists()
    counts_df = (
        insights_job(spark, data_dir)
        .filter("state_name = 'A'")
        .select("count_column", "type_count")
    )
    assert to_sorted_tuples(counts_df) == [
        ("TotNoOfBOT", 1),
        ("TotNoOfOMT", 0),
        ("TotNoOfbot", 1),
    ]
    assert "TotNoOfBOT / TotNoOfbot" in caplog.text


def test_insights_raise_when_operation_types_exceed_pivot_limit(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, toll_merged=make_operation_type_rows(("A", "X"), ("A", "Y"))
    )
    with overridden(spark, {"spark.sql.pivotMaxValues": 1}):
        with pytest.raises(TooManyColumnsError, match="pivotMaxValues"):
            build_insights(
                spark, f"{data_dir}/toll_merged.parquet", f"{tmp_path}/insights"
            )
        with pytest.raises(TooManyColumnsError):
            insights_job(spark, data_dir)


def test_failed_write_raises_write_error(spark, table):
    merged = table("merged", schemas.MERGED, make_operation_type_rows(("A", "BOT")))
    with pytest.raises(WriteError, match="no_such_database.insights"):
        build_insights(spark, merged, "no_such_database.insights")


def test_crawl_rerun_overwrites_only_its_partition(spark, tmp_path, table, stored):
    responses = table(
        "responses",
        schemas.RESPONSES,
        [site.response_row(n, site.listed(7), crawl_id=n) for n in (1, 2)],
    )
    initial_pages = table(
        "first", schemas.PAGES, [site.page(1), site.page(2, crawl_id=2, html="")]
    )
    rerun_pages = table(
        "second",
        schemas.PAGES,
        [site.page(3), site.page(4, crawl_id=2), site.page(5, crawl_id=2)],
    )
    crawl_to_insights(spark, responses, initial_pages, f"{tmp_path}/chain")
    assert stored("chain/quarantine", "page_id") == [(2,)]
    first_crawl_files = list_parquet_files(
        tmp_path / "chain" / "insights" / "crawl_id=1"
    )
    crawl_to_insights(spark, responses, rerun_pages, f"{tmp_path}/chain", crawls=[2])
    counts = stored("chain/insights", "crawl_id", "count_column", "type_count")
    assert counts == [(1, "TotNoOfBOT", 1), (2, "TotNoOfBOT", 2)]
    assert stored("chain/merged", "page_id") == [(1,), (4,), (5,)]
    assert stored("chain/quarantine", "page_id") == []
    assert (
        list_parquet_files(tmp_path / "chain" / "insights" / "crawl_id=1")
        == first_crawl_files
    )


@pytest.mark.parametrize("responses_now", [[], [site.response_row(1, body="Busy")]])
def test_empty_crawl_rerun_removes_stale_rows(
    spark, tmp_path, table, stored, responses_now
):
    responses = table(
        "responses", schemas.RESPONSES, [site.response_row(1, site.listed(7))]
    )
    crawl_to_insights(
        spark,
        responses,
        table("pages", schemas.PAGES, [site.page(1)]),
        f"{tmp_path}/chain",
    )
    rerun_inputs = table("responses_now", schemas.RESPONSES, responses_now), table(
        "pages_now", schemas.PAGES, []
    )
    assert crawl_to_insights(
        spark, *rerun_inputs, f"{tmp_path}/chain", crawls=[1]
    ).isEmpty()
    for name in ("listing", "fees", "revenue", "merged", "insights"):
        assert stored(f"chain/{name}", "crawl_id") == []


def test_reload_crawl_deduplicates_idempotently_and_preserves_other_partitions(
    spark, tmp_path, table, stored
):
    revenue = table(
        "revenue",
        schemas.REVENUE,
        [site.revenue_row(n, 7, crawl_id=1 + n // 2) for n in range(4)],
    )
    spark.read.parquet(revenue).write.partitionBy("crawl_id").parquet(
        f"{tmp_path}/by_crawl"
    )
    first_crawl_files = list_parquet_files(tmp_path / "by_crawl" / "crawl_id=1")
    for _ in range(2):
        upkeep.reload_crawl(spark, revenue, f"{tmp_path}/by_crawl")
        assert stored("by_crawl", "page_id") == [(0,), (1,), (3,)]
    assert list_parquet_files(tmp_path / "by_crawl" / "crawl_id=1") == first_crawl_files


@pytest.mark.parametrize(
    ("job", "name", "schema"),
    [
        (upkeep.upsert_revenue, "toll_revenue", schemas.REVENUE),
        (upkeep.upsert_fee_schedules, "toll_fees", schemas.FEES),
        (upkeep.refresh_state_totals, "toll_merged", schemas.MERGED),
    ],
)
def test_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, table, job, name, schema
):
    rows = read_table(awkward_dir, name)
    crawl_ids = sorted({row["crawl_id"] for row in rows}, reverse=True)
    for step, crawl_id in enumerate([*crawl_ids, crawl_ids[0]]):
        batch = table(
            f"batch{step}", schema, (row for row in rows if row["crawl_id"] == crawl_id)
        )
        result_df = job(spark, batch, f"{tmp_path}/backwards")
    assert_same_rows(
        result_df, job(spark, f"{awkward_dir}/{name}.parquet", f"{tmp_path}/forwards")
    )


def test_fee_upsert_deletes_rows_missing_from_newer_schedule(spark, tmp_path, table):
    rows = [
        site.fee_row(1, 7, 0),
        site.fee_row(1, 7, 1),
        site.fee_row(2, 7, 0, crawl_id=2),
    ]
    current_df = upkeep.upsert_fee_schedules(
        spark, table("fees", schemas.FEES, rows), f"{tmp_path}/current"
    )
    assert to_sorted_tuples(current_df.select("page_id", "row_index")) == [(2, 0)]


def test_sync_listing_inserts_updates_and_deletes_rows(spark, tmp_path, table, stored):
    listing = table(
        "listing",
        schemas.LISTING,
        [site.listing_row(plaza_num, sr_no="old") for plaza_num in (1, 2, 3)],
    )
    latest_nonempty = site.response_row(
        2, site.listed(2), site.listed(3, "Vel"), site.listed(4), crawl_id=2
    )
    responses = [
        site.response_row(1, site.listed(9)),
        latest_nonempty,
        site.response_row(3, crawl_id=3),
    ]
    upkeep.sync_listing(
        spark,
        table("responses", schemas.RESPONSES, responses),
        listing,
        f"{tmp_path}/changes",
    )
    synced = stored("listing", "toll_plaza_num", "toll_plaza_name", "sr_no")
    assert synced == [(2, "Tavo", "old"), (3, "Vel", "1"), (4, "Tavo", "1")]
    changes = stored("changes", "toll_plaza_num", "change_kind")
    assert changes == [(1, "removed"), (2, "unchanged"), (3, "changed"), (4, "added")]


@pytest.mark.parametrize(
    ("failing_write", "written_share"),
    [(1, 1), (2, 0), (3, 1), (4, 0), (4, 9), (None, 0)],
)
def test_archiving_recovers_from_any_partial_write_on_next_run(
    spark, tmp_path, table, stored, monkeypatch, failing_write, written_share
):
    runs = table(
        "runs",
        schemas.CRAWL_RUNS,
        [{"crawl_id": n, "finished_at": at()} for n in (1, 2)],
    )
    pages = [(1, 7, 1), (1, 7, 1), (2, 8, 1), (3, 7, 2)]
    revenue = table(
        "revenue",
        schemas.REVENUE,
        (site.revenue_row(*page, crawl_id=crawl) for *page, crawl in pages),
    )
    fees = table(
        "fees",
        schemas.FEES,
        (site.fee_row(*page, crawl_id=crawl) for *page, crawl in pages),
    )
    args = (
        runs,
        revenue,
        fees,
        *(f"{tmp_path}/{name}" for name in ("old_revenue", "old_fees", "journal")),
        1,
    )
    original_save = ParquetTable._save
    write_counter = count(1)

    def save_with_injected_failure(destination, df, mode):
        if next(write_counter) == failing_write:
            original_save(destination, df.limit(written_share), mode)
            raise OSError("made-up failure")
        original_save(destination, df, mode)

    monkeypatch.setattr(ParquetTable, "_save", save_with_injected_failure)
    with pytest.raises(OSError, match="made-up") if failing_write else nullcontext():
        archive_old_crawls(spark, *args)
    write_table(
        tmp_path / "revenue" / "later.parquet",
        schemas.REVENUE,
        [site.revenue_row(4, 9, crawl_id=2)],
    )
    archive_old_crawls(spark, *args)
    assert stored("revenue", "page_id") == [(2,), (3,), (4,)] and stored(
        "fees", "page_id"
    ) == [(2,), (3,)]
    assert (
        stored("old_revenue", "page_id")
        == stored("old_fees", "page_id")
        == [(1,), (1,)]
    )
