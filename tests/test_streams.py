"""Tests that streaming results match batch results regardless of batch boundaries, arrival order and failures."""

import os
import random
import time
from contextlib import suppress
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from plazaflow.catalog import load_sql_statements
from plazaflow.errors import JobError, MissingTableError
from plazaflow.settings import overridden
from plazaflow.sources import schemas
from plazaflow.sources.addresses import open_table
from plazaflow.sources.files import Location
from plazaflow.sources.versioned import MarkerFileSet
from plazaflow.streaming import fetch_monitors, loads, registers
from plazaflow.streaming.batches import Pace
from tests import site
from tests.helpers import (
    TABLE_SCHEMAS,
    assert_same_table,
    at,
    read_table,
    run_sql,
    to_sorted_tuples,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(batch_bytes=1)


def published(spark, folder):
    return open_table(spark, f"{folder}/current").read()


def fused(spark, folder):
    return fetch_monitors.sessionize_bursts(published(spark, folder))


def outcomes(spark, folder):
    return loads.summarize_page_outcomes(loads.DetailLogs(spark, folder))


def merged(spark, folder):
    return loads.MergeLogs(spark, folder).merged.read()


def pairs(spark, folder):
    return loads.open_pair_log(spark, folder).read()


STREAMS = {
    "stream_detail_load": (loads.stream_details, ["plaza_pages"], outcomes),
    "stream_merge": (loads.stream_merged, ["toll_summary", "toll_revenue"], merged),
    "stream_fee_revenue_pairing": (
        loads.stream_pairs,
        ["toll_fees", "toll_revenue"],
        pairs,
    ),
    "stream_plaza_discovery": (
        registers.stream_register,
        ["listing_responses"],
        published,
    ),
    "stream_state_insights": (registers.stream_totals, ["toll_merged"], published),
    "stream_revenue_drop_alerts": (
        registers.stream_alerts,
        ["toll_revenue"],
        published,
    ),
    "stream_fetch_health": (fetch_monitors.stream_health, ["plaza_pages"], published),
    "stream_retry_bursts": (fetch_monitors.stream_bursts, ["plaza_pages"], fused),
}


@pytest.fixture
def fail_once_at_every_commit(monkeypatch):
    """Return a callable that injects one pre-commit failure per table and one failure right after the first commit."""
    original_record = MarkerFileSet.record
    injected_failures = set()

    def flaky_record(markers, batch_id):
        if markers.path not in injected_failures:
            injected_failures.add(markers.path)
            raise OSError("made-up failure before a commit")
        original_record(markers, batch_id)
        if "after" not in injected_failures:
            injected_failures.add("after")
            raise OSError("made-up failure after a commit")

    return lambda: monkeypatch.setattr(MarkerFileSet, "record", flaky_record)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_rows_and_restarts(
    spark, awkward_dir, tmp_path, fail_once_at_every_commit, name
):
    job, tables, read_result = STREAMS[name]
    folder = str(tmp_path / "output")
    rng = random.Random(0)
    inputs = {
        table: read_table(awkward_dir, table)
        for table in tables
        if table != "toll_summary"
    }
    sources = [
        str(tmp_path / table) if table in inputs else f"{awkward_dir}/{table}.parquet"
        for table in tables
    ]
    batch_ids = {
        table: [rng.randrange(3) for _ in rows] for table, rows in inputs.items()
    }

    def write_input_batch(batch_id: int) -> None:
        for table, rows in inputs.items():
            batch = (
                row
                for row, assigned_id in zip(rows, batch_ids[table], strict=True)
                if assigned_id == batch_id
            )
            write_table(
                tmp_path / table / f"{batch_id}.parquet", TABLE_SCHEMAS[table], batch
            )

    def try_run_stream() -> bool:
        try:
            job(spark, *sources, folder, ONE_FILE_PER_BATCH).awaitTermination()
        except StreamingQueryException as error:
            assert "made-up failure" in str(error)
            return False
        return True

    write_input_batch(0)
    assert try_run_stream()
    write_input_batch(1)
    write_input_batch(2)
    fail_once_at_every_commit()
    assert not try_run_stream()
    assert any(try_run_stream() for _ in range(5))
    assert try_run_stream()
    assert_same_table(
        read_result(spark, folder), run_sql(load_sql_statements()[name], awkward_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_detail_load",
        "stream_merge",
        "stream_fee_revenue_pairing",
        "stream_fetch_health",
        "stream_retry_bursts",
    ],
)
def test_reads_per_batch_stay_bounded_with_long_history_and_late_rows(
    spark, tmp_path, monkeypatch, name
):
    job, tables, read_result = STREAMS[name]
    num_batches, batch_size = 10, 33
    factories = {
        "plaza_pages": site.page,
        "toll_revenue": site.revenue_row,
        "toll_fees": site.fee_row,
    }
    write_table(tmp_path / "toll_summary", schemas.LISTING, [site.listing_row(7)])
    for table, batch in product(factories.keys() & tables, range(num_batches)):
        # Each batch includes one late page from the start of the history and a duplicate of the first page.
        ids = [
            *range(100 + batch_size * batch, 100 + batch_size * (batch + 1)),
            batch + 1,
            0,
        ]
        write_table(
            tmp_path / table / f"{batch}.parquet",
            TABLE_SCHEMAS[table],
            (factories[table](n, 7) for n in ids),
        )
        # The file source orders files by modification time, which can tie for files written in quick succession.
        os.utime(tmp_path / table / f"{batch}.parquet", (1_700_000_000 + batch,) * 2)

    reads = []
    listed_paths = []
    original_parquet = DataFrameReader.parquet
    original_children = Location.children

    def parquet_spy(reader, *paths, **options):
        df = original_parquet(reader, *paths, **options)
        reads.append((len(paths), df.count()))
        return df

    with monkeypatch.context() as patch, overridden(
        spark, {"spark.sql.shuffle.partitions": 1}
    ):
        patch.setattr(DataFrameReader, "parquet", parquet_spy)
        query = job(
            spark,
            *(str(tmp_path / table) for table in tables),
            f"{tmp_path}/output",
            ONE_FILE_PER_BATCH,
        )
        patch.setattr(
            Location,
            "children",
            lambda folder: listed_paths.append(folder.path)
            or original_children(folder),
        )
        query.awaitTermination()
    assert (
        len(query.recentProgress) == num_batches
        and not listed_paths
        and len(reads) <= 4 * num_batches
    )
    assert all(
        num_paths == 1 and num_rows <= batch_size + 2 for num_paths, num_rows in reads
    )
    rows = read_result(spark, f"{tmp_path}/output").collect()
    assert (
        sum(row.asDict().get("fetches", 1) for row in rows)
        == num_batches * (batch_size + 1) + 1
    )


def run_incrementally(spark, tmp_path: Path, job, schema, *batches):
    """Write each batch to the landing directory, run the job, and yield its current output."""
    for batch_id, rows in enumerate(batches):
        write_table(tmp_path / "landing" / f"{batch_id}.parquet", schema, rows)
        job(
            spark, str(tmp_path / "landing"), str(tmp_path / "output")
        ).awaitTermination()
        yield published(spark, tmp_path / "output")


def test_revenue_drop_alert_is_opened_updated_and_closed(spark, tmp_path):
    readings = [(10, "50"), (20, "40"), (5, "70"), (30, "70")]
    batches = (
        [site.revenue_row(page_id, 1, cumulative_toll_revenue_cr=value)]
        for page_id, value in readings
    )
    outputs = run_incrementally(
        spark, tmp_path, registers.stream_alerts, schemas.REVENUE, *batches
    )
    assert [to_sorted_tuples(df.select("page_id", "drop_cr")) for df in outputs] == [
        [],
        [(20, 10)],
        [(20, 30)],
        [],
    ]


def test_late_page_merges_two_bursts(spark, tmp_path):
    batches = [site.page(minute) for minute in (0, 1, 11, 12)], [
        site.page(6, http_status=None)
    ]
    outputs = run_incrementally(
        spark, tmp_path, fetch_monitors.stream_bursts, schemas.PAGES, *batches
    )
    assert [
        to_sorted_tuples(fetch_monitors.sessionize_bursts(slots_df).drop("url"))
        for slots_df in outputs
    ] == [
        [(at(minutes=0), at(minutes=1), 2, 0), (at(minutes=11), at(minutes=12), 2, 0)],
        [(at(minutes=0), at(minutes=12), 5, 1)],
    ]


def test_bursts_spanning_beyond_batch_time_range_are_extended_or_unchanged(
    spark, tmp_path
):
    def make_fetches(plaza: int, minutes) -> list[dict]:
        return [
            site.page(1_000 * plaza + minute, plaza, fetched_at=at(minutes=minute))
            for minute in minutes
        ]

    initial = (
        make_fetches(1, range(30, 100, 5))
        + make_fetches(2, range(0, 50, 5))
        + make_fetches(3, [95])
    )
    batches = (
        initial,
        make_fetches(1, [100]) + make_fetches(2, [100]) + make_fetches(3, [100]),
        make_fetches(1, [25]),
        initial,
    )
    *_, slots_df = run_incrementally(
        spark, tmp_path, fetch_monitors.stream_bursts, schemas.PAGES, *batches
    )
    bursts_df = fetch_monitors.sessionize_bursts(slots_df)
    expected = [(25, 100, 16), (0, 45, 10), (95, 100, 2)]
    assert to_sorted_tuples(bursts_df.drop("url")) == to_sorted_tuples(
        (at(minutes=start), at(minutes=end), count, 0) for start, end, count in expected
    )


def test_streams_can_be_chained_from_pages_to_totals(spark, tmp_path):
    listing_path = write_table(
        tmp_path / "listing", schemas.LISTING, [site.listing_row(7)]
    )
    for batch_id in range(2):
        write_table(
            tmp_path / "pages" / f"{batch_id}.parquet",
            schemas.PAGES,
            [site.page(batch_id), site.page(9, 404)],
        )
        loads.stream_details(
            spark, f"{tmp_path}/pages", f"{tmp_path}/details"
        ).awaitTermination()
        loads.stream_merged(
            spark, listing_path, f"{tmp_path}/details/revenue", f"{tmp_path}/merge"
        ).awaitTermination()
        registers.stream_totals(
            spark, f"{tmp_path}/merge/merged", f"{tmp_path}/totals"
        ).awaitTermination()
    totals_df = published(spark, tmp_path / "totals")
    assert to_sorted_tuples(
        totals_df.select("type_name", "no_of_tolls", "tot_revenue")
    ) == [("BOT", 2, 468)]
    assert to_sorted_tuples(
        loads.MergeLogs(spark, f"{tmp_path}/merge").unmatched.read().select("plaza_num")
    ) == [(404,)]


def test_replayed_batch_is_not_double_counted_downstream(
    spark, tmp_path, fail_once_at_every_commit
):
    listing_path = write_table(
        tmp_path / "listing", schemas.LISTING, [site.listing_row(7)]
    )
    revenue_path = write_table(
        tmp_path / "revenue", schemas.REVENUE, [site.revenue_row(1, 7)]
    )
    fail_once_at_every_commit()
    for _ in range(4):
        with suppress(StreamingQueryException):
            loads.stream_merged(
                spark, listing_path, revenue_path, f"{tmp_path}/merge"
            ).awaitTermination()
        with suppress(StreamingQueryException):
            registers.stream_totals(
                spark, f"{tmp_path}/merge/merged", f"{tmp_path}/totals"
            ).awaitTermination()
    registers.stream_totals(
        spark, f"{tmp_path}/merge/merged", f"{tmp_path}/totals"
    ).awaitTermination()
    assert to_sorted_tuples(
        published(spark, tmp_path / "totals").select("no_of_tolls")
    ) == [(1,)]


def test_running_stream_processes_new_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    query = registers.stream_totals(
        spark,
        f"{tmp_path}/landing",
        f"{tmp_path}/output",
        Pace(every="100 milliseconds"),
    )
    try:
        time.sleep(0.3)
        staged_path = write_table(
            tmp_path / "0.parquet", schemas.MERGED, [site.merged_row(1, 1)]
        )
        (tmp_path / "landing" / "0.parquet").hardlink_to(staged_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(
        published(spark, tmp_path / "output").select("no_of_tolls")
    ) == [(1,)]


def test_stream_rejects_output_without_checkpoint_and_reports_missing_source(
    spark, tmp_path
):
    source_path = write_table(
        tmp_path / "output" / "left_over.parquet", schemas.MERGED, []
    )
    with pytest.raises(JobError, match="no checkpoint"):
        registers.stream_totals(spark, source_path, f"{tmp_path}/output")
    with pytest.raises(MissingTableError, match="nowhere"):
        registers.stream_totals(spark, f"{tmp_path}/nowhere", f"{tmp_path}/other")
