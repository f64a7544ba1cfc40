"""Tests for consistent table behavior across storage backends and for atomic writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plazaflow.errors import (
    JobError,
    MissingColumnsError,
    MissingTableError,
    WriteError,
)
from plazaflow.sources import schemas
from plazaflow.sources.addresses import open_table
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.jdbc import JdbcTable, embedded_database
from plazaflow.sources.scratch import materialize, get_shared_folder, workspace
from plazaflow.sources.versioned import SnapshotTable, UpsertLog
from tests.helpers import assert_same_rows, to_sorted_tuples


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.mark.parametrize("storage", ["parquet", "catalog", "database"])
def test_append_and_overwrite_round_trip_edge_case_rows(
    spark, awkward_dir, tmp_path, database, storage
):
    addresses = {
        "parquet": f"{tmp_path}/revenue",
        "catalog": "stored_revenue",
        "database": f"{database.url}#revenue",
    }
    table = open_table(spark, addresses[storage], schemas.REVENUE)
    df = Dataset(spark, awkward_dir).revenue.read()
    assert not table.exists() and table.read_or_empty().count() == 0
    with pytest.raises(MissingTableError):
        table.read()
    table.append(df)
    table.append(df)
    assert_same_rows(table.read(), df.union(df))
    table.overwrite(df)
    assert_same_rows(table.read(), df)


def test_jdbc_read_uses_one_partition_per_connection(spark, database):
    table = JdbcTable(spark, database, "numbers")
    table.overwrite(spark.range(800))
    partition_sizes = [
        size
        for _, size in table.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == database.connections and sum(partition_sizes) == 800


def test_outlier_ids_do_not_skew_jdbc_partitions(spark, database):
    table = JdbcTable(spark, database, "numbers")
    outlier_ids = [-(2**63), 2**33, 2**40, 2**63 - 1, None]
    table.overwrite(spark.range(800).union(spark.createDataFrame(outlier_ids, "long")))
    partition_sizes = [
        size
        for _, size in table.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 805 and max(partition_sizes) < 120


@pytest.mark.parametrize(
    "columns",
    [
        ["int(id) AS number"],
        ["bigint(NULL) AS page_id", "7L AS crawl_id", "id AS plaza_num"],
        ["if(id < 120, id + 4611686018427387904, id) AS page_id"],
        ["if(id < 680, id - 4611686018427387904, id) AS page_id"],
        ["greatest(id, 400) AS mostly_one", "id"],
        ["repeat('x', id % 40) AS `only.text`"],
    ],
)
def test_jdbc_partitions_are_balanced_across_column_types_and_distributions(
    spark, database, columns
):
    table = JdbcTable(spark, database, "numbers")
    df = spark.range(800).selectExpr(*columns)
    table.overwrite(df)
    assert (
        max(
            size
            for _, size in table.read()
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 110
    )
    assert_same_rows(table.read(), df)


def test_jdbc_address_sets_partition_column_and_connection_count(spark, database):
    JdbcTable(spark, database, "numbers").overwrite(
        spark.range(90).selectExpr("id", "id % 3 AS part")
    )
    df = open_table(spark, f"{database.url}#numbers?split=part&connections=3").read()
    assert to_sorted_tuples(df.groupBy(F.spark_partition_id(), "part").count()) == [
        (0, 0, 30),
        (1, 1, 30),
        (2, 2, 30),
    ]
    with pytest.raises(MissingColumnsError, match="absent"):
        open_table(spark, f"{database.url}#numbers?split=absent").read()


def test_jdbc_write_error_includes_table_name(spark, database):
    with pytest.raises(WriteError, match="table lists could not"):
        JdbcTable(spark, database, "lists").overwrite(
            spark.range(1).select(F.array("id").alias("ids"))
        )


def test_jdbc_overwrite_preserves_existing_rows_when_input_query_fails(spark, database):
    table = JdbcTable(spark, database, "numbers")
    table.overwrite(spark.range(2))
    with pytest.raises(WriteError):
        table.overwrite(
            spark.range(50).filter(F.assert_true(F.col("id") < 49).isNull())
        )
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]


def test_task_retry_duplicates_are_removed_on_overwrite_and_reported_on_append(
    spark, database
):
    class DuplicateWriteTable(JdbcTable):
        """Simulate one task retry caused by losing an executor after it commits but before it reports success."""

        has_repeated = False

        def _send(self, df, mode):
            super()._send(df, mode)
            if not self.has_repeated:
                self.has_repeated = True
                super()._send(df.filter("id < 2"), "append")

    table = DuplicateWriteTable(spark, database, "numbers")
    table.overwrite(spark.range(5))
    assert_same_rows(table.read(), spark.range(5))
    with pytest.raises(
        WriteError, match="holds 12 rows after the write, and should hold 10"
    ):
        DuplicateWriteTable(spark, database, "numbers").append(spark.range(5))


def test_failed_snapshot_write_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(spark.range(2))
    with pytest.raises(WriteError):
        table.overwrite(
            spark.range(50).filter(F.assert_true(F.col("id") < 49).isNull())
        )
    reopened_table = open_table(spark, str(tmp_path))
    assert to_sorted_tuples(reopened_table.read()) == [(0,), (1,)]
    reopened_table.append(spark.range(2, 3))
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_snapshot_retention_only_deletes_versions_written_by_same_instance(
    spark, tmp_path
):
    SnapshotTable(spark, str(tmp_path)).overwrite(spark.range(1))
    reopened_table = SnapshotTable(spark, str(tmp_path), keep=2)
    for num_rows in range(2, 6):
        reopened_table.overwrite(spark.range(num_rows))
    assert sorted(folder.name for folder in tmp_path.glob("v*")) == ["v1", "v4", "v5"]


def test_upsert_log_reads_are_consistent_before_and_after_compaction(spark, tmp_path):
    table, expected_state = UpsertLog(spark, str(tmp_path), fold_every=2), {}
    for batch_id, changes in enumerate(
        [{1: 1, 2: 2}, {2: 0, 3: 3}, {1: 0, 2: 5}, {4: 4}, {3: 9, 4: 0}]
    ):
        updates_df = spark.createDataFrame(changes.items(), "key int, value int")
        table.upsert(updates_df, batch_id, ["key"], F.col("value") > 0)
        expected_state |= changes
        expected = [
            (key, value) for key, value in sorted(expected_state.items()) if value > 0
        ]
        assert (
            to_sorted_tuples(table.read())
            == to_sorted_tuples(open_table(spark, str(tmp_path)).read())
            == expected
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    with pytest.raises(WriteError, match="kept by a stream"):
        open_table(spark, str(tmp_path)).overwrite(updates_df)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_workspace_is_cleaned_up_after_failure(spark):
    with pytest.raises(JobError), workspace(spark) as workspace_dir:
        assert materialize(spark.range(3), under=workspace_dir).count() == 3
        raise JobError("made-up failure")
    assert Path(workspace_dir).parent.exists() and not Path(workspace_dir).exists()


def test_local_scratch_dir_and_embedded_database_are_rejected_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    with pytest.raises(JobError, match="embedded"), embedded_database(cluster_session):
        pass
