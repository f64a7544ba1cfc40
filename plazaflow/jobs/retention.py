"""Limit the growth of the appended revenue and fee tables by moving old pages to archive tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.errors import JobError
from plazaflow.operators.joins import join_group_values, union_with_source
from plazaflow.operators.newest import FETCH_ORDER, get_latest_per_key
from plazaflow.plans.merge import finished_crawls
from plazaflow.sources import schemas
from plazaflow.sources.addresses import TableAddress, open_table
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.files import Location
from plazaflow.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_table,
    working_copy,
    workspace,
)
from plazaflow.sources.tables import Table, conform
from plazaflow.sources.versioned import MarkerFileSet
from plazaflow.sources.widening import append_widening, read_widened


def classify_page_retention(
    crawl_runs: DataFrame, revenue: DataFrame, fees: DataFrame, keep: int
) -> DataFrame:
    """Assign a retention outcome to each page.

    A page is ``recent`` if it is from the ``keep``-th latest completed crawl or later, otherwise ``newest`` if it is
    a plaza's latest page in either table, and otherwise ``archived``.
    """
    completed_ids = finished_crawls(crawl_runs, revenue)
    is_recent = (
        F.max("crawl_id") >= completed_ids[-keep]
        if len(completed_ids) >= keep
        else F.lit(True)
    )
    combined_df = union_with_source(revenue=revenue, fees=fees).select(
        "source", "plaza_num", "crawl_id", *FETCH_ORDER
    )
    latest_df = get_latest_per_key(combined_df, ["source", "plaza_num"]).select(
        "page_id", F.lit(True).alias("is_newest")
    )
    outcome = (
        F.when(is_recent, "recent")
        .when(F.bool_or("is_newest"), "newest")
        .otherwise("archived")
    )
    return (
        combined_df.unionByName(latest_df, allowMissingColumns=True)
        .groupBy("page_id")
        .agg(outcome.alias("outcome"))
    )


class JournalledMove:
    """Moves rows from a live table to its archive, using a write-ahead journal to recover from a failure at any point.

    Before either table changes, a plan is written to the journal: the rows to retain (``kept``), the rows to archive
    (``moved``), and the archive's existing rows for the same pages (``present``). Applying a plan is idempotent.
    """

    def __init__(self, live: Table, archive: Table, journal: str):
        self.live, self.archive = live, archive
        self._folder = Location(live.spark, f"{journal}/plans")
        self._planned, self._finished = (
            MarkerFileSet(live.spark, f"{journal}/{name}")
            for name in ("planned", "finished")
        )

    def move(self, pages_df: DataFrame) -> None:
        live_df = read_widened(self.live)
        retained_df, expired_df = (
            join_group_values(live_df, pages_df, ["page_id"], how)
            for how in ("left_anti", "left_semi")
        )
        if not expired_df.isEmpty():
            self._carry_out(
                union_with_source(
                    kept=retained_df,
                    moved=expired_df,
                    present=self._archived_like(expired_df),
                )
            )

    def resume(self) -> None:
        """Complete an interrupted move, preserving any rows added to the live table since it was planned."""
        for plan_id in set(self._planned.entries()[-1:]) - set(
            self._finished.entries()
        ):
            plan_df = self.live.spark.read.parquet(f"{self._folder.path}/{plan_id}")
            snapshot_df = plan_df.filter(F.col("source") != "present").drop("source")
            current_df = (
                self.live.read(snapshot_df.schema)
                if self.live.exists()
                else snapshot_df
            )
            self._carry_out(
                plan_df.unionByName(
                    union_with_source(kept=current_df.exceptAll(snapshot_df))
                )
            )

    def _archived_like(self, df: DataFrame) -> DataFrame:
        """Return the archived rows for the pages in ``df``, conformed to its schema."""
        archive_df = (
            conform(read_widened(self.archive), df.schema)
            if self.archive.exists()
            else df.limit(0)
        )
        return join_group_values(
            archive_df, df.select("page_id").distinct(), ["page_id"], "left_semi"
        )

    def _carry_out(self, plan_df: DataFrame) -> None:
        plan_id = 1 + max(
            [*self._planned.entries(), *map(int, self._folder.children())], default=0
        )
        plan_dir = self._folder.new_folder(str(plan_id))
        source = F.col("source")
        plan_df.write.partitionBy("source").parquet(plan_dir.path, "append")
        self._planned.record(plan_id)

        plan_df = self.live.spark.read.parquet(plan_dir.path)
        expected_df = plan_df.filter(source != "kept").drop("source")
        with workspace(self.live.spark) as scratch_dir:
            append_widening(
                self.archive,
                materialize(
                    expected_df.exceptAll(self._archived_like(expected_df)),
                    under=scratch_dir,
                ),
            )
        self.live.overwrite(plan_df.filter(source == "kept").drop("source"))
        self._finished.record(plan_id)
        plan_dir.remove()


def archive_old_crawls(
    spark: SparkSession,
    crawl_runs: TableAddress,
    revenue: TableAddress,
    fees: TableAddress,
    revenue_archive: TableAddress,
    fee_archive: TableAddress,
    journal: str,
    keep: int = 3,
) -> DataFrame:
    """Archive pages older than the last ``keep`` completed crawls, except each plaza's latest; return the outcomes.

    All rows of a page move together, including duplicates. The job is idempotent, and an interrupted run is resumed
    by the next run with the same ``journal`` directory. No load may write to the tables while this runs.
    """
    if keep < 1:
        raise JobError("at least one crawl must be kept")
    archivers = [
        JournalledMove(
            open_table(spark, live, schema),
            open_table(spark, archive, schema),
            f"{journal}/{name}",
        )
        for name, live, archive, schema in (
            ("revenue", revenue, revenue_archive, schemas.REVENUE),
            ("fees", fees, fee_archive, schemas.FEES),
        )
    ]
    for archiver in archivers:
        archiver.resume()
    runs_df = open_table(spark, crawl_runs, schemas.CRAWL_RUNS).read()
    outcomes_df = materialize(
        classify_page_retention(
            runs_df, *(archiver.live.read() for archiver in archivers), keep
        )
    )
    for archiver in archivers:
        archiver.move(outcomes_df.filter(F.col("outcome") == "archived"))
    return outcomes_df


def source_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old crawls from working copies of the source tables, and count each page's live and archived rows."""
    dataset = Dataset(spark, data_dir)
    tables = {
        "live_revenue": working_copy(dataset.revenue),
        "live_fee": working_copy(dataset.fees),
        "archived_revenue": create_scratch_table(
            spark, "revenue-archive", schemas.REVENUE
        ),
        "archived_fee": create_scratch_table(spark, "fee-archive", schemas.FEES),
    }
    outcomes_df = archive_old_crawls(
        spark,
        dataset.crawl_runs,
        *tables.values(),
        create_scratch_folder(spark, "journal"),
    )
    page_dfs = {
        name: table.read_or_empty().select("page_id") for name, table in tables.items()
    }
    count_exprs = (
        F.count_if(F.col("source") == name).alias(f"{name}_rows") for name in tables
    )
    return (
        union_with_source(outcomes=outcomes_df, **page_dfs)
        .groupBy("page_id")
        .agg(F.min("outcome").alias("outcome"), *count_exprs)
    )
