"""Update stored tables incrementally as crawls arrive, instead of repeatedly appending the same plazas.

Every step is idempotent, and batches can arrive in any order. A crawl touches nearly every plaza, so each step
writes a new snapshot of its table; if it is interrupted, the previous snapshot remains current.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.operators.crawls import list_crawl_ids, iter_crawls, filter_by_crawl
from plazaflow.operators.newest import (
    FETCH_ORDER,
    get_latest_per_key,
    upsert_latest_pages,
)
from plazaflow.plans.insights import state_totals
from plazaflow.plans.listing import (
    compare_listings,
    extract_listed_plazas,
    extract_listing_observations,
)
from plazaflow.plans.sketches import estimate_distinct_counts, build_hll_sketches
from plazaflow.sources import schemas
from plazaflow.sources.addresses import TableAddress, open_table
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_table,
    working_copy,
    workspace,
)
from plazaflow.sources.tables import CrawlTable
from plazaflow.sources.versioned import BatchLog, SnapshotTable


def upsert_revenue(
    spark: SparkSession, revenue: TableAddress, folder: str
) -> DataFrame:
    """Upsert each crawl's revenue rows, and return the table of each plaza's latest row and first fetch time."""
    target = SnapshotTable(spark, folder, schemas.CURRENT_FACTS)
    for batch_df in iter_crawls(open_table(spark, revenue, schemas.REVENUE).read()):
        candidates_df = target.read_or_empty().unionByName(
            batch_df.withColumn("first_fetched_at", F.col("fetched_at"))
        )
        target.overwrite(
            get_latest_per_key(
                candidates_df, ["plaza_num"], first_fetched_at=F.min("first_fetched_at")
            )
        )
    return target.read_or_empty()


def upsert_fee_schedules(
    spark: SparkSession, fees: TableAddress, folder: str
) -> DataFrame:
    """Upsert each crawl's fee rows, replacing schedules in full, and return each plaza's latest schedule."""
    target = SnapshotTable(spark, folder, schemas.FEES)
    for batch_df in iter_crawls(open_table(spark, fees, schemas.FEES).read()):
        target.overwrite(
            upsert_latest_pages(target.read_or_empty(), batch_df, "plaza_num")
        )
    return target.read_or_empty()


def refresh_state_totals(
    spark: SparkSession, merged: TableAddress, folder: str
) -> DataFrame:
    """Refresh and return state totals over each plaza's latest page, processing merged rows one crawl at a time.

    Each plaza's current contribution is stored alongside the totals, so earlier batches are never reread. If a run
    fails between the two writes, the next batch restores consistency.
    """
    contributions = SnapshotTable(spark, f"{folder}/contributions", schemas.MERGED)
    totals = SnapshotTable(spark, f"{folder}/totals", schemas.STATE_TOTALS)
    for batch_df in iter_crawls(open_table(spark, merged, schemas.MERGED).read()):
        contributions.overwrite(
            upsert_latest_pages(contributions.read_or_empty(), batch_df, "plaza_num")
        )
        totals.overwrite(state_totals(contributions.read()))
    return totals.read_or_empty()


def reload_crawl(
    spark: SparkSession, revenue: TableAddress, folder: str, crawl: int | None = None
) -> None:
    """Overwrite one crawl partition of a revenue table (the latest by default), deduplicated to one row per plaza."""
    revenue_df = open_table(spark, revenue, schemas.REVENUE).read()
    for crawl_id in list_crawl_ids(revenue_df)[-1:] if crawl is None else [crawl]:
        latest_df = get_latest_per_key(
            filter_by_crawl(revenue_df, crawl_id), ["plaza_num"]
        ).select(*revenue_df.columns)
        CrawlTable(spark, folder).replace_crawls(latest_df, [crawl_id])


def sync_listing(
    spark: SparkSession,
    responses: TableAddress,
    listing: TableAddress,
    changes: TableAddress,
) -> None:
    """Sync the stored listing with the latest landed listing, and record the change type for each plaza number.

    Rows of unchanged plazas are preserved. If no listing has landed, all plazas are reported as unchanged.
    """
    listing = open_table(spark, listing, schemas.LISTING)
    changes = open_table(spark, changes)
    responses_df = open_table(spark, responses, schemas.RESPONSES).read()
    crawls_desc = (
        filter_by_crawl(responses_df, crawl_id)
        for crawl_id in reversed(list_crawl_ids(responses_df))
    )
    latest_df = next(
        (
            crawl_df
            for crawl_df in crawls_desc
            if not extract_listing_observations(crawl_df).isEmpty()
        ),
        None,
    )
    old_df = listing.read_or_empty()
    if latest_df is None:
        changes.overwrite(compare_listings(old_df, old_df))
        return
    new_df = materialize(extract_listed_plazas(latest_df).select(*old_df.columns))
    changes.overwrite(compare_listings(old_df, new_df))
    unchanged_df = changes.read().filter(F.col("change_kind") == "unchanged")
    synced_df = old_df.join(unchanged_df, "toll_plaza_num", "left_semi").unionByName(
        new_df.join(unchanged_df, "toll_plaza_num", "left_anti")
    )
    listing.overwrite(materialize(synced_df))


def update_sketches(
    spark: SparkSession, merged: TableAddress, folder: str
) -> DataFrame:
    """Add a batch of merged rows to the stored HLL sketches, and return distinct-count estimates over all batches.

    Each batch stores its own sketches per crawl and state, so late-arriving rows add to their crawl. A batch is
    identified by a digest of its rows, so replaying it is a no-op. Rows in two different batches are counted twice.
    """
    sketches_df = build_hll_sketches(open_table(spark, merged, schemas.MERGED).read())
    batch_log = BatchLog(spark, folder, sketches_df.schema)
    with workspace(spark) as scratch_dir:
        sketches_df = materialize(sketches_df, under=scratch_dir)
        batch_log.append(
            sketches_df, sketches_df.agg(F.xxhash64(F.sum("digest"))).first()[0]
        )
    return estimate_distinct_counts(batch_log.read())


def revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current facts, one row per plaza, by upserting each crawl."""
    return upsert_revenue(
        spark,
        Dataset(spark, data_dir).revenue,
        create_scratch_folder(spark, "current-facts"),
    )


def fee_schedule_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current fee schedules by upserting each crawl."""
    return upsert_fee_schedules(
        spark, Dataset(spark, data_dir).fees, create_scratch_folder(spark, "schedules")
    )


def insights_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh state totals incrementally by crawl, replacing each plaza's previous values with its latest ones."""
    return refresh_state_totals(
        spark, Dataset(spark, data_dir).merged, create_scratch_folder(spark, "totals")
    )


def crawl_reload_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue partitioned by crawl, reload the latest partition, and summarize the rows per crawl and plaza."""
    revenue = Dataset(spark, data_dir).revenue
    target = CrawlTable(spark, create_scratch_folder(spark, "revenue"), schemas.REVENUE)
    target.append(revenue.read())
    reload_crawl(spark, revenue, target.name)
    return (
        target.read()
        .groupBy("crawl_id", "plaza_num")
        .agg(
            F.count("*").alias("stored_rows"),
            F.countDistinct("page_id").alias("pages"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max_by("page_id", F.struct(*FETCH_ORDER)).alias("last_page_id"),
        )
    )


def listing_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a working copy of the listing, and report which plazas were added, removed or changed."""
    dataset = Dataset(spark, data_dir)
    changes = create_scratch_table(spark, "listing-changes", schemas.LISTING_CHANGES)
    sync_listing(spark, dataset.responses, working_copy(dataset.listing), changes)
    return changes.read()


def approx_state_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plazas, pages and operators per state and overall, from HLL sketches stored per crawl."""
    return update_sketches(
        spark, Dataset(spark, data_dir).merged, create_scratch_folder(spark, "sketches")
    )
