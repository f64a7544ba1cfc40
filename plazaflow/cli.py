"""Command-line interface: one subcommand per job, with its parameters as options, plus named query subcommands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from plazaflow.catalog import discover_queries
from plazaflow.errors import JobError
from plazaflow.jobs import (
    database,
    extract,
    insights,
    labelled,
    merge,
    page_columns,
    publish,
    retention,
    source_load,
    upkeep,
)
from plazaflow.settings import build_session
from plazaflow.sources.addresses import open_table
from plazaflow.streaming import fetch_monitors, loads, registers
from plazaflow.streaming.batches import Pace

log = logging.getLogger("plazaflow")

JOBS = (
    insights.crawl_to_insights,
    source_load.load_sources,
    merge.merge_tables,
    insights.build_insights,
    extract.load_listing,
    extract.load_revenue,
    extract.load_fees,
    extract.quarantine_listing_rows,
    extract.quarantine_pages,
    extract.rescue_pages,
    labelled.import_labelled,
    source_load.load_details,
    merge.merge_newest,
    page_columns.merge_page_columns,
    database.merge_in_database,
    database.publish_in_database,
    retention.archive_old_crawls,
    upkeep.sync_listing,
    upkeep.reload_crawl,
    upkeep.upsert_revenue,
    upkeep.upsert_fee_schedules,
    upkeep.refresh_state_totals,
    upkeep.update_sketches,
    publish.publish_rates,
    publish.publish_history,
    publish.publish_profiles,
    publish.publish_queue,
    loads.stream_details,
    loads.stream_merged,
    loads.stream_pairs,
    registers.stream_register,
    registers.stream_totals,
    registers.stream_alerts,
    fetch_monitors.stream_health,
    fetch_monitors.stream_bursts,
)

# argparse settings for job parameters that aren't free-form strings.
TYPED_OPTIONS = {
    "strict": {"action": "store_true"},
    "strip_thousands": {
        "action": "store_true",
        "help": "read 16,250 as 16250 instead of cutting it at the comma",
    },
    "kind": {"choices": list(labelled.LAYOUTS)},
    "crawl": {"type": int},
    "keep": {"type": int},
    "crawls": {"type": int, "nargs": "+"},
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data directory and overwrite the output table, or show the first rows if none is given."""
    result_df = discover_queries()[name](spark, data_dir)
    if output:
        open_table(spark, output).overwrite(result_df)
    else:
        result_df.show(truncate=40)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_command(
    subparsers, name: str, job: Callable, given: Sequence[str] = ("spark",)
) -> argparse.ArgumentParser:
    command = subparsers.add_parser(
        name,
        help=_get_docstring_summary(job),
        description=inspect.getdoc(job).replace("``", ""),
    )
    command.set_defaults(job=job)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name == "pace":
            command.add_argument(
                "--every",
                help='keep running, one batch per interval such as "1 minute"',
            )
            command.add_argument(
                "--batch-bytes",
                type=int,
                help="the most that one batch reads of each source",
            )
        elif parameter.name not in given:
            option_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            option = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                option, **option_kwargs, **TYPED_OPTIONS.get(parameter.name, {})
            )
    return command


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plazaflow",
        description="A table is given as a parquet path, a catalog name, or jdbc:<url>#<table>.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        job=None
    )
    query_parser = _add_command(subparsers, "query", run_query, given=("spark", "name"))
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if the job raises a ``JobError``."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    if job is None:
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30}{_get_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("batch_bytes"))
    try:
        result = job(build_session(master), **options)
    except JobError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    log.info("%s finished", job.__name__)
    return 0
