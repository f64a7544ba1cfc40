"""CLI tests, run in-process against the test SparkSession."""

from plazaflow.catalog import discover_queries
from plazaflow.cli import main
from tests import site
from tests.helpers import to_sorted_tuples, write_dataset


def run(command: str) -> int:
    return main(command.split())


def test_pipeline_commands_build_insights_from_raw_pages(spark, tmp_path, caplog):
    dataset_dir = write_dataset(
        tmp_path,
        listing_responses=[site.response_row(1, site.listed(7))],
        plaza_pages=[site.page(1)],
    )
    input_args = f"--responses {dataset_dir}/listing_responses.parquet --pages {dataset_dir}/plaza_pages.parquet"
    source_args = f"--listing {dataset_dir}/listing --revenue {dataset_dir}/revenue --fees {dataset_dir}/fees"
    assert (
        run(
            f"load-sources {input_args} {source_args} --quarantine {dataset_dir}/quarantine"
        )
        == 0
    )
    assert "pages: 1 accepted" in caplog.text
    assert (
        run(f"merge-tables {source_args} --destination {dataset_dir}/merged --strict")
        == 0
    )
    assert (
        run(
            f"build-insights --merged {dataset_dir}/merged --destination insights_from_commands"
        )
        == 0
    )
    assert to_sorted_tuples(spark.table("insights_from_commands")) == [
        ("Orvessa", 540, 234, 40000, 12034, 15000, 1, 1)
    ]


def test_stream_command_processes_available_data_and_exits(spark, tmp_path):
    dataset_dir = write_dataset(tmp_path, plaza_pages=[site.page(1)])
    assert (
        run(
            f"stream-details --pages {dataset_dir}/plaza_pages.parquet --folder {dataset_dir}/details --batch-bytes 1000"
        )
        == 0
    )
    assert spark.read.parquet(f"{dataset_dir}/details/fees").count() == 2


def test_query_command_writes_output_table(spark, awkward_dir, tmp_path):
    assert (
        run(f"query merge_input_gate --data-dir {awkward_dir} --output {tmp_path}/gate")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/gate").count() == 8


def test_job_error_is_logged_and_returns_exit_code_one(spark, tmp_path, caplog):
    assert (
        run(
            f"build-insights --merged {tmp_path}/absent --destination {tmp_path}/insights"
        )
        == 1
    )
    assert "absent does not exist" in caplog.text


def test_queries_command_lists_all_named_queries(capsys):
    assert run("queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_queries()
    )
