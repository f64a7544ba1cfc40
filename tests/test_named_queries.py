"""Test named queries against their reference SQL and on empty tables."""

import re

import pytest

from plazaflow.catalog import discover_queries, load_sql_statements
from plazaflow.settings import overridden
from tests.helpers import assert_same_table, get_physical_plan, run_sql

QUERIES = discover_queries()
STATEMENTS = load_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    expected = run_sql(STATEMENTS[name], sample_dir)
    assert len(expected) > 0
    result_df = QUERIES[name](spark, sample_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_same_table(result_df, expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_in_non_default_time_zone(spark, awkward_dir, name):
    expected = run_sql(STATEMENTS[name], awkward_dir)
    assert len(expected) > 0
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_same_table(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
