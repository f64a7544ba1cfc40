"""Test URL rules against a pure-Python reference, and Bloom cascade exactness. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from plazaflow.errors import JobError
from plazaflow.llm.bloom_cascade import build_cascade
from plazaflow.llm.queries import URL_RULES
from plazaflow.llm.url_filter import classify_urls
from tests.helpers import get_physical_plan, to_sorted_tuples
from tests.llm.texts import clashing_columns_preserved, with_clashing_columns


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        "host",
        "rule",
        "key",
    )
    return classify_urls(
        pages_df,
        spark.createDataFrame(rules, "verdict string, host string, path string"),
        **options,
    )


def reference_url_verdict(url: str | None, rules) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_edge_case_urls_match_reference(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://COM/",
        "http://com",
        "HTTP://WWW.Example.COM/en/x?y#z",
    ]
    urls += [
        "http://a.www.example.com/en/",
        "http://xexample.com/en/",
        "http://example.com/EN/",
        "http://É.net/fr/",
    ]
    urls += [
        "http://example.com:80/en/",
        "http://a.net?/es/",
        "x?u=ftp://b.net/es/\n",
        "http://.net/es/" + "a" * 10**6,
    ]
    result_df = run_url_filter(spark, urls * 2, URL_RULES)
    expected = [reference_url_verdict(url, URL_RULES) for url in urls * 2]
    assert to_sorted_tuples(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == to_sorted_tuples(expected)
    assert clashing_columns_preserved(result_df)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(result_df))


def test_many_rules_with_ties_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(1_500)]
    result_df = run_url_filter(spark, urls, rules).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_url_verdict(url, rules) for url in urls
    )


def test_empty_tables_and_incomplete_rules(spark):
    assert run_url_filter(spark, [], URL_RULES).count() == 0
    assert to_sorted_tuples(
        run_url_filter(spark, ["a://b/c"], [], default="block").select(
            "rule", "verdict"
        )
    ) == [(None, "block")]
    rules = [(None, "b", "/c"), ("allow", None, "/c"), ("block", "B", None)]
    assert to_sorted_tuples(
        run_url_filter(spark, ["a://b/c"], rules).select("rule", "verdict")
    ) == [("b", "block")]
    with pytest.raises(JobError, match="not deny"):
        run_url_filter(spark, [], [("deny", "b", "/")])


def test_multi_level_cascade_is_exact_on_its_universe(spark):
    universe_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    members_df = universe_df.filter("id % 7 = 0")
    cascade = build_cascade(members_df, universe_df)
    assert (
        len(cascade.levels) > 3
        and sum(level.bits for level in cascade.levels) < 16 * members_df.count()
    )
    assert universe_df.filter(
        cascade.contains(F.col("key")) != F.expr("id % 7 = 0")
    ).isEmpty()
    with pytest.raises(JobError, match="more than 1000 bits"):
        build_cascade(members_df, universe_df, max_bits=1_000)
