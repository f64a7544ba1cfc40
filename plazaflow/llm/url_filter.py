"""Allow or block URLs using host and path rules, without a join and without leaving the JVM.

Each URL generates a few candidate keys, one per rule that could match it. A Bloom filter cascade built over the keys
of all input URLs determines exactly which are actual rules. Rows are never shuffled, so hot hosts cause no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazaflow.errors import JobError
from plazaflow.functions.text import evaluate_once
from plazaflow.llm.bloom_cascade import build_cascade
from plazaflow.llm.corpus import with_struct_fields

# If a rule appears with both verdicts, the one listed last here takes precedence.
VERDICTS = ("allow", "block")
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Limit the distinct rule shapes (verdict, host label count, path length), since they are embedded in the query plan.
MAX_RULE_SHAPES = 10_000


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``, parsed from the part of ``url`` after the first ``://``.

    Neither includes the query string or fragment. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": _lower_ascii(host), "path": path})


def _build_rule_key(verdict: Column, host: Column, path: Column) -> Column:
    """Build a composite key delimited by ``?``, which cannot occur in any component."""
    return F.concat_ws("?", verdict, host, path)


def _collect_rule_shapes(rules: DataFrame) -> Column:
    """Collect and validate the distinct rule shapes, and return them as a constant array column."""
    shape = F.struct(
        "verdict",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("length"),
    )
    shapes = (
        rules.select("verdict", F.to_json(shape))
        .distinct()
        .limit(MAX_RULE_SHAPES + 1)
        .collect()
    )
    if len(shapes) > MAX_RULE_SHAPES:
        raise JobError(
            f"the rules have more than {MAX_RULE_SHAPES} combinations of host depth and path length"
        )
    if invalid_verdicts := {verdict for verdict, _ in shapes} - set(VERDICTS):
        raise JobError(
            f"a rule's verdict is allow or block, not {', '.join(sorted(invalid_verdicts))}"
        )
    shapes_json = ",".join(sorted(text for _, text in shapes))
    return F.from_json(
        F.lit(f"[{shapes_json}]"),
        "array<struct<verdict: string, labels: int, length: int>>",
    )


def _build_candidate_rules(shapes: Column) -> Column:
    """Build a candidate rule per applicable shape from the row's host and path, as structs that sort by precedence."""

    def build_candidate(shape: Column) -> Column:
        host = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        path = F.left(F.col("path"), shape["length"])
        return F.struct(
            (F.length(host) + shape["length"]).alias("length"),
            F.length(host).alias("host_length"),
            shape["verdict"].alias("verdict"),
            F.concat(host, path).alias("rule"),
            _build_rule_key(shape["verdict"], host, path).alias("key"),
        )

    return F.transform(
        F.filter(shapes, lambda shape: shape["length"] <= F.length("path")),
        build_candidate,
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule`` (its host and path concatenated) and the ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches URLs on its host or any subdomain by
    path prefix. Precedence goes to the longest rule, then the longest host, then block over allow. If no rule matches,
    as with a null URL, ``rule`` is null and the verdict is ``default``.

    All rows are preserved, including duplicates. Rules without a host or verdict are ignored, a null path matches any
    path, and duplicate rules count once. Either input may be empty, and URLs may have any length. Existing output
    columns are overwritten. ``pages`` is scanned three times and must be deterministic.
    """
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull()).select(
        "verdict",
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    pages = with_host_and_path(pages)
    candidates = _build_candidate_rules(_collect_rule_shapes(rules))
    cascade = build_cascade(
        listed=rules.select(
            _build_rule_key(F.col("verdict"), F.col("host"), F.col("path")).alias("key")
        ),
        universe=pages.select(F.explode(candidates["key"]).alias("key")),
    )
    best_match = F.array_max(
        F.filter(candidates, lambda rule: cascade.contains(rule["key"]))
    )

    def build_result(rule: Column) -> Column:
        return F.struct(
            rule["rule"].alias("rule"),
            F.coalesce(rule["verdict"], F.lit(default)).alias("verdict"),
        )

    return with_struct_fields(pages, evaluate_once(best_match, build_result))
