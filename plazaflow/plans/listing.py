"""Parse raw listing responses into the table of plazas.

A response is a JSON object whose field ``d`` holds a slice of the site's HTML grid, one plaza per row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions.numbers import digits_value, first_digit_run
from plazaflow.functions.text import extract_all_groups, extract_first_group
from plazaflow.operators.parsing import with_computed
from plazaflow.sources.dataset import Dataset

# Layout of the site's grid: its tags, column order, and the pattern for the plaza name in the link cell.
ROW_TAG, CELL_TAG = "tr", "td"
GRID_COLUMNS = (
    "sr_no",
    "state_name",
    "nh_no",
    "link",
    "toll_plaza_location",
    "section_stretch",
)
LINK_NAME_PATTERN = r"(?d)> (.*?)<"

DESCRIPTION_COLUMNS = (
    "toll_plaza_name",
    "state_name",
    "nh_no",
    "toll_plaza_location",
    "section_stretch",
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def _extract_tag_contents(text: Column, tag: str) -> Column:
    """Extract all non-greedy matches between a literal ``<tag>`` and ``</tag>``."""
    return extract_all_groups(
        text, rf"(?s)\G(?>.*?<{tag}>)([^<]*+(?:(?!</{tag}>)<[^<]*)*+)</{tag}>"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each ``body`` with a ``verdict`` and, if the verdict is ``ok``, the HTML ``grid``."""
    body = F.col("body")
    # Spark's parser ignores trailing content after the first value, so wrap the body in an array. It is a single
    # well-formed object only if the next element is a sentinel that the body cannot contain: its own hash.
    sentinel = F.xxhash64(body)
    wrapped = F.concat(
        F.lit("["), body, F.lit(',{"d":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = responses.withColumn(
        "values", F.from_json(wrapped, "array<struct<d:variant>>", _STRICT_JSON_OPTIONS)
    )

    envelope = F.get("values", 0)
    next_element = F.get("values", 1)
    is_single_object = envelope.isNotNull() & next_element["d"].try_cast(
        "bigint"
    ).eqNullSafe(sentinel)
    has_grid = F.schema_of_variant(envelope["d"]).eqNullSafe("STRING")
    verdict = (
        F.when(body.isNull() | (body == ""), "empty")
        .when(~is_single_object, "not_json")
        .when(~has_grid, "no_grid")
        .otherwise("ok")
    )
    grid = F.when(F.col("verdict") == "ok", envelope["d"].cast("string"))
    return (
        parsed.withColumn("verdict", verdict)
        .withColumn("grid", grid)
        .drop("body", "values")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its validation result and grid size."""
    row_count = F.array_size(_extract_tag_contents(F.col("grid"), ROW_TAG))
    return (
        parse_responses(responses)
        .select(
            "response_id",
            "crawl_id",
            "verdict",
            F.length("grid").alias("grid_chars"),
            row_count.alias("grid_rows"),
        )
        .distinct()
    )


def grid_rows(responses: DataFrame) -> DataFrame:
    """Explode each grid into row positions and text, without deduplicating redelivered responses."""
    rows = F.posexplode(_extract_tag_contents(F.col("grid"), ROW_TAG)).alias(
        "row_pos", "row_text"
    )
    return parse_responses(responses).select(
        "response_id", "crawl_id", "fetched_at", rows
    )


def _validate_grid_rows(rows: DataFrame) -> DataFrame:
    """Add ``cells``, the plaza number and a rejection ``reason`` (null if valid) to the output of ``grid_rows``."""
    cell_count = F.array_size("cells")
    reason = (
        F.when(cell_count == 0, "no_cells")
        .when(cell_count < len(GRID_COLUMNS), "short")
        .when(cell_count > len(GRID_COLUMNS), "wide")
        .when(F.col("digits").isNull(), "no_number")
        .when(F.col("toll_plaza_num").isNull(), "number_too_large")
    )
    return (
        rows.transform(
            with_computed, "cells", _extract_tag_contents(F.col("row_text"), CELL_TAG)
        )
        .transform(with_computed, "digits", first_digit_run(_get_cell("link")))
        .withColumn("toll_plaza_num", digits_value(F.col("digits")))
        .withColumn("reason", reason)
    )


def _get_cell(name: str) -> Column:
    return F.get("cells", GRID_COLUMNS.index(name))


def _select_valid_rows(rows: DataFrame) -> DataFrame:
    valid_rows = _validate_grid_rows(rows).filter(F.col("reason").isNull())
    return valid_rows.select(
        "response_id",
        "row_pos",
        "crawl_id",
        "fetched_at",
        *(_get_cell(name).alias(name) for name in GRID_COLUMNS if name != "link"),
        "toll_plaza_num",
        extract_first_group(_get_cell("link"), LINK_NAME_PATTERN).alias(
            "toll_plaza_name"
        ),
    )


def extract_listing_observations(responses: DataFrame) -> DataFrame:
    """Return valid grid rows with their fetch time. Duplicates are kept to avoid a shuffle and support streaming."""
    return _select_valid_rows(grid_rows(responses))


def extract_listed_plazas(responses: DataFrame) -> DataFrame:
    """Return one row per valid grid row of each response, preserving the raw cell text.

    Deduplicating at row level also spreads a very large response across partitions before its cells are parsed.
    """
    return _select_valid_rows(grid_rows(responses).distinct()).drop("fetched_at")


def get_rejected_rows(responses: DataFrame) -> DataFrame:
    """Return the grid rows that ``extract_listed_plazas`` rejects, with their text and rejection reason."""
    rejected = _validate_grid_rows(grid_rows(responses)).filter(
        F.col("reason").isNotNull()
    )
    cell_count = F.array_size("cells").alias("cell_count")
    return rejected.select(
        "response_id", "row_pos", cell_count, "reason", "row_text"
    ).distinct()


def compare_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each plaza number as added, removed, changed or unchanged between two listings."""
    key, is_new = "toll_plaza_num", F.col("is_new")
    combined = old.select(
        key, *DESCRIPTION_COLUMNS, F.lit(False).alias("is_new")
    ).union(new.select(key, *DESCRIPTION_COLUMNS, F.lit(True)))
    descriptions = combined.groupBy(key, *DESCRIPTION_COLUMNS).agg(
        F.bool_or(~is_new).alias("in_old"), F.bool_or(is_new).alias("in_new")
    )
    in_old = F.col("in_old")
    in_new = F.col("in_new")
    name = F.col("toll_plaza_name")
    change_kind = (
        F.when(~F.bool_or(in_old), "added")
        .when(~F.bool_or(in_new), "removed")
        .when(F.bool_or(in_old != in_new), "changed")
        .otherwise("unchanged")
    )
    return descriptions.groupBy(key).agg(
        change_kind.alias("change_kind"),
        F.min(F.when(in_old, name)).alias("old_name"),
        F.min(F.when(in_new, name)).alias("new_name"),
    )


def listing_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listing responses as valid, empty, malformed or error responses."""
    return validate_responses(Dataset(spark, data_dir).responses.read())
