"""Parse plaza identifiers: the number from a URL, and the name and operation type from a heading."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plazaflow.functions.html import decode_basic_entities
from plazaflow.functions.text import (
    normalize_unicode,
    extract_first_group,
    extract_last_group,
    is_full_match,
    evaluate_once,
    normalize_whitespace,
    strip,
)

# The plaza number's query parameter, and the operation type format in headings such as "Tavo (Old) (BOT(Toll))".
NUMBER_PARAMETER = "TollPlazaID"
OPERATION_TYPE_PATTERN = r"\(([^)]+)\)*"
TYPE_SUFFIX = "(Toll"

# Naming convention for the count columns in the insights table.
COUNT_COLUMN_PREFIX = "TotNoOf"
DIGITS_PLACEHOLDER = "Unknown"


def plaza_number(url: Column) -> Column:
    """Extract the plaza number from a detail page URL; return null unless the first ``TollPlazaID`` is valid."""
    query = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    value = F.regexp_extract(query, rf"(?:\A|&){NUMBER_PARAMETER}(?:=([^&]*)|&|\z)", 1)
    return F.when(is_full_match(value, "[0-9]+"), value.try_cast("bigint"))


def operation_type(heading: Column) -> Column:
    """Extract the last parenthesized text. Nested parentheses stay unclosed: ``(BOT(Toll))`` yields ``BOT(Toll``."""
    return extract_last_group(heading, OPERATION_TYPE_PATTERN)


def plaza_name(heading: Column, heading_type: Column) -> Column:
    """Extract the plaza name as it is expected to appear in the listing.

    Removes the operation type from the heading, then takes the text before the first parenthesis plus the first
    single-word qualifier: ``Tavo (Old) (BOT)`` yields ``Tavo (Old)``, and ``Tavo (Km 12) (BOT)`` yields ``Tavo``.
    """
    remainder = F.replace(heading, heading_type)

    def append_qualifier(base_name: Column) -> Column:
        qualifier = extract_first_group(
            F.replace(remainder, base_name), r"(\([\p{L}\p{N}_]++\))"
        )
        return F.when(base_name.isNotNull(), F.concat_ws(" ", base_name, qualifier))

    # Anchor the pattern so it fails in a single pass on a long heading with no closing parenthesis.
    return evaluate_once(
        strip(extract_first_group(remainder, r"\A\(*+([^(]++)\([^)]*+\)")),
        append_qualifier,
    )


def normalize_operation_type(raw_type: Column) -> Column:
    """Normalize an operation type for the merged table: ``BOT(Toll`` becomes ``BOT``."""
    return F.replace(raw_type, F.lit(TYPE_SUFFIX))


def type_name(stored_type: Column) -> Column:
    """The type as insights count it: ``Public Funded`` gives ``PublicFunded``, ``OMT 12`` gives ``OMTUnknown``."""
    return F.regexp_replace(
        F.regexp_replace(stored_type, r"\d+", DIGITS_PLACEHOLDER), r"\s+", ""
    )


def count_column(name: Column) -> Column:
    """Return the name of the insights count column for a ``type_name``."""
    return F.concat(F.lit(COUNT_COLUMN_PREFIX), name)


def folded_name(name: Column) -> Column:
    """Normalize a name's entities, Unicode form, case and whitespace for matching. Accents are preserved."""
    return normalize_whitespace(F.lower(normalize_unicode(decode_basic_entities(name))))
