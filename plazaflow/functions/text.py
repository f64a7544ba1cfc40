"""Regex and whitespace helpers that distinguish no match (null) from an empty match."""

import unicodedata
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def transform_if_matches(
    text: Column, pattern: str, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` only if the pattern matches, to skip an expensive transformation where it would be a no-op."""
    return evaluate_once(text, lambda x: F.when(x.rlike(pattern), func(x)).otherwise(x))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``$``, this allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_first_match(text: Column, pattern: str) -> Column:
    """Return the first match. The pattern must not match the empty string."""
    return F.regexp_substr(text, F.lit(pattern))


def extract_all_groups(text: Column, pattern: str) -> Column:
    """Return capture group 1 of every match, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return capture group 1 of the first match, which may be empty."""
    return F.get(extract_all_groups(text, pattern), 0)


def extract_last_group(text: Column, pattern: str) -> Column:
    """Return capture group 1 of the last match, which may be empty."""
    return F.try_element_at(extract_all_groups(text, pattern), F.lit(-1))


def replace_literals(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def normalize_unicode(text: Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in for this, so non-ASCII strings go through a pandas UDF."""

    @F.pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFC", value), na_action="ignore"
        )

    return F.coalesce(
        normalize_nfc(F.when(F.octet_length(text) != F.length(text), text)), text
    )
