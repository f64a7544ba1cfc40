"""Parse numeric values from the site's text."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from plazaflow.functions.text import extract_first_match, is_full_match

MONEY_TYPE = "decimal(11,2)"


def first_digit_run(text: Column) -> Column:
    """Extract the first sequence of Unicode decimal digits as a string: ``Rs. 1,234.56`` yields ``1``."""
    return extract_first_match(text, r"\p{Nd}+")


def without_thousands_separators(text: Column) -> Column:
    """Remove grouping commas from numbers in thousands (``1,234``) or lakh/crore (``12,34,567``) format."""
    return F.regexp_replace(
        text, r"(?<=\p{Nd}),(?=\p{Nd}{2},\p{Nd}|\p{Nd}{3}(?!\p{Nd}))", ""
    )


def digits_value(digits: Column) -> Column:
    """Parse Unicode decimal digits as ``bigint``; return null on overflow."""
    ascii_digits = F.when(F.octet_length(digits) == F.length(digits), digits)
    return ascii_digits.otherwise(
        F.translate(digits, *_build_digit_translation())
    ).try_cast("bigint")


@cache
def _build_digit_translation() -> tuple[str, str]:
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def parse_integer(text: Column) -> Column:
    """Parse one to nine ASCII digits as ``bigint``. Longer values are placeholders and yield null."""
    return F.when(is_full_match(text, "[0-9]{1,9}"), text.cast("bigint"))


def money(text: Column) -> Column:
    """Parse an amount such as ``85`` or ``2,775.50``; return null for ``-``, ``Exempt`` or ``Rs. 85``."""
    amount_text = F.replace(text, F.lit(","))
    return F.when(
        is_full_match(amount_text, r"[0-9]{1,9}(?:\.[0-9]{1,2})?"),
        amount_text.cast(MONEY_TYPE),
    )


def is_decimal(text: Column) -> Column:
    """Check for an optional sign and ASCII digits with at most one decimal point, ignoring surrounding whitespace."""
    return is_full_match(text, r"\s*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)\s*+")


def truncated_int(text: Column) -> Column:
    """Truncate a decimal string toward zero (``540.97`` yields 540); return null if invalid or on 32-bit overflow.

    A direct cast rejects fractions in ANSI mode, and casting through ``double`` would accept ``1e3``.
    """
    integer_part = F.regexp_extract(
        text, r"\A\s*+([+-]?[0-9]++)(?:\.[0-9]*+)?\s*+\z", 1
    )
    is_fraction = is_full_match(text, r"\s*+[+-]?\.[0-9]++\s*+")
    return F.coalesce(
        F.nullif(integer_part, F.lit("")).try_cast("int"), F.when(is_fraction, 0)
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as ``double`` to avoid decimal scale rules; return null if the denominator is zero."""
    numerator_col, denominator_col = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator_col.cast("double"), denominator_col.cast("double"))
