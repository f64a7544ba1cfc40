"""Parsing for the site's date format, and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plazaflow.functions.text import is_full_match

# The site's date format, such as 05-March-2022 or 05-Mar-2022.
DATE_TOKEN = "[0-9]{2}-[A-Za-z]+-[0-9]{4}"
DATE_TOKEN_ANY_SCRIPT = r"\p{Nd}{2}-[A-Za-z]+-\p{Nd}{4}"
MONTHS = "January February March April May June July August September October November December".split()

SECONDS_PER_DAY = 86_400


def site_date(text: Column) -> Column:
    """Parse a string that is exactly one date token from 1900 onward; return null for anything else."""
    month_names = "|".join(f"{month}|{month[:3]}" for month in MONTHS)
    is_well_formed = is_full_match(
        text, rf"[0-9]{{2}}-(?i:{month_names})-(?:19|[2-9][0-9])[0-9]{{2}}"
    )
    short_form = F.concat(F.substring(text, 1, 6), F.substring(text, -5, 5))
    return F.when(is_well_formed, F.try_to_date(short_form, "dd-MMM-yyyy"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact fractional seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days (86,400 seconds each) between two ``timestamp_ntz`` values."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to exact seconds since the Unix epoch."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp.cast("date"), "month")
