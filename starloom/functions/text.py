"""Strict parsers for numbers and dates that the sources store as strings.

A value is *missing* if it is null, empty or only spaces. Otherwise it is trimmed, and it is *unreadable* unless it
matches one of the formats below. Both cases parse to null, so malformed values never fail a job.

Dates are rewritten as ISO strings and cast, which rejects invalid calendar dates. Spark's pattern-based parser is
slower and uses the session time zone, in which some dates and times do not exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 28, 28.0, -1.5
_NUMBER_PATTERN = r"-?\d{1,9}(\.\d{1,4})?"
# 05-Mar-2024 12:00:00 AM
_CLOCK_DATE_PATTERN = (
    r"(?i)\d\d?-[a-z]{3}-[1-9]\d{3} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [ap]m"
)
# 2024-03-05, 2024-03-05 14:30:00
_ISO_DATE_PATTERN = r"[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_missing(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. All other strings, including those with only spaces, are unchanged."""
    return F.nullif(text, F.lit(""))


def parse_number(text: Column | str) -> Column:
    """Parse the text as an exact decimal."""
    trimmed = F.trim(text)
    return F.when(_matches_pattern(trimmed, _NUMBER_PATTERN), trimmed).cast(
        "decimal(19,4)"
    )


def parse_whole_number(text: Column | str) -> Column:
    """Parse the text as an int, truncating toward zero."""
    trimmed = F.trim(text)
    return F.when(
        _matches_pattern(trimmed, _NUMBER_PATTERN), F.substring_index(trimmed, ".", 1)
    ).cast("int")


def parse_clock_date(text: Column | str) -> Column:
    """The day of a text like ``05-Mar-2024 12:00:00 AM``."""
    trimmed = F.trim(text)
    return F.when(
        _matches_pattern(trimmed, _CLOCK_DATE_PATTERN), _to_iso_date(trimmed)
    ).try_cast("date")


def parse_clock_time(text: Column | str) -> Column:
    """Parse the same format as :func:`parse_clock_date` into a ``timestamp_ntz``. 12 AM is midnight."""
    trimmed = F.trim(text)
    iso_timestamp = F.concat_ws(" ", _to_iso_date(trimmed), _to_iso_time(trimmed))
    return F.when(
        _matches_pattern(trimmed, _CLOCK_DATE_PATTERN), iso_timestamp
    ).try_cast("timestamp_ntz")


def parse_any_date(text: Column | str) -> Column:
    """Parse the date from an ISO date, an ISO timestamp or a 12-hour datetime string."""
    trimmed = F.trim(text)
    iso_date = F.when(
        _matches_pattern(trimmed, _ISO_DATE_PATTERN), F.substring_index(trimmed, " ", 1)
    )
    return F.coalesce(iso_date.try_cast("date"), parse_clock_date(text))


def _to_iso_date(datetime_text: Column) -> Column:
    day_month_year = F.substring_index(datetime_text, " ", 1)
    month = F.find_in_set(F.upper(F.substring(day_month_year, -8, 3)), F.lit(_MONTHS))
    return F.concat_ws(
        "-",
        F.substring(day_month_year, -4, 4),
        month,
        F.substring_index(datetime_text, "-", 1),
    )


def _to_iso_time(datetime_text: Column) -> Column:
    hour = F.substring_index(
        F.substring_index(datetime_text, ":", 1), " ", -1
    ).try_cast("int")
    pm_offset = F.when(F.upper(datetime_text).endswith("PM"), 12).otherwise(0)
    return F.concat_ws(":", hour % 12 + pm_offset, F.substring(datetime_text, -8, 5))


def format_day_first(date_column: str) -> Column:
    """Format a date column as ``dd-MM-yyyy``. Avoids ``date_format``, which converts through the session time zone."""
    return F.array_join(F.reverse(F.split(F.col(date_column).cast("string"), "-")), "-")
