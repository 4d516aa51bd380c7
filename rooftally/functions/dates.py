"""Date expressions for crawl weeks and for parsing dates in input files."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.functions.text import trim_blanks

CRAWL_DAY = "Tuesday"
YEAR_FIRST_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DAY_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})-([0-9]{1,2})-((?!0000)[0-9]{4})\z"


def week_start(day: Column | str | dt.date) -> Column:
    """Return the latest crawl day on or before `day`."""
    day = F.lit(day) if isinstance(day, dt.date) else day
    return F.next_day(F.date_sub(day, 7), CRAWL_DAY)


def parse_date(text: Column) -> Column:
    """Parse a year-first or day-first date (4-digit year; `-`, `/` or `.`), or return null."""
    normalized = F.translate(trim_blanks(text), "/.", "--")
    return (
        F.when(normalized.rlike(YEAR_FIRST_DATE_PATTERN), normalized)
        .when(
            normalized.rlike(DAY_FIRST_DATE_PATTERN),
            F.regexp_replace(normalized, DAY_FIRST_DATE_PATTERN, "$3-$2-$1"),
        )
        .try_cast("date")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two `timestamp_ntz` values, regardless of session time zone."""
    return (end - start).cast("interval second").cast("decimal(24, 6)").cast("double")


def latest_first_sort_key(time_col: str) -> Column:
    """Build an ascending sort key that orders the latest date or `timestamp_ntz` first."""
    return F.lit("1970-01-01").cast("timestamp_ntz") - F.col(time_col).cast(
        "timestamp_ntz"
    )
