"""Column expressions for school years, term dates and birth dates, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    lower,
    regexp_extract,
    substring,
    unix_micros,
    unix_seconds,
    when,
)

from rosterspark.functions.text import ColumnOrName, strip

# A school year runs from 25 August to 25 July and is identified by the calendar year in which it starts.
SCHOOL_YEAR_START_MONTH = 8
START_DATE_SUFFIX = "-08-25"
END_DATE_SUFFIX = "-07-25"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def stated_year(school_year: ColumnOrName) -> Column:
    """Parse the first four characters of a string like ``2026/2027`` as an integer, or return null if invalid."""
    digits = regexp_extract(strip(substring(school_year, 1, 4)), r"\A[+-]?[0-9]+\z", 0)
    return digits.try_cast("int")


def to_school_year(date: ColumnOrName) -> Column:
    """Return the school year that a date falls in."""
    return F.year(add_months(date, 1 - SCHOOL_YEAR_START_MONTH))


def year_start(year: Column) -> Column:
    """Return the start date of a school year as a string."""
    return concat(year, lit(START_DATE_SUFFIX))


def year_end(year: Column) -> Column:
    """Return the end date of a school year as a string."""
    return concat(year + 1, lit(END_DATE_SUFFIX))


def to_time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(to_time_bucket(timestamp, SECONDS_PER_DAY))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def birth_date(text: ColumnOrName) -> Column:
    """Parse ``2012-03-14`` or ``14-Mar-2012`` as a date. Return null for other formats and invalid dates.

    The text is converted to ISO order and cast, because pattern-based parsing can raise on slightly malformed input.
    """
    normalized = lower(strip(text))
    month = find_in_set(substring(normalized, 4, 3), lit(_MONTHS))
    year_month_day = concat_ws(
        "-", substring(normalized, 8, 4), month, substring(normalized, 1, 2)
    )
    return (
        when(normalized.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), normalized)
        .when(normalized.rlike(r"\A\d\d-[a-z]{3}-(?!0000)\d{4}\z"), year_month_day)
        .try_cast("date")
    )
