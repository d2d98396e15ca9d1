"""IDs and display names of homerooms, timetable sections and blended classes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    sort_array,
)

from rosterspark.functions.text import ColumnOrName, clean, enclose, if_present, strip

# Placeholders for missing ID and name components, and the prefix and separators used to build IDs and names.
UNASSIGNED_HOMEROOM_ID = "UnassignedHomeroom"
UNASSIGNED_HOMEROOM_NAME = "Unassigned Homeroom"
UNKNOWN_COURSE = "Unknown Course"
BLEND_PREFIX = "BLENDED_"
TITLE_SEPARATOR = " / "
GRADE_SEPARATOR = "/"


def append_year_suffix(identifier: ColumnOrName, year: Column) -> Column:
    """Return ``<identifier>_<year>``, which keeps class IDs unique across years. Nulls propagate."""
    return concat(identifier, lit("_"), year)


def blend_id(session_key: ColumnOrName, year: Column) -> Column:
    """Return ``BLENDED_<session key>_<year>``. Nulls propagate."""
    return append_year_suffix(concat(lit(BLEND_PREFIX), session_key), year)


def homeroom_id(school: ColumnOrName, homeroom: ColumnOrName, year: Column) -> Column:
    """Return ``<school>_<homeroom>_<year>``, untrimmed, using defaults for a null school or homeroom."""
    room = coalesce(homeroom, lit(UNASSIGNED_HOMEROOM_ID))
    return append_year_suffix(concat(coalesce(school, lit("")), lit("_"), room), year)


def session_key(parts: Sequence[Column]) -> Column:
    """Join the parts with ``_``. Empty strings keep their separator, while nulls are skipped."""
    return concat_ws("_", *parts)


def homeroom_name(
    homeroom: ColumnOrName, teacher: ColumnOrName, year: Column
) -> Column:
    """Return ``<homeroom> - <teacher> (<year>)``, untrimmed, omitting a blank teacher."""
    room = coalesce(if_present(homeroom), lit(UNASSIGNED_HOMEROOM_NAME))
    return concat(concat_ws(" - ", room, if_present(teacher)), enclose(" (", year, ")"))


def section_name(
    teacher: ColumnOrName, title: ColumnOrName, letter: ColumnOrName, year: Column
) -> Column:
    """Return ``<teacher> <title> (<letter>) <year>``, untruncated, omitting a blank teacher or letter."""
    course = coalesce(clean(title), lit(UNKNOWN_COURSE))
    return concat_ws(
        " ", clean(teacher), course, enclose("(", clean(letter), ")"), year
    )


def blend_name(
    teacher: ColumnOrName, titles: ColumnOrName, grades: ColumnOrName, year: Column
) -> Column:
    """Return ``<teacher> <title> / <title> (<grades>) <year>``, untruncated, from an array of titles."""
    courses = array_join(sort_array(titles), TITLE_SEPARATOR)
    return strip(
        concat_ws(" ", clean(teacher), courses, enclose("(", grades, ")"), year)
    )


def format_grade_range(codes: ColumnOrName) -> Column:
    """Format an array of grade codes as ``09/10``. Numeric codes are zero-padded, so they sort correctly as strings."""
    return array_join(sort_array(codes), GRADE_SEPARATOR)
