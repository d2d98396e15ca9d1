"""Resolve an export's school year and compute the schedule statistics that its plans depend on."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, nvl2

from rosterspark.functions.dates import (
    to_school_year,
    stated_year,
    year_end,
    year_start,
)
from rosterspark.functions.grades import grade_code
from rosterspark.operators.columns import project
from rosterspark.operators.first_rows import (
    distinct_with_first_row_no,
    union_with_priority,
)
from rosterspark.profiles import Profile
from rosterspark.sources.extracts import Extract

YEAR_HEADER = "school year"


def find_school_year(summaries: Iterable[DataFrame], as_of: datetime.date) -> DataFrame:
    """Return one row of :func:`school_year_columns` from the first :func:`summarize_source` result with a year."""
    candidates_df = union_with_priority(summaries)
    stated_year_df = candidates_df.selectExpr(
        "min_by(stated, priority) FILTER (WHERE stated IS NOT NULL) AS stated"
    )
    return stated_year_df.select(*school_year_columns(col("stated"), lit(as_of)))


def school_year_columns(source_year: Column, as_of: Column) -> list[Column]:
    """Build ``school_year, year_source, start_date, end_date`` from ``source_year``, falling back to ``as_of``."""
    year = coalesce(source_year, to_school_year(as_of))
    return [
        year.alias("school_year"),
        nvl2(source_year, lit("schedule"), lit("clock")).alias("year_source"),
        year_start(year).alias("start_date"),
        year_end(year).alias("end_date"),
    ]


def summarize_source(source: Extract, profile: Profile) -> DataFrame:
    """Compute one row in a single scan: ``has_rows``, ``has_subject_rows`` and ``stated`` (the first non-null year)."""
    raw_df = project(
        source.rows,
        ["row_no"],
        {"year": source.column(YEAR_HEADER), "grade": source.column("grade")},
    )
    is_homeroom_grade = grade_code(col("grade"), profile.grade_codes).isin(
        *profile.homeroom_grades
    )
    return distinct_with_first_row_no(raw_df, ["year", "grade"]).agg(
        expr("count(*) > 0 AS has_rows"),
        (count_if(~is_homeroom_grade) > 0).alias("has_subject_rows"),
        stated_year(expr("min_by(year, row_no) FILTER (WHERE year IS NOT NULL)")).alias(
            "stated"
        ),
    )
