"""Detect blended classes: sections of different grades taught by one teacher in the same time slot.

A *session* is identified by school, teacher and time slot. It is a *blend* if its sections span two or more
grades. Membership is kept as rows rather than arrays, because all meetings without a teacher or slot share
one session per school, which can be arbitrarily large.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    row_number,
    size,
    struct,
    zeroifnull,
)

from rosterspark.functions.classes import (
    TITLE_SEPARATOR,
    UNKNOWN_COURSE,
    blend_id,
    blend_name,
    format_grade_range,
    append_year_suffix,
)
from rosterspark.functions.text import MAX_NAME_LENGTH, truncate_text
from rosterspark.operators.first_rows import distinct_with_first_row_no, keep_first
from rosterspark.operators.joins import lookup, salted_join
from rosterspark.plans.inputs import SLOT_HEADERS, ClassInputs
from rosterspark.scratch import Scratch

MIN_BLEND_GRADES = 2

# With this many titles the separators alone exceed the name length limit, so further titles would be truncated.
_MAX_TITLES_PER_NAME = MAX_NAME_LENGTH // len(TITLE_SEPARATOR) + 2


def get_section_grades(inputs: ClassInputs) -> DataFrame:
    """Return ``section_id, raw_grade, grade, grade_count`` for each section.

    If a section has several raw grade values, the one with the latest first occurrence is used.
    """
    graded = inputs.schedule.filter(
        "timetable_id IS NOT NULL AND raw_grade IS NOT NULL"
    )
    return (
        distinct_with_first_row_no(
            graded, inputs.per("timetable_id", "raw_grade", "grade")
        )
        .withColumnRenamed("timetable_id", "section_id")
        .groupBy(inputs.per("section_id"))
        .agg(
            expr("max_by(raw_grade, row_no) AS raw_grade"),
            expr("max_by(grade, row_no) AS grade"),
            expr("CAST(size(collect_set(grade)) AS bigint) AS grade_count"),
        )
    )


def get_course_titles(inputs: ClassInputs) -> DataFrame:
    """Return ``course_code, title``, using the first non-null title for each code across all schools."""
    titled_courses = inputs.courses.filter(
        "course_code IS NOT NULL AND title IS NOT NULL"
    )
    return keep_first(titled_courses, inputs.per("course_code"), ["title"])


def build_sessions(inputs: ClassInputs) -> DataFrame:
    """Summarise each session with its size, its grades and whether it is a blend.

    ``spelling_count`` exceeds 1 on a key collision, as when ``1_2, 3`` and ``1, 2_3`` concatenate to the same key.
    """
    key_parts = struct("school_id", "teacher_id", *SLOT_HEADERS)
    by_session = _join_meeting_grades(inputs).groupBy(inputs.per("session_key"))
    summary = by_session.agg(
        count(lit(1)).alias("row_count"),
        count_distinct(key_parts).alias("spelling_count"),
        count_distinct("section_id").alias("section_count"),
        collect_set("grade").alias("codes"),
    )
    derived_cols = {
        "grades": format_grade_range("codes"),
        "is_blend": size("codes") >= MIN_BLEND_GRADES,
    }
    return summary.withColumns(derived_cols).drop("codes")


def blend_columns(year: Column) -> dict[str, Column]:
    """Build the ``class_id`` and ``class_name`` expressions from ``session_key, teacher_name, titles, grades``."""
    return {
        "class_id": blend_id("session_key", year),
        "class_name": truncate_text(
            blend_name("teacher_name", "titles", "grades", year)
        ),
    }


def with_class_ids(df: DataFrame, year: Column) -> DataFrame:
    """Add ``class_id`` to rows joined to :meth:`Blends.sections`, using the blend's ID or else the section's."""
    derived_cols = {
        "class_id": coalesce(
            blend_id("session_key", year), append_year_suffix("section_id", year)
        ),
        "blend_count": zeroifnull("blend_count"),
    }
    return df.withColumns(derived_cols).drop("session_key")


class Blends:
    """Blended classes in a set of inputs, detected once and materialised in ``scratch`` for reuse."""

    def __init__(self, inputs: ClassInputs, scratch: Scratch) -> None:
        self.inputs = inputs
        self._scratch = scratch
        self._session = inputs.per("session_key")
        self._section = inputs.per("section_id")

    @cached_property
    def members(self) -> DataFrame:
        """All blend meetings, each with the blend's grades and the school and teacher of the blend's first meeting."""
        meetings = _join_meeting_grades(self.inputs)
        blends = (
            meetings.groupBy(self._session)
            .agg(
                expr("collect_set(grade) AS codes"),
                expr("min_by(struct(school_id, teacher_name), row_no) AS opening"),
            )
            .filter(size("codes") >= MIN_BLEND_GRADES)
            .select(
                *self._session, format_grade_range("codes").alias("grades"), "opening.*"
            )
        )
        # Blend names require a course catalogue, so sections stay unblended if there is none.
        blends = self.inputs.where_any(blends, self.inputs.courses)
        session_sections = self.inputs.meetings.select(
            *self._session, "section_id", "course_code"
        )
        return self._scratch.table(
            "blend-members", lookup(session_sections, blends, self._session, "inner")
        )

    def classes(self) -> DataFrame:
        """Return one row per blend with ``session_key, class_id, class_name, grades, school_id``."""
        group_cols = [*self._session, "grades", "school_id", "teacher_name"]
        with_titles = lookup(
            self.members, get_course_titles(self.inputs), self.inputs.per("course_code")
        )
        return (
            with_titles.select(
                *group_cols, coalesce("title", lit(UNKNOWN_COURSE)).alias("title")
            )
            .distinct()
            .withColumn(
                "place",
                row_number().over(Window.partitionBy(self._session).orderBy("title")),
            )
            .filter(col("place") <= _MAX_TITLES_PER_NAME)
            .groupBy(group_cols)
            .agg(collect_list("title").alias("titles"))
            .withColumns(blend_columns(self.inputs.year))
            .drop("titles", "teacher_name")
        )

    def classes_with_sections(self) -> DataFrame:
        """Return :meth:`classes` with each blend's sorted ``section_ids``, for reporting."""
        sections = self.members.groupBy(self._session).agg(
            expr("sort_array(collect_set(section_id)) AS section_ids")
        )
        return self.classes().join(sections, self._session)

    def sections(self) -> DataFrame:
        """Return ``section_id, session_key, blend_count``. A section in several blends gets the maximum session key."""
        return self.members.groupBy(self._section).agg(
            expr("max(session_key) AS session_key"),
            expr("count(DISTINCT session_key) AS blend_count"),
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add the ``class_id`` that each row's ``section_id`` is exported under, and the section's ``blend_count``."""
        return with_class_ids(
            lookup(df, self.sections(), self._section), self.inputs.year
        )

    def memberships(self) -> DataFrame:
        """Map each blend's sections to their exported classes, as ``blend_id, section_id, class_id, is_kept``.

        A blend that retains none of its sections is not exported as a class, although its teachers are still enrolled.
        """
        sections = self.members.filter("section_id IS NOT NULL")
        sections = sections.select(
            *self._section, blend_id("session_key", self.inputs.year).alias("blend_id")
        )
        select_exprs = self.inputs.per(
            "blend_id", "section_id", "class_id", "class_id = blend_id AS is_kept"
        )
        return self.place(sections.distinct()).selectExpr(*select_exprs)

    def unblended(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``section_id`` is not in any blend, with the section's own ``class_id``."""
        unmatched = lookup(df, self.sections(), self._section, "anti")
        return unmatched.withColumn(
            "class_id", append_year_suffix("section_id", self.inputs.year)
        )

    def teachers(self) -> DataFrame:
        """Return ``class_id, session_key, teacher_id, school_id`` for teachers of a blend's sections in any session.

        A teacher appears once per section taught, with the ``row_no`` of their first meeting of that section.
        """
        meetings = self.inputs.meetings.filter("teacher_id IS NOT NULL")
        section_teachers = distinct_with_first_row_no(
            meetings, [*self._section, "teacher_id"]
        )
        sections = self.members.select(*self._session, "section_id", "school_id")
        teachers = salted_join(
            sections.distinct(), section_teachers, self._section, "session_key"
        )
        return teachers.withColumn(
            "class_id", blend_id("session_key", self.inputs.year)
        ).drop("section_id")


def _join_meeting_grades(inputs: ClassInputs) -> DataFrame:
    section_keys = inputs.per("section_id")
    return lookup(
        inputs.meetings,
        get_section_grades(inputs).select(*section_keys, "grade"),
        section_keys,
    )
