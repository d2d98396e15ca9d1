"""Conform the five sources of classes and enrollments to fixed schemas.

All logic that depends on a profile or file layout is handled here, so downstream steps
are the same for one district and for a batch of thousands of uploads.
"""

import logging
from collections.abc import Callable
from functools import cache, cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from rosterspark.functions.classes import session_key
from rosterspark.functions.grades import grade_code
from rosterspark.functions.text import clean, is_yes, strip
from rosterspark.operators.columns import Columns
from rosterspark.operators.joins import lookup
from rosterspark.profiles import CLASSES, Profile
from rosterspark.sources.extracts import Extract
from rosterspark.sources.tables import (
    CLASS_INFO,
    COURSES,
    DEMOGRAPHICS,
    SCHEDULE,
    STAFF_INFO,
)

log = logging.getLogger(__name__)

SECTION_HEADER = "master timetable id"
SLOT_HEADERS = {
    "term": "term",
    "semester": "semester",
    "day_code": "day",
    "period_code": "period",
}

# Headers this module reads even if the profile does not reference them.
CLASS_HEADERS = (
    SECTION_HEADER,
    *SLOT_HEADERS.values(),
    "school number",
    "student number",
    "grade",
    "homeroom",
    "teacher id",
    "teacher name",
    "last name",
    "course code",
    "district course code",
    "title",
    "section letter",
)


class Deliveries(Protocol):
    """A batch of deliveries identified by ``keys``, or a single delivery that also provides ``schedule_facts``."""

    spark: SparkSession
    keys: tuple[str, ...]
    year: Column

    def conform(
        self, role: str, build_columns: Callable[[Extract, Profile], Columns]
    ) -> DataFrame:
        """Project the source for ``role`` to the delivery keys, ``row_no`` and the columns built for its profile."""


class ClassInputs:
    """Conformed DataFrames for one or more deliveries. Each includes the delivery keys and a ``row_no``."""

    def __init__(self, deliveries: Deliveries) -> None:
        self._deliveries = deliveries
        self.spark = deliveries.spark
        self.keys = deliveries.keys
        self._is_empty = cache(lambda df: df.isEmpty())

    @property
    def year(self) -> Column:
        """The school year of a row's delivery."""
        return self._deliveries.year

    def per(self, *columns: str) -> list[str]:
        """Return a composite key of the delivery keys followed by ``columns``."""
        return [*self.keys, *columns]

    def where_any(self, df: DataFrame, reference_df: DataFrame) -> DataFrame:
        """Filter ``df`` to deliveries that have at least one row in ``reference_df``."""
        if self.keys:
            return lookup(
                df, reference_df.select(*self.keys).distinct(), self.keys, "semi"
            )
        return df.limit(0) if self._is_empty(reference_df) else df

    def if_scheduled(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to deliveries with a non-empty schedule, which is required even to export homerooms."""
        if self.keys:
            return self.where_any(df, self.schedule)
        return df if self._deliveries.schedule_facts.has_rows else df.limit(0)

    def if_subjects_scheduled(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to deliveries with at least one schedule row outside the homeroom grades."""
        if self.keys:
            return self.where_any(df, self.schedule.filter("NOT by_homeroom"))
        return df if self._deliveries.schedule_facts.has_subject_rows else df.limit(0)

    @cached_property
    def schedule(self) -> DataFrame:
        """One row per student, section and teacher. ``by_homeroom`` flags rows in the homeroom grades."""
        return self._deliveries.conform(SCHEDULE, _schedule_columns)

    @cached_property
    def students(self) -> DataFrame:
        """One row per student and school. ``by_homeroom`` flags rows in the homeroom grades."""
        return self._deliveries.conform(DEMOGRAPHICS, _student_columns)

    @cached_property
    def meetings(self) -> DataFrame:
        """One row per section meeting and teacher, with a ``session_key`` of school, teacher and time slot."""
        return self._deliveries.conform(CLASS_INFO, _meeting_columns)

    @cached_property
    def courses(self) -> DataFrame:
        """One row per course in a school's catalogue."""
        return self._deliveries.conform(COURSES, _course_columns)

    @cached_property
    def staff(self) -> DataFrame:
        """One row per staff member and school."""
        return self._deliveries.conform(STAFF_INFO, _staff_columns)


def _grade_columns(raw_grade: Column, profile: Profile) -> Columns:
    grade = grade_code(raw_grade, profile.grade_codes)
    return {
        "raw_grade": raw_grade,
        "grade": grade,
        "by_homeroom": grade.isin(*profile.homeroom_grades),
    }


def _schedule_columns(schedule: Extract, profile: Profile) -> Columns:
    grade_cols = _grade_columns(schedule.column("grade"), profile)
    class_grade = grade_cols["grade"]
    if (header := profile.rule(CLASSES, "Grade").column or "grade") != "grade":
        class_grade = grade_code(schedule.column(header), profile.grade_codes)
    return {
        "timetable_id": clean(schedule.column(SECTION_HEADER)),
        "section_id": clean(schedule.column(profile.section_key)),
        "student_id": schedule.column(profile.student_key),
        "teacher_id": clean(schedule.column(profile.teacher_key)),
        "school_id": schedule.column("school number"),
        "course_code": schedule.column_or("district course code", "course code"),
        "class_grade": class_grade,
        "class_school_id": schedule.column(
            profile.rule(CLASSES, "School ID").column or "school number"
        ),
        **grade_cols,
        **_class_name_columns(schedule, profile),
    }


def _class_name_columns(schedule: Extract, profile: Profile) -> Columns:
    """Return the class name parts taken from the schedule row. A null teacher or title is looked up downstream."""
    name_parts = profile.rule(CLASSES, "Name").parts
    teacher = title = lit(None).cast("string")
    if (header := name_parts.get("teacher_last_name", "last name")) != "last name":
        teacher = _null_to_empty(schedule.column(header))
    if header := name_parts.get("primary_teacher_flag"):
        teacher = when(
            schedule.has(header) & ~is_yes(schedule.column(header)), ""
        ).otherwise(teacher)
    if (header := name_parts.get("course_title", "title")) != "title":
        title = when(schedule.has(header), _null_to_empty(schedule.column(header)))
    section_letter = schedule.column(name_parts.get("section_letter", "section letter"))
    return {
        "own_teacher": teacher,
        "own_title": title,
        "section_letter": section_letter,
    }


def _student_columns(demographics: Extract, profile: Profile) -> Columns:
    fallback_key = profile.student_header("User ID")
    if demographics.lacks(profile.student_key) and not demographics.lacks(fallback_key):
        log.warning(
            "The demographics lack %r, so homerooms are filled by %r",
            profile.student_key,
            fallback_key,
        )
    return {
        "student_id": demographics.column_or(profile.student_key, fallback_key),
        "school_id": demographics.column("school number"),
        "homeroom": demographics.column(profile.student_header("Homeroom")),
        "teacher_id": clean(demographics.column(profile.teacher_key)),
        "teacher_name": demographics.column("teacher name"),
        **_grade_columns(demographics.column(profile.student_header("Grade")), profile),
    }


def _meeting_columns(class_info: Extract, profile: Profile) -> Columns:
    teacher_key = profile.teacher_key
    school = class_info.column("school number")
    teacher = class_info.column(teacher_key)
    slot_cols = {header: class_info.column(header) for header in SLOT_HEADERS.values()}
    key_parts = {"school number": school, teacher_key: strip(teacher), **slot_cols}
    teacher_name_header = profile.rule(CLASSES, "Name").parts.get(
        "teacher_last_name", "teacher name"
    )
    return {
        # Missing columns are omitted from the key, whereas empty values keep their position.
        "session_key": session_key(
            [
                when(class_info.has(name), _null_to_empty(part))
                for name, part in key_parts.items()
            ]
        ),
        # Without a teacher column, all of a school's sections in a time slot would merge, so leave section_id null.
        "section_id": when(
            class_info.has(teacher_key), clean(class_info.column(SECTION_HEADER))
        ),
        "school_id": school,
        "teacher_id": clean(teacher),
        "teacher_name": class_info.column(teacher_name_header),
        "course_code": class_info.column("course code"),
        **dict(zip(SLOT_HEADERS, slot_cols.values(), strict=True)),
    }


def _course_columns(courses: Extract, _: Profile) -> Columns:
    return {
        "school_id": courses.column("school number"),
        "course_code": courses.column("course code"),
        "title": courses.column("title"),
    }


def _staff_columns(staff: Extract, profile: Profile) -> Columns:
    return {
        "teacher_id": clean(staff.column(profile.teacher_key)),
        "last_name": staff.column("last name"),
    }


def _null_to_empty(column: Column) -> Column:
    return coalesce(column, lit(""))
