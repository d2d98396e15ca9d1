"""Completeness and referential integrity checks between the extracts and the roster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, isnull, min_by, struct, when

from rosterspark.functions.people import CURRENT_STATUSES, STUDENT, TEACHER
from rosterspark.functions.text import is_present
from rosterspark.operators.first_rows import union_by_name
from rosterspark.plans.enrollments import (
    deduplicate_enrollments,
    subject_student_candidates,
)
from rosterspark.plans.roster import Roster


def find_dangling_ids(roster: Roster) -> DataFrame:
    """Return ``check_name, missing_id, row_count`` for each ID that is referenced but not defined in the outputs.

    References and definitions are counted in a single aggregation, so skewed IDs, especially null,
    are partially aggregated before the shuffle.
    """
    # A class is exported if and only if it has a student row, so Enrollments also defines the class IDs.
    enrollment_ids_df = roster.enrollments.selectExpr(
        f"stack(2, 'class', class_id, user_role = '{STUDENT}', user_role, user_id, false) AS (kind, id, defines)",
        "1 AS enrollment",
    )
    all_ids_df = union_by_name(
        [
            enrollment_ids_df,
            roster.family.selectExpr(
                f"'{STUDENT}' AS kind", "student_user_id AS id", "1 AS family"
            ),
            roster.students.selectExpr(
                f"'{STUDENT}' AS kind", "user_id AS id", "true AS defines"
            ),
            roster.staff.selectExpr(
                f"'{TEACHER}' AS kind", "user_id AS id", "true AS defines"
            ),
        ]
    )
    return (
        all_ids_df.groupBy("kind", "id")
        .agg(
            expr("count_if(defines) AS definitions"),
            expr("count(enrollment) AS enrollment"),
            expr("count(family) AS family"),
        )
        .filter("id IS NULL OR definitions = 0")
        .unpivot(["kind", "id"], ["enrollment", "family"], "output", "row_count")
        .filter("row_count > 0")
        .selectExpr(
            "concat(output, '_', kind) AS check_name", "id AS missing_id", "row_count"
        )
    )


def reconcile_schedule(roster: Roster) -> DataFrame:
    """Reconcile schedule rows with enrollments per school, counting excluded rows by reason."""
    schedule_df = roster.inputs.schedule.selectExpr(
        "school_id", "by_homeroom", "section_id IS NULL AS lacks_section"
    )
    enrolled_df = deduplicate_enrollments(
        roster.inputs, subject_student_candidates(roster.blends)
    ).select("school_id", "class_id")
    return (
        union_by_name([schedule_df, enrolled_df])
        .groupBy("school_id")
        .agg(
            expr("count(by_homeroom) AS source_rows"),
            expr("count_if(by_homeroom) AS homeroom_rows"),
            expr("count_if(NOT by_homeroom AND lacks_section) AS no_section_rows"),
            expr("count(class_id) AS enrolled_rows"),
        )
        .selectExpr(
            "school_id AS school_number",
            "source_rows",
            "homeroom_rows",
            "no_section_rows",
            "source_rows - homeroom_rows - no_section_rows - enrolled_rows AS repeated_rows",
            "enrolled_rows",
        )
    )


def find_unrostered_students(roster: Roster) -> DataFrame:
    """Return ``student_number, school_number, grade, reason`` for current students not enrolled in any class."""
    is_current = col("enroll_status").isin(*CURRENT_STATUSES)
    without_homeroom_df = (
        roster.students.filter(is_present("user_id"))
        .groupBy(col("user_id").alias("student_id"))
        .agg(
            min_by(
                struct("school_code", "grade"), when(is_current, col("row_no"))
            ).alias("current"),
            bool_or(col("grade").isin(*roster.delivery.profile.homeroom_grades)).alias(
                "has_homeroom"
            ),
        )
        .filter("current IS NOT NULL AND NOT has_homeroom")
    )
    schedule_flags_df = roster.inputs.schedule.groupBy("student_id").agg(
        expr("bool_and(by_homeroom) AS only_homeroom_rows"),
        expr("bool_or(NOT by_homeroom AND section_id IS NOT NULL) AS has_class"),
    )
    reason = (
        when(isnull("only_homeroom_rows"), "no_schedule")
        .when(col("only_homeroom_rows"), "homeroom_grade_in_schedule")
        .otherwise("no_section")
    )
    return (
        without_homeroom_df.join(schedule_flags_df, "student_id", "left")
        .filter("has_class IS NOT TRUE")
        .withColumn("reason", reason)
        .selectExpr(
            "student_id AS student_number",
            "current.school_code AS school_number",
            "current.grade",
            "reason",
        )
    )
