"""Build student and teacher enrollments for each homeroom, section and blend.

Each enrollment source yields *candidates*: ``class_id, user_id, user_role, school_id, row_no``, possibly
with duplicates. :func:`deduplicate_enrollments` reduces them to enrollments in a single shuffle. The
shuffle key includes the user, so a very large class does not cause partition skew.
"""

from pyspark.sql import DataFrame

from rosterspark.functions.people import STUDENT, TEACHER
from rosterspark.operators.first_rows import (
    PRIORITY_ORDER,
    distinct_with_first_row_no,
    keep_first,
    union_by_name,
    union_with_priority,
)
from rosterspark.operators.joins import lookup
from rosterspark.plans.blends import Blends
from rosterspark.plans.classes import homeroom_rows, filter_subject_rows
from rosterspark.plans.inputs import ClassInputs

ENROLLMENT_KEY = ("class_id", "user_id", "user_role")


def homeroom_student_candidates(inputs: ClassInputs) -> DataFrame:
    """Return candidates for students in the homeroom grades, regardless of status."""
    return _select_candidates(inputs, homeroom_rows(inputs), STUDENT)


def homeroom_teacher_candidates(inputs: ClassInputs) -> DataFrame:
    """Return a candidate for the teacher on each homeroom's first row, or none if that teacher is blank."""
    homerooms_df = keep_first(
        homeroom_rows(inputs),
        inputs.per("class_id"),
        ["teacher_id", "school_id", "row_no"],
    )
    return _select_candidates(
        inputs, homerooms_df.filter("teacher_id IS NOT NULL"), TEACHER
    )


def subject_student_candidates(blends: Blends) -> DataFrame:
    """Return candidates for students outside the homeroom grades, in each section or the blend that replaces it."""
    return _select_candidates(
        blends.inputs, blends.place(filter_subject_rows(blends.inputs)), STUDENT
    )


def blend_teacher_candidates(blends: Blends, *extra_cols: str) -> DataFrame:
    """Return candidates for each blend's teachers, if the schedule has any rows outside the homeroom grades."""
    return _select_candidates(
        blends.inputs,
        blends.inputs.if_subjects_scheduled(blends.teachers()),
        TEACHER,
        *extra_cols,
    )


def subject_teacher_candidates(blends: Blends) -> DataFrame:
    """Return candidates for all scheduled teachers of unblended sections."""
    inputs = blends.inputs
    with_teacher_df = filter_subject_rows(inputs).filter("teacher_id IS NOT NULL")
    assignments_df = distinct_with_first_row_no(
        with_teacher_df, inputs.per("section_id", "teacher_id", "school_id")
    )
    return _select_candidates(inputs, blends.unblended(assignments_df), TEACHER)


def student_claims(blends: Blends) -> DataFrame:
    """Return all student candidates with their ``priority``. The result is empty without a schedule."""
    inputs = blends.inputs
    return union_with_priority(
        [
            inputs.if_scheduled(homeroom_student_candidates(inputs)),
            subject_student_candidates(blends),
        ]
    )


def student_candidates_for_classes(blends: Blends, classes_df: DataFrame) -> DataFrame:
    """Return the :func:`student_claims` rows for the given distinct ``class_id`` values.

    The join that maps sections to classes also filters out all other sections.
    """
    inputs = blends.inputs
    section_ids_df = classes_df.selectExpr(
        "regexp_replace(class_id, '_[^_]*$', '') AS section_id"
    )
    mapping_df = blends.place(
        section_ids_df.union(blends.sections().select("section_id")).distinct()
    )
    subject_df = lookup(
        filter_subject_rows(inputs),
        lookup(mapping_df, classes_df, ["class_id"], "semi"),
        ["section_id"],
        "inner",
    )
    homeroom_df = lookup(
        inputs.if_scheduled(homeroom_rows(inputs)), classes_df, ["class_id"], "semi"
    )
    return union_with_priority(
        _select_candidates(inputs, df, STUDENT) for df in (homeroom_df, subject_df)
    )


def teacher_claims(blends: Blends) -> DataFrame:
    """Return all teacher candidates with their ``priority``. The result is empty without a schedule."""
    homeroom_df = blends.inputs.if_scheduled(homeroom_teacher_candidates(blends.inputs))
    return union_with_priority(
        [
            homeroom_df,
            blend_teacher_candidates(blends),
            subject_teacher_candidates(blends),
        ]
    )


def all_enrollments(blends: Blends) -> DataFrame:
    """Return all enrollments. Student and teacher keys never overlap, so each role is deduplicated independently."""
    return union_by_name(
        deduplicate_enrollments(blends.inputs, builder(blends))
        for builder in (student_claims, teacher_claims)
    )


def deduplicate_enrollments(inputs: ClassInputs, candidates_df: DataFrame) -> DataFrame:
    """Keep one enrollment per class, user and role, taking the school from the first-ranked candidate."""
    order_cols = [name for name in PRIORITY_ORDER if name in candidates_df.columns]
    return keep_first(
        candidates_df, inputs.per(*ENROLLMENT_KEY), ["school_id"], order_cols
    )


def _select_candidates(
    inputs: ClassInputs, df: DataFrame, role: str, *extra_cols: str
) -> DataFrame:
    user_col = {STUDENT: "student_id", TEACHER: "teacher_id"}[role]
    candidate_exprs = [
        "class_id",
        f"{user_col} AS user_id",
        f"'{role}' AS user_role",
        "school_id",
        "row_no",
    ]
    return df.selectExpr(*inputs.keys, *candidate_exprs, *extra_cols)
