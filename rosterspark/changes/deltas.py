"""Compute the deltas to send downstream after schedule changes, instead of the full roster.

Blends are recomputed because a single change can alter a section's grade, create or remove a blend, and so
reassign every student in the class.
"""

from pyspark.sql import DataFrame

from rosterspark.changes.schedule import (
    to_schedule_extract,
    to_stored_schedule,
    filter_valid_changes,
    merge_changes,
)
from rosterspark.operators.differences import diff_by_key
from rosterspark.operators.first_rows import PRIORITY_ORDER, union_by_name
from rosterspark.operators.sizing import estimate_task_count
from rosterspark.plans.classes import CLASS_VALUES, homeroom_rows
from rosterspark.plans.enrollments import (
    ENROLLMENT_KEY,
    student_candidates_for_classes,
    teacher_claims,
)
from rosterspark.plans.roster import Roster
from rosterspark.session import run_concurrently
from rosterspark.sources.tables import SCHEDULE

ENROLLMENT_DELTA_HEADERS = ("Class ID", "User ID", "Role", "School ID", "Change")
CLASS_DELTA_HEADERS = ("Class ID", "Change", "Name", "Grade", "School ID", "Old Name")


def apply_schedule_changes(
    roster: Roster, schedule: DataFrame, changes: DataFrame
) -> Roster:
    """Return a roster with ``changes`` merged into its ``schedule`` table, preserving the school year."""
    merged = roster.scratch.table(
        "merged-schedule", merge_changes(to_stored_schedule(schedule), changes)
    )
    return Roster(
        roster.delivery.with_class_source(SCHEDULE, to_schedule_extract(merged)),
        roster.scratch,
    )


def compute_enrollment_delta(
    before: Roster, after: Roster, changes: DataFrame
) -> DataFrame:
    """Return the enrollments to add, remove or move to another school, with their ``change_kind``.

    Student enrollments are compared only for classes that the ``changes`` between the two rosters could affect.
    """
    affected_classes = before.scratch.table(
        "touched-classes", _get_affected_classes(before, after, changes)
    )
    snapshots = (
        student_candidates_for_classes(roster.blends, affected_classes).union(
            teacher_claims(roster.blends)
        )
        for roster in (before, after)
    )
    num_tasks = estimate_task_count(
        before.delivery.spark,
        before.inputs.schedule.count() + after.inputs.schedule.count(),
    )
    delta = diff_by_key(
        *snapshots, ENROLLMENT_KEY, ["school_id"], PRIORITY_ORDER, num_tasks
    )
    return delta.selectExpr(
        *ENROLLMENT_KEY, "coalesce(after, before).school_id AS school_id", "change_kind"
    )


def compute_class_delta(before: Roster, after: Roster) -> DataFrame:
    """Return the added, removed and updated classes, with their new values and ``old_class_name``."""
    snapshots = run_concurrently(
        before.delivery.spark, lambda roster: roster.classes, (before, after)
    )
    delta = diff_by_key(*snapshots, ["class_id"], CLASS_VALUES)
    return delta.selectExpr(
        "class_id", "change_kind", "after.*", "before.class_name AS old_class_name"
    )


def _get_affected_classes(
    before: Roster, after: Roster, changes: DataFrame
) -> DataFrame:
    """Return the old and new class IDs of sections whose seats or blend changed.

    Homerooms are included only when the schedule switches between empty and non-empty.
    """
    blended_sections = run_concurrently(
        before.delivery.spark, lambda roster: roster.blends.sections(), (before, after)
    )
    blend_delta = diff_by_key(*blended_sections, ["section_id"], ["session_key"])
    affected_sections = (
        filter_valid_changes(changes)
        .select("section_id")
        .union(blend_delta.select("section_id"))
        .distinct()
    )
    class_dfs = [roster.blends.place(affected_sections) for roster in (before, after)]
    if (
        before.delivery.schedule_facts.has_rows
        != after.delivery.schedule_facts.has_rows
    ):
        class_dfs.append(homeroom_rows(before.inputs))
    return union_by_name(df.select("class_id") for df in class_dfs).distinct()
