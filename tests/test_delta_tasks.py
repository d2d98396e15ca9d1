"""Tests that the task count scales with the number of enrollments so that task size stays bounded."""

import re

from rosterspark.changes import deltas
from rosterspark.operators import sizing
from rosterspark.plans.table_folder import load_roster
from rosterspark.sources.tables import SCHEDULE, SCHEDULE_CHANGES, read_table
from tests.support import get_physical_plan


def test_enrollment_delta_sorts_only_within_bounded_partitions(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    schedule_df, changes_df = (
        read_table(spark, small_tables, name) for name in (SCHEDULE, SCHEDULE_CHANGES)
    )
    with load_roster(spark, small_tables) as before:
        plan = get_physical_plan(
            deltas.compute_enrollment_delta(
                before,
                deltas.apply_schedule_changes(before, schedule_df, changes_df),
                changes_df,
            )
        )
    shuffle_match = re.search(
        r"Exchange hashpartitioning\(class_id#\d+, user_id#\d+, user_role#\d+, (\d+)\)",
        plan,
    )
    assert int(shuffle_match[1]) >= schedule_df.count() / 10 and "_version" in plan
    assert not re.search(r"min_by.*_version", plan[shuffle_match.end() :])
