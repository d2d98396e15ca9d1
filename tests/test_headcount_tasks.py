"""Test that task count scales with the number of enrollments while task size stays bounded. All data is synthetic."""

import datetime
import re

from rosterspark.changes.schedule import compute_daily_headcounts
from rosterspark.operators import sizing
from tests.support import assert_same_rows, make_df, get_physical_plan


def test_daily_headcounts_use_bounded_task_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    days = [datetime.datetime(2026, 9, day, 12, tzinfo=datetime.UTC) for day in (1, 2)]
    events = [
        (0, "ADD", "0"),
        (0, "DROP", "1"),
        (0, "DROP", "free"),
        (1, "ADD", "1"),
        (1, "ADD", "new"),
    ]
    schema = "change_id bigint, changed_at timestamp, change_type string, student_id string, master_timetable_id string"
    changes_df = make_df(
        spark,
        schema,
        [(i, days[day], *event, "A") for i, (day, *event) in enumerate(events)],
    )
    schedule_df = spark.range(60).selectExpr(
        "string(id % 30) AS student_id", "'A' AS master_timetable_id"
    )
    headcounts_df = compute_daily_headcounts(schedule_df, changes_df)
    task_count = sizing.estimate_task_count(spark, 65)
    assert re.search(
        rf"hashpartitioning\(student_id#\d+, section_id#\d+, {task_count}\)",
        get_physical_plan(headcounts_df),
    )
    assert_same_rows(
        headcounts_df, [("A", days[0].date(), 29, -1), ("A", days[1].date(), 31, 2)]
    )
