"""Test that task count scales with the number of students while task size stays bounded. All data is synthetic."""

import re

from rosterspark.models.grades import suggest_grades
from rosterspark.operators import sizing
from tests.support import assert_same_rows, get_physical_plan
from tests.test_hot_keys import make_roster


def test_feature_aggregation_uses_bounded_task_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    roster = make_roster(
        spark,
        student_demographic=(
            70,
            "string(id) AS student_number",
            "string(10 + id % 2) AS grade",
        ),
        student_schedule=(
            140,
            "string(id % 70) AS student_id",
            "'C' || id % 2 AS district_course_code",
        ),
    )
    predictions_df = suggest_grades(roster).select("student_number", "predicted_grade")
    assert re.search(
        rf"hashpartitioning\(student_number#\d+, {sizing.estimate_task_count(spark, 70)}\)",
        get_physical_plan(predictions_df),
    )
    assert_same_rows(
        predictions_df, [(str(number), str(10 + number % 2)) for number in range(70)]
    )
