"""Tests for merging per-class HLL sketches within timetable batches. All enrollments are synthetic."""

from rosterspark.reports import classes
from tests.support import assert_same_rows, get_physical_plan
from tests.test_hot_keys import make_roster


def test_classmate_counts_avoid_per_seat_sketch_shuffle_and_handle_long_timetables(
    spark, monkeypatch
):
    seat_exprs = (
        "string(id % 47) AS student_id",
        "string(id * id % 31) AS master_timetable_id",
    )
    roster = make_roster(
        spark,
        student_schedule=(
            120,
            "'9' AS grade",
            "string(id % 3) AS school_number",
            *seat_exprs,
        ),
    )
    classes_by_student = {
        student: {i * i % 31 for i in range(student, 120, 47)} for student in range(47)
    }
    expected = [
        (
            str(student),
            len(class_ids),
            sum(
                bool(class_ids & other_ids) for other_ids in classes_by_student.values()
            )
            - 1,
        )
        for student, class_ids in classes_by_student.items()
    ]
    counts_df = classes.estimate_classmate_counts(roster)
    assert "hll_union_agg" not in get_physical_plan(counts_df)
    assert_same_rows(counts_df, expected)

    monkeypatch.setattr(classes, "SEATS_PER_BATCH", 10)
    monkeypatch.setattr(classes, "MANY_CLASSES", 2)
    assert_same_rows(classes.estimate_classmate_counts(roster), expected)
