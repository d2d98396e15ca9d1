"""Check that section joins process only candidate matches. All enrollments are synthetic."""

from rosterspark import Delivery, Roster
from rosterspark.matching import sections
from rosterspark.operators.joins import salted_join
from tests.support import assert_same_rows, make_df


def test_salted_joins_exclude_unshared_bands_and_small_section_enrollments(
    spark, monkeypatch
):
    members = {
        "a": range(20),
        "b": range(19),
        "c": range(100, 200),
        "d": range(100, 195),
    }
    members |= {f"alone {i}": range(1000 + 10 * i, 1010 + 10 * i) for i in range(50)}
    enrollments = [
        (section, str(student))
        for section, students in members.items()
        for student in students
    ]
    records = [
        (row_no, *enrollment) for row_no, enrollment in enumerate(enrollments * 2)
    ]
    schedule = make_df(
        spark, "row_no bigint, master_timetable_id string, student_id string", records
    )
    input_counts = []

    def salted_join_spy(left_df, *args):
        input_counts.append(left_df.count())
        return salted_join(left_df, *args)

    monkeypatch.setattr(sections, "salted_join", salted_join_spy)
    actual_df = sections.find_similar_sections(
        Roster(Delivery.from_frames(spark, {"student_schedule": schedule}))
    )
    assert_same_rows(actual_df, [("a", "b", 19, 0.95), ("c", "d", 95, 0.95)])
    assert input_counts[0] <= 4 * sections.NUM_BANDS and input_counts[1] == 195
