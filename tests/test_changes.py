from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from rosterspark import Delivery, Roster
from rosterspark.changes import deltas, queries
from rosterspark.changes.schedule import (
    SCHEDULE_COLUMNS,
    to_stored_schedule,
    get_active_seats,
    merge_changes,
)
from rosterspark.changes.students import StudentsTable
from rosterspark.sources.csv_output import read_csv
from rosterspark.sources.tables import read_table
from rosterspark.sources.upsert_table import UpsertTable
from tests import district
from tests.odd_tables import START
from tests.support import assert_same_rows, make_df, rows

TEXT_COLUMNS_DDL = ", ".join(
    f"{name} string" for name in ("change_type", *SCHEDULE_COLUMNS)
)
CHANGES_SCHEMA = f"change_id bigint, changed_at timestamp, {TEXT_COLUMNS_DDL}"


def district_before_and_after(spark, changes):
    tables = district.tables(spark)
    schedule_df = tables["student_schedule"]
    schedule_df = schedule_df.toDF(
        *(name.lower().replace(" ", "_") for name in schedule_df.columns)
    ).replace("", None)
    before = Roster(Delivery.from_frames(spark, tables))
    changes = make_df(spark, CHANGES_SCHEMA, changes)
    return before, deltas.apply_schedule_changes(before, schedule_df, changes), changes


def test_incremental_merge_matches_full_merge_despite_reordering_and_replay(
    spark, scratch, odd_tables
):
    changes_df = read_table(spark, odd_tables, "schedule_changes")
    expected_df = queries.schedule_merge(spark, odd_tables)
    drops_first = [col("change_type") == "DROP", col("change_type") == "ADD", lit(True)]
    for batch_filters in (
        drops_first,
        [pmod(F.hash("change_id"), 3) == bucket for bucket in (2, 0, 1)],
    ):
        state_df = to_stored_schedule(read_table(spark, odd_tables, "student_schedule"))
        for batch_filter in batch_filters:
            state_df = scratch.table(
                "merged", merge_changes(state_df, changes_df.filter(batch_filter))
            )
        assert_same_rows(get_active_seats(state_df), expected_df)


def test_student_upserts_are_order_independent_and_idempotent(
    spark, odd_tables, tmp_path
):
    updates_df = read_table(spark, odd_tables, "demographic_updates")
    table = StudentsTable(spark, str(tmp_path))
    table.apply(updates_df.filter(col("changed_at") > START))
    table.load(read_table(spark, odd_tables, "student_demographic"))
    table.apply(updates_df)
    table.apply(updates_df.filter(col("changed_at") <= START))
    assert_same_rows(table.read(), queries.students_upsert(spark, odd_tables))


def test_compaction_preserves_rows_and_supersedes_older_directories(spark, tmp_path):
    schema = "key string, version int, value string"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], ["version"], compact_every=2
    )
    assert rows(table.read()) == []
    for batch in (
        [("a", 5, "new"), (None, 1, "x")],
        [],
        [("b", 1, "y")],
        [(None, 2, None)],
        [("a", 4, "late")],
    ):
        table.upsert(make_df(spark, schema, batch))
    assert_same_rows(table.read(), [("a", 5, "new"), ("b", 1, "y"), (None, 2, None)])
    input_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert input_dirs == {"upsert=0000000003-snapshot", "upsert=0000000004-changes"}


def test_single_drop_can_remove_blended_class_and_reassign_enrollments(spark):
    drop = (1, START, "DROP", "20", "1005", "10", " M2", None, None, None)
    before, after, changes_df = district_before_and_after(spark, [drop])
    blended_class_id = "BLENDED_20_T3_1_1_A_2_2025"
    assert_same_rows(
        deltas.compute_class_delta(before, after),
        [
            (
                blended_class_id,
                "removed",
                None,
                None,
                None,
                "Singh Art 10 / Art 9 (09/10) 2025",
            ),
            ("M1_2025", "added", "Singh Art 9 (A) 2025", "09", "20", None),
        ],
    )
    assert_same_rows(
        deltas.compute_enrollment_delta(before, after, changes_df).select(
            "class_id", "user_id", "change_kind"
        ),
        [
            *(
                (blended_class_id, user_id, "removed")
                for user_id in ("1004", "1005", "T3", "T4")
            ),
            *(("M1_2025", user_id, "added") for user_id in ("1004", "T3")),
        ],
    )


def test_dropping_all_seats_also_removes_homeroom_enrollments(spark):
    seats = [
        ("1001", "M0"),
        ("1004", "M1"),
        ("1005", "M2"),
        ("1004", "M3"),
        ("1005", "M3"),
        ("1006", "M4"),
    ]
    drops = [
        (i, START, "DROP", None, seat[0], None, seat[1], None, None, None)
        for i, seat in enumerate(seats)
    ]
    delta_df = deltas.compute_enrollment_delta(*district_before_and_after(spark, drops))
    assert rows(delta_df.select("change_kind")) == [("removed",)] * len(
        district.records("Enrollments")
    )


def test_empty_change_feed_produces_empty_delta(spark):
    assert (
        rows(deltas.compute_enrollment_delta(*district_before_and_after(spark, [])))
        == []
    )


def test_delta_export_writes_header_and_overwrites_previous_output(
    spark, odd_tables, empty_tables, tmp_path
):
    delta_df = queries.enrollments_delta(spark, odd_tables, str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "enrollments_delta"), delta_df.columns), delta_df
    )

    queries.enrollments_delta(spark, empty_tables, str(tmp_path))
    files = tmp_path.glob("enrollments_delta/*.csv")
    assert [file.read_text() for file in files] == [
        "Class ID,User ID,Role,School ID,Change\n"
    ]
