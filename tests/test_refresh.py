"""Tests for refreshing the synthetic district, with change feeds small enough to verify by hand."""

import datetime

import pytest

from rosterspark import cli, run_refresh
from rosterspark.plans.export import written_records
from tests import district
from tests.odd_tables import START
from tests.support import assert_same_rows, make_df, rows
from tests.test_changes import CHANGES_SCHEMA

EDITED_COLUMNS = (
    "student_number",
    "legal_first_name",
    "grade",
    "school_number",
    "homeroom",
    "teacher_id",
    "teacher_name",
)
EDITS_SCHEMA = ", ".join(
    [
        "update_id bigint, changed_at timestamp",
        *(f"{name} string" for name in EDITED_COLUMNS),
    ]
)
LATER = START + datetime.timedelta(days=1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_refresh_with_empty_feeds_matches_regular_export(spark, output):
    feeds = make_df(spark, CHANGES_SCHEMA, []), make_df(spark, EDITS_SCHEMA, [])
    report = run_refresh(spark, "standard", district.tables(spark), *feeds, output)
    assert (list(report.row_counts.values()), report.skipped) == ([6, 4, 3, 5, 13], [])
    assert_same_rows(written_records(spark, output), district.records())


def test_refresh_command_reassigns_homerooms_and_removes_blended_class(
    spark, tmp_path, output, monkeypatch
):
    changes = [
        (2, START, "ADD", "20", "1005", "10", "M2", "ART10", "A", "T3"),
        (1, LATER, "DROP", None, "1005", None, " M2 ", None, None, None),
        (3, START, "ADD", "20", "1006", "10", "M5", "MA10", "C", "T4"),
        (4, START, "DROP", None, "1006", None, "M4", None, None, None),
    ]
    updates = [
        (8, START, "1001", "Undone", "3", "30", "Z9", "T9", "Zed"),
        (7, LATER, "1001", "Ana", "K", "10", "A1", "T4", "Wong"),
        (9, START, "1003", "Cam", "2", "20", "B2", "T3", "Singh"),
        (1, START, "1007", "Gil", "1", "20", "B2", "T1", "Lee"),
        (2, START, " ", "Nobody", "1", "20", "B3", "T1", "Lee"),
    ]
    make_df(spark, CHANGES_SCHEMA, changes * 2).write.parquet(str(tmp_path / "changes"))
    make_df(spark, EDITS_SCHEMA, updates * 2).write.parquet(str(tmp_path / "updates"))
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    args = [
        "refresh",
        "--input",
        district.write_files(tmp_path / "input"),
        "--output",
        output,
    ]
    args += [
        "--changes",
        str(tmp_path / "changes"),
        "--updates",
        str(tmp_path / "updates"),
    ]

    assert cli.main(args) == 0
    records = rows(written_records(spark, output))
    assert sorted(
        record.split(",")[1] for entity, record in records if entity == "Classes"
    ) == [
        "A1 - Wong (2025)",
        "B2 - Singh (2025)",
        "Singh Art 9 (A) 2025",
        "Wong Math 10 (B) 2025",
        "Wong Math 10 (C) 2025",
    ]
    names = sorted(
        record.split(",")[2] for entity, record in records if entity == "Students"
    )
    assert names == ["Ana", "Ben", "Cam", "Dee", "Eli", "Fay", "Gil"]
    assert {
        ("Enrollments", "20_B2_2025,1007,student,20"),
        ("Enrollments", "10_A1_2025,T4,teacher,10"),
    } <= set(records)

    assert cli.main(args) == 0
    assert_same_rows(written_records(spark, output), records)


def test_change_feeds_populate_missing_sources(spark, output):
    changes = make_df(
        spark,
        CHANGES_SCHEMA,
        [(1, START, "ADD", "20", "1004", "9", "M3", "MA10", "B", "T4")],
    )
    updates = make_df(
        spark, EDITS_SCHEMA, [(1, START, "1001", "Ana", "K", "10", "A1", "T1", "Lee")]
    )
    sources = district.tables(
        spark, student_schedule=None, student_demographic=None, emergency_contacts=None
    )
    report = run_refresh(
        spark,
        "standard",
        sources,
        changes,
        updates,
        output,
        as_of=datetime.date(2030, 9, 1),
    )
    assert (list(report.row_counts.values()), report.skipped) == (
        [1, 4, 0, 2, 4],
        ["Family"],
    )
    assert ("Enrollments", "M3_2030,1004,student,20") in rows(
        written_records(spark, output)
    )
