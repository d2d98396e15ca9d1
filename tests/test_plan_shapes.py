"""Check that no step of any job uses a physical operator that fails to scale to large data."""

import json
import re

import pytest

from rosterspark import run_export
from rosterspark.cli import discover_table_queries
from rosterspark.plans import queries
from rosterspark.session import run_concurrently
from rosterspark.sources.tables import EXTRACT_TABLES
from rosterspark.uploads import queries as uploads
from rosterspark.uploads import ranges
from tests.support import get_physical_plan, settings
from tests.upload_model import uploads_in

# With auto-broadcast disabled, a broadcast join can only come from an explicit hint, which ignores table size.
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BroadcastHashJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


def find_plan_violations(df):
    plan = df._jdf.queryExecution().sparkPlan()
    plan_text = plan.toString()
    violations = [operator for operator in FORBIDDEN_OPERATORS if operator in plan_text]
    if "Window " in plan_text:
        windows = [
            node
            for node in json.loads(plan.toJSON())
            if node["class"].endswith(".WindowExec")
        ]
        violations += [
            "a window over all rows"
            for window in windows
            if not window["partitionSpec"]
        ]
    return violations


def test_no_cross_joins_forced_broadcasts_udfs_or_global_windows(
    spark, small_tables, monkeypatch
):
    df_class = type(spark.range(1))
    get_writer = df_class.write.fget

    def get_checked_writer(df):
        assert find_plan_violations(df) == []
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(get_checked_writer))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_concurrently(
            spark,
            lambda query: get_checked_writer(query(spark, small_tables)),
            discover_table_queries().values(),
        )


@pytest.fixture
def run_plans(spark, monkeypatch):
    """Capture the query plan of every write, collect and isEmpty call, planned as if the tables were large."""
    df_class, plans = type(spark.range(1)), []

    def with_plan_capture(action):
        return lambda df, *args: (
            plans.append(df._jdf.queryExecution()),
            action(df, *args),
        )[1]

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    for name in ("collect", "isEmpty"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    monkeypatch.setattr(uploads.intake, "spread", lambda files: files)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield plans


@pytest.mark.parametrize(
    "job", [uploads.upload_roster_export, uploads.upload_schedule_load]
)
def test_uploaded_bytes_are_scanned_once_and_never_shuffled(
    spark, small_tables, run_plans, job
):
    job(spark, small_tables)
    plan_texts = (
        spark._jvm.PythonSQLUtils.explainString(plan, "formatted") for plan in run_plans
    )
    payload_operators = [
        node.split()[1]
        for text in plan_texts
        for node in text.split("\n\n")
        if "file_bytes" in node
    ]
    assert payload_operators.count("Scan") == 1 and "Exchange" not in payload_operators


def test_upload_ranges_scan_once_and_prune_partitions_without_in_filter(
    spark, medium_tables, run_plans, monkeypatch
):
    monkeypatch.setattr(
        ranges, "UPLOADS_PER_RANGE", len(uploads_in(medium_tables)) // 3 + 1
    )
    uploads.upload_roster_export(spark, medium_tables)
    plan_text = "\n\n".join(
        spark._jvm.PythonSQLUtils.explainString(plan, "formatted") for plan in run_plans
    )
    assert [
        node.split()[1] for node in plan_text.split("\n\n") if "file_bytes" in node
    ].count("Scan") == 1
    assert set(
        re.findall(r"PartitionFilters: .*range_no#\d+ = (\d)", plan_text)
    ) == set("012")
    assert not re.search(r"upload_id#\d+L IN", plan_text)


def test_enrollments_export_scans_schedule_four_times(spark, small_tables, run_plans):
    queries.enrollments_export(spark, small_tables)
    assert (
        sum(
            plan.sparkPlan().toString().count("student_schedule.parquet")
            for plan in run_plans
        )
        == 4
    )


def test_single_file_output_adds_no_schedule_scans(
    spark, small_tables, run_plans, tmp_path
):
    sources = {
        role: spark.read.parquet(f"{small_tables}/{role}.parquet")
        for role in EXTRACT_TABLES
    }
    scan_counts = []
    for single_files_dir in (None, str(tmp_path / "upload")):
        run_plans.clear()
        run_export(
            spark,
            "standard",
            sources,
            str(tmp_path / "output"),
            single_files=single_files_dir,
        )
        scan_counts.append(
            sum(
                plan.sparkPlan().toString().count("student_schedule.parquet")
                for plan in run_plans
            )
        )
    assert scan_counts == [5, 5]


def test_scan_prunes_unused_columns(spark, small_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(queries.section_grades(spark, small_tables))
    assert (
        "ReadSchema: struct<row_no:bigint,grade:string,master_timetable_id:string>"
        in plan
    )


def test_student_staff_and_family_exports_do_not_shuffle(spark, small_tables):
    for export in (
        queries.students_export,
        queries.staff_export,
        queries.family_export,
    ):
        assert "Exchange" not in get_physical_plan(export(spark, small_tables))
