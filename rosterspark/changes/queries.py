"""Entry points for the change jobs, which read a folder containing the extracts and the two change feeds.

Jobs that write results use a subfolder of ``output`` if given, and a scratch folder otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterspark.changes import deltas, schedule, students
from rosterspark.changes.refresh import run_refresh
from rosterspark.plans.export import written_records
from rosterspark.plans.table_folder import (
    Folder,
    resolve_as_of_date,
    resolve_profile,
    load_roster,
)
from rosterspark.profiles import STUDENTS
from rosterspark.scratch import Scratch, resolve_output_folder
from rosterspark.sources.csv_output import write_csv
from rosterspark.sources.tables import (
    DEMOGRAPHIC_UPDATES,
    DEMOGRAPHICS,
    SCHEDULE,
    SCHEDULE_CHANGES,
    read_table,
    write_table,
)


def schedule_merge(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write and return the schedule with all adds and drops merged in."""
    extract, changes = _read_schedule_and_changes(spark, folder)
    merged = schedule.merge_changes(schedule.to_stored_schedule(extract), changes)
    return schedule.get_active_seats(
        write_table(merged, f"{resolve_output_folder(spark, output)}/schedule")
    )


def roster_refresh(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Export the full roster with both change feeds applied, and return each written record's CSV text."""
    output = resolve_output_folder(spark, output)
    profile = resolve_profile(folder)
    sources = {
        role: read_table(spark, folder, role) for role in profile.file_roles.values()
    }
    feeds = (
        read_table(spark, folder, name)
        for name in (SCHEDULE_CHANGES, DEMOGRAPHIC_UPDATES)
    )
    run_refresh(
        spark, profile, sources, *feeds, output, as_of=resolve_as_of_date(folder)
    )
    return written_records(spark, output)


def section_daily_headcounts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each section's end-of-day headcount for every day on which it had adds or drops."""
    return schedule.compute_daily_headcounts(*_read_schedule_and_changes(spark, folder))


def enrollments_delta(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write as CSV and return the enrollments that the schedule changes add, remove or update."""
    extract, changes = _read_schedule_and_changes(spark, folder)
    with load_roster(spark, folder) as before:
        delta = deltas.compute_enrollment_delta(
            before, deltas.apply_schedule_changes(before, extract, changes), changes
        )
        return _write_delta(
            delta, deltas.ENROLLMENT_DELTA_HEADERS, output, "enrollments_delta"
        )


def classes_delta(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write as CSV and return the classes that the schedule changes add, remove or update."""
    with load_roster(spark, folder) as before:
        delta = deltas.compute_class_delta(
            before,
            deltas.apply_schedule_changes(
                before, *_read_schedule_and_changes(spark, folder)
            ),
        )
        return _write_delta(delta, deltas.CLASS_DELTA_HEADERS, output, "classes_delta")


def students_delta(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write as CSV and return the Students rows that the demographic updates add or change."""
    profile = resolve_profile(folder)
    delta = students.compute_student_delta(
        *_read_demographics_and_updates(spark, folder), profile
    )
    return _write_delta(
        delta, [*profile.entity(STUDENTS).fields, "Change"], output, "students_delta"
    )


def students_upsert(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Load a Students table from the extract, upsert the demographic updates, and return the table."""
    table = students.StudentsTable(
        spark,
        f"{resolve_output_folder(spark, output)}/students",
        resolve_profile(folder),
    )
    table.load(read_table(spark, folder, DEMOGRAPHICS))
    table.apply(read_table(spark, folder, DEMOGRAPHIC_UPDATES))
    return table.read()


def student_placement_history(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each student's school, grade, homeroom and status."""
    with Scratch(spark) as scratch:
        history = students.build_placement_history(
            *_read_demographics_and_updates(spark, folder),
            resolve_profile(folder),
            scratch,
        )
        return write_table(
            history, f"{resolve_output_folder(spark, output)}/placements"
        )


def _read_schedule_and_changes(
    spark: SparkSession, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, SCHEDULE), read_table(
        spark, folder, SCHEDULE_CHANGES
    )


def _read_demographics_and_updates(
    spark: SparkSession, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, DEMOGRAPHICS), read_table(
        spark, folder, DEMOGRAPHIC_UPDATES
    )


def _write_delta(
    delta: DataFrame, headers: Sequence[str], output: str | None, name: str
) -> DataFrame:
    """Write the delta as CSV and also as Parquet, which distinguishes empty strings from nulls."""
    output = resolve_output_folder(delta.sparkSession, output)
    stored_delta = write_table(delta, f"{output}/{name}.parquet")
    write_csv(stored_delta.toDF(*headers), f"{output}/{name}")
    return stored_delta
