"""Data quality checks that run on a folder of Parquet extracts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rosterspark.plans.table_folder import Folder, resolve_profile, load_roster
from rosterspark.quality import classes, coverage, extracts
from rosterspark.sources.tables import (
    DEMOGRAPHICS,
    EXTRACT_TABLES,
    SCHEDULE,
    STAFF_INFO,
    read_table,
)


def grade_codes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each raw grade value with its normalized code and row count."""
    return extracts.count_grade_spellings(
        _read_tables(spark, folder, (DEMOGRAPHICS, SCHEDULE)), resolve_profile(folder)
    )


def source_key_conflicts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find duplicate student, staff and course keys, and count the distinct versions of each record."""
    return extracts.find_key_conflicts(
        _read_tables(spark, folder, extracts.KEYED_TABLES)
    )


def extract_column_profile(spark: SparkSession, folder: Folder) -> DataFrame:
    """Profile every extract column for missing, blank, padded and over-length values."""
    return extracts.profile_columns(_read_tables(spark, folder, EXTRACT_TABLES))


def login_email_collisions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find login emails that would be shared by more than one student or staff account."""
    return extracts.find_login_collisions(
        read_table(spark, folder, DEMOGRAPHICS), read_table(spark, folder, STAFF_INFO)
    )


def roster_reference_check(spark: SparkSession, folder: Folder) -> DataFrame:
    """Check referential integrity: find class, student and teacher IDs in the outputs with no matching record."""
    return coverage.find_dangling_ids(load_roster(spark, folder))


def schedule_row_reconciliation(spark: SparkSession, folder: Folder) -> DataFrame:
    """Reconcile each school's schedule rows by outcome: enrolled, duplicate, missing a section or homeroom."""
    return coverage.reconcile_schedule(load_roster(spark, folder))


def unrostered_students(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find current students who are not enrolled in any class, with the reason."""
    return coverage.find_unrostered_students(load_roster(spark, folder))


def homeroom_conflicts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find homerooms where using the first student's teacher and grade discards conflicting values."""
    return classes.find_homeroom_conflicts(load_roster(spark, folder))


def duplicate_class_names(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find classes with duplicate exported names within a school."""
    return classes.find_duplicate_class_names(load_roster(spark, folder))


def student_timetable_clashes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find students who are scheduled for two classes in the same time slot."""
    return classes.find_timetable_clashes(load_roster(spark, folder))


def _read_tables(
    spark: SparkSession, folder: Folder, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in table_names}
