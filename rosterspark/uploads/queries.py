"""Queries that run the upload export or one of its steps on a folder with ``uploads`` and ``upload_files`` tables.

Queries that write data use a subfolder of ``output`` if given, or a scratch folder otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.functions import checked
from rosterspark.plans.table_folder import Folder
from rosterspark.profiles import FAMILY, STUDENTS, built_in_profiles
from rosterspark.scratch import Scratch, resolve_output_folder
from rosterspark.sources.tables import UPLOAD_FILES, UPLOADS, write_table
from rosterspark.uploads import admission, changes, intake, schedules
from rosterspark.uploads.export import (
    UploadRosters,
    describe_fields,
    export_uploads,
    written_records,
)
from rosterspark.uploads.rules import UploadRules


def upload_roster_export(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Export each upload to its own folder and return the CSV text of every record written."""
    output = resolve_output_folder(spark, output)
    export_uploads(_uploads(spark, folder), _read_files(spark, folder), output)
    return (
        written_records(spark, output)
        .filter("NOT is_header")
        .select("upload_id", "entity", "record")
    )


def upload_transform_failures(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Export each upload with birth date and family email validation, and report its first invalid value per field."""
    output, profiles = resolve_output_folder(spark, output), built_in_profiles(
        "checked_families"
    )
    for transform in (checked.iso_date, checked.email_address):
        profiles = [
            profile.with_transform(transform.__name__, transform)
            for profile in profiles
        ]
    export_uploads(
        _uploads(spark, folder), _read_files(spark, folder), output, profiles
    )
    return describe_fields(
        spark, output, [(STUDENTS, "Date of Birth"), (FAMILY, "Email")]
    )


def upload_export_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Dry-run the export and report what each upload would write or skip, or why it would be rejected."""
    return (
        _build_rosters(folder, Scratch(spark))
        .report()
        .select("upload_id", "entity", "status", "row_count", "problems")
    )


def upload_roster_changes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the records each upload adds or removes relative to its district's previous outputs."""
    scratch = Scratch(spark)
    return changes.diff_rosters(_build_rosters(folder, scratch), scratch)


def upload_file_dialects(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each file's encoding, delimiter and normalized header."""
    return intake.detect_file_dialects(_read_repartitioned_files(spark, folder))


def upload_file_records(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return every record with no more fields than its file's header, as an array of strings."""
    return intake.kept_records(
        intake.parse_files(_read_repartitioned_files(spark, folder))
    )


def upload_bad_records(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Quarantine unreadable files and records with too many fields for districts to fix, and return the table."""
    invalid_rows = intake.bad_records(
        intake.parse_files(_read_repartitioned_files(spark, folder))
    )
    return write_table(
        invalid_rows, f"{resolve_output_folder(spark, output)}/quarantine"
    )


def upload_source_status(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the matched file and its load status for each upload and source role."""
    return _load_sources(spark, folder).select(
        "upload_id", "source_role", "file_id", "status", "row_count"
    )


def upload_missing_columns(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the required headers missing from loaded sources."""
    return admission.missing_columns(_load_sources(spark, folder))


def upload_school_years(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each upload's school year from its schedule, falling back to the date it was received."""
    validated = admission.validate_uploads(_load_sources(spark, folder))
    return validated.select(
        "upload_id", "school_year", "year_source", "start_date", "end_date"
    )


def upload_volume_drift(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compare each source's row count with the district's previous upload to detect truncated extracts."""
    return admission.detect_volume_drift(_load_sources(spark, folder))


def upload_schedule_load(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Load all uploads' schedules into one table with a standard schema, and return it."""
    table = schedules.ScheduleTable(
        spark, f"{resolve_output_folder(spark, output)}/schedules"
    )
    table.load(_uploads(spark, folder), _read_repartitioned_files(spark, folder))
    return table.read()


def _uploads(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.parquet(f"{folder}/{UPLOADS}.parquet")


def _read_files(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.parquet(f"{folder}/{UPLOAD_FILES}.parquet")


def _read_repartitioned_files(spark: SparkSession, folder: Folder) -> DataFrame:
    return intake.spread(_read_files(spark, folder))


def _build_rosters(folder: Folder, scratch: Scratch) -> UploadRosters:
    uploads = _uploads(scratch.spark, folder)
    files = _read_repartitioned_files(scratch.spark, folder)
    return UploadRosters.from_files(uploads, files, UploadRules(), scratch)


def _load_sources(spark: SparkSession, folder: Folder) -> DataFrame:
    profiles = built_in_profiles()
    parsed = admission.parse_expected_files(
        _read_repartitioned_files(spark, folder), profiles
    )
    return admission.resolve_sources(_uploads(spark, folder), parsed, profiles)
