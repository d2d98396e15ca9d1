"""Load all extracts in an input folder and report record-level outcomes to help fix malformed records."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from rosterspark.operators.first_rows import union_by_name
from rosterspark.scratch import Scratch
from rosterspark.session import run_concurrently
from rosterspark.sources.csv_output import format_csv_record
from rosterspark.sources.files import DROPPED, LoadedFile, ReadOptions, load_file

# Output schema of :func:`get_dropped_records`.
DROPPED_RECORD_COLUMNS: Mapping[str, str] = {
    "file_name": "string",
    "line_no": "bigint",
    "expected_fields": "int",
    "found_fields": "int",
    "loaded_records": "bigint",
    "record": "string",
}


def load_folder(
    scratch: Scratch,
    folder: str,
    file_names: Iterable[str],
    options: ReadOptions | None = None,
) -> dict[str, LoadedFile]:
    """Load the named files concurrently."""

    def load(file_name: str) -> tuple[str, LoadedFile]:
        return file_name, load_file(f"{folder}/{file_name}", scratch, options)

    return dict(run_concurrently(scratch.spark, load, file_names))


def get_folder_records(files: Mapping[str, LoadedFile]) -> DataFrame:
    """Return ``file_name, line_no, outcome, fields`` for every data record."""
    return union_by_name(
        file.records().select(lit(name).alias("file_name"), "*")
        for name, file in files.items()
    )


def get_dropped_records(files: Mapping[str, LoadedFile]) -> DataFrame:
    """Return each dropped ``record`` as CSV, with its location, field counts and its file's loaded record count."""

    def build_file_report(name: str, file: LoadedFile) -> DataFrame:
        count_columns = (
            lit(file.width),
            size("fields"),
            lit(file.row_count).cast("bigint"),
        )
        dropped_df = file.records().filter(col("outcome") == DROPPED)
        return dropped_df.select(
            lit(name), "line_no", *count_columns, format_csv_record(col("fields"))
        ).toDF(*DROPPED_RECORD_COLUMNS)

    affected_files = [item for item in files.items() if item[1].dropped_count]
    return union_by_name(
        build_file_report(*item) for item in affected_files or list(files.items())[:1]
    )
