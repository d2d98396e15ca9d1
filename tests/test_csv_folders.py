"""Tests that task-level CSV I/O for small outputs matches Spark's native writer and reader. All records are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from rosterspark.sources import csv_output
from rosterspark.sources.csv_folders import read_csv_folders, write_csv_folders
from rosterspark.sources.csv_output import read_record_texts, write_csv
from rosterspark.streaming.uploads import UploadExportsJob
from rosterspark.uploads.export import WRITTEN
from tests.support import assert_same_rows, make_df

EDGE_CASE_VALUES = [
    None,
    "",
    " a ",
    "#b",
    'c"d',
    '"',
    "e,f",
    "g\nh",
    "i\rj",
    "k\r\n",
    "\\",
    "\t",
    "é🌱",
    "\ufeffl",
    "m\x00",
]


def read_data_lines(partition_dir):
    return sorted(
        line
        for part_file in partition_dir.glob("*.csv")
        for line in part_file.read_text().splitlines()[1:]
    )


def test_task_level_csv_io_matches_native_spark(spark, tmp_path):
    records = [
        (i - 1, first, second)
        for i, first in enumerate(EDGE_CASE_VALUES)
        for second in EDGE_CASE_VALUES
    ]
    df = make_df(spark, "key bigint, `#One, two` string, `No. 3` string", records)
    custom_path = str(tmp_path / "our files")
    native_path = str(tmp_path / "sparks")
    partition_schema = "key bigint, entity string"
    write_csv_folders(df, custom_path, key=col("key"), entity=lit("Staff"))
    write_csv(df.coalesce(1), native_path, key=col("key"), entity=lit("Staff"))
    for read_fn, path in (
        (read_record_texts, custom_path),
        (read_csv_folders, custom_path),
        (read_csv_folders, native_path),
    ):
        assert_same_rows(
            read_fn(spark, path, partition_schema),
            read_record_texts(spark, native_path, partition_schema),
        )


def test_partition_is_fully_overwritten_as_row_count_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_output, "RECORDS_PER_FILE", 3)
    write_csv_folders(
        spark.range(1).selectExpr("id", "'kept' AS size"),
        str(tmp_path),
        key=lit("other"),
    )
    for num_rows in (3, 2, 8, 1):
        write_csv_folders(
            spark.range(num_rows).selectExpr("id", f"{num_rows} AS size"),
            str(tmp_path),
            key=lit("one"),
        )
        assert read_data_lines(tmp_path / "key=one") == [
            f"{i},{num_rows}" for i in range(num_rows)
        ]
    assert read_data_lines(tmp_path / "key=other") == ["0,kept"]


def test_district_export_avoids_per_partition_staging_and_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        DataFrameWriter, "csv", lambda *_, **__: pytest.fail("The folders were staged")
    )
    schema = "upload_id bigint, district_code string, entity string, status string"
    latest_uploads_df = make_df(spark, schema, [(2, "D1", "Staff", WRITTEN)])
    staff_df = make_df(
        spark,
        "upload_id bigint, id string, name string",
        [(1, "T1", "Old"), (2, "T1", "New")],
    )
    UploadExportsJob(spark, str(tmp_path), str(tmp_path / "files"))._write(
        latest_uploads_df, "Staff", staff_df
    )
    assert read_data_lines(tmp_path / "rosters/district=D1/entity=Staff") == ["T1,New"]
