"""Tests that upload file commits and listing are distributed rather than handled by a single process."""

import pytest
from pyspark.sql import DataFrameWriter

from rosterspark.uploads import queries
from tests.support import assert_same_rows


def test_upload_directories_are_written_and_read_on_executors(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        DataFrameWriter, "csv", lambda *_, **__: pytest.fail("The folders were staged")
    )
    output_df = queries.upload_roster_export(spark, small_tables, str(tmp_path))
    report_df = spark.read.parquet(str(tmp_path / "report")).select(
        "upload_id", "entity", "row_count"
    )
    assert output_df.inputFiles() == [] and not output_df.isEmpty()
    assert_same_rows(
        output_df.groupBy("upload_id", "entity").count(),
        report_df.filter("row_count > 0"),
    )
