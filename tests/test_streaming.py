"""Check that streaming jobs match batch results given out-of-order micro-batches and a restart before each one."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterspark.definitions import render_definition
from rosterspark.sources.csv_output import read_record_texts
from rosterspark.sources.tables import read_table
from rosterspark.sources.upsert_table import UpsertTable
from rosterspark.streaming.changes import (
    DailyChangesJob,
    SectionSwitchesJob,
    StudentsUpsertJob,
)
from rosterspark.streaming.uploads import FileIntakeJob
from tests.support import assert_same_rows, rows, run_sql
from tests.upload_model import files_in, expected_intake_counts

BATCHES = 3


@pytest.fixture
def feed(spark, odd_tables, tmp_path, monkeypatch):
    def run_job(job, table_name, crash_after_upsert=False):
        """Run the job in batches. With ``crash_after_upsert``, the second fails once after its upsert and is retried."""
        source_path = f"{odd_tables}/{table_name}.parquet"
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = spark.readStream.schema(
            spark.read.parquet(source_path).schema
        ).parquet(str(input_dir))
        table = pq.read_table(source_path)
        shuffled_indices = random.Random(5).sample(
            range(table.num_rows), table.num_rows
        )
        for batch_id in range(BATCHES):
            pq.write_table(
                table.take(shuffled_indices[batch_id::BATCHES]),
                input_dir / f"{batch_id}.parquet",
            )
            if crash_after_upsert and batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crashed"
                ):
                    patch.setattr(
                        UpsertTable, "upsert", make_crashing_upsert(UpsertTable.upsert)
                    )
                    job.start(stream_df, availableNow=True).awaitTermination()
            job.start(stream_df, availableNow=True).awaitTermination()
        return job.read()

    return run_job


def make_crashing_upsert(upsert):
    def upsert_and_crash(table, updates_df):
        upsert(table, updates_df)
        raise RuntimeError("crashed")

    return upsert_and_crash


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_students_upsert(spark, odd_tables, folder, feed):
    job = StudentsUpsertJob(spark, folder)
    job.table.load(read_table(spark, odd_tables, "student_demographic"))
    actual_df = feed(job, "demographic_updates", crash_after_upsert=True)
    assert_same_rows(
        actual_df, run_sql(odd_tables, render_definition("students_upsert"))
    )


def test_daily_changes(spark, odd_tables, folder, feed):
    actual_df = feed(
        DailyChangesJob(spark, folder), "schedule_changes", crash_after_upsert=True
    )
    assert_same_rows(actual_df, run_sql(odd_tables, render_definition("daily_changes")))


def test_section_switches(spark, odd_tables, folder, feed):
    actual_df = feed(SectionSwitchesJob(spark, folder), "schedule_changes")
    assert_same_rows(
        actual_df, run_sql(odd_tables, render_definition("section_switches"))
    )


def test_file_intake(spark, odd_tables, folder, feed):
    job = FileIntakeJob(spark, folder)
    files = files_in(odd_tables)
    assert_same_rows(feed(job, "upload_files"), expected_intake_counts(odd_tables))

    landing_df = (
        job.records()
        .filter("area = 'landing'")
        .select("file_id", "record_no", "fields")
    )
    assert_same_rows(
        landing_df,
        [(file.file_id, *record) for file in files for record in file.kept.items()],
    )
