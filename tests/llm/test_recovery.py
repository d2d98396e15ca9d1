"""Check that file-writing jobs are idempotent when every task fails once, right after committing a file."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from rosterspark.llm import queries, storage, token_shards, warc
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "writer"),
    [(queries.token_shard_documents, token_shards), (queries.capture_histories, warc)],
)
def test_task_retry_does_not_lose_or_duplicate_files(
    spark, small_tables, tmp_path, monkeypatch, job, writer
):
    original_publishing = storage.publishing

    @contextmanager
    def publish_then_fail_once(path):
        with original_publishing(path) as stream:
            yield stream
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def read_output_files(subdir):
        return {
            file.name: file.read_bytes() for file in (tmp_path / subdir).glob("*/0*")
        }

    expected_df = job(spark, small_tables, str(tmp_path / "undisturbed"))
    monkeypatch.setattr(writer, "publishing", publish_then_fail_once)
    assert_same_rows(job(spark, small_tables, str(tmp_path / "retried")), expected_df)
    assert read_output_files("retried") == read_output_files("undisturbed") != {}
