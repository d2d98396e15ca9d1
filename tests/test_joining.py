import random
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext

from rosterspark.sources import folders, joining
from rosterspark.sources.csv_output import write_csv_file
from rosterspark.sources.joining import combine_crc32
from tests.support import settings

MANY_PARTS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "20",
}
RECORD_COUNT = 5000
CONTENT = (
    "Name\n" + "".join(f"é{i}\n" for i in reversed(range(RECORD_COUNT)))
).encode()


@pytest.fixture
def target(tmp_path):
    (tmp_path / "for upload %20").mkdir()
    (tmp_path / "for upload %20" / "Staff.csv").write_text("older\n" * 9000)
    return tmp_path / "for upload %20" / "Staff.csv"


def write(spark, target):
    df = spark.range(RECORD_COUNT).selectExpr(
        "-id AS row_no", "concat('é', id) AS Name"
    )
    with settings(spark, MANY_PARTS):
        return write_csv_file(df, ["row_no"], str(target))


def appending(_, path, others):
    """Simulate a file system's native concat operation using local files."""
    first, *rest = (Path(uri.removeprefix("file:")) for uri in (path, *others))
    first.write_bytes(b"".join(part.read_bytes() for part in (first, *rest)))


@pytest.mark.parametrize("sizes", [(0, 0), (0, 9), (9, 0), (1, 1), (300, 70_001)])
def test_combine_crc32_matches_checksum_of_concatenated_bytes(sizes):
    first, second = map(random.Random(1).randbytes, sizes)
    assert combine_crc32(
        zlib.crc32(first), zlib.crc32(second), len(second)
    ) == zlib.crc32(first + second)


@pytest.mark.parametrize("storage", ["mount", "concatenating", "object store"])
def test_part_file_merge_succeeds_after_task_retries(
    spark, target, monkeypatch, storage
):
    original_copy = joining._copy

    def fail_first_attempt(part, stream):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"torn")
            raise RuntimeError("executor lost")
        return original_copy(part, stream)

    monkeypatch.setattr(joining, "_copy", fail_first_attempt)
    if storage != "mount":
        monkeypatch.setattr(
            folders, "is_mounted", lambda _, path: path.endswith("header")
        )
        monkeypatch.setattr(
            folders, "can_concatenate", lambda *_: storage == "concatenating"
        )
        monkeypatch.setattr(folders, "concatenate", appending)
    assert write(spark, target) == (RECORD_COUNT, len(CONTENT), zlib.crc32(CONTENT))
    assert target.read_bytes() == CONTENT and list(target.parent.iterdir()) == [target]


def test_failed_merge_keeps_existing_file_and_leaves_no_temp_files(
    spark, target, monkeypatch
):
    original_content = target.read_bytes()
    monkeypatch.setattr(joining, "_copy", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        write(spark, target)
    assert target.read_bytes() == original_content and list(
        target.parent.iterdir()
    ) == [target]
