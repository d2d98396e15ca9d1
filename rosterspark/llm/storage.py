"""Helpers for reading and writing binary files on shared storage from tasks, for formats Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rosterspark.sources.folders import qualify_path, list_entry_names
from rosterspark.sources.joining import resolve_arrow_path


def resolve_empty_folder(spark: SparkSession, folder: str) -> str:
    """Check that a folder is missing or empty, and qualify its path so that all executors resolve it the same way."""
    if list_entry_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def write_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Run the write job behind ``files_df`` and save its manifest. A folder without a manifest is incomplete."""
    files_df.write.parquet(f"{folder}/manifest")
    return read_manifest(files_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed folder, with one row per file."""
    return spark.read.parquet(f"{folder}/manifest")


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Spread a file listing across tasks. The rows are so small that Spark would otherwise use a single partition."""
    max_partitions = int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files_df.repartition(max(1, min(max_partitions, files_df.count())))


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` on success, so task attempts can finish in any order."""
    file_system, target_path = resolve_arrow_path(path)
    parent, _, name = target_path.rpartition("/")
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, target_path)


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, source_path = resolve_arrow_path(path)
    return file_system.open_input_file(source_path)


def listed(folder: str, suffix: str) -> list[str]:
    """Return the sorted paths of the files in ``folder`` whose names end in ``suffix``."""
    file_system, path = resolve_arrow_path(folder)
    names = (
        entry.base_name for entry in file_system.get_file_info(fs.FileSelector(path))
    )
    return sorted(f"{folder}/{name}" for name in names if name.endswith(suffix))
