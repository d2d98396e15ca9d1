"""Read and write large numbers of small CSV outputs, each in its own partition folder.

Spark's writer stages every partition and commits them serially on the driver, and its reader lists them all on the
driver. For an output of a few hundred records, this overhead far exceeds the processing time. On mounted storage,
tasks therefore write and read the folders directly; other storage falls back to Spark's writer and reader.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from rosterspark.operators.joins import lookup
from rosterspark.scratch import Scratch
from rosterspark.sources import csv_output, folders

_PART_FILE_NAME = "part-00000.csv"
_STAGING_PREFIX = ".draft-"
_LIST_BATCH_SIZE = 10_000
_READ_CHUNK_BYTES = 4 << 20
_READERS_PER_CORE = 2


def write_csv_folders(df: DataFrame, root: str, **subfolders: Column) -> None:
    """Write the same partitioned output as :func:`csv_output.write_csv`.

    ``subfolders`` values must be numbers or results of :func:`csv_output.safe_folder_name`. Each partition is
    overwritten atomically as soon as its task processes it, by renaming a single staged file into place. Partitions
    that need multiple files, or already contain other files, fall back to Spark's writer.
    """
    spark = df.sparkSession
    max_records = csv_output.RECORDS_PER_FILE
    # Single-column output also uses Spark's writer, which decides whether a record of one empty field produces a line.
    if (
        not folders.is_mounted(spark, root)
        or len(df.columns) - len(subfolders.keys() & df.columns) < 2
    ):
        csv_output.write_csv(
            df.withColumns(subfolders).hint("rebalance", *subfolders),
            root,
            **_partition_columns(subfolders),
        )
        return

    base_path = _mounted_path(spark, root)
    headers = [name for name in df.columns if name not in subfolders]
    header_line = (
        spark.range(0, 1, 1, 1)
        .select(csv_output.format_csv_record(lit(headers)))
        .first()[0]
        .encode()
    )

    def write_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            zip(*(column.to_numpy(False) for column in batch.columns), strict=True)
            for batch in batches
        )
        for name, group in groupby(chain.from_iterable(pairs), itemgetter(0)):
            partition_dir = Path(base_path, name)
            records = [line for _, line in islice(group, max_records + 1)]
            existing_files = os.listdir(partition_dir) if partition_dir.exists() else []
            if len(records) > max_records or any(
                file != _PART_FILE_NAME and not file.startswith(_STAGING_PREFIX)
                for file in existing_files
            ):
                yield pa.record_batch({"_folder": [name]})
                continue
            partition_dir.mkdir(parents=True, exist_ok=True)
            staging_file = partition_dir / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
            staging_file.write_bytes(b"\n".join([header_line, *records, b""]))
            staging_file.replace(partition_dir / _PART_FILE_NAME)

    partition_path = concat_ws(
        "/", *(concat(lit(f"{name}="), col(name).cast("string")) for name in subfolders)
    )
    df_with_path = df.withColumns(subfolders).withColumn("_folder", partition_path)
    fields = (col(f"`{name.replace('`', '``')}`").cast("string") for name in headers)
    line = csv_output.format_csv_record(array(*fields))
    lines = df_with_path.select(
        "_folder", line.cast("binary").alias("line")
    ).repartition("_folder")
    with Scratch(spark) as scratch:
        skipped_partitions = lines.sortWithinPartitions("_folder").mapInArrow(
            write_partitions, "_folder string"
        )
        skipped_partitions, skipped_count = scratch.counted_table(
            "declined", skipped_partitions
        )
        if skipped_count:
            fallback_df = lookup(
                df_with_path, skipped_partitions, ["_folder"], "semi"
            ).drop("_folder")
            csv_output.write_csv(
                fallback_df.hint("rebalance", *subfolders),
                root,
                **_partition_columns(subfolders),
            )


def read_csv_folders(spark: SparkSession, root: str, subfolders: str) -> DataFrame:
    """Return the same rows as :func:`csv_output.read_record_texts`. Folders are listed again on each evaluation."""
    if not folders.is_mounted(spark, root) or not folders.exists(spark, root):
        return csv_output.read_record_texts(spark, root, subfolders)

    base_path = _mounted_path(spark, root)
    partition_schema = StructType.fromDDL(subfolders)
    top_prefix, *nested_prefixes = (f"{name}=" for name in partition_schema.names)
    pattern = "*/".join([*nested_prefixes, "[!._]*"])

    def list_top_level_dirs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            names = (
                entry.name
                for entry in os.scandir(base_path)
                if entry.name.startswith(top_prefix)
            )
            while chunk := list(islice(names, _LIST_BATCH_SIZE)):
                yield pa.record_batch({"name": chunk})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            for file in Path(base_path, name).glob(pattern):
                partition_values = [
                    part.partition("=")[2]
                    for part in file.parts[-len(nested_prefixes) - 2 : -1]
                ]
                buffer.append({"content": file.read_bytes(), "place": partition_values})
                buffered_bytes += len(buffer[-1]["content"])
                if buffered_bytes >= _READ_CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    top_level_dirs = spark.range(0, 1, 1, 1).mapInArrow(
        list_top_level_dirs, "name string"
    )
    repartitioned_dirs = top_level_dirs.repartition(
        _READERS_PER_CORE * spark.sparkContext.defaultParallelism, "name"
    )
    partition_cols = (
        col("place")[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(partition_schema)
    )
    files = repartitioned_dirs.mapInArrow(
        read_files, "content binary, place array<string>"
    )
    return csv_output.split_csv_records(
        files.select(col("content").cast("string").alias("value"), *partition_cols)
    )


def _mounted_path(spark: SparkSession, root: str) -> str:
    return folders.qualify_path(spark, root).removeprefix("file:")


def _partition_columns(subfolders: dict[str, Column]) -> dict[str, Column]:
    return {name: col(name) for name in subfolders}
