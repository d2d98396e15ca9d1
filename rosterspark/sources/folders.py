"""File and folder utilities for any file system that Spark can read."""

from collections.abc import Iterator, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the file system's scheme and authority to a path so that it resolves the same way on every executor."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a locally mounted file system, which supports random-access writes."""
    return qualify_path(spark, path).startswith("file:")


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the path's file system supports :func:`concatenate`."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def has_partitions(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains Hive-style ``name=value`` partitions."""
    file_system, pattern = locate(spark, f"{folder}/*=*")
    return len(file_system.globStatus(pattern)) > 0


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file directly under a folder, keyed by name."""
    file_system, hadoop_path = locate(spark, folder)
    return {
        entry.getPath().getName(): entry.getLen()
        for entry in file_system.listStatus(hadoop_path)
    }


def read_chunks(spark: SparkSession, path: str, size: int) -> Iterator[bytes]:
    """Yield a file in chunks of ``size`` bytes, decompressing it if its extension matches a compression codec."""
    file_system, hadoop_path = locate(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = file_system.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as content:
        while chunk := content.readNBytes(size):
            yield bytes(chunk)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file."""
    file_system, hadoop_path = locate(spark, path)
    # The local file system would write a checksum sidecar file, which would go stale once tasks add to the file.
    raw_file_system = (
        file_system.getRawFileSystem() if is_mounted(spark, path) else file_system
    )
    with closing(raw_file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def concatenate(spark: SparkSession, path: str, others: Sequence[str]) -> None:
    """Move the blocks of ``others`` to the end of ``path`` using native concat. All must be in the same folder."""
    file_system, hadoop_path = locate(spark, path)
    file_system.concat(
        hadoop_path,
        _to_java_array(spark, "Path", [locate(spark, other)[1] for other in others]),
    )


def replace(spark: SparkSession, draft: str, target: str) -> None:
    """Atomically rename ``draft`` to ``target``, overwriting any existing file."""
    hadoop, (file_system, source) = spark._jvm.org.apache.hadoop.fs, locate(
        spark, draft
    )
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(
        source,
        locate(spark, target)[1],
        _to_java_array(spark, "Options$Rename", [hadoop.Options.Rename.OVERWRITE]),
    )


def _to_java_array(
    spark: SparkSession, class_name: str, items: Sequence[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm.org.apache.hadoop.fs, class_name), len(items)
    )
    for i, item in enumerate(items):
        array[i] = item
    return array
