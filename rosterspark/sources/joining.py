"""Concatenate part files into a single file without passing the data through the driver.

The strategy depends on the file system:

- On a shared mount, tasks copy their parts in parallel to the corresponding offsets in the output file.
- With native concat support, as on HDFS, the file system merges the parts and tasks only read them for checksums.
- Object stores support neither, so a single task streams the parts into the output file.

Every strategy is safe under task retries and provides a size and a CRC-32 for each part.
"""

import re
import sys
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import accumulate
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from rosterspark.sources import folders

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 22
# The CRC-32 polynomial and x^8, in zlib's bit-reflected representation.
_CRC32_POLYNOMIAL = 0xEDB88320
_ONE_BYTE_SHIFT = 1 << 23

# Opens an output stream to a file at a given byte offset.
Sink = Callable[[str, int], AbstractContextManager[BinaryIO]]


def concat_parts(
    spark: SparkSession, folder: str, sizes: dict[str, int], target: str
) -> int:
    """Concatenate the files in ``folder`` listed in ``sizes``, in order, into ``target`` and return its CRC-32.

    The folder must be on the target's file system, and its part files may be removed. An existing target is
    replaced only after the new file is complete.
    """
    folder = folders.qualify_path(spark, folder)
    parts = [f"{folder}/{name}" for name in sizes]
    offsets = list(accumulate(sizes.values(), initial=0))
    staging_path = f"{folder}/joined"
    num_tasks = spark.sparkContext.defaultParallelism
    if folders.is_mounted(spark, folder):
        folders.write_file(spark, staging_path, b"")
        checksums = _copy_parts(
            spark, parts, offsets, _open_at_offset, staging_path, num_tasks
        )
    elif folders.can_concatenate(spark, folder):
        checksums = _copy_parts(
            spark, parts, offsets, _open_null_sink, staging_path, num_tasks
        )
        staging_path = parts[0]
        folders.concatenate(spark, staging_path, parts[1:])
    else:
        checksums = _copy_parts(spark, parts, offsets, _open_new_file, staging_path, 1)
    folders.replace(spark, staging_path, target)

    combined_crc = 0
    for checksum, size in zip(checksums, sizes.values(), strict=True):
        combined_crc = combine_crc32(combined_crc, checksum, size)
    return combined_crc


def combine_crc32(first_crc: int, second_crc: int, second_size: int) -> int:
    """Return the CRC-32 of two concatenated byte strings by shifting the first CRC by the second string's length."""
    power = _ONE_BYTE_SHIFT
    for bit in range(second_size.bit_length()):
        if second_size >> bit & 1:
            first_crc = _gf2_multiply(first_crc, power)
        power = _gf2_multiply(power, power)
    return first_crc ^ second_crc


def resolve_arrow_path(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path. Arrow needs percent-encoding and ``s3`` for Hadoop's ``s3a``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(address, "/:@")))


def _copy_parts(
    spark: SparkSession,
    parts: Sequence[str],
    offsets: Sequence[int],
    sink: Sink,
    draft: str,
    tasks: int,
) -> list[int]:
    """Copy the parts to ``sink``, one contiguous range per task, and return each part's CRC-32."""

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_indices = [i for batch in batches for i in batch["id"].to_pylist()]
        with sink(draft, offsets[part_indices[0]]) as stream:
            checksums = [_copy(parts[i], stream) for i in part_indices]
        yield pa.record_batch({"place": part_indices, "checksum": checksums})

    indices_df = spark.range(0, len(parts), numPartitions=min(tasks, len(parts)))
    return [
        checksum
        for _, checksum in sorted(
            indices_df.mapInArrow(copy_partition, "place long, checksum long").collect()
        )
    ]


def _copy(part: str, stream: BinaryIO) -> int:
    (file_system, path), checksum = resolve_arrow_path(part), 0
    with file_system.open_input_stream(path, compression=None) as source:
        while chunk := source.read(_BUFFER_BYTES):
            stream.write(chunk)
            checksum = zlib.crc32(chunk, checksum)
    return checksum


@contextmanager
def _open_at_offset(address: str, offset: int) -> Iterator[BinaryIO]:
    with open(resolve_arrow_path(address)[1], "r+b") as stream:
        stream.seek(offset)
        yield stream


def _open_new_file(address: str, _: int) -> pa.NativeFile:
    file_system, path = resolve_arrow_path(address)
    return file_system.open_output_stream(path, compression=None)


def _open_null_sink(*_: object) -> pa.NativeFile:
    return pa.MockOutputStream()


def _gf2_multiply(multiplier: int, other: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 polynomial."""
    product = 0
    for bit in reversed(range(32)):
        product ^= other * (multiplier >> bit & 1)
        other = (other >> 1) ^ (_CRC32_POLYNOMIAL * (other & 1))
    return product
