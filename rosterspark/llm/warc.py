"""Read and write web pages as WARC 1.1 archives with payload deduplication.

A folder holds ``archives/*.warc.gz`` and a Parquet ``manifest``. Each record is a separate gzip member, which allows
random access by offset. Page IDs and the payload length of revisit records are stored in extension fields.
"""

import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2, unix_seconds

from rosterspark.llm.batches import iter_rows, slices
from rosterspark.llm.storage import resolve_empty_folder, publishing, write_manifest
from rosterspark.operators.joins import lookup
from rosterspark.scratch import Scratch

ARCHIVE_BYTES = 1 << 27
MIN_REVISIT_BYTES = 100
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 31
_READ_BYTES = 1 << 14


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str | datetime.datetime,
    archive_bytes: int = ARCHIVE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to a new folder and return its manifest.

    ``captured_at`` is a timestamp column name or a single timestamp for the whole crawl. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: all rows with the smallest ``page_id`` (nulls last) become response
    records, and the rest become revisit records that refer to it. Nulls default to an empty payload for ``html``,
    ``about:blank`` for the URL and the Unix epoch for the timestamp. Pages are never split across records, so an
    archive may exceed ``archive_bytes``. Other columns are ignored, and empty input produces no archives.
    """
    folder = resolve_empty_folder(pages.sparkSession, folder)
    capture_time = (
        col(captured_at) if isinstance(captured_at, str) else lit(captured_at)
    )
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        coalesce(unix_seconds(capture_time.cast("timestamp")), lit(0)).alias("seconds"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    original = expr(
        "min(struct(page_id, url, seconds)) FILTER (WHERE page_id IS NOT NULL) AS original"
    )
    by_digest = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = (
        by_digest.agg(original, expr("count(*) AS copies"))
        .filter("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(slices(batches, "payload"))
        for file_index, first_row in enumerate(rows):
            file_name = f"archives/{TaskContext.get().partitionId():06d}-{file_index:06d}.warc.gz"
            record_count = 0
            with publishing(f"{folder}/{file_name}") as stream:
                for capture in chain([first_row], rows):
                    stream.write(
                        zlib.compress(
                            _serialize_record(capture), compression_level, _GZIP_WBITS
                        )
                    )
                    record_count += 1
                    if (size := stream.tell()) >= archive_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, "records": record_count, "bytes": size}]
            )

    with Scratch(pages.sparkSession) as scratch:
        # Materialize the lookup table so Spark knows its size when deciding whether the join must shuffle the pages.
        joined = lookup(captures, scratch.table("originals", originals), ["digest"])
        ordered = joined.sortWithinPartitions("page_id", "url", "seconds", "digest")
        return write_manifest(
            ordered.mapInArrow(
                write_partition, "file string, records long, bytes long"
            ),
            folder,
        )


def read_records(stream: BinaryIO, offset: int = 0) -> Iterator[dict]:
    """Yield response and revisit records starting at ``offset``, holding one in memory at a time.

    Each record includes its ``offset`` and compressed ``length``. Payload size and digest are computed from the
    ``payload`` for responses and read from the headers for revisits, which have no payload.
    """
    for record_offset, length, record in _iter_gzip_members(stream, offset):
        header, _, body = record.partition(b"\r\n\r\n")
        header_lines = (
            line.partition(":") for line in header.decode().split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip() for name, _, value in header_lines}
        if fields["warc-type"] == "response":
            payload = body[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]
            size = len(payload)
            digest = hashlib.sha256(payload).hexdigest()
        elif fields["warc-type"] == "revisit":
            payload = None
            size = _parse_optional_int(fields.get("payload-length"))
            digest = fields["warc-payload-digest"].removeprefix("sha256:")
        else:
            continue
        yield {
            "page_id": _parse_optional_int(fields.get("page-id")),
            "url": fields["warc-target-uri"],
            "seconds": int(
                datetime.datetime.fromisoformat(fields["warc-date"]).timestamp()
            ),
            "record_type": fields["warc-type"],
            "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
            "payload": payload,
            "payload_bytes": size,
            "payload_digest": digest,
            "offset": record_offset,
            "length": length,
        }


def _iter_gzip_members(
    stream: BinaryIO, offset: int
) -> Iterator[tuple[int, int, bytes]]:
    stream.seek(offset)
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise EOFError(f"the archive ends inside the record at offset {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _serialize_record(capture: dict) -> bytes:
    original = capture["original"]
    payload = capture["payload"]
    digest = capture["digest"]
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    block = _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(capture, digest),
        "WARC-Date": _format_warc_date(capture),
        "WARC-Target-URI": quote(capture["url"], _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": capture["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
            "WARC-Refers-To-Date": _format_warc_date(original),
            "Refers-To-Page-ID": original["page_id"],
            "Payload-Length": len(payload),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _make_record_id(capture: dict, digest: str) -> str:
    record_key = f"{capture['page_id']} {capture['seconds']} {digest} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _format_warc_date(capture: dict) -> str:
    return (
        datetime.datetime.fromtimestamp(capture["seconds"], datetime.UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
