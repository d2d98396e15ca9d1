"""Build a global index of WARC archives, ordered by URL key and timestamp, using an external merge sort.

Each archive is scanned once, and its captures are sorted locally and materialized as bounded-size runs. The runs
are then range-partitioned into partitions of roughly equal size. Each task receives one segment of every run and
merges the segments with a loser tree. A heavily captured URL can span multiple partitions.
"""

import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, timestamp_seconds, when
from pyspark.sql.pandas.types import from_arrow_schema

from rosterspark.llm.batches import lengths_to_offsets, iter_rows
from rosterspark.llm.loser_tree import merge_runs
from rosterspark.llm.ordering import get_partition_value
from rosterspark.llm.storage import open_input_file, repartition_files, read_manifest
from rosterspark.llm.warc import read_records
from rosterspark.operators.joins import lookup
from rosterspark.scratch import Scratch
from rosterspark.sources.folders import qualify_path

CAPTURES_PER_RUN = 50_000
CAPTURES_PER_MERGE = 200_000
SORT_COLUMNS = ("url_key", "seconds", "file", "offset")
_CAPTURE_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in ("url_key", "url", "record_type", "payload_digest", "file")
        ),
        *(
            (name, pa.int64())
            for name in (
                "seconds",
                "page_id",
                "refers_to",
                "payload_bytes",
                "offset",
                "length",
            )
        ),
    ]
)
_RUN_SCHEMA = pa.schema([*_CAPTURE_SCHEMA, ("run", pa.string()), ("place", pa.int64())])
_MERGED_SCHEMA = pa.schema(
    [
        *_CAPTURE_SCHEMA,
        *((name, pa.int64()) for name in ("part", "position", "capture_number")),
    ]
)
_PAYLOAD_SCHEMA = pa.schema([("payload_digest", pa.string()), ("payload", pa.binary())])
_FETCH_BATCH_SIZE = 64
_URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(?=[/?#]|$)([^?#]*)\??([^#]*)"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(url: str) -> str:
    """Canonicalize a URL to SURT form, such as ``org,example)/a?x=1``, so that a site's pages sort together.

    Ignores case, scheme, user info, ``www``, default port, fragment, trailing slashes and query parameter order.
    """
    scheme, host, port, path, query = _URL_PATTERN.match(url.lower()).groups()
    labels = re.sub(r"^www\d*\.", "", host.strip(".")).split(".")
    authority = ",".join(reversed(labels)) + (
        f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    )
    return f"{authority}){path.rstrip('/') or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def index_archives(
    spark: SparkSession,
    warc_dir: str,
    run_captures: int = CAPTURES_PER_RUN,
    merge_captures: int = CAPTURES_PER_MERGE,
) -> DataFrame:
    """Write an index with one row per archive record to ``<warc_dir>/index`` and return it.

    ``position`` is the 0-based global row number, ordered by ``url_key`` and ``captured_at`` with ties broken by
    ``file`` and ``offset``. ``capture_number`` is the 1-based row number within each URL key. The other columns are
    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest`` and the record's compressed ``length``.
    The index is empty if there are no archives.
    """
    warc_dir = qualify_path(spark, warc_dir)
    manifest_df = read_manifest(spark, warc_dir)

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in iter_rows(batches):
            yield from _build_sorted_runs(warc_dir, archive["file"], run_captures)

    num_rows = manifest_df.agg(F.sum("records")).first()[0] or 0
    num_partitions = max(
        num_rows // merge_captures + 1,
        min(num_rows // 1000, spark.sparkContext.defaultParallelism),
    )
    with Scratch(spark) as scratch:
        runs_df = scratch.table(
            "runs",
            repartition_files(manifest_df).mapInArrow(
                sort_runs, from_arrow_schema(_RUN_SCHEMA)
            ),
        )
        merged_df = runs_df.repartitionByRange(
            num_partitions, *SORT_COLUMNS
        ).mapInArrow(_merge_range, from_arrow_schema(_MERGED_SCHEMA))
        _apply_global_offsets(scratch.table("merged", merged_df)).write.parquet(
            f"{warc_dir}/index"
        )
    return spark.read.parquet(f"{warc_dir}/index")


def fetch_pages(
    captures_df: DataFrame, index_df: DataFrame, warc_dir: str
) -> DataFrame:
    """Return ``page_id, url, captured_at, html`` for the given index rows, reading each payload once by offset."""
    warc_dir = qualify_path(index_df.sparkSession, warc_dir)

    def fetch_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, file_rows in groupby(iter_rows(batches), itemgetter("file")):
            with open_input_file(f"{warc_dir}/{file}") as stream:
                records = (
                    next(read_records(stream, row["offset"])) for row in file_rows
                )
                while batch_records := list(islice(records, _FETCH_BATCH_SIZE)):
                    yield pa.RecordBatch.from_pylist(batch_records, _PAYLOAD_SCHEMA)

    responses = index_df.where("record_type = 'response'").groupBy("payload_digest")
    locations_df = responses.agg(expr("min(struct(file, offset)) AS at")).select(
        "payload_digest", "at.*"
    )
    requested_df = locations_df.join(
        captures_df.select("payload_digest").distinct(), "payload_digest"
    )
    sorted_df = requested_df.repartitionByRange("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    payloads_df = sorted_df.mapInArrow(
        fetch_payloads, from_arrow_schema(_PAYLOAD_SCHEMA)
    )
    pages_df = lookup(
        captures_df.select("page_id", "url", "captured_at", "payload_digest"),
        payloads_df,
        ["payload_digest"],
    )
    return pages_df.selectExpr(
        "page_id", "url", "captured_at", "string(payload) AS html"
    )


def _build_sorted_runs(
    warc_dir: str, file: str, run_captures: int
) -> Iterator[pa.RecordBatch]:
    with open_input_file(f"{warc_dir}/{file}") as stream:
        records = read_records(stream)
        captures = (
            record | {"payload": None, "file": file, "url_key": url_key(record["url"])}
            for record in records
        )
        while run := sorted(
            islice(captures, run_captures), key=itemgetter(*SORT_COLUMNS)
        ):
            run_id = f"{file}@{run[0]['offset']}"
            yield pa.RecordBatch.from_pylist(
                [row | {"run": run_id, "place": i} for i, row in enumerate(run)],
                _RUN_SCHEMA,
            )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs in one range partition and assign partition-local positions and capture numbers."""
    if not (non_empty_batches := [batch for batch in batches if len(batch)]):
        return
    captures = pa.concat_batches(non_empty_batches)
    sort_keys = list(
        zip(
            *(captures[name].to_pylist() for name in SORT_COLUMNS),
            range(len(captures)),
            strict=True,
        )
    )
    run_segments = [
        map(sort_keys.__getitem__, row_indices)
        for row_indices in _get_run_indices(captures)
    ]
    merged = captures.take([key[-1] for key in merge_runs(run_segments)])

    position = np.arange(len(merged))
    group_ends = pc.run_end_encode(merged["url_key"]).run_ends.to_numpy()
    group_sizes = np.diff(group_ends, prepend=0)
    partition_id = np.full(len(merged), TaskContext.get().partitionId())
    capture_number = position - np.repeat(group_ends - group_sizes, group_sizes) + 1
    yield pa.record_batch(
        [
            *merged.select(_CAPTURE_SCHEMA.names).columns,
            partition_id,
            position,
            capture_number,
        ],
        schema=_MERGED_SCHEMA,
    )


def _get_run_indices(captures: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row indices of each run, restoring its sort order without comparing keys."""
    run_ids = captures["run"].dictionary_encode().indices.to_numpy()
    positions = captures["place"].to_numpy()
    run_offsets = lengths_to_offsets(np.bincount(run_ids))
    min_positions = np.full(len(run_offsets) - 1, positions.max())
    np.minimum.at(min_positions, run_ids, positions)
    row_indices = np.empty(len(captures), np.int64)
    row_indices[run_offsets[run_ids] + positions - min_positions[run_ids]] = np.arange(
        len(captures)
    )
    return np.split(row_indices, run_offsets[1:-1])


def _apply_global_offsets(merged_df: DataFrame) -> DataFrame:
    """Convert partition-local positions and capture numbers to global values.

    Collects one summary row per partition to the driver.
    """
    stats_df = merged_df.groupBy("part").agg(
        count("*"),
        F.min("url_key"),
        F.max("url_key"),
        max_by("capture_number", "position"),
    )
    position_offsets, capture_offsets = {}, {}
    position, prev_key, prev_key_count = 0, None, 0
    for partition_id, num_rows, first_key, last_key, last_key_count in sorted(
        stats_df.collect()
    ):
        position_offsets[partition_id], capture_offsets[partition_id] = position, (
            prev_key_count if first_key == prev_key else 0
        )
        position += num_rows
        prev_key = last_key
        prev_key_count = last_key_count + (
            capture_offsets[partition_id] if last_key == first_key else 0
        )
    capture_offset = when(
        expr("capture_number = position + 1"),
        get_partition_value("part", capture_offsets),
    ).otherwise(0)
    return merged_df.select(
        (col("position") + get_partition_value("part", position_offsets)).alias(
            "position"
        ),
        (col("capture_number") + capture_offset).alias("capture_number"),
        timestamp_seconds("seconds").alias("captured_at"),
        *(name for name in _CAPTURE_SCHEMA.names if name != "seconds"),
    )
