"""Read a text file of any size as lines in file order, and assemble those lines into records.

Spark's CSV reader cannot split a file whose quoted fields may contain line breaks. This module lets Spark split it
freely. Each split is first summarized by its final quote state (inside or outside a quoted field) for both possible
initial states. Chaining the summaries gives each split's actual initial state, so it can join its lines independently.
It also identifies the split where an unfinished record began. That *origin* is the key for reassembling its fragments.
"""

import codecs
import re
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    expr,
    min_by,
    sort_array,
    struct,
)

from rosterspark.functions.delimited import LATIN_1
from rosterspark.operators.joins import lookup
from rosterspark.sources import folders
from rosterspark.sources.quoting import Quoting

# A row_no packs the slot (the split's ID) into the high bits and the row index within the task into the low bits.
ROW_INDEX_BITS = 33
ROW_INDEX = f"(monotonically_increasing_id() & {(1 << ROW_INDEX_BITS) - 1})"
SLOT = f"shiftright(row_no, {ROW_INDEX_BITS})"
_MAX_SLOTS = 1 << (63 - ROW_INDEX_BITS)

CHUNK_BYTES = 1 << 17
_IS_NON_EMPTY = r"text NOT IN ('\n', '\r', '\r\n')"


class UnreadableFileError(ValueError):
    """Raised when a file cannot be parsed into records."""


@dataclass(frozen=True)
class LineScanResult:
    """The result of a single pass over all lines.

    ``piece_starts`` lists the ``row_no`` of each part file's first record, in order. ``begun_inside`` maps each slot
    that starts inside a quoted field to the slot where that field's record began.
    """

    is_utf8: bool
    has_quoted_breaks: bool
    piece_starts: list[int]
    begun_inside: Mapping[int, int]


def read_lines(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the file's head (at least one line) as Latin-1, and its undecoded lines as ``piece, row_no, text``.

    Line endings (LF, CRLF or a lone CR) are preserved. Slots are allocated by part file and then by byte offset,
    so lines are numbered without a shuffle regardless of how Spark splits the file and packs it into partitions.
    """
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    files = sorted(spark.read.text(escaped_path).inputFiles(), key=unquote)
    file_names = [file.rpartition("/")[2] for file in files]
    if len(set(file_names)) < len(file_names):
        raise UnreadableFileError("its pieces must lie directly in that folder")
    head = next(filter(None, (_read_head(spark, unquote(file)) for file in files)), "")

    line_sep = "\r" if head.count("\r") > 2 * head.count("\n") else "\n"
    slots_per_file = _MAX_SLOTS // max(len(file_names), 1)
    lines_df = spark.read.text(escaped_path, lineSep=line_sep).selectExpr(
        "_metadata.file_name",
        f"_metadata.file_block_start div (_metadata.file_size div {slots_per_file} + 1) AS slot",
        f"explode({_split_on_line_endings(line_sep)}) AS text",
    )
    lines_df = lines_df.withColumn("place", expr(ROW_INDEX))
    if len(file_names) > 1:
        parts_df = spark.createDataFrame(
            pa.table({"file_name": file_names, "piece": range(len(file_names))})
        )
        # Broadcast the file list: Spark already holds it in memory, and a shuffle would break up the splits.
        lines_df = lookup(lines_df, broadcast(parts_df), ["file_name"])
    else:
        lines_df = lines_df.withColumn("piece", expr("0L"))
    return head, lines_df.selectExpr(
        "piece",
        f"shiftleft(piece * {slots_per_file} + slot, {ROW_INDEX_BITS}) + place AS row_no",
        "text",
    )


def read_multiline_header(lines_df: DataFrame, quoting: Quoting) -> str | None:
    """Read a header whose first line ends inside a quoted field, as Latin-1. Return None if the field never closes.

    Executors locate the end of the header, so only its own lines are collected to the driver.
    """
    first_row_no = lines_df.filter(_IS_NON_EMPTY).agg(F.min("row_no")).first()[0]
    last_row_no = (
        lines_df.filter(
            (col("row_no") > first_row_no) & ~quoting.stays_open(col("text"))
        )
        .agg(F.min("row_no"))
        .first()[0]
    )
    if last_row_no is None:
        return None
    header_rows = (
        lines_df.filter(col("row_no").between(first_row_no, last_row_no))
        .selectExpr("row_no", "binary(text)")
        .collect()
    )
    return quoting.first_record(
        b"".join(text for _, text in sorted(header_rows)).decode(LATIN_1)
    )


def inspect_lines(lines_df: DataFrame, quoting: Quoting) -> LineScanResult:
    """Aggregate each split into a summary row, then propagate the quote state across splits.

    A line either resets the state to a fixed value, toggles it or leaves it unchanged. A split therefore ends in the
    state set by its last reset, inverted once for each subsequent toggle.
    """
    splits = _with_quote_transitions(lines_df, quoting).groupBy(
        "piece", expr(SLOT).alias("slot")
    )
    summaries_df = splits.agg(
        expr("bool_and(is_valid_utf8(text)) AS is_utf8"),
        expr(f"min(row_no) FILTER (WHERE {_IS_NON_EMPTY}) AS first_row_no"),
        expr("bool_and(stays_open) AS stays_open"),
        expr("bool_or(opens) AS has_quoted_breaks"),
        expr(
            "max(struct(row_no, opens)) FILTER (WHERE opens = stays_open) AS deciding"
        ),
        expr("collect_list(row_no) FILTER (WHERE opens AND NOT stays_open) AS flips"),
    ).withColumn(
        "flips", expr("size(filter(flips, at -> at > coalesce(deciding.row_no, -1)))")
    )

    summaries = sorted(summaries_df.collect())
    part_starts = {}
    begun_inside = {}
    for part_index, part_splits in groupby(summaries, lambda split: split.piece):
        in_quotes, origin = False, None
        for split in part_splits:
            if in_quotes:
                begun_inside[split.slot] = origin
            if not (in_quotes and split.stays_open):
                origin = split.slot
            if split.first_row_no is not None:
                part_starts.setdefault(part_index, split.first_row_no)
            in_quotes = (
                split.deciding.opens if split.deciding else in_quotes
            ) != split.flips % 2
        if in_quotes:
            raise UnreadableFileError("it ends inside a quoted field")
    return LineScanResult(
        is_utf8=all(split.is_utf8 for split in summaries),
        has_quoted_breaks=any(split.has_quoted_breaks for split in summaries),
        piece_starts=list(part_starts.values()),
        begun_inside=begun_inside,
    )


def join_lines(
    lines_df: DataFrame, quoting: Quoting, begun_inside: Mapping[int, int]
) -> DataFrame:
    """Concatenate each record's lines within their split, without a shuffle, and return ``row_no, text, origin``.

    A record that crosses a split boundary yields one fragment per split, and only fragments have a non-null
    ``origin``. The helper functions are nested so that Spark pickles them by value.
    """

    def compute_quote_states(batch: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
        opens, stays_open = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("opens", "stays_open")
        )
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(batch)), -1)
        )
        return (
            np.where(last_reset < 0, in_quotes, (opens ^ toggle_parity)[last_reset])
            ^ toggle_parity
        )

    def slice_by_slot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            slots = batch["row_no"].to_numpy() >> ROW_INDEX_BITS
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(slots, prepend=-1)), len(batch)]
            ):
                yield int(slots[start]), batch[start:end]

    def concat_lines(
        batches: list[pa.RecordBatch], record_ends: np.ndarray, first_origin: int | None
    ) -> pa.RecordBatch:
        combined = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        offsets = np.append(0, record_ends)
        return pa.record_batch(
            {
                "row_no": combined["row_no"].take(offsets[:-1]),
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, combined["text"]), ""
                ),
                "origin": pa.concat_arrays(
                    [
                        pa.array([first_origin], pa.int64()),
                        pa.nulls(len(record_ends) - 1, pa.int64()),
                    ]
                ),
            }
        )

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, split in groupby(slice_by_slot(batches), lambda item: item[0]):
            in_quotes = slot in begun_inside
            origin = begun_inside.get(slot)
            pending = []
            for _, batch in split:
                states = compute_quote_states(batch, in_quotes)
                in_quotes = states[-1]
                record_ends = np.flatnonzero(~states) + 1
                if len(record_ends):
                    yield concat_lines(
                        [*pending, batch], sum(map(len, pending)) + record_ends, origin
                    )
                    origin = None
                    pending = []
                    batch = batch[record_ends[-1] :]
                pending.append(batch)
            if in_quotes:
                yield concat_lines(
                    pending,
                    np.array([sum(map(len, pending))]),
                    slot if origin is None else origin,
                )

    return _with_quote_transitions(lines_df.drop("piece"), quoting).mapInArrow(
        assemble_records, "row_no long, text string, origin long"
    )


def join_fragments(fragments_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Reassemble :func:`join_lines` fragments into records, taking ``passthrough_columns`` from the first fragment."""
    sorted_fragments = sort_array(collect_list(struct("row_no", "text")))
    first_values = (
        min_by(name, "row_no").alias(name) for name in ("row_no", *passthrough_columns)
    )
    return mark_as_complete(
        fragments_df.groupBy("origin").agg(
            *first_values, array_join(sorted_fragments["text"], "").alias("text")
        )
    )


def mark_as_complete(df: DataFrame) -> DataFrame:
    """Mark rows as complete records by setting ``origin`` to null, as :func:`join_lines` does."""
    return df.withColumn("origin", expr("bigint(NULL)"))


def _read_head(spark: SparkSession, file: str) -> str:
    """Read chunks of a part file until a line ending or EOF, skipping any byte-order mark and leading empty lines."""
    head = bytearray()
    with closing(folders.read_chunks(spark, file, CHUNK_BYTES)) as chunks:
        for i, chunk in enumerate(chunks):
            head += (
                chunk
                if head
                else chunk.removeprefix(b"" if i else codecs.BOM_UTF8).lstrip(b"\r\n")
            )
            if re.search(b"[\r\n]", head[-len(chunk) :]):
                return head.decode(LATIN_1)
    return f"{head.decode(LATIN_1)}\n" if head else ""


def _split_on_line_endings(line_sep: str) -> str:
    """Build SQL to split on the rare line endings other than ``line_sep``, using Latin-1 to preserve every byte."""
    line = f"concat(value, char({ord(line_sep)}))"
    has_mixed_endings = (
        r"contains(value, '\n')"
        if line_sep == "\r"
        else rf"contains(replace({line}, '\r\n'), '\r')"
    )
    split_lines = rf"regexp_extract_all(decode(binary({line}), '{LATIN_1}'), '[^\r\n]*+(?:\r\n?|\n)', 0)"
    return f"if({has_mixed_endings}, transform({split_lines}, text -> string(encode(text, '{LATIN_1}'))), array({line}))"


def _with_quote_transitions(lines_df: DataFrame, quoting: Quoting) -> DataFrame:
    return lines_df.withColumns(
        {
            "opens": quoting.opens(col("text")),
            "stays_open": quoting.stays_open(col("text")),
        }
    )
