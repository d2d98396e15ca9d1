"""Parse uploaded bytes into records. Each file is parsed within its partition, without shuffling its records."""

import codecs
import json
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    create_map,
    decode,
    explode,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    size,
    startswith,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from rosterspark.functions import delimited
from rosterspark.operators.columns import Columns
from rosterspark.sources.extracts import MixedExtract

# Values of the ``outcome`` column added by :func:`parse_files`.
HEADER = "header"
KEPT = "kept"
TOO_MANY_FIELDS = "too_many_fields"
UNREADABLE = "unreadable"


def spread(files: DataFrame) -> DataFrame:
    """Repartition the files across all cores if their table is too small for Spark to split.

    Text compresses well, so even a few megabytes on disk are worth parsing in parallel.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism, "file_id")
        if files.rdd.getNumPartitions() < parallelism
        else files
    )


def detect_file_dialects(files: DataFrame) -> DataFrame:
    """Return ``file_id, encoding, readable, delimiter, column_names``; the last two are null for unreadable files."""
    names = create_map(
        *(
            lit(text)
            for name, char in delimited.DELIMITERS.items()
            for text in (char, name)
        )
    )
    return _decode_files(files).select(
        "file_id",
        "encoding",
        isnotnull("header").alias("readable"),
        try_element_at(names, "delimiter").alias("delimiter"),
        "column_names",
    )


def parse_files(files: DataFrame, requested_headers: Iterable[str] = ()) -> DataFrame:
    """Return one row per record, including the header, and one per unreadable file. Other columns pass through.

    Adds ``outcome``, ``record_no`` (0 for the header and for unreadable files), ``raw_record``,
    ``field_count``, the record's ``fields``, its file's ``column_names``, and ``places``: the index in ``fields``
    of each of the ``requested_headers`` (the first occurrence if duplicated, or -1 if missing).
    """
    headers = from_json(lit(json.dumps(list(requested_headers))), "array<string>")
    header_indices = transform(
        headers, lambda header: array_position("column_names", header).cast("int") - 1
    )
    # Both splits run in generator expressions so that Spark does not re-evaluate them for downstream filters.
    return (
        _decode_files(files)
        .withColumn("places", header_indices)
        .select("*", posexplode_outer("records").alias("position", "raw_record"))
        .withColumn("fields", explode(array(_split_raw_record())))
        .withColumns(_record_metadata_columns())
        .drop("position", "records", "header", "delimiter", "encoding")
    )


def extract_files(
    files: DataFrame,
    file_names: Iterable[str],
    headers: Iterable[str],
    *extra_cols: str,
) -> MixedExtract:
    """Apply :func:`parse_files` to the files in ``file_names``, filtering out all others at the scan.

    The result has ``file_id, upload_id, file_name, outcome, row_no``, the ``extra_cols``, one column for each of the
    ``headers``, and ``column_names`` on header rows. The file bytes are dropped, so later joins never shuffle them.
    """
    names = {header: f"field_{index}" for index, header in enumerate(sorted(headers))}
    fields = (
        f"if(places[{index}] < 0, NULL, coalesce(get(fields, places[{index}]), '')) AS {name}"
        for index, name in enumerate(names.values())
    )
    records = parse_files(files.filter(col("file_name").isin(*file_names)), names)
    metadata = (
        "outcome",
        "record_no AS row_no",
        f"if(outcome = '{HEADER}', column_names, NULL) AS column_names",
    )
    return MixedExtract(
        records.selectExpr(
            "file_id", "upload_id", "file_name", *extra_cols, *metadata, *fields
        ),
        names,
    )


def padded_fields() -> Column:
    """Pad a parsed record to one entry per header column, with nulls for empty and missing fields."""
    return transform(
        "column_names", lambda _, index: nullif(get("fields", index), lit(""))
    )


def kept_records(parsed: DataFrame) -> DataFrame:
    """Return ``file_id, record_no, fields`` for valid records: those with no more fields than their header."""
    return parsed.filter(col("outcome") == KEPT).select(
        "file_id", "record_no", padded_fields().alias("fields")
    )


def bad_records(parsed: DataFrame) -> DataFrame:
    """Return ``file_id, record_no, reason, field_count, raw_record`` for unreadable files and rows with extra fields."""
    invalid_rows = parsed.filter(col("outcome").isin(TOO_MANY_FIELDS, UNREADABLE))
    return invalid_rows.selectExpr(
        "file_id", "record_no", "outcome AS reason", "field_count", "raw_record"
    )


def _decode_files(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``encoding, records, header, delimiter, column_names``."""
    for name, column in _decoding_columns().items():
        files = files.withColumn(name, column)
    return files.drop("file_bytes", "text", "candidates")


# The expressions below are large and the same for every table and batch, so they are built only once.
@cache
def _split_raw_record() -> Column:
    return delimited.split_fields("raw_record", col("delimiter"))


@cache
def _record_metadata_columns() -> Columns:
    outcome = (
        when(isnull("position"), UNREADABLE)
        .when(col("position") == 0, HEADER)
        .when(size("fields") > size("column_names"), TOO_MANY_FIELDS)
        .otherwise(KEPT)
    )
    record_no = zeroifnull("position").cast("bigint")
    return {
        "outcome": outcome,
        "record_no": record_no,
        "field_count": array_size("fields"),
    }


@cache
def _decoding_columns() -> Columns:
    raw, header = col("file_bytes"), col("header")
    has_bom = startswith(raw, lit(codecs.BOM_UTF8))
    body = when(has_bom, substr(raw, lit(len(codecs.BOM_UTF8) + 1))).otherwise(raw)
    is_utf8 = col("encoding") == delimited.UTF_8
    return {
        "encoding": when(is_valid_utf8(raw.cast("string")), delimited.UTF_8).otherwise(
            delimited.LATIN_1
        ),
        "text": when(is_utf8, body.cast("string")).otherwise(
            decode(body, delimited.LATIN_1)
        ),
        "records": when(
            ~delimited.has_unclosed_quote("text"), delimited.split_records("text")
        ),
        "header": get("records", 0),
        "candidates": delimited.find_delimiter_candidates(header),
        "delimiter": when(isnotnull(header), _detect_delimiter(header)),
        "column_names": delimited.parse_header(header, col("delimiter")),
    }


def _detect_delimiter(header: Column) -> Column:
    """Pick the candidate for which the most ``records`` match the header's field count; ties go to the first."""

    def score_delimiter(delimiter: Column, rank: Column) -> Column:
        field_counts = transform(
            "records", lambda record: delimited.field_count(record, delimiter)
        )
        mismatch_count = size(
            array_remove(field_counts, delimited.field_count(header, delimiter))
        )
        return struct(
            mismatch_count.alias("misfits"),
            rank.alias("rank"),
            delimiter.alias("delimiter"),
        )

    first_or_default = coalesce(get("candidates", 0), lit(delimited.DEFAULT_DELIMITER))
    best_delimiter = array_min(transform("candidates", score_delimiter))["delimiter"]
    return when(size("candidates") < 2, first_or_default).otherwise(best_delimiter)
