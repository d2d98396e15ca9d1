"""Load a delimited extract of any size, detecting its encoding, delimiter and line ending.

The first pass scans the file and the second parses it into a Parquet table for downstream steps. The input may also be
a folder of part files, which are read in name order. Each part holds complete records and may repeat the header.
"""

import logging
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    decode,
    expr,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    nvl2,
    size,
    transform,
    translate,
    when,
)

from rosterspark.functions import delimited
from rosterspark.functions.text import WHITE_SPACE
from rosterspark.operators.joins import lookup
from rosterspark.scratch import Scratch
from rosterspark.sources import folders
from rosterspark.sources.extracts import Extract
from rosterspark.sources.lines import (
    ROW_INDEX,
    ROW_INDEX_BITS,
    SLOT,
    UnreadableFileError,
    inspect_lines,
    join_fragments,
    join_lines,
    read_lines,
    read_multiline_header,
    mark_as_complete,
)
from rosterspark.sources.quoting import Quoting

log = logging.getLogger(__name__)

LOADED = "loaded"
DROPPED = "dropped"
EMPTY = "empty"
MISSING = "missing"
UNREADABLE = "unreadable"

WINDOWS_1252 = "windows-1252"
ENCODINGS = (delimited.UTF_8, delimited.LATIN_1, WINDOWS_1252)

# Maximum number of fields stored as individual columns. The rest go into an overflow array, which bounds the query
# plan size for files with thousands of columns.
MAX_FIELD_COLUMNS = 64
MAX_LINES_PER_WARNING = 20
_TEXT_WITHOUT_LINE_ENDING = r"string(substr(binary(text), 1, octet_length(text) - if(endswith(text, '\r\n'), 2, 1)))"


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading files. Windows-1252 is indistinguishable from Latin-1 and must be set explicitly."""

    encoding: str | None = None
    null_texts: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.encoding not in (None, *ENCODINGS):
            raise ValueError(f"The encoding must be one of {', '.join(ENCODINGS)}")


class _LoadedFileExtract(Extract):
    """An extract whose ``names`` maps each header to the SQL expression for its stored field."""

    def column(self, header: str) -> Column:
        return expr(self.names.get(header, "string(NULL)"))


@dataclass(frozen=True)
class LoadedFile:
    """A file's valid records as an ``extract``, with its load status, detected format and record counts."""

    extract: Extract
    status: str
    encoding: str | None = None
    delimiter: str = delimited.DEFAULT_DELIMITER
    width: int = 0
    row_count: int = 0
    dropped_count: int = 0
    parsed: DataFrame | None = None

    def records(self) -> DataFrame:
        """Return ``line_no, outcome, fields`` for every data record, loaded or dropped.

        The header is line 1. Empty lines, the headers of later part files and quoted line breaks are not counted.
        """
        if self.parsed is None:
            return self.extract.rows.selectExpr(
                "row_no AS line_no", "'' AS outcome", "array(string(NULL)) AS fields"
            )
        stored_fields = concat(array(*_field_column_names(self.width)), "further")
        loaded_fields = F.slice(stored_fields, 1, col("field_count"))
        dropped_fields = transform(
            Quoting(self.delimiter).fields(col("text")),
            lambda field: nullif(field, lit("")),
        )
        return self._numbered.select(
            "line_no",
            nvl2("text", lit(DROPPED), lit(LOADED)).alias("outcome"),
            nvl2("text", dropped_fields, loaded_fields).alias("fields"),
        )

    @cached_property
    def _numbered(self) -> DataFrame:
        """Parsed records with ``line_no``. Row numbers are consecutive within a split, so one offset each suffices."""
        df = self.parsed.withColumn("slot", expr(SLOT))
        split_stats = (
            df.groupBy("slot")
            .agg(F.count("*"), F.max("row_no"))
            .toArrow()
            .sort_by("slot")
        )
        slots, row_counts, max_row_nos = (
            column.to_numpy() for column in split_stats.columns
        )
        offsets_df = df.sparkSession.createDataFrame(
            pa.table({"slot": slots, "shift": 1 + row_counts.cumsum() - max_row_nos})
        )
        return lookup(df, offsets_df, ["slot"]).withColumn(
            "line_no", expr("row_no + shift")
        )


def load_file(
    path: str, scratch: Scratch, options: ReadOptions | None = None
) -> LoadedFile:
    """Load all fields as strings. Skip empty lines, pad short records and drop those with too many fields.

    The header and records may be of any length. A record equal to the header is treated as data unless it starts a part
    file. A file that is missing, has no header or has an unterminated quoted field produces an empty extract.
    """
    if not folders.exists(scratch.spark, path):
        return LoadedFile(Extract.absent(scratch.spark), MISSING)
    try:
        loaded = _load(path, scratch, options or ReadOptions())
    except UnreadableFileError as error:
        log.warning("%s cannot be read: %s", path, error)
        return LoadedFile(Extract.absent(scratch.spark), UNREADABLE)

    log.info(
        "%s: %d records, %s, delimited by %r",
        path,
        loaded.row_count,
        loaded.encoding,
        loaded.delimiter,
    )
    if loaded.dropped_count:
        dropped_df = (
            loaded.records()
            .filter(col("outcome") == DROPPED)
            .select("line_no", size("fields"))
        )
        examples = ", ".join(
            f"line {line_no} has {count}"
            for line_no, count in dropped_df.orderBy("line_no").head(
                MAX_LINES_PER_WARNING
            )
        )
        log.warning(
            "%s: dropped %d records of over %d fields: %s",
            path,
            loaded.dropped_count,
            loaded.width,
            examples,
        )
    return loaded


def _load(path: str, scratch: Scratch, options: ReadOptions) -> LoadedFile:
    head, lines_df = read_lines(scratch.spark, path)
    quoting, header = _detect_delimiter(head, lines_df)
    scan = inspect_lines(lines_df, quoting)
    encoding = options.encoding or (
        delimited.UTF_8 if scan.is_utf8 else delimited.LATIN_1
    )
    header = header.encode(delimited.LATIN_1).decode(encoding, errors="replace")
    headers = [name.strip(WHITE_SPACE).lower() for name in quoting.values(header)]
    is_header = col("opens_piece") & (col("record") == header)

    def filter_data_records(df: DataFrame) -> DataFrame:
        records_df = df.withColumn("record", expr(_TEXT_WITHOUT_LINE_ENDING))
        return records_df.filter(
            isnotnull("origin") | ((col("record") != "") & ~is_header)
        )

    lines_df = lines_df.withColumn("text", _decode_text("text", encoding))
    raw_df = (
        join_lines(lines_df, quoting, scan.begun_inside)
        if scan.has_quoted_breaks
        else mark_as_complete(lines_df)
    )
    raw_df = raw_df.withColumn(
        "opens_piece", expr(f"row_no IN ({', '.join(map(str, scan.piece_starts))})")
    )
    records_df = filter_data_records(raw_df).withColumn(
        "row_no", expr(f"shiftleft({SLOT}, {ROW_INDEX_BITS}) + {ROW_INDEX}")
    )
    staged_df, counts = _parse(records_df, quoting, len(headers), scratch)
    parsed_df = staged_df.filter("origin IS NULL") if counts["cut"] else staged_df
    if counts["cut"]:
        reassembled_df = filter_data_records(
            join_fragments(staged_df.filter("origin IS NOT NULL"), "opens_piece")
        )
        reparsed_df, extra_counts = _parse(
            reassembled_df, quoting, len(headers), scratch
        )
        parsed_df, counts = parsed_df.union(reparsed_df), {
            name: counts[name] + extra_counts[name] for name in counts
        }

    extract = _extract(parsed_df, headers, counts["dropped"], options)
    row_count = counts["kept"]
    dropped_count = counts["dropped"]
    extract.is_empty = not row_count
    status = LOADED if row_count else EMPTY
    return LoadedFile(
        extract,
        status,
        encoding,
        quoting.delimiter,
        len(headers),
        row_count,
        dropped_count,
        parsed_df,
    )


def _extract(
    parsed_df: DataFrame, headers: list[str], dropped_count: int, options: ReadOptions
) -> Extract:
    """Build an extract of the records that fit the header. Duplicate headers resolve to the first occurrence."""
    columns = _field_column_names(len(headers))
    header_exprs = {}
    for i, header in enumerate(headers):
        header_exprs.setdefault(
            header,
            columns[i] if i < len(columns) else f"get(further, {i - len(columns)})",
        )
    valid_df = (
        parsed_df.filter("text IS NULL") if dropped_count else parsed_df
    ).select("row_no", *columns, "further")
    if options.null_texts:
        overflow_fields = transform(
            "further", lambda field: when(~field.isin(*options.null_texts), field)
        )
        valid_df = valid_df.replace(list(options.null_texts), None).withColumn(
            "further", overflow_fields
        )
    return _LoadedFileExtract(valid_df, header_exprs)


def _field_column_names(num_fields: int) -> list[str]:
    return [f"field_{i}" for i in range(min(num_fields, MAX_FIELD_COLUMNS))]


def _decode_text(column_name: str, encoding: str) -> Column:
    if encoding == delimited.UTF_8:
        return make_valid_utf8(column_name)
    latin1_text = decode(col(column_name).cast("binary"), delimited.LATIN_1)
    if encoding == delimited.LATIN_1:
        return latin1_text
    c1_bytes = bytes(range(0x80, 0xA0))
    return translate(
        latin1_text,
        c1_bytes.decode(delimited.LATIN_1),
        c1_bytes.decode(encoding, errors="replace"),
    )


def _detect_delimiter(head: str, lines_df: DataFrame) -> tuple[Quoting, str]:
    """Return the dialect and header. If ambiguous, pick the one where most lines match the header's field count."""
    dialects = map(Quoting, delimited.DELIMITERS.values()) if head else []
    headers = {
        quoting: quoting.first_record(head) or read_multiline_header(lines_df, quoting)
        for quoting in dialects
    }
    field_counts = {
        quoting: len(quoting.values(header))
        for quoting, header in headers.items()
        if header
    }
    if not field_counts:
        raise UnreadableFileError("it has no header")
    candidates = [
        quoting for quoting, num_fields in field_counts.items() if num_fields > 1
    ]
    best_match = next(iter(candidates or field_counts))
    if len(candidates) > 1:
        line = expr(_TEXT_WITHOUT_LINE_ENDING)
        match_counts = list(
            lines_df.agg(
                *(
                    count_if(size(quoting.fields(line)) == field_counts[quoting])
                    for quoting in candidates
                )
            ).first()
        )
        best_match = candidates[match_counts.index(max(match_counts))]
    return best_match, headers[best_match]


def _parse(
    records_df: DataFrame, quoting: Quoting, num_fields: int, scratch: Scratch
) -> tuple[DataFrame, dict[str, int]]:
    """Parse into a scratch table and count valid records, dropped records and fragments. The last two keep ``text``."""
    conditions = {
        "kept": f"array_size(fields) <= {num_fields}",
        "dropped": f"array_size(fields) > {num_fields}",
        "cut": "origin IS NOT NULL",
    }
    columns = _field_column_names(num_fields)
    observation = Observation()
    overflow_expr = f"transform(slice(fields, {len(columns) + 1}, {num_fields - len(columns)}), field -> nullif(field, ''))"
    parsed_df = (
        records_df.withColumn(
            "fields", when(isnull("origin"), quoting.fields(col("record")))
        )
        .observe(
            observation,
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
        )
        .selectExpr(
            *("row_no", "origin", "opens_piece", "array_size(fields) AS field_count"),
            f"CASE WHEN {conditions['cut']} THEN text WHEN {conditions['dropped']} THEN record END AS text",
            *(
                f"nullif(get(fields, {i}), '') AS {name}"
                for i, name in enumerate(columns)
            ),
            f"{overflow_expr if num_fields > len(columns) else 'CAST(array() AS array<string>)'} AS further",
        )
    )
    return scratch.table("extract", parsed_df), observation.get
