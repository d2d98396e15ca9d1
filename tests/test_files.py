"""Tests for reading and writing delimited files. All data is synthetic, and some is deliberately malformed."""

import csv
import gzip
import io
import itertools
import random

import pytest
from pyspark.sql.functions import lit

from rosterspark.session import run_concurrently
from rosterspark.sources import lines
from rosterspark.sources.csv_output import (
    safe_folder_name,
    read_csv,
    read_record_texts,
    write_csv,
)
from rosterspark.sources.files import ReadOptions, load_file
from rosterspark.sources.lines import (
    CHUNK_BYTES,
    inspect_lines,
    join_fragments,
    join_lines,
    read_lines,
)
from rosterspark.sources.quoting import Quoting
from tests.support import assert_same_rows, make_df, get_physical_plan, rows, settings

HEADER = [" Student NUMBER\xa0", "Name", "Notes, office; other"]
RECORDS = [
    ("007", "Renée", 'say "hi"'),
    (None, "NA", "a,b;c|d\te"),
    (" 8 ", "two\r\n\nlines", None),
    ("9", "\\", '"'),
]
TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "1",
}
FEW_TASKS = {
    "spark.sql.files.maxPartitionNum": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
}


def to_delimited_text(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def collect_records(loaded):
    extract = loaded.extract
    return rows(
        extract.rows.orderBy("row_no").select(*map(extract.column, extract.names))
    )


@pytest.fixture
def load(scratch, tmp_path):
    def write_and_load(content, name="Extract [1].txt", **options):
        (tmp_path / name).write_bytes(content)
        return load_file(str(tmp_path / name), scratch, ReadOptions(**options))

    return write_and_load


def test_all_dialects_parse_to_same_records(spark, load):
    def check_dialect(dialect):
        delimiter, ending, encoding, quoting = dialect
        content = to_delimited_text(
            [HEADER, *RECORDS],
            delimiter=delimiter,
            lineterminator=ending,
            quoting=quoting,
        )
        loaded = load(content.encode(encoding), name=f"{ord(delimiter)}.txt")
        assert (loaded.delimiter, loaded.encoding == "UTF-8") == (
            delimiter,
            encoding != "latin-1",
        )
        assert list(loaded.extract.names) == [
            "student number",
            "name",
            "notes, office; other",
        ]
        assert collect_records(loaded) == RECORDS

    dialects = [
        (",", "\n", "utf-8", csv.QUOTE_MINIMAL),
        ("\t", "\r\n", "utf-8-sig", csv.QUOTE_ALL),
        (";", "\r\n", "latin-1", csv.QUOTE_MINIMAL),
        ("|", "\n", "utf-8-sig", csv.QUOTE_MINIMAL),
    ]
    run_concurrently(spark, check_dialect, dialects)


def test_pads_short_records_and_drops_long_records_with_warning(load, caplog):
    loaded = load(b"\n\r\na,b,A\n1\n\n2,3,4,\na,b,A\n5,6,7")
    assert collect_records(loaded) == [("1", None), ("a", "b"), ("5", "6")]
    assert (loaded.status, loaded.row_count, loaded.dropped_count) == ("loaded", 3, 1)
    assert "dropped 1 records of over 3 fields: line 3 has 4" in caplog.text
    first, second = rows(loaded.records().orderBy("line_no"))[:2]
    assert (first, second) == (
        (2, "loaded", ("1",)),
        (3, "dropped", ("2", "3", "4", None)),
    )


@pytest.mark.parametrize("splits", [{}, TINY_SPLITS])
def test_stray_quotes_and_mixed_line_endings_do_not_lose_records(spark, load, splits):
    def check_case(case):
        endings, names_with_quotes = case
        names = {i: f"Name{i}" for i in range(60)} | names_with_quotes
        raw_records = [
            "id,name",
            *(f"{i},{name}{',x' * (i % 20 == 7)}" for i, name in names.items()),
        ]
        content = "".join(
            record + ending
            for record, ending in zip(raw_records, itertools.cycle(endings))
        )
        loaded = load(content.encode("latin-1"), name=f"{cases.index(case)}.txt")
        parsed = list(csv.reader(io.StringIO(content, newline="")))[1:]
        assert len(parsed) == 60 and collect_records(loaded) == [
            tuple(fields) for fields in parsed if len(fields) == 2
        ]
        expected = [
            (i, "loaded" if len(row) == 2 else "dropped", tuple(row))
            for i, row in enumerate(parsed, 2)
        ]
        assert_same_rows(loaded.records(), expected)

    cases = [
        (["\n"], {3: 'O"Neil'}),
        (["\r\n"], {3: 'O"Neil', 55: 'D"Arcy', 56: '"Bud" Lee', 57: ' "x'}),
        (["\r"], {3: 'O"Neil', 9: '"a\rb\nc\r\n""d"""', 27: '"' + "é\r" * 300 + '"'}),
        (["\n", "\r", "\r\n"], {4: 'Renée"', 5: '"a\r"b"'}),
    ]
    with settings(spark, splits):
        run_concurrently(spark, check_case, cases)


@pytest.mark.parametrize("splits", [{}, TINY_SPLITS])
def test_long_multiline_quoted_field_does_not_affect_other_records(spark, load, splits):
    multiline_text = "open\n" + "2,plain\n" * 100
    with settings(spark, splits):
        loaded = load(
            f'a,b\n1,"{multiline_text}3,"closed\n4,"{multiline_text}",x\n5,last\n'.encode()
        )
    valid_records = [
        (2, "loaded", ("1", f"{multiline_text}3,closed")),
        (4, "loaded", ("5", "last")),
    ]
    assert_same_rows(
        loaded.records(), [*valid_records, (3, "dropped", ("4", multiline_text, "x"))]
    )


@pytest.mark.parametrize("text", ["x" * 999, "x" * 998 + "\n"])
def test_loads_file_with_20_mb_record(load, text):
    records = [(str(i), text * (20_000 if i == 500 else 1)) for i in range(1000)]
    assert (
        collect_records(load(to_delimited_text([("id", "text"), *records]).encode()))
        == records
    )


def test_join_lines_avoids_shuffle_and_join_fragments_avoids_window(spark, tmp_path):
    (tmp_path / "file").write_bytes(b'a\n"1\n2"\n')
    lines_df = read_lines(spark, str(tmp_path / "file"))[1]
    quoting = Quoting(",")
    joined_df = join_lines(
        lines_df, quoting, inspect_lines(lines_df, quoting).begun_inside
    )
    assert rows(joined_df.select("text")) == [("a\n",), ('"1\n2"\n',)]
    assert "Exchange" not in get_physical_plan(
        joined_df
    ) and "Window" not in get_physical_plan(join_fragments(joined_df))


@pytest.mark.parametrize("packing", [{}, FEW_TASKS])
def test_preserves_order_and_quoted_line_breaks_across_input_splits(
    spark, load, packing
):
    rng = random.Random(4)
    tokens = ["x", "é", '"', ",", "\n", "\r\n", "\n\n", "y" * 40]
    records = [
        (str(i), "".join(rng.choices(tokens, k=rng.choice([1, 1, 3, 90]))))
        for i in range(60)
    ]
    with settings(spark, TINY_SPLITS | packing):
        loaded = load(to_delimited_text([("id", "text"), *records]).encode())
    assert collect_records(loaded) == records
    assert_same_rows(
        loaded.records(),
        [(i, "loaded", record) for i, record in enumerate(records, start=2)],
    )


def test_parses_multiline_header(load):
    loaded = load(b'"First\nName";b\n1;2\n')
    assert (list(loaded.extract.names), collect_records(loaded)) == (
        ["first\nname", "b"],
        [("1", "2")],
    )


@pytest.mark.parametrize(
    "opening",
    [
        "\r\n" * 140_000 + "a,b",
        "a,b" + " " * 300_000,
        '"a' + (" " * 99 + "\n") * 3000 + '",b',
    ],
    ids=["empty lines", "padding", "quoted line breaks"],
)
def test_finds_header_ending_at_large_offset(load, opening):
    loaded = load(f"{opening}\n1,2\n".encode())
    assert (list(loaded.extract.names), rows(loaded.records())) == (
        ["a", "b"],
        [(2, "loaded", ("1", "2"))],
    )


def test_loads_file_with_thousands_of_columns(load):
    header = [f"A rather long header {i}" for i in range(8000)]
    values = [*map(str, range(7997)), "", "NA", "last"]
    loaded = load(
        to_delimited_text([header, values, values[:70], [*values, "more"]]).encode(),
        null_texts=("NA",),
    )
    columns = [
        loaded.extract.column(header[i].lower()) for i in (63, 64, 7997, 7998, 7999)
    ]
    assert_same_rows(
        loaded.extract.rows.select(*columns),
        [("63", "64", None, None, last) for last in ("last", None)],
    )
    fields = tuple(value or None for value in values)
    assert_same_rows(
        loaded.records().select("fields"),
        [(fields,), (fields[:70],), ((*fields, "more"),)],
    )


@pytest.mark.parametrize("header", [("id", "name"), ("id", "long\n" * 90)])
def test_part_files_load_same_records_as_single_file(
    spark, scratch, tmp_path, monkeypatch, header
):
    monkeypatch.setattr(lines, "CHUNK_BYTES", 5)
    records = [header, ("1", "a\nb"), header, ("2", "c", "x"), ("3", "d"), header]
    layouts = {
        "whole": [[header, *records]],
        "cut": [[header, *records[:3]], records[3:4], [[], header, *records[4:]]],
    }
    expected = [
        (i, "loaded" if len(fields) == 2 else "dropped", fields)
        for i, fields in enumerate(records, start=2)
    ]
    for name, parts in layouts.items():
        (tmp_path / name).mkdir()
        for i, part in enumerate(parts):
            (tmp_path / name / f"part-{i}").write_bytes(
                to_delimited_text(part).encode()
            )
        with settings(spark, TINY_SPLITS | FEW_TASKS):
            assert_same_rows(
                load_file(str(tmp_path / name), scratch).records(), expected
            )


def test_part_files_are_read_in_name_order(scratch, tmp_path):
    folder = tmp_path / "Extract.txt"
    folder.mkdir()
    parts = {
        "part 0": b"",
        "part 1": b"id\n1\n",
        "part 2.gz": gzip.compress(b"2\n" * 500),
        "part 3": b"id\n3",
    }
    for name, content in (parts | {"_SUCCESS": b"not a piece"}).items():
        (folder / name).write_bytes(content)
    assert collect_records(load_file(str(folder), scratch)) == [
        ("1",),
        *[("2",)] * 500,
        ("3",),
    ]


def test_whole_file_falls_back_to_latin_1_on_invalid_utf_8_byte(spark, load):
    with settings(spark, TINY_SPLITS):
        loaded = load("name\né\n".encode() + b"plain\n" * 200 + b"\xe9")
    assert (
        loaded.encoding,
        collect_records(loaded)[0],
        collect_records(loaded)[-1],
    ) == ("ISO-8859-1", ("Ã©",), ("é",))


def test_applies_explicit_encoding_and_null_values(load):
    loaded = load(
        "name\nO’Neil €\nNA\n".encode("windows-1252"),
        encoding="windows-1252",
        null_texts=("NA",),
    )
    assert collect_records(loaded) == [("O’Neil €",), (None,)]


@pytest.mark.parametrize(
    ("content", "status"),
    [
        (b"", "unreadable"),
        (b"\r\n\n", "unreadable"),
        (b'a,b\n1,"cut', "unreadable"),
        (b"a,b\n", "empty"),
    ],
)
def test_reports_status_of_files_without_records(load, content, status):
    loaded = load(content)
    assert loaded.status == status
    assert loaded.extract.is_empty


def test_header_can_end_at_eof_unless_quote_is_unclosed(load):
    assert load(b"x" * (CHUNK_BYTES + 1)).status == "empty"
    assert load(b'"open\n' + b"1\n" * CHUNK_BYTES).status == "unreadable"


def test_reports_missing_file(scratch, tmp_path):
    assert load_file(str(tmp_path / "absent.txt"), scratch).status == "missing"


def test_csv_output_uses_minimal_quoting(spark, tmp_path):
    cases = {None: "", "": "", " x ": " x ", "#1": "#1", "\\": "\\", "NA": "NA"}
    cases |= {'q"r': '"q""r"', "a,b": '"a,b"', "a\rb": '"a\rb"', "a\r\n": '"a\r\n"'}
    df = make_df(
        spark, "`User ID` string, Name string", [(value, value) for value in cases]
    ).coalesce(1)
    assert write_csv(df, str(tmp_path), entity=lit("Staff")) == len(cases)

    written_df = read_record_texts(spark, str(tmp_path), "entity string").select(
        "is_header", "record"
    )
    assert_same_rows(
        written_df,
        [
            (True, "User ID,Name"),
            *((False, f"{text},{text}") for text in cases.values()),
        ],
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path), ["a", "b"]),
        [(value or None,) * 2 for value in cases],
    )


def test_distinct_partition_values_get_distinct_folders(spark, tmp_path):
    values = [
        "7",
        "007",
        "007 ",
        "007\xa0",
        "a/b",
        "..",
        "(none)",
        "__HIVE_DEFAULT_PARTITION__",
        "",
        None,
        "é" * 300,
    ]
    write_csv(
        make_df(spark, "id string", [(value,) for value in values]),
        str(tmp_path),
        school=safe_folder_name("id"),
    )
    assert len(list(tmp_path.glob("school=*"))) == len(values)
