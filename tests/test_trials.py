"""Tests for error handling in user-defined transforms. All records are synthetic, and some are deliberately invalid."""

import os
import threading
import time

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    from_json,
    pandas_udf,
    parse_json,
    trim,
    udf,
    unbase64,
    upper,
    url_decode,
)

from rosterspark import run_export
from rosterspark.plans.export import written_records
from rosterspark.plans.trials import error_in
from rosterspark.profiles import parse_profile
from rosterspark.session import run_concurrently
from rosterspark.uploads import export, trials
from rosterspark.uploads.trials import find_first_failures
from tests import district
from tests.odd_tables import START
from tests.support import assert_same_rows, make_df, rows
from tests.test_uploads import FILES_SCHEMA, UPLOADS_SCHEMA

# Each transform accepts "1000" and null, and raises an expression-specific error on "%x".
EXPRESSIONS = {
    "cast": lambda col: col.cast("int"),
    "repeated cast": lambda col: col.cast("int") + col.cast("int"),
    "json": parse_json,
    "strict json": lambda col: from_json(
        format_string("[%s]", col), "array<int>", {"mode": "FAILFAST"}
    ),
    "base64": lambda col: F.hex(unbase64(col)),
    "url": url_decode,
}
VALUES = [
    (1, 1, "1000"),
    (1, 2, None),
    (2, 7, "%x"),
    (2, 3, "1000"),
    (2, 5, "%y"),
    (3, 1, "1000"),
    (9, 1, "%x"),
]


def udfs():
    vectorized_udf = pandas_udf(lambda series: series.astype(float), "double")
    return {
        "pandas": vectorized_udf,
        "plain": udf(lambda text: text and int(text), "int"),
    }


def stored_values(spark, scratch):
    return scratch.table(
        "values",
        make_df(
            spark, "upload_id bigint, row_no bigint, value string", VALUES
        ).coalesce(1),
    )


def staff_profile(transforms, column):
    fields = {name: {"column": column, "transform": name} for name in transforms}
    profile = parse_profile(
        "standard",
        {"extends": "standard", "mappings": {"Staff": {"field_map": fields}}},
    )
    for name, transform in transforms.items():
        profile = profile.with_transform(name, transform)
    return profile


def test_transform_error_empties_only_its_field_and_all_outputs_are_written(
    spark, tmp_path
):
    transforms = EXPRESSIONS | {
        "broken": lambda col: 1 / 0,
        "unknown column": lambda col: F.col("absent"),
    }
    sources = district.tables(
        spark, staff_info="Teacher Id,Last Name,Code\nT3,Singh,1000\nT4,Wong,%x"
    )
    report = run_export(
        spark,
        staff_profile(transforms | {"sound": upper}, "code"),
        sources,
        str(tmp_path),
    )
    assert (report.skipped, [name for _, name in report.failed_fields]) == (
        [],
        list(transforms),
    )
    assert "MALFORMED_RECORD_IN_PARSING" in report.failed_fields["Staff", "json"]
    assert "IllegalArgumentException" in report.failed_fields["Staff", "base64"]
    assert ("Staff", f"T4,,Wong,,,{',' * len(transforms)},%X") in rows(
        written_records(spark, str(tmp_path))
    )


def test_worker_crash_cancellation_and_corrupt_file_errors_propagate(
    spark, scratch, tmp_path
):
    values_df = stored_values(spark, scratch)
    with pytest.raises(Py4JJavaError, match="exited unexpectedly"):
        error_in(values_df, udf(lambda _: os._exit(1)))

    threading.Timer(2, spark.sparkContext.cancelAllJobs).start()
    with pytest.raises(Py4JJavaError, match="cancelled"):
        error_in(values_df, udf(lambda _: time.sleep(2)))

    values_df.write.parquet(str(tmp_path / "table"))
    corrupt_df = spark.read.parquet(str(tmp_path / "table"))
    for file in tmp_path.glob("table/*.parquet"):
        file.write_bytes(b"not Parquet")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        error_in(corrupt_df, upper)


def test_finds_first_failing_record_per_upload_in_one_pass(spark, scratch, monkeypatch):
    monkeypatch.delattr(trials, "_halved")
    values_df = stored_values(spark, scratch)

    def assert_first_failures(transform):
        assert_same_rows(
            find_first_failures(values_df, transform, scratch),
            [(2, 5, "%y"), (9, 1, "%x")],
        )

    run_concurrently(spark, assert_first_failures, (EXPRESSIONS | udfs()).values())
    assert [
        row[:2] for row in sorted(rows(find_first_failures(values_df, int, scratch)))
    ] == [(1, 1), (2, 3), (3, 1), (9, 1)]


def test_failure_search_deduplicates_values_across_uploads(spark, scratch, monkeypatch):
    value_patterns = [("1", "%x", "%y"), ("%y", "2", "%x"), ("1", None, "3")]
    records = [
        (i, row_no, value)
        for i in range(60)
        for row_no, value in enumerate(value_patterns[i % 3], start=1)
    ]
    values_df = scratch.table(
        "values",
        make_df(
            spark, "upload_id bigint, row_no bigint, value string", records
        ).coalesce(1),
    )
    attempts = []
    monkeypatch.setattr(
        trials, "error_in", lambda *args: attempts.append(args) or error_in(*args)
    )

    failures_df = find_first_failures(
        values_df, lambda col: udfs()["plain"](trim(col)) + 1, scratch
    )
    expected = [(i, 2, "%x") for i in range(0, 60, 3)] + [
        (i, 1, "%y") for i in range(1, 60, 3)
    ]
    assert_same_rows(failures_df, expected)
    assert len(attempts) < len(expected)


def test_transform_failures_are_isolated_per_upload_and_cleared_by_valid_rerun(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(trials, "EXPLAINED_VALUES", 1)
    transforms = {
        "json": parse_json,
        "nested": lambda col: udfs()["pandas"](trim(col)) + 1,
    }
    uploads_df = make_df(
        spark, UPLOADS_SCHEMA, [(i, "A", "standard", START) for i in range(1, 5)]
    )
    output_dir = str(tmp_path)

    def export_with_codes(*codes):
        contents = [
            f"Teacher Id,Last Name,Code\nT1,Lee,7\nT2,Roy,{code}" for code in codes
        ]
        contents.append("Teacher Id,Last Name\nT1,Lee")
        files = [
            (i, i, "StaffInformationEnhanced.txt", text.encode())
            for i, text in enumerate(contents, start=1)
        ]
        export.export_uploads(
            uploads_df,
            make_df(spark, FILES_SCHEMA, files),
            output_dir,
            [staff_profile(transforms, "code")],
        )
        return (
            export.written_records(spark, output_dir)
            .where("NOT is_header")
            .select("upload_id", "record")
        )

    empty_field_rows = [
        (upload_id, f"{prefix},,,,,")
        for upload_id in (2, 3)
        for prefix in ("T1,,Lee", "T2,,Roy")
    ]
    expected = [
        (1, "T1,,Lee,,,,7,8.0"),
        (1, "T2,,Roy,,,,8,9.0"),
        *empty_field_rows,
        (4, "T1,,Lee,,,,,"),
    ]
    assert_same_rows(export_with_codes("8", "n/a", " ? "), expected)
    failures = [
        (upload_id, "Staff", name, 2, value)
        for upload_id, value in ((2, "n/a"), (3, " ? "))
        for name in transforms
    ]
    assert_same_rows(export.transform_failures(spark, output_dir), failures)
    for upload_id, _, name, *_ in failures:
        (warning,) = (
            msg
            for msg in caplog.messages
            if f"{name} is left empty in Staff of upload {upload_id}" in msg
        )
        assert ("MALFORMED_RECORD" if name == "json" else "ValueError") in warning

    assert (2, "T2,,Roy,,,,1,2.0") in rows(export_with_codes("8", "1", "2"))
    assert export.transform_failures(spark, output_dir).isEmpty()
