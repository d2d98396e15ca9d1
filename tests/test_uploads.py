import datetime
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from rosterspark.profiles import ENTITIES, built_in_profiles, parse_profile
from rosterspark.sources.csv_output import read_record_texts
from rosterspark.uploads import intake, queries
from rosterspark.uploads.export import export_uploads
from rosterspark.uploads.schedules import ScheduleTable
from tests.odd_tables import START
from tests.support import assert_same_rows, make_df, rows
from tests.upload_model import DELIMITER_NAMES, exported_records, files_in, uploads_in

UPLOADS_SCHEMA = (
    "upload_id bigint, district_code string, profile_name string, received_at timestamp"
)
FILES_SCHEMA = "file_id bigint, upload_id bigint, file_name string, file_bytes binary"


def expected_dialects(folder):
    for file in files_in(folder):
        yield file.file_id, file.encoding, file.header is not None, DELIMITER_NAMES.get(
            file.delimiter
        ), file.header


def records(folder):
    for file in files_in(folder):
        yield from (
            (file.file_id, row_no, fields) for row_no, fields in file.kept.items()
        )


def bad_records(folder):
    for file in files_in(folder):
        if file.header is None:
            yield file.file_id, 0, "unreadable", None, None
        yield from (
            (file.file_id, row_no, "too_many_fields", *details)
            for row_no, details in file.over_long.items()
        )


def expected_source_status(folder):
    for upload in uploads_in(folder):
        for role, file in upload.files.items():
            yield upload.upload_id, role, file and file.file_id, upload.status(
                role
            ), upload.row_count(role)


def missing_columns(folder):
    for upload in uploads_in(folder):
        yield from (
            (upload.upload_id, *missing) for missing in upload.missing_columns()
        )


def expected_school_years(folder):
    for upload in uploads_in(folder):
        year, source = upload.year()
        yield upload.upload_id, year, source, f"{year}-08-25", f"{year + 1}-07-25"


def expected_volume_drift(folder):
    latest_uploads = {}
    for upload in sorted(
        uploads_in(folder), key=lambda upload: (upload.received_at, upload.upload_id)
    ):
        if upload.profile:
            previous, latest_uploads[upload.district_code] = (
                latest_uploads.get(upload.district_code),
                upload,
            )
            for role in upload.files:
                count = upload.row_count(role)
                previous_count = previous and previous.row_count(role)
                has_drift = previous_count is not None and count < previous_count / 2
                yield upload.upload_id, role, upload.district_code, count, previous and previous.upload_id, previous_count, has_drift


def expected_schedule_load(folder):
    for upload in uploads_in(folder):
        if file := upload.loaded.get("student_schedule"):
            section_ids, teacher_ids = (
                [(value or "").strip() or None for value in file.column(header)]
                for header in ("master timetable id", "teacher id")
            )
            raw_columns = map(
                file.column,
                ("school year", "school number", upload.student_key, "grade"),
            )
            course_codes = file.column("district course code", "course code")
            section_letters = file.column("section letter")
            for record in zip(
                file.kept,
                *raw_columns,
                section_ids,
                course_codes,
                section_letters,
                teacher_ids,
                strict=True,
            ):
                yield upload.upload_id, *record


def expected_export_report(folder):
    counts = Counter(record[:2] for record in exported_records(folder))
    for upload in uploads_in(folder):
        missing_column_errors = sorted(
            f"{role} lacks {header}" for role, header in upload.missing_columns()
        )
        errors = (
            tuple(missing_column_errors) if upload.profile else ("unknown_profile",)
        )
        for entity in ENTITIES:
            count = counts[upload.upload_id, entity]
            status = "rejected" if errors else "written" if count else "skipped"
            yield upload.upload_id, entity, status, count, errors


def expected_roster_changes(folder):
    outputs, latest_upload_ids = defaultdict(set), {}
    for upload_id, entity, record in exported_records(folder):
        outputs[upload_id, entity].add(record)
    for upload in sorted(
        uploads_in(folder), key=lambda upload: (upload.received_at, upload.upload_id)
    ):
        for entity in (
            entity for entity in ENTITIES if outputs[upload.upload_id, entity]
        ):
            previous_id = latest_upload_ids.get((upload.district_code, entity))
            latest_upload_ids[upload.district_code, entity], current_records = (
                upload.upload_id,
                outputs[upload.upload_id, entity],
            )
            for record in current_records ^ outputs[previous_id, entity]:
                change_type = "added" if record in current_records else "removed"
                yield upload.district_code, upload.upload_id, previous_id, entity, record, change_type


def is_date(text):
    for pattern, date_format in (
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
        (r"\d\d-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
    ):
        try:
            if re.fullmatch(pattern, text.strip(), re.ASCII):
                return bool(datetime.datetime.strptime(text.strip(), date_format))
        except ValueError:
            pass
    return False


def transform_failures(folder):
    checks = [
        ("Students", "Date of Birth", "student_demographic", "date of birth", is_date),
        (
            "Family",
            "Email",
            "emergency_contacts",
            "email address",
            lambda text: "@" in text,
        ),
    ]
    for upload in uploads_in(folder):
        for entity, field_name, role, header, is_valid in checks:
            if (file := upload.loaded.get(role)) and not any(upload.missing_columns()):
                non_empty = [
                    (row_no, text)
                    for row_no, text in zip(file.kept, file.column(header), strict=True)
                    if text
                ]
                invalid = [
                    (row_no, text) for row_no, text in non_empty if not is_valid(text)
                ]
                outcome = (
                    (0, True, *invalid[0])
                    if invalid
                    else (len(non_empty), False, None, None)
                )
                yield upload.upload_id, entity, field_name, len(file.kept), *outcome


def test_dialect_detection_edge_cases(spark):
    cases = {
        b"": ("UTF-8", False, None, None),
        b"\xef\xbb\xbf\r\n\n": ("UTF-8", False, None, None),
        b'a,b\n1,"2': ("UTF-8", False, None, None),
        b"Only": ("UTF-8", True, "comma", ("only",)),
        b'"a;b"|c': ("UTF-8", True, "pipe", ("a;b", "c")),
        b"a;b,c": ("UTF-8", True, "comma", ("a;b", "c")),
        b"a;b,c\n1;2": ("UTF-8", True, "semicolon", ("a", "b,c")),
        b'\n"A\nB"\t\t \xc3\x89 ': ("UTF-8", True, "tab", ("a\nb", "", "é")),
        b"\xef\xbb\xbfRen\xe9e,b": ("ISO-8859-1", True, "comma", ("renée", "b")),
        b"a,b\r": ("UTF-8", True, "comma", ("a", "b")),
    }
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [(i, 1, "file", content) for i, content in enumerate(cases)],
    )
    assert_same_rows(
        intake.detect_file_dialects(files_df),
        [(i, *expected) for i, expected in enumerate(cases.values())],
    )


def test_parsing_preserves_long_fields_and_bare_carriage_returns(spark):
    long_text = 'ab"\n' * 200_000
    content = 'a,b\n"' + long_text.replace('"', '""') + '",x\ry\n'
    parsed_df = intake.parse_files(
        make_df(spark, FILES_SCHEMA, [(1, 1, "file", content.encode())])
    )
    assert rows(intake.kept_records(parsed_df)) == [(1, 1, (long_text, "x\ry"))]


def test_output_header_matches_each_upload_profile(spark, tmp_path):
    config = {
        "extends": "standard",
        "mappings": {
            "Staff": {"field_map": {"Badge": {"format": "{room}-{teacher id}"}}}
        },
    }
    uploads_df = make_df(
        spark,
        UPLOADS_SCHEMA,
        [(1, "A", "standard", START), (2, "B", "Own", START), (3, "C", "own", START)],
    )
    contents = [b"Teacher Id,Last Name,Room\nT1,Lee,4"] * 2 + [
        b"Teacher Id,Last Name\nT1,Lee"
    ]
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [
            (i, i, "StaffInformationEnhanced.txt", text)
            for i, text in enumerate(contents, 1)
        ],
    )
    export_uploads(
        uploads_df,
        files_df,
        str(tmp_path),
        [*built_in_profiles(), parse_profile("own", config)],
    )

    header = "User ID,First Name,Last Name,Email,Role,School ID"
    output_df = read_record_texts(
        spark, str(tmp_path / "rosters"), "upload_id bigint, entity string"
    )
    assert_same_rows(
        output_df.select("upload_id", "record"),
        [
            *[(1, header), (1, "T1,,Lee,,,")],
            *[(2, f"{header},Badge"), (2, "T1,,Lee,,,,4-T1")],
            *[(3, f"{header},Badge"), (3, "T1,,Lee,,,,")],
        ],
    )


def test_reloading_upload_overwrites_only_its_rows(spark, tmp_path):
    uploads_df = make_df(
        spark, UPLOADS_SCHEMA, [(i, "A", "standard", START) for i in (1, 2, 3)]
    )
    initial_files = [
        (i, i, "StudentSchedule.txt", b"Student Id\nold\nold") for i in (1, 2, 3)
    ]
    table = ScheduleTable(spark, str(tmp_path / "schedules"))
    table.load(uploads_df, make_df(spark, FILES_SCHEMA, initial_files))

    updated_files = [
        (4, 1, "StudentSchedule.txt", b"Student Id\nnew"),
        (5, 3, "StudentSchedule.txt", b"Student Id\n"),
    ]
    table.load(
        uploads_df.filter(col("upload_id") != 2),
        make_df(spark, FILES_SCHEMA, initial_files + updated_files),
    )
    assert_same_rows(
        table.read().select("upload_id", "student_id"),
        [(1, "new"), (2, "old"), (2, "old")],
    )
