"""Reference implementation that computes expected upload job results, parsing each file character by character."""

import csv
import functools
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rosterspark.definitions import render_definition

_STANDARD_FILE_NAMES = {
    "student_schedule": "StudentSchedule.txt",
    "student_demographic": "StudentDemographicInformation.txt",
    "staff_info": "StaffInformationEnhanced.txt",
    "emergency_contacts": "EmergencyContactInformation.txt",
    "course_info": "CourseInformation.txt",
    "class_info": "ClassInformationEnh.txt",
}
FILE_NAMES = {
    "standard": _STANDARD_FILE_NAMES,
    "alternate": _STANDARD_FILE_NAMES
    | {
        "student_demographic": "StudentDemographicEnhanced.txt",
        "staff_info": "StaffInformation.txt",
    },
    "custom": _STANDARD_FILE_NAMES
    | {
        "student_schedule": "studentcourseselection.txt",
        "staff_info": "StaffInformation.txt",
        "emergency_contacts": "ParentInformation.txt",
    },
}
DELIMITER_NAMES = {",": "comma", "\t": "tab", ";": "semicolon", "|": "pipe"}

_REQUIRED_HEADERS = {
    "student_schedule": [
        "school number",
        "grade",
        "master timetable id",
        "teacher id",
        "course code",
    ],
    "student_demographic": [
        "student number",
        "grade",
        "school number",
        "homeroom",
        "teacher name",
    ],
    "staff_info": ["teacher id", "last name"],
    "emergency_contacts": [],
    "course_info": ["school number", "course code", "title"],
    "class_info": ["course code"],
}
_SESSION_PARTS = {
    "school number": "school_number",
    "teacher id": "teacher",
    "term": "term",
    "semester": "semester",
    "day": "day_code",
    "period": "period_code",
}


@dataclass
class File:
    file_id: int
    upload_id: int
    name: str
    encoding: str
    delimiter: str | None = None
    header: tuple | None = None
    kept: dict = field(default_factory=dict)
    over_long: dict = field(default_factory=dict)

    def column(self, *headers):
        """Return the values of the first column in ``headers`` that exists in the file, or nulls if none exists."""
        index = next(
            (self.header.index(header) for header in headers if header in self.header),
            None,
        )
        return [
            None if index is None else fields[index] for fields in self.kept.values()
        ]


@dataclass
class Upload:
    upload_id: int
    district_code: str
    received_at: object
    profile: str | None
    files: dict

    @property
    def student_key(self):
        return "student number" if self.profile == "custom" else "student id"

    @property
    def loaded(self):
        return {role: file for role, file in self.files.items() if file and file.kept}

    def row_count(self, role):
        return len(self.loaded[role].kept) if role in self.loaded else 0

    def status(self, role):
        file = self.files[role]
        if file is None:
            return "missing" if self.profile else "unknown_profile"
        return (
            "unreadable" if file.header is None else "loaded" if file.kept else "empty"
        )

    def missing_columns(self):
        missing = []
        for role, file in self.loaded.items():
            required, present = _REQUIRED_HEADERS[role], set(file.header)
            if role == "student_schedule":
                required = [*required, self.student_key]
                present |= (
                    {"course code"} if "district course code" in present else set()
                )
            missing += [(role, header) for header in required if header not in present]
        return missing

    def year(self):
        schedule = self.loaded.get("student_schedule")
        raw_year = (
            next(filter(None, schedule.column("school year")), "") if schedule else ""
        )
        if re.fullmatch("[+-]?[0-9]+", raw_year[:4].strip()):
            return int(raw_year[:4]), "schedule"
        return self.received_at.year - (self.received_at.month < 8), "clock"


def split_outside_quotes(text, separator):
    parts, in_quotes = [""], False
    for character in text:
        in_quotes ^= character == '"'
        if character == separator and not in_quotes:
            parts.append("")
        else:
            parts[-1] += character
    return parts


def parse_file(file_id, upload_id, file_name, file_bytes):
    is_utf8 = file_bytes.decode(errors="ignore").encode() == file_bytes
    file = File(file_id, upload_id, file_name, "UTF-8" if is_utf8 else "ISO-8859-1")
    text = file_bytes.removeprefix(b"\xef\xbb\xbf").decode(file.encoding)
    *terminated_lines, last_line = split_outside_quotes(text, "\n")
    records = [
        record
        for record in [
            *(line.removesuffix("\r") for line in terminated_lines),
            last_line,
        ]
        if record
    ]
    if not records or text.count('"') % 2:
        return file

    field_counts = {
        sep: [len(split_outside_quotes(record, sep)) for record in records]
        for sep in DELIMITER_NAMES
    }
    delimiter_scores = {
        sep: counts.count(counts[0])
        for sep, counts in field_counts.items()
        if counts[0] > 1
    }
    file.delimiter = max(delimiter_scores, key=delimiter_scores.get, default=",")
    header, *data = (
        next(csv.reader([record], delimiter=file.delimiter)) for record in records
    )
    file.header = tuple(name.strip().lower() for name in header)
    for row_no, fields in enumerate(data, start=1):
        if len(fields) > len(header):
            file.over_long[row_no] = (len(fields), records[row_no])
        else:
            file.kept[row_no] = tuple(value or None for value in fields) + (None,) * (
                len(header) - len(fields)
            )
    return file


@functools.cache
def files_in(folder):
    return [
        parse_file(**row)
        for row in pq.read_table(f"{folder}/upload_files.parquet").to_pylist()
    ]


@functools.cache
def uploads_in(folder):
    latest_files = {
        (file.upload_id, file.name): file
        for file in sorted(files_in(folder), key=lambda file: file.file_id)
    }
    uploads = []
    for row in pq.read_table(f"{folder}/uploads.parquet").to_pylist():
        profile = str(row.pop("profile_name")).lower()
        files = {
            role: latest_files.get(
                (row["upload_id"], FILE_NAMES.get(profile, {}).get(role))
            )
            for role in _STANDARD_FILE_NAMES
        }
        uploads.append(
            Upload(
                **row, profile=profile if profile in FILE_NAMES else None, files=files
            )
        )
    return uploads


@functools.cache
def exported_records(folder):
    """Return ``(upload_id, entity, record)`` rows by running the single-district SQL separately on each valid upload."""
    valid_uploads = [
        upload
        for upload in uploads_in(folder)
        if upload.profile and not upload.missing_columns()
    ]
    return [
        (upload.upload_id, *record)
        for upload in valid_uploads
        for record in _export(upload, folder)
    ]


def expected_intake_counts(folder):
    """Return per-upload counts of files, unreadable files, valid records and records with too many fields."""
    counts = defaultdict(list)
    for file in files_in(folder):
        counts[file.upload_id].append(
            (1, file.header is None, len(file.kept), len(file.over_long))
        )
    return [
        (upload_id, *map(sum, zip(*file_counts, strict=True)))
        for upload_id, file_counts in counts.items()
    ]


def expected_latest_outputs(folder):
    """Return the latest ``(district_code, entity, upload_id, row_count)`` per district and entity, by arrival order."""
    counts, latest_upload_ids = (
        Counter(record[:2] for record in exported_records(folder)),
        {},
    )
    for upload in sorted(
        uploads_in(folder), key=lambda upload: (upload.received_at, upload.upload_id)
    ):
        latest_upload_ids |= {
            (upload.district_code, entity): upload_id
            for upload_id, entity in counts
            if upload_id == upload.upload_id
        }
    return [
        (district, entity, upload_id, counts[upload_id, entity])
        for (district, entity), upload_id in latest_upload_ids.items()
    ]


def _export(upload, folder):
    files = {
        role: upload.loaded.get(role, File(0, 0, "", "", header=()))
        for role in _STANDARD_FILE_NAMES
    }
    key_parts = [
        f"coalesce({name}, '')"
        for header, name in _SESSION_PARTS.items()
        if header in files["class_info"].header
    ]
    year, _ = upload.year()
    overrides = {
        "school_year_dates": f"SELECT {year} school_year, '{year}-08-25' start_date, '{year + 1}-07-25' end_date",
        "meeting_rows": f"""
            SELECT * REPLACE (concat_ws('_', {", ".join(["NULL", *key_parts])}) AS session_key)
            FROM ({render_definition("meeting_rows")}) WHERE {"teacher id" in files["class_info"].header}""",
    }
    if "teaching staff" not in files["staff_info"].header:
        overrides["staff_records"] = (
            f"SELECT * REPLACE (NULL::TEXT AS user_role) FROM ({render_definition('staff_records')})"
        )
    if upload.profile == "custom":
        overrides = {
            "output_fields": render_definition("custom_output_fields", **overrides)
        }
    with duckdb.connect() as connection:
        for role, file in files.items():
            column_names = pq.read_schema(f"{folder}/{role}.parquet").names[1:]
            columns = {
                name: pa.array(_values(upload, role, file, name), pa.string())
                for name in column_names
            }
            connection.from_arrow(
                pa.table({"row_no": pa.array(list(file.kept), pa.int64()), **columns})
            ).create(role)
        if "student id" in files["student_demographic"].header:
            return _with_homerooms_by_student_id(
                connection, files["student_demographic"], overrides
            )
        return connection.sql(
            render_definition("output_records", **overrides)
        ).fetchall()


def _with_homerooms_by_student_id(connection, demographics, overrides):
    statement = render_definition("output_records", **overrides)
    non_enrollment_records = (
        connection.sql(statement).filter("entity <> 'Enrollments'").fetchall()
    )
    update_params = list(
        zip(demographics.column("student id"), demographics.kept, strict=True)
    )
    connection.executemany(
        "UPDATE student_demographic SET student_number = ? WHERE row_no = ?",
        update_params,
    )
    return (
        non_enrollment_records
        + connection.sql(statement).filter("entity = 'Enrollments'").fetchall()
    )


def _values(upload, role, file, column_name):
    if column_name == "enrolment_status" and "enrolment status" not in file.header:
        return [
            "Inactive" if (date or "").strip() else "Active"
            for date in file.column("withdraw date")
        ]
    if (upload.profile, role, column_name) == (
        "custom",
        "emergency_contacts",
        "last_name",
    ):
        return file.column("surname")
    header_aliases = {
        "student_id": [upload.student_key],
        "district_course_code": ["district course code", "course code"],
        "day_code": ["day"],
        "period_code": ["period"],
    }
    return file.column(
        *header_aliases.get(column_name, [column_name.replace("_", " ")])
    )
