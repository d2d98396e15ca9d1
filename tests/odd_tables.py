"""Small edge-case tables with unusually high rates of key collisions and null, empty, blank or padded values.

All people, addresses and files are synthetic, and many files are deliberately corrupted.
"""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.upload_model import FILE_NAMES

START = datetime.datetime(2026, 9, 1, 23, tzinfo=datetime.UTC)

STUDENTS = [f"{number:03}" for number in range(40)]
TEACHERS = ["T1", "T2", "T3", "t1", "T1_1", "007"]
SCHOOLS = ["10", "020", "20", "1_0", "é/%"]
# The last two collide with the generated IDs of a homeroom and a blended class.
SECTIONS = [
    *(f"M{number}" for number in range(40)),
    "m1",
    "10_A",
    "BLENDED_10_T1_1_1_A_9",
]
GRADES = ["K", "kf", "1", "03", "5", "8", "09", "9", "10", "11", "KG", "8.0", "other"]
COURSES = ["ART9", "ART10", "MA10", "ma10", "LOC"]
FIRST_NAMES = ["Ana", "Anna", "ANNE", "Renée", "Renee", "𠮷", "Jo\r\nAnn", "#1"]
LAST_NAMES = ["Abel", "Able", "Nan", 'O"Neil, Jr', "Null", "Long-" * 25]
TITLES = [
    "Art 9",
    "Art 10",
    "x" * 120,
    "word " * 30,
    'Food; "Fun"|\tand\nMore',
    "🌱" * 99,
    "Ｚ",
]
EMAILS = [
    *(f"adult{number}@example.org" for number in range(8)),
    "ADULT1@Example.org",
    "n/a",
    "a@b@ Example.ORG",
]

_ENROLLMENT_VALUES = {
    "school_number": SCHOOLS,
    "student_id": STUDENTS,
    "grade": GRADES,
    "master_timetable_id": SECTIONS,
    "district_course_code": COURSES,
    "section_letter": ["A", "B"],
    "teacher_id": TEACHERS,
}
_STUDENT_VALUES = {
    "student_number": [
        *STUDENTS[5:],
        *(f"9{number}" for number in range(40)),
        "12345678901",
    ],
    "legal_first_name": FIRST_NAMES,
    "legal_surname": LAST_NAMES,
    "usual_first_name": [*FIRST_NAMES, "{x}"],
    "usual_surname": LAST_NAMES,
    "date_of_birth": [
        "2012-03-14",
        "14-Mar-2012",
        "14-MAR-2012",
        "2012-02-30",
        "2012-3-14",
        "01-Foo-2012",
    ],
    "grade": GRADES,
    "school_number": SCHOOLS,
    "homeroom": ["A", "0_A", "B", "UnassignedHomeroom"],
    "teacher_id": TEACHERS,
    "teacher_name": LAST_NAMES,
    "previous_school_number": [*SCHOOLS, "OUT"],
    "student_email_address": EMAILS,
    "enrolment_status": ["Active", "Active", "PreReg", "active", "Withdrawn"],
    "withdraw_date": [None, None, "2099-01-01", "soon"],
}
EXTRACTS = {
    # No school year is valid, so every job must fall back to the same date.
    "student_schedule": {
        "school_year": ["26/27", "n/a"],
        **_ENROLLMENT_VALUES,
        "primary_teacher": ["Y", "y", "Yes", "N"],
    },
    "student_demographic": _STUDENT_VALUES,
    "staff_info": {
        "teacher_id": TEACHERS[:-1],
        "first_name": FIRST_NAMES,
        "last_name": LAST_NAMES,
        "email_address": EMAILS,
        "teaching_staff": ["Y", "y", "Yes", "N"],
        "school_number": SCHOOLS,
    },
    "staff_roster": {"teacher_id": TEACHERS, "staff_sourceid": ["HR-1", "HR-2"]},
    "emergency_contacts": {
        "student_number": STUDENTS,
        "first_name": FIRST_NAMES[:3],
        "last_name": LAST_NAMES[:4],
        "email_address": EMAILS,
    },
    "course_info": {
        "school_number": SCHOOLS,
        "course_code": COURSES[:-1],
        "title": TITLES,
        "credit_value": [
            "4",
            "+4",
            ".5",
            "4.",
            "1e0",
            "-2E-1",
            "2,5",
            "1d",
            "0x1p3",
            ".",
            "e5",
        ],
    },
    "class_info": {
        "school_number": SCHOOLS[:2],
        "teacher_id": TEACHERS,
        "teacher_name": LAST_NAMES,
        "master_timetable_id": [*SECTIONS[:25], "unscheduled"],
        "course_code": COURSES,
        "term": ["1", "1", "1_1"],
        "semester": ["1"],
        "day_code": ["A"],
        "period_code": ["9", "10"],
    },
}
_ROW_COUNTS = {
    "student_schedule": 500,
    "student_demographic": 160,
    "class_info": 150,
    "emergency_contacts": 100,
}


def write_edge_case_tables(output_dir, seed, size=1):
    """Write all tables to ``output_dir`` as Parquet and return its path. ``size`` scales the row counts."""
    rng = random.Random(seed)
    tables = {}
    for name, column_choices in EXTRACTS.items():
        num_rows = int(size * _ROW_COUNTS.get(name, 30))
        row_numbers = pa.array(
            rng.sample(range(-50, 10 * num_rows), num_rows), pa.int64()
        )
        tables[name] = pa.table(
            {
                "row_no": row_numbers,
                **_random_text_columns(rng, column_choices, num_rows),
            }
        )
    change_choices = {
        "change_type": ["ADD", "DROP", "ADD", "DROP", "add"],
        **_ENROLLMENT_VALUES,
        "student_id": STUDENTS[:6],
    }
    tables["schedule_changes"] = _random_change_feed(
        rng, "change_id", change_choices, int(size * 400)
    )
    update_choices = {
        **_STUDENT_VALUES,
        "student_number": STUDENTS[2:9],
        "grade": ["8", "08"],
        "homeroom": ["A"],
    }
    update_choices["school_number"] = SCHOOLS[:1]
    tables["demographic_updates"] = _random_change_feed(
        rng, "update_id", update_choices, int(size * 120)
    )
    tables["uploads"], tables["upload_files"] = _uploads(rng, int(size * 24))
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_text(rng, choices):
    value = rng.choice(choices)
    if value is None or rng.random() < 0.85:
        return value
    return rng.choice(
        [None, None, "", " ", "\xa0", f" {value}", f"{value}\t", f"\u3000{value}\xa0"]
    )


def _random_text_columns(rng, column_choices, num_rows):
    return {
        name: pa.array(
            [_random_text(rng, choices) for _ in range(num_rows)], pa.string()
        )
        for name, choices in column_choices.items()
    }


def _timestamp_array(timestamps):
    return pa.array(timestamps, pa.timestamp("us", "UTC"))


def _random_change_feed(rng, id_column, column_choices, num_rows):
    """Generate a random change feed that includes duplicate rows.

    Timestamps fall on, or one microsecond after, day boundaries, switch-window limits and lateness thresholds.
    """

    def sample_offset(*minutes):
        return datetime.timedelta(
            minutes=rng.choice(minutes), microseconds=rng.choice([0, 0, 1])
        )

    event_times = [
        START + sample_offset(0, 10, 30, 60, 90, 600, 1500, 1530, 3000)
        for _ in range(num_rows)
    ]
    table = pa.table(
        {
            id_column: pa.array(
                rng.sample(range(-50, 10 * num_rows), num_rows), pa.int64()
            ),
            "changed_at": _timestamp_array(event_times),
            "sent_at": _timestamp_array(
                [event_time + sample_offset(0, 60, 5000) for event_time in event_times]
            ),
            **_random_text_columns(rng, column_choices, num_rows),
        }
    )
    return pa.concat_tables([table, table.slice(0, num_rows // 10)])


def _uploads(rng, num_uploads):
    profiles = [
        rng.choice([*FILE_NAMES, *FILE_NAMES, "CUSTOM", " standard", None])
        for _ in range(num_uploads)
    ]
    school_year_start = datetime.datetime(2026, 8, 1, tzinfo=datetime.UTC)
    arrival_times = [
        school_year_start + datetime.timedelta(minutes=rng.choice([-1, 0, 5, 900]))
        for _ in profiles
    ]
    uploads = {
        "upload_id": pa.array(range(num_uploads), pa.int64()),
        "district_code": pa.array(
            [rng.choice(["D1", "d1", "D1 ", "D/é", "", "01"]) for _ in profiles],
            pa.string(),
        ),
        "profile_name": pa.array(profiles, pa.string()),
        "received_at": _timestamp_array(arrival_times),
    }
    files = [
        (
            upload_id,
            name if rng.random() < 0.97 else name.upper(),
            _random_file_bytes(rng, role, profile),
        )
        for upload_id, profile in enumerate(
            str(name).lower() for name in [*profiles, *profiles[:1]]
        )
        for role, name in FILE_NAMES.get(profile, FILE_NAMES["standard"]).items()
        for _ in range(rng.choices([0, 1, 2], [1, 16, 3])[0])
    ]
    rng.shuffle(files)
    schema = pa.schema(
        {
            "file_id": pa.int64(),
            "upload_id": pa.int64(),
            "file_name": pa.string(),
            "file_bytes": pa.binary(),
        }
    )
    file_records = [
        dict(zip(schema.names, (file_id, *file), strict=True))
        for file_id, file in enumerate(files)
    ]
    return pa.table(uploads), pa.Table.from_pylist(file_records, schema)


def _random_layout(rng, role, profile):
    """Return (header, candidate values) pairs with some columns missing, renamed, added or duplicated."""
    header_aliases = {"day code": "day", "period code": "period"}
    if rng.random() < 0.3:
        header_aliases["district course code"] = "course code"
    if profile == "custom":
        header_aliases |= {"student id": "student number", "section letter": "section"}
        header_aliases |= (
            {"last name": "surname"} if role == "emergency_contacts" else {}
        )
    column_choices = {**EXTRACTS[role], "notes, office; other": ["x"]}
    if role == "student_demographic":
        column_choices["student_id"] = STUDENTS
    if role == "student_schedule":
        column_choices |= {
            "school_year": [None, "2026/2027", " 202", "26/27"],
            "master_timetable_id": SECTIONS[:8],
        }
    if role == "class_info":
        column_choices |= {
            "master_timetable_id": SECTIONS[:6],
            "teacher_id": TEACHERS[:2],
        }
    optional_columns = (
        "enrolment_status",
        "withdraw_date",
        "semester",
        "notes, office; other",
    )
    layout = [
        (header_aliases.get(name.replace("_", " "), name.replace("_", " ")), choices)
        for name, choices in column_choices.items()
        if rng.random()
        > (0.5 if name in optional_columns or name not in EXTRACTS[role] else 0.015)
    ]
    if role == "class_info" and rng.random() < 0.2:
        layout.pop(rng.choice([0, 1, 3]))
    return layout + rng.sample(layout, rng.choice([0, 0, 1]))


def _random_file_bytes(rng, role, profile):
    delimiter = rng.choice(",\t;|")
    newline = rng.choice(["\n", "\r\n"])
    quote_all = rng.random() < 0.2

    def format_field(value):
        value = value or ""
        needs_quotes = quote_all or any(char in value for char in f'{delimiter}"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    layout = _random_layout(rng, role, profile)
    records = [
        [
            rng.choice([header, header.title(), f" {header.upper()}\xa0"])
            for header, _ in layout
        ]
    ]
    for _ in range(rng.choices([0, 4, 25], [1, 3, 12])[0]):
        record = [_random_text(rng, choices) for _, choices in layout]
        records.append(
            rng.choices([record, record[:-2], [*record, ""], []], [17, 1, 1, 1])[0]
        )
    text = rng.choice(["", newline]) + newline.join(
        delimiter.join(map(format_field, record)) for record in records
    )
    text = rng.choices(
        [text, text + newline, f'{text}{newline}"cut', newline, ""], [18, 18, 1, 1, 1]
    )[0]
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), errors="replace")
