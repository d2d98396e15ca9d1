import csv
import datetime
import io
import zlib

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, pandas_udf, raise_error, when

from rosterspark import Delivery, Roster, SourceError, cli, load_profile, run_export
from rosterspark.plans.export import (
    describe_outputs,
    read_dropped_records,
    written_records,
)
from rosterspark.plans.queries import roster_file_delivery
from rosterspark.plans.variants import build_school_manifest, write_by_school
from rosterspark.profiles import parse_profile
from rosterspark.sources.folders import exists
from tests import district
from tests.support import assert_same_rows, extract, rows


def make_roster(spark, overrides=None, **replaced):
    profile = parse_profile("own", {"extends": "standard", **(overrides or {})})
    return Roster(
        Delivery.from_frames(spark, district.tables(spark, **replaced), profile)
    )


def header_only(role):
    return district.SOURCES[role].strip().splitlines()[0]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(args)


def test_cli_exports_district_from_files(
    spark, command, tmp_path, output, capsys, caplog
):
    source = district.write_files(tmp_path / "input")
    assert (
        command(
            "export", "--profile", "STANDARD", "--input", source, "--output", output
        )
        == 0
    )
    assert (
        capsys.readouterr().out
        == "Students: 6\nStaff: 4\nFamily: 3\nClasses: 5\nEnrollments: 13\n"
    )
    assert "homerooms are filled by 'student number'" in caplog.text
    assert_same_rows(written_records(spark, output), district.records())
    summaries = {
        entity: summary for entity, *summary in rows(describe_outputs(spark, output))
    }
    assert summaries["Family"] == ["First Name,Last Name,Email,Student User ID", 3, 2]
    assert summaries["Classes"] == [
        "Class ID,Name,Grade,School ID,Start Date,End Date",
        5,
        5,
    ]


def test_single_files_option_writes_one_csv_per_entity(
    spark, command, tmp_path, output
):
    source = district.write_files(tmp_path / "input")
    target = tmp_path / "upload"
    assert (
        command(
            "export",
            "--input",
            source,
            "--output",
            output,
            "--single-files",
            str(target),
        )
        == 0
    )
    files = {file.stem: file.read_text().splitlines() for file in target.glob("*.csv")}
    assert files["Enrollments"][0] == "Class ID,User ID,Role,School ID"
    assert_same_rows(
        [(entity, line) for entity, lines in files.items() for line in lines[1:]],
        district.records(),
    )


def test_alternate_profile_reads_mixed_dialects_and_reports_dropped_records(
    spark, tmp_path, output
):
    dialects = [
        ("\t", "\n", "utf-8"),
        (";", "\r\n", "utf-8-sig"),
        ("|", "\r", "latin-1"),
    ] * 2

    def export(extra_records):
        for (file, role), (delimiter, ending, encoding) in zip(
            profile.file_roles.items(), dialects, strict=True
        ):
            header, *records = (
                line.strip().split(",")
                for line in district.SOURCES[role].strip().splitlines()
            )
            buffer = io.StringIO()
            lines = [
                [f" {name.upper()} " for name in header],
                *extra_records.get(role, []),
                *records,
            ]
            csv.writer(buffer, delimiter=delimiter, lineterminator=ending).writerows(
                lines
            )
            (tmp_path / file).write_bytes(buffer.getvalue().encode(encoding))
        run_export(spark, profile, str(tmp_path), output)
        assert_same_rows(written_records(spark, output), district.records())
        return "".join(
            file.read_text() for file in tmp_path.glob("output/_dropped_records/*.csv")
        ).splitlines()

    profile = load_profile("alternate")
    header = "file_name,line_no,expected_fields,found_fields,loaded_records,record"
    assert export({"course_info": [[], list("abcé")]}) == [
        header,
        'CourseInformation.txt,2,3,4,4,"a,b,c,é"',
    ]
    assert rows(read_dropped_records(spark, output)) == [
        ("CourseInformation.txt", 2, 3, 4, 4, "a,b,c,é")
    ]
    assert export({}) == [header]


def test_cli_check_validates_folder_without_exporting(
    command, tmp_path, output, capsys
):
    (tmp_path / "EmergencyContactInformation.txt").write_bytes(
        b'Last Name\rO"Neil\rLee,x\rD"Arcy\r'
    )
    assert command("check", "--input", str(tmp_path), "--output", output) == 0
    assert [line.split(": ")[1] for line in capsys.readouterr().out.splitlines()] == [
        "1 dropped",
        "2 loaded",
    ]
    assert [path.name for path in (tmp_path / "output").iterdir()] == [
        "_dropped_records"
    ]


def test_failing_transform_leaves_field_empty_and_export_continues(
    spark, output, caplog
):
    def validate_names(names):
        if (names == "Wong").any():
            raise ValueError("no such name")
        return names

    fields = {"User ID": {"column": "teacher id", "transform": "number"}}
    fields |= {"School ID": {"column": "school number", "transform": "number"}}
    fields |= {"Last Name": {"column": "last name", "transform": "known"}}
    profile = parse_profile(
        "own", {"extends": "standard", "mappings": {"Staff": {"field_map": fields}}}
    )
    profile = profile.with_transform("number", lambda column: column.cast("int"))
    profile = profile.with_transform("known", pandas_udf(validate_names, "string"))

    report = run_export(spark, profile, district.tables(spark), output)
    assert (report.skipped, list(report.failed_fields)) == (
        [],
        [("Staff", "User ID"), ("Staff", "Last Name")],
    )
    assert all(
        text in caplog.text
        for text in (
            "User ID is left empty in Staff",
            "CAST_INVALID_INPUT",
            "no such name",
        )
    )
    assert ("Staff", ",Kim,,t1@example.org,teacher,10") in rows(
        written_records(spark, output)
    )


def test_closing_roster_removes_only_its_own_scratch_tables(spark, scratch):
    with make_roster(spark) as roster, Roster(
        roster.delivery, scratch
    ) as shared_scratch_roster:
        files = [
            instance.blends.members.inputFiles()[0]
            for instance in (roster, shared_scratch_roster)
        ]
    assert [exists(spark, file) for file in files] == [False, True]


def test_cli_fails_on_missing_input_or_unknown_profile(
    command, tmp_path, output, capsys
):
    assert (
        command("export", "--input", str(tmp_path / "absent"), "--output", output) == 1
    )
    assert (
        command(
            "export",
            "--profile",
            "legacy",
            "--input",
            str(tmp_path),
            "--output",
            output,
        )
        == 1
    )
    assert (
        command("export", "--strict", "--input", str(tmp_path), "--output", output) == 1
    )
    errors = capsys.readouterr().err
    assert all(
        reason in errors
        for reason in ("does not exist", "Unknown profile", "is missing")
    )


def test_cli_lists_and_runs_jobs(spark, command, small_tables, output, capsys):
    assert command("jobs") == 0
    assert "teacher_loads" in capsys.readouterr().out
    assert (
        command(
            "run", "school_year_dates", "--tables", small_tables, "--output", output
        )
        == 0
    )
    assert spark.read.parquet(f"{output}/result").count() == 1


def test_cli_keeps_job_output_files(command, small_tables, tmp_path, output):
    for job, pattern in {
        "enrollments_by_school": "school=*/*.csv",
        "classes_delta": "classes_delta/*.csv",
    }.items():
        assert (
            command("run", job, "--tables", small_tables, "--output", f"{output}/{job}")
            == 0
        )
        assert list(tmp_path.glob(f"output/{job}/files/{pattern}"))


def test_cli_run_defaults_to_today_and_accepts_as_of_and_profile(
    command, all_tables, capsys
):
    today, (_, edge_case_tables, empty_tables) = datetime.date.today(), all_tables
    expected = {
        (
            "school_year_dates",
            "--tables",
            empty_tables,
        ): f"{today.year - (today.month < 8)}-08-25",
        (
            "school_year_dates",
            "--tables",
            empty_tables,
            "--as-of",
            "2011-07-31",
        ): "2010-08-25",
        (
            "classes_export",
            "--tables",
            edge_case_tables,
            "--profile",
            "custom",
        ): "2025-08-25",
    }
    for args, start_date in expected.items():
        assert command("run", *args) == 0
        assert start_date in capsys.readouterr().out


def test_missing_or_empty_sources_skip_entities_and_keep_existing_outputs(
    spark, output, caplog
):
    first_report = run_export(
        spark, "standard", district.tables(spark, emergency_contacts=None), output
    )
    assert first_report.skipped == ["Family"]
    assert "emergency_contacts is missing" in caplog.text
    assert ("Family", None, 0, 0) in rows(describe_outputs(spark, output))

    sources = district.tables(spark, student_schedule=header_only("student_schedule"))
    assert run_export(spark, "standard", sources, output).skipped == [
        "Classes",
        "Enrollments",
    ]
    assert_same_rows(written_records(spark, output), district.records())


@pytest.mark.parametrize(
    ("replaced", "message"),
    [
        ({"class_info": None}, "class_info is missing"),
        ({"course_info": "Course Code\nART9"}, "lacks 'title'"),
    ],
)
def test_strict_mode_rejects_invalid_sources_before_writing(
    spark, tmp_path, output, replaced, message
):
    with pytest.raises(SourceError, match=message):
        run_export(
            spark, "standard", district.tables(spark, **replaced), output, strict=True
        )
    assert not list(tmp_path.iterdir())


def test_entity_writes_are_atomic_and_rerun_recovers(spark, tmp_path, output):
    sources = district.tables(spark)
    # Only Classes reads the titles, so this makes its tasks fail.
    failing_title = when(col("row_no") == 3, raise_error("lost task")).otherwise(
        col("Title")
    )
    broken_sources = sources | {
        "course_info": sources["course_info"]
        .repartition(2)
        .withColumn("Title", failing_title)
    }
    with pytest.raises(Exception, match="lost task"):
        run_export(spark, "standard", broken_sources, output)
    assert not (tmp_path / "output" / "entity=Classes").exists()
    assert_same_rows(
        written_records(spark, output),
        district.records("Students", "Staff", "Family", "Enrollments"),
    )

    run_export(spark, "standard", sources, output)
    with pytest.raises(Exception, match="lost task"):
        run_export(spark, "standard", broken_sources, output)
    assert_same_rows(written_records(spark, output), district.records())


def test_task_retries_do_not_lose_or_duplicate_records(spark, output):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    sources = district.tables(spark)
    for role in ("student_demographic", "class_info"):
        sources[role] = (
            sources[role]
            .coalesce(1)
            .mapInArrow(fail_first_attempt, sources[role].schema)
        )
    assert list(run_export(spark, "standard", sources, output).row_counts.values()) == [
        6,
        4,
        3,
        5,
        13,
    ]
    assert_same_rows(written_records(spark, output), district.records())


@pytest.mark.parametrize(
    "replaced",
    [
        {"class_info": None},
        {"course_info": header_only("course_info")},
        {"class_info": "Master Timetable ID,Course Code\nM1,ART9\nM2,ART10"},
    ],
)
def test_no_blends_without_meetings_courses_or_teachers(spark, replaced):
    classes_df = make_roster(spark, **replaced).classes.where(
        "class_kind != 'homeroom'"
    )
    assert_same_rows(
        classes_df.select("class_id"), [(f"M{number}_2025",) for number in (1, 2, 3, 4)]
    )


def test_section_is_assigned_to_blend_with_lexicographically_greatest_key(spark):
    meetings = "Teacher ID,Master Timetable ID,Course Code,Period\nT3,M1,,9\nT3,M2,,9\nT3,M1,,10\nT3,M2,,10"
    roster = make_roster(spark, class_info=meetings)
    assert rows(
        roster.classes.where("class_kind = 'blend'").select("class_id", "class_name")
    ) == [("BLENDED_T3_9_2025", "Unknown Course (09/10) 2025")]
    assert ("BLENDED_T3_10_2025", "T3", "teacher", None) in rows(roster.enrollments)


def test_long_blend_name_is_truncated_to_first_titles(spark):
    titles = [" ", *(chr(0x4E00 + offset) for offset in range(80))]
    courses = "School Number,Course Code,Title\n" + "\n".join(
        f"20,C{i},{title}" for i, title in enumerate(titles)
    )
    meetings = "Teacher ID,Master Timetable ID,Course Code\n" + "\n".join(
        f"T3,M{i % 2 + 1},C{i}" for i in range(81)
    )
    full_name = " / ".join(titles).strip()
    names_df = (
        make_roster(spark, course_info=courses, class_info=meetings)
        .blends.classes()
        .select("class_name")
    )
    assert rows(names_df) == [(full_name[:97].rpartition(" ")[0] + "...",)]


def test_blends_have_no_teachers_when_only_homeroom_grades_are_scheduled(spark):
    schedule = "School Year,Grade,Master Timetable ID\n2025,1,M1\n2025,2,M2"
    roster = make_roster(spark, student_schedule=schedule)
    assert roster.blends.classes().count() == 1
    assert roster.enrollments.where(col("class_id").startswith("BLENDED")).isEmpty()


def test_profile_overrides_class_name_parts_and_dates(spark):
    fields = {
        "Name": {
            "teacher_last_name": "Teacher ID",
            "course_title": "District Course Code",
            "section_letter": "none",
        },
        "Start Date": {"value": "2025-09-02"},
        "End Date": {"value": "ignored", "use_academic_year": True},
        "Room": "room",
    }
    classes = rows(
        make_roster(spark, {"mappings": {"Classes": {"field_map": fields}}}).output(
            "Classes"
        )
    )
    assert (
        "M3_2025",
        "T4 MA10 2025",
        "10",
        "20",
        "2025-09-02",
        "2026-07-25",
        None,
    ) in classes
    assert "T3 Art 10 / Art 9 (09/10) 2025" in [name for _, name, *_ in classes]


def test_profile_can_add_grade_aliases(spark):
    roster = make_roster(spark, {"global_config": {"grade_codes": {"kg": "KG"}}})
    assert rows(roster.students.where("user_id = '1006'").select("grade")) == [("KG",)]
    assert rows(roster.enrollments.where("user_id = '1006'").select("class_id")) == [
        ("20_UnassignedHomeroom_2025",)
    ]


@pytest.mark.parametrize(
    ("schedule", "courses", "as_of", "expected"),
    [
        (",\n2024/2025,\n2025/2026,", "2030,", "2026-01-01", (2024, "schedule")),
        ("24/25,\n2025/2026,", "2030,", "2026-01-01", (2030, "schedule")),
        ("24/25,", ",", "2026-07-31", (2025, "clock")),
        ("", "", "2026-08-01", (2026, "clock")),
    ],
)
def test_school_year_tries_sources_in_order_then_falls_back_to_as_of_date(
    spark, schedule, courses, as_of, expected
):
    profile = parse_profile(
        "own",
        {"global_config": {"school_year_sources": ["schedule.txt", "courses.txt"]}},
    )
    csv_by_role = {"student_schedule": schedule, "course_info": courses}
    tables = {
        role: extract(spark, f"School Year,Other\n{text}")
        for role, text in csv_by_role.items()
    }
    delivery = Delivery.from_frames(
        spark, tables, profile, as_of=datetime.date.fromisoformat(as_of)
    )
    assert rows(delivery.school_year().select("school_year", "year_source")) == [
        expected
    ]


def test_reexporting_one_school_overwrites_only_its_partition(spark, output):
    roster = make_roster(spark)
    write_by_school(roster, output)
    assert_same_rows(
        build_school_manifest(spark, output, roster.delivery.profile),
        [("10", 3, 2, 2), ("20", 5, 3, 3)],
    )

    write_by_school(
        make_roster(spark, class_info=None, student_demographic=None),
        output,
        schools=["20"],
    )
    assert_same_rows(
        build_school_manifest(spark, output, roster.delivery.profile),
        [("10", 3, 2, 2), ("20", 5, 3, 4)],
    )
