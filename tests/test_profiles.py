import pytest
from pyspark.sql.functions import map_keys, pandas_udf, upper

from rosterspark import Delivery, ProfileError, Roster, load_profile
from rosterspark.profiles import load_example, parse_profile
from tests.support import extract, rows


def build_staff_output(spark, field_map, **transforms):
    profile = parse_profile(
        "own",
        {
            "mappings": {
                "Staff": {"source_files": ["staff.txt"], "field_map": field_map}
            }
        },
    )
    for name, transform in transforms.items():
        profile = profile.with_transform(name, transform)
    staff = extract(spark, " Teacher_ID ,last name\n007,Lee\n,")
    return Roster(Delivery.from_frames(spark, {"staff_info": staff}, profile)).output(
        "Staff"
    )


def test_built_in_profile_names_are_case_insensitive():
    assert load_profile("CUSTOM") == load_profile("custom")


@pytest.mark.parametrize("name", ["legacy", " standard", "absent.yaml"])
def test_rejects_unknown_profiles(name):
    with pytest.raises(ProfileError):
        load_profile(name)


def test_profile_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "North.yaml"
    path.write_text(
        "extends: custom\nmappings: {Classes: {field_map: {End Date: {value: 2026-06-30}}}}"
    )
    profile = load_profile(path)
    assert profile.name == "north"
    assert profile.rule("Classes", "End Date").constant == "2026-06-30"
    assert profile.rule("Classes", "Start Date").constant == "2025-08-25"
    assert list(profile.entity("Students").fields) == list(
        load_profile("standard").entity("Students").fields
    )


def test_rule_comparison_ignores_file_names():
    assert load_profile("alternate").has_rules_of(load_profile("standard"))
    for profile in (
        load_profile("custom"),
        load_example("early_homerooms"),
        load_example("personnel_ids"),
    ):
        assert not profile.has_rules_of(load_profile("standard"))


def test_source_list_formats_are_equivalent():
    files = {
        "student_schedule": "a",
        "course_info": "b",
        "staff_info": "c",
        "student_demographic": "d",
    }
    for listing in (
        files,
        [{"role": role, "file": file} for role, file in files.items()],
        list(files.values()),
    ):
        assert (
            parse_profile(
                "own", {"mappings": {"Classes": {"source_files": listing}}}
            ).class_sources
            == files
        )


@pytest.mark.parametrize(
    "listing",
    ["a.txt", ["a.txt", {"role": "course_info", "file": "b"}], [{"file": "b"}]],
)
def test_rejects_malformed_source_list(listing):
    with pytest.raises(ProfileError, match="list of source files"):
        parse_profile("own", {"mappings": {"Classes": {"source_files": listing}}})


def test_classes_and_enrollments_must_share_source_files():
    with pytest.raises(ProfileError, match="different student_schedule files"):
        parse_profile(
            "own",
            {
                "extends": "standard",
                "mappings": {"Enrollments": {"source_files": ["other.txt"]}},
            },
        )


def test_keys_with_spaces_are_ignored_with_a_warning(caplog):
    profile = parse_profile(
        "own",
        {"mappings": {"Classes": {"field_map": {"Name": {"course title": "Course"}}}}},
    )
    assert profile.rule("Classes", "Name").parts == {}
    assert "course title" in caplog.text


def test_field_map_supports_leading_constant_and_reused_source_column(spark):
    output_df = build_staff_output(
        spark, {"No.": {"value": 1}, "A": "TEACHER ID", "B": {"column": "teacher id"}}
    )
    assert output_df.columns == ["No.", "A", "B"]
    assert rows(output_df) == [("1", "007", "007"), ("1", None, None)]


def test_supports_pandas_udf_as_transform(spark):
    reverse_udf = pandas_udf(lambda names: names.str[::-1], "string")
    output_df = build_staff_output(
        spark,
        {"Code": {"column": "last name", "transform": "backwards"}},
        backwards=reverse_udf,
    )
    assert rows(output_df) == [("eeL",), (None,)]


def test_warns_on_invalid_homeroom_grade_codes(caplog):
    parse_profile("own", {"global_config": {"homeroom_grades": ["KG", 1, "02"]}})
    assert "['1']" in caplog.text


def test_unresolvable_rules_warn_and_produce_empty_columns(spark, caplog):
    field_map = {
        "Absent": {"column": "nickname", "transform": "map_role"},
        "Unknown": {"column": "last name", "transform": "nope"},
        "Unfit": {"column": "last name", "transform": "keys"},
        "Slot": {"format": "{nickname}@example.org"},
        "Loud": {"column": "last name", "transform": "loud"},
    }
    output_df = build_staff_output(spark, field_map, keys=map_keys, loud=upper)
    assert rows(output_df) == [
        (None, None, None, "", "LEE"),
        (None, None, None, "", None),
    ]
    assert [
        message.split()[0] for message in caplog.messages if "left empty" in message
    ] == list(field_map)[:4]
