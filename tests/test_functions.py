import datetime
import itertools
import random
import sys

import pytest
from pyspark.sql.functions import arrays_overlap, col, lit, split

from rosterspark.functions import classes, dates, people, text
from rosterspark.functions.grades import GRADE_CODES, grade_code
from rosterspark.functions.spelling import LONG_TEXT_THRESHOLD, edit_signatures
from rosterspark.functions.templates import render_template
from tests.support import evaluate


@pytest.fixture
def check(spark):
    def assert_cases(function, cases):
        assert dict(zip(cases, evaluate(spark, function, cases), strict=True)) == cases

    return assert_cases


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == spaces - set(separators)


def test_trimming_and_blanks(check):
    padded = f"{text.WHITE_SPACE}a \xa0b{text.WHITE_SPACE}"
    check(
        text.strip,
        {
            padded: "a \xa0b",
            "\ta\r\n": "a",
            "\u200ba\x1f": "\u200ba\x1f",
            "é": "é",
            " ": "",
            None: None,
        },
    )
    check(text.clean, {" a ": "a", "a\xa0": "a", "\u3000": None, "": None, None: None})
    check(text.if_present, {" a ": " a ", "\xa0": None, "": None, None: None})
    check(text.folded, {" İSMAIL ": "i̇smail", "\t": None})


def test_truncate_text_breaks_at_last_space(check):
    check(
        lambda name: text.truncate_text(name, 10),
        {
            "abcdefghij": "abcdefghij",
            "abcdefghijk": "abcdefg...",
            "abc def ghij": "abc...",
            "abcdefg hijk": "abcdefg...",
            " bcdefghijk": "...",
            "a b\ncd\nefghi": "a...",
            "ab\xa0cdefghijk": "ab\xa0cdef...",
            "🌱" * 11: "🌱" * 7 + "...",
            None: None,
        },
    )


def test_to_number_falls_back_to_default(check):
    check(
        lambda value: text.to_number(value, default=-9.0),
        {" 2.5\xa0": 2.5, "+4": 4, ".5": 0.5, "4.": 4, "1e3": 1000, "-1E-1": -0.1}
        | dict.fromkeys(["2,5", "4 cr", "1d", "1f", "0x1p3", ".", "e1", "", None], -9),
    )


def test_grade_codes(check):
    check(
        grade_code,
        {f" {alias.lower()}\xa0": code for alias, code in GRADE_CODES.items()},
    )
    check(grade_code, {"K": "KG", "7": "07", "07": "07", "13": "13", "other": "Other"})
    check(
        grade_code,
        dict.fromkeys(
            ["KG", "PK", "IT", "PR", "PS", "8.0", "14", "0", "010", "", None], "UG"
        ),
    )
    check(
        lambda grade: grade_code(grade, {"O'LEVEL\\": "11"}),
        {"o'level\\": "11", "11": "UG"},
    )


def test_roles_and_statuses(check):
    check(
        people.staff_role,
        {"Y": "teacher", " y ": "teacher"}
        | dict.fromkeys(["Yes", "N", None], "administrator"),
    )
    check(
        people.enroll_status,
        {
            " PreReg ": "PreReg",
            "Active": "Active",
            "active": "Inactive",
            None: "Inactive",
        },
    )
    check(
        people.status_from_withdrawal,
        {" ": "Active", None: "Active", "2099-01-01": "Inactive", "soon": "Inactive"},
    )
    check(
        people.user_role,
        {("T1", "1"): "teacher", (" ", "1"): "student", (None, "\t"): "unknown"},
    )
    check(
        people.user_id,
        {(" T1", "1"): " T1", (" ", "1 "): "1 ", (None, None): "UNKNOWN_ID"},
    )


def test_email_addresses(check):
    check(
        people.mailbox, {" Jo@Example.org\t": "jo@example.org", "n/a": None, None: None}
    )
    check(
        people.email_domain,
        {"a@b@ Example.ORG ": "example.org", "a@": "", "none": None},
    )


def test_class_ids_and_names(check):
    year = lit(2025)
    check(
        lambda section: classes.append_year_suffix(section, year),
        {"M1": "M1_2025", None: None},
    )
    check(
        lambda school, room: classes.homeroom_id(school, room, year),
        {("10", " "): "10_ _2025", (None, None): "_UnassignedHomeroom_2025"},
    )
    check(
        lambda room, teacher: classes.homeroom_name(room, teacher, year),
        {
            ("A1 ", " Lee"): "A1  -  Lee (2025)",
            (" ", "\t"): "Unassigned Homeroom (2025)",
        },
    )
    check(
        lambda teacher, title, letter: classes.section_name(
            teacher, title, letter, year
        ),
        {
            (" Lee", "Math ", " A"): "Lee Math (A) 2025",
            ("Nan", " ", None): "Nan Unknown Course 2025",
        },
    )
    check(
        lambda teacher, titles: classes.blend_name(
            teacher, split(titles, ","), lit("09/10"), year
        ),
        {
            (" Lee ", "Art 9,Art 10"): "Lee Art 10 / Art 9 (09/10) 2025",
            (None, " Art"): "Art (09/10) 2025",
        },
    )
    check(
        lambda codes: classes.format_grade_range(split(codes, ",")),
        {"10,09": "09/10", "KG,01": "01/KG"},
    )


def test_school_years(check):
    check(
        dates.stated_year,
        {
            "2026/2027": 2026,
            " 2026": 202,
            "-12 x": -12,
            "26/27": None,
            "20.5": None,
            " ": None,
        },
    )
    check(
        lambda day: dates.to_school_year(day.cast("date")),
        {"2026-07-31": 2025, "2026-08-01": 2026},
    )


def test_birth_dates(check):
    valid = dict.fromkeys(
        ["2012-03-14", " 14-Mar-2012\t", "14-MAR-2012"], datetime.date(2012, 3, 14)
    )
    invalid = [
        "2012-02-30",
        "30-Feb-2012",
        "2012-3-14",
        "2012-03-14 x",
        "14-Foo-2012",
        "14-March-2012",
        "0000-01-01",
    ]
    check(dates.birth_date, valid | dict.fromkeys([*invalid, "2012", None]))


@pytest.mark.parametrize(
    "slot_format", ["", ".1", ".0", "0>10", "_<5", "*^6", "*^7.2", "5", ">4s"]
)
def test_template_placeholders_match_python_formatting(check, slot_format):
    template = f"{{{{<{{name:{slot_format}}}>}}}}"
    expected = {
        value: template.format(name=value) for value in ["A7", "𠮷é {x}", "12345678901"]
    }
    check(
        lambda value: render_template(template, lambda _: value),
        expected | {None: None},
    )


def test_template_pads_numbers_with_zeros_and_rejects_other_formats(check):
    check(lambda value: render_template("{n:05d}", lambda _: value), {"42": "00042"})
    with pytest.raises(ValueError, match="cannot be formatted"):
        render_template("{n:,.2f}", col)


def test_strings_within_edit_distance_two_share_a_signature(spark):
    rng, alphabet = random.Random(3), "abcdefghé𠮷"

    def apply_random_edit(word):
        pos = rng.randrange(len(word) + 1)
        return (
            word[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + word[pos + rng.randrange(2) :]
        )

    lengths = itertools.islice(
        itertools.cycle(
            [1, 2, 6, *range(LONG_TEXT_THRESHOLD - 3, LONG_TEXT_THRESHOLD + 5), 200]
        ),
        1200,
    )
    words = ["".join(rng.choices(alphabet, k=length)) for length in lengths]

    def signatures_overlap(left, right):
        return arrays_overlap(edit_signatures(left, 2), edit_signatures(right, 2))

    assert all(
        evaluate(
            spark,
            signatures_overlap,
            [(word, apply_random_edit(apply_random_edit(word))) for word in words],
        )
    )
    shuffled_pairs = [
        (word, "".join(rng.sample(word, len(word)))) for word in words if len(word) > 6
    ]
    assert (
        sum(evaluate(spark, signatures_overlap, shuffled_pairs))
        < len(shuffled_pairs) / 50
    )
