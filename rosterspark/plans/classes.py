"""Build classes: homerooms for the lower grades, and timetable sections and blends for the rest.

Each builder returns the delivery keys, followed by ``class_id, class_name, grade, school_id, class_kind`` and the
``row_no`` of the class's first row. Rows are deduplicated to one per class before enrichment and naming.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nvl2

from rosterspark.functions.classes import homeroom_id, homeroom_name, section_name
from rosterspark.functions.text import truncate_text
from rosterspark.operators.first_rows import (
    distinct_with_first_row_no,
    keep_first,
    union_with_priority,
)
from rosterspark.operators.joins import lookup
from rosterspark.plans.blends import Blends
from rosterspark.plans.inputs import ClassInputs

HOMEROOM = "homeroom"
SECTION = "section"
BLEND = "blend"

CLASS_VALUES = ("class_name", "grade", "school_id")
_CLASS_ATTRIBUTES = (*CLASS_VALUES, "class_kind", "row_no")

# Columns that a subject class takes from its first schedule row.
_OFFERING_COLUMNS = (
    "school_id",
    "course_code",
    "teacher_id",
    "section_letter",
    "own_teacher",
    "own_title",
    "class_grade",
    "class_school_id",
)


def homeroom_rows(inputs: ClassInputs) -> DataFrame:
    """Return the demographic rows in homeroom grades, each with its homeroom's ``class_id``.

    The ID is derived from the row itself, so assigning students to homerooms needs no join.
    """
    class_id = homeroom_id("school_id", "homeroom", inputs.year)
    return inputs.students.filter("by_homeroom").withColumn("class_id", class_id)


def filter_subject_rows(inputs: ClassInputs) -> DataFrame:
    """Return the schedule rows that produce subject classes: those with a section, outside the homeroom grades."""
    return inputs.schedule.filter("NOT by_homeroom AND section_id IS NOT NULL")


def build_homeroom_classes(inputs: ClassInputs) -> DataFrame:
    """Build one class per school and homeroom, using the grade and teacher of its first student."""
    class_keys = inputs.per("class_id")
    classes = keep_first(
        homeroom_rows(inputs),
        class_keys,
        ["homeroom", "teacher_name", "grade", "school_id", "row_no"],
    )
    derived_cols = {
        "class_name": homeroom_name("homeroom", "teacher_name", inputs.year),
        "class_kind": lit(HOMEROOM),
    }
    return classes.withColumns(derived_cols).select(*class_keys, *_CLASS_ATTRIBUTES)


def build_subject_classes(blends: Blends) -> DataFrame:
    """Build one class per section or blend scheduled outside the homeroom grades. Blends have an empty grade."""
    inputs = blends.inputs
    course_keys = inputs.per("school_id", "course_code")
    teacher_keys = inputs.per("teacher_id")
    class_keys = inputs.per("class_id")

    offerings = distinct_with_first_row_no(
        filter_subject_rows(inputs), inputs.per("section_id", *_OFFERING_COLUMNS)
    )
    classes = keep_first(
        blends.place(offerings), class_keys, [*_OFFERING_COLUMNS, "row_no"]
    )
    classes = lookup(
        classes, keep_first(inputs.courses, course_keys, ["title"]), course_keys
    )
    classes = lookup(
        classes, keep_first(inputs.staff, teacher_keys, ["last_name"]), teacher_keys
    )
    classes = classes.join(
        blends.classes().selectExpr(*class_keys, "class_name AS blend_name"),
        class_keys,
        "left",
    )

    unblended_name = section_name(
        coalesce("own_teacher", "last_name"),
        coalesce("own_title", "title"),
        "section_letter",
        inputs.year,
    )
    derived_cols = {
        "class_name": coalesce("blend_name", truncate_text("own_name")),
        "grade": nvl2("blend_name", lit(""), "class_grade"),
        "school_id": col("class_school_id"),
        "class_kind": nvl2("blend_name", lit(BLEND), lit(SECTION)),
    }
    return (
        classes.withColumn("own_name", unblended_name)
        .withColumns(derived_cols)
        .select(*class_keys, *_CLASS_ATTRIBUTES)
    )


def all_classes(blends: Blends) -> DataFrame:
    """Union homeroom and subject classes and deduplicate by ID, with homerooms taking precedence.

    Returns no classes if there is no schedule.
    """
    inputs = blends.inputs
    combined = union_with_priority(
        [
            inputs.if_scheduled(build_homeroom_classes(inputs)),
            build_subject_classes(blends),
        ]
    )
    return keep_first(combined, inputs.per("class_id"), _CLASS_ATTRIBUTES, ["priority"])
