"""Data quality checks for derived classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    collect_set,
    expr,
    isnotnull,
    min_by,
    sort_array,
    struct,
)

from rosterspark.functions.text import is_present
from rosterspark.operators.first_rows import keep_last
from rosterspark.operators.joins import lookup, salted_join
from rosterspark.plans.classes import homeroom_rows
from rosterspark.plans.inputs import SLOT_HEADERS
from rosterspark.plans.roster import Roster

SLOT_KEYS = ("school_id", *SLOT_HEADERS)


def find_homeroom_conflicts(roster: Roster) -> DataFrame:
    """Find homerooms with conflicting teachers or grades. The export keeps only one of each."""

    def collect_dropped_values(column: str) -> Column:
        first_value = array(min_by(column, "row_no"))
        return sort_array(array_except(collect_set(column), first_value))

    return (
        homeroom_rows(roster.inputs)
        .groupBy("class_id")
        .agg(
            min_by("teacher_id", "row_no").alias("kept_teacher_id"),
            collect_dropped_values("teacher_id").alias("lost_teacher_ids"),
            min_by("grade", "row_no").alias("kept_grade"),
            collect_dropped_values("grade").alias("lost_grades"),
        )
        .filter("size(lost_teacher_ids) + size(lost_grades) > 0")
    )


def find_duplicate_class_names(roster: Roster) -> DataFrame:
    """Return ``school_id, class_name, class_count, class_ids`` for class names duplicated within a school."""
    return (
        roster.classes.filter("school_id IS NOT NULL")
        .groupBy("school_id", "class_name")
        .agg(
            expr("count(*) AS class_count"),
            expr("sort_array(collect_list(class_id)) AS class_ids"),
        )
        .filter("class_count >= 2")
    )


def find_timetable_clashes(roster: Roster) -> DataFrame:
    """Find each student and time slot with two or more ``class_ids``. Sections of the same blend count as one class."""
    meetings_df = roster.inputs.meetings.filter(
        isnotnull("section_id") & is_present("day_code") & is_present("period_code")
    )
    slots_df = roster.blends.place(
        meetings_df.select("section_id", *SLOT_KEYS).distinct()
    ).drop("blend_count")
    slots_df = roster.scratch.table("section-slots", slots_df)
    student_sections_df = roster.inputs.schedule.filter(
        is_present("student_id")
    ).select("student_id", "section_id")
    return (
        _find_clash_candidates(student_sections_df, slots_df)
        .groupBy("student_id", *SLOT_KEYS)
        .agg(expr("sort_array(collect_set(class_id)) AS class_ids"))
        .filter("size(class_ids) >= 2")
        .withColumnRenamed("school_id", "school_number")
    )


def _find_clash_candidates(
    student_sections_df: DataFrame, slots_df: DataFrame
) -> DataFrame:
    """Return the student-slot rows that could clash, avoiding a join explosion on sections with many slots.

    A clash requires two sections, so each student's largest section (by slot count) need not be expanded:
    it is only looked up in the slots occupied by the student's other sections. If one of those also has
    many slots, a salted join spreads them across tasks.
    """
    slot_counts_df = lookup(
        student_sections_df,
        slots_df.groupBy("section_id").count(),
        ["section_id"],
        "inner",
    )
    largest_section_df = keep_last(
        slot_counts_df, ["student_id"], ["section_id"], ["count", "section_id"]
    )
    other_sections_df = lookup(
        student_sections_df, largest_section_df, ["student_id", "section_id"], "anti"
    )
    other_slots_df = salted_join(
        slots_df.withColumn("slot", struct(*SLOT_KEYS)),
        other_sections_df,
        ["section_id"],
        "slot",
    ).drop("slot")
    probe_df = lookup(
        other_slots_df.select("student_id", *SLOT_KEYS),
        largest_section_df,
        ["student_id"],
        "inner",
    )
    return other_slots_df.unionByName(
        lookup(
            probe_df, slots_df, ["section_id", *SLOT_KEYS], "inner", nulls_match=True
        )
    )
