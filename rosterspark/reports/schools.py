"""School-level reports on headcounts, transfers and course selections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
)

from rosterspark.functions.people import ACTIVE, INACTIVE, PRE_REGISTERED
from rosterspark.functions.text import clean, if_present, is_present
from rosterspark.operators.first_rows import union_by_name
from rosterspark.operators.joins import lookup
from rosterspark.operators.overlaps import count_cooccurrences
from rosterspark.plans.roster import Roster

NUM_TOP_FEEDERS = 3

# HLL sketches with 2^14 buckets have a standard error of about 0.8%.
USER_SKETCH_BITS = 14

_STATUS_COUNTS = {
    "active_count": ACTIVE,
    "prereg_count": PRE_REGISTERED,
    "inactive_count": INACTIVE,
}


def compute_headcounts(roster: Roster) -> DataFrame:
    """Count distinct students by status at four levels: school and grade, school, grade, and overall.

    Students are pre-aggregated to one row each per group, so the grand total costs no more than the other levels.
    """
    students_by_level = roster.students.filter(is_present("user_id")).selectExpr(
        "user_id",
        "enroll_status",
        """stack(4, 'school_grade', school_code, grade, 'school', school_code, NULL, 'grade', NULL, grade,
            'all', NULL, NULL) AS (total_level, school_code, grade)""",
    )
    group_cols = ["total_level", "school_code", "grade"]
    students = students_by_level.groupBy(*group_cols, "user_id").agg(
        *(
            bool_or(col("enroll_status") == status).alias(name)
            for name, status in _STATUS_COUNTS.items()
        )
    )
    grand_total_row = roster.delivery.spark.sql("SELECT 'all' AS total_level")
    return (
        union_by_name([students, grand_total_row])
        .groupBy(group_cols)
        .agg(
            *(count_if(name).alias(name) for name in _STATUS_COUNTS),
            count("user_id").alias("student_count"),
        )
    )


def find_top_feeders(roster: Roster, top_n: int = NUM_TOP_FEEDERS) -> DataFrame:
    """Return each school's ``top_n`` feeder schools, with their rank and ``share`` of its incoming transfers."""
    transfers = roster.students.filter(is_present("user_id")).select(
        "user_id",
        clean("school_code").alias("school_number"),
        clean("prereg_school_code").alias("feeder"),
    )
    flows = (
        transfers.filter("school_number != feeder")
        .distinct()
        .groupBy("school_number", "feeder")
        .count()
    )
    totals = flows.groupBy("school_number").agg(F.sum("count").alias("total"))
    rank_window = Window.partitionBy("school_number").orderBy(desc("count"), "feeder")
    top_feeders = flows.withColumn(
        "feeder_rank", row_number().over(rank_window)
    ).filter(col("feeder_rank") <= top_n)
    return top_feeders.join(totals, "school_number").selectExpr(
        "school_number",
        "feeder_rank",
        "feeder AS previous_school_number",
        "count AS student_count",
        "count / total AS share",
    )


def course_pairs(roster: Roster) -> DataFrame:
    """Count the students shared by each course pair in a school. ``overlap`` is their share of the smaller course."""
    is_selection = (
        ~col("by_homeroom")
        & is_present("school_id")
        & is_present("student_id")
        & is_present("course_code")
    )
    selections = roster.inputs.schedule.filter(is_selection)
    cooccurrences = count_cooccurrences(
        selections, ["school_id"], "student_id", "course_code", roster.scratch
    )
    cooccurrences = cooccurrences.toDF(
        "school_number", "course_a", "course_b", "student_count"
    )
    cooccurrences = roster.scratch.table("course-pairs", cooccurrences)

    pairs = cooccurrences.filter("course_a != course_b")
    self_pairs = cooccurrences.filter("course_a = course_b")
    for course_col in ("course_a", "course_b"):
        course_sizes = self_pairs.selectExpr(
            "school_number", course_col, f"student_count AS {course_col}_size"
        )
        pairs = lookup(pairs, course_sizes, ["school_number", course_col])
    return pairs.selectExpr(
        *cooccurrences.columns,
        "student_count / least(course_a_size, course_b_size) AS overlap",
    )


def estimate_scheduled_users(roster: Roster) -> DataFrame:
    """Estimate the distinct students, teachers and sections in the schedule, per school and overall.

    The schedule is scanned once to build per-school HyperLogLog sketches, which are merged for the overall estimates.
    """
    id_cols = {
        "student": if_present("student_id"),
        "teacher": col("teacher_id"),
        "section": col("section_id"),
    }
    sketches = roster.inputs.schedule.groupBy("school_id").agg(
        *(
            hll_sketch_agg(id_col, USER_SKETCH_BITS).alias(name)
            for name, id_col in id_cols.items()
        )
    )
    sketches_by_level = sketches.selectExpr(
        "stack(2, 'school', school_id, 'all', NULL) AS (total_level, school_number)",
        *id_cols,
    )
    return (
        union_by_name(
            [
                sketches_by_level,
                roster.delivery.spark.sql("SELECT 'all' AS total_level"),
            ]
        )
        .groupBy("total_level", "school_number")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name, True)).alias(f"{name}_estimate")
                for name in id_cols
            )
        )
    )
