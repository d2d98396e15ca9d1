"""Alternative Enrollments exports: partitioned by school, or filtered to active enrollments."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit

from rosterspark.functions.people import CURRENT_STATUSES, STUDENT, TEACHER
from rosterspark.operators.joins import lookup
from rosterspark.plans.roster import Roster, column_name
from rosterspark.profiles import ENROLLMENTS, Profile
from rosterspark.sources.csv_output import safe_folder_name, read_csv, write_csv


def write_by_school(
    roster: Roster, output_path: str, schools: Collection[str] | None = None
) -> int:
    """Write Enrollments to ``<output_path>/school=<ID>/``, for all schools or for ``schools`` only.

    Only the partitions being written are overwritten. Rebalancing produces one file for a small school
    and splits a large school across several tasks.
    """
    df = roster.output(ENROLLMENTS)
    if schools is not None:
        df = df.filter(col("School ID").isin(*schools))
    df = df.withColumn("school", safe_folder_name("School ID")).hint(
        "rebalance", "school"
    )
    return write_csv(df, output_path, school=col("school"))


def build_school_manifest(
    spark: SparkSession, output_path: str, profile: Profile
) -> DataFrame:
    """Summarize the written school partitions as ``school_id, student_rows, teacher_rows, class_count``."""
    columns = [column_name(header) for header in profile.entity(ENROLLMENTS).fields]
    role = col("user_role")
    return (
        read_csv(spark, output_path, columns)
        .groupBy("school_id")
        .agg(
            count_if(role == STUDENT).alias("student_rows"),
            count_if(role == TEACHER).alias("teacher_rows"),
            count_distinct("class_id").alias("class_count"),
        )
    )


def get_active_enrollments(roster: Roster) -> DataFrame:
    """Return the enrollments of current students, and of known staff in classes with at least one current student."""
    current_students_df = roster.students.filter(
        col("enroll_status").isin(*CURRENT_STATUSES)
    )
    users_df = current_students_df.select(
        "user_id", lit(STUDENT).alias("user_role")
    ).union(roster.inputs.staff.select("teacher_id", lit(TEACHER)))
    matched_df = lookup(
        roster.enrollments, users_df.distinct(), ["user_id", "user_role"], "semi"
    )
    matched_df = roster.scratch.table("known-enrollments", matched_df)

    students_df, teachers_df = (
        matched_df.filter(col("user_role") == role) for role in (STUDENT, TEACHER)
    )
    return students_df.union(
        lookup(
            teachers_df, students_df.select("class_id").distinct(), ["class_id"], "semi"
        )
    )
