"""Data quality checks for the raw extracts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, get, lit, posexplode

from rosterspark.functions.grades import grade_code
from rosterspark.functions.text import clean, folded, if_present, is_present, strip
from rosterspark.operators.first_rows import union_by_name
from rosterspark.profiles import Profile
from rosterspark.sources.tables import COURSES, DEMOGRAPHICS, STAFF_INFO, STAFF_ROSTER

KEYED_TABLES = (DEMOGRAPHICS, STAFF_INFO, STAFF_ROSTER, COURSES)


def count_grade_spellings(
    tables: Mapping[str, DataFrame], profile: Profile
) -> DataFrame:
    """Return ``source_table, raw_grade, grade, is_homeroom, row_count`` for each distinct raw grade per table."""
    raw_grades_df = union_by_name(
        df.select(
            lit(table_name).alias("source_table"), col("grade").alias("raw_grade")
        )
        for table_name, df in tables.items()
    )
    return (
        raw_grades_df.groupBy("source_table", "raw_grade")
        .count()
        .withColumn("grade", grade_code("raw_grade", profile.grade_codes))
        .withColumn("is_homeroom", col("grade").isin(*profile.homeroom_grades))
        .selectExpr(
            "source_table", "raw_grade", "grade", "is_homeroom", "count AS row_count"
        )
    )


def find_key_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate keys in :data:`KEYED_TABLES`, using the same key normalization as the export.

    A ``version_count`` of 1 means exact duplicates; above that, the export keeps one version and drops the rest.
    """
    null_school = lit(None).cast("string")
    courses_df = tables[COURSES].filter(is_present("school_number"))
    return union_by_name(
        [
            _find_duplicate_keys(
                DEMOGRAPHICS,
                tables[DEMOGRAPHICS],
                if_present("student_number"),
                null_school,
            ),
            _find_duplicate_keys(
                STAFF_INFO, tables[STAFF_INFO], clean("teacher_id"), null_school
            ),
            _find_duplicate_keys(
                STAFF_ROSTER,
                tables[STAFF_ROSTER],
                if_present("teacher_id"),
                null_school,
            ),
            _find_duplicate_keys(
                COURSES, courses_df, if_present("course_code"), col("school_number")
            ),
        ]
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every string column: null, blank, padded and distinct value counts, and maximum length."""
    return union_by_name(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def find_login_collisions(demographics_df: DataFrame, staff_df: DataFrame) -> DataFrame:
    """Return ``email, student_count, staff_count`` for each login email shared by two or more accounts."""
    accounts_df = union_by_name(
        [
            demographics_df.select(
                folded("student_email_address").alias("email"),
                if_present("student_number").alias("student"),
            ),
            staff_df.select(
                folded("email_address").alias("email"),
                clean("teacher_id").alias("staff"),
            ),
        ]
    )
    return (
        accounts_df.filter("email IS NOT NULL")
        .distinct()
        .groupBy("email")
        .agg(
            count("student").alias("student_count"), count("staff").alias("staff_count")
        )
        .filter("student_count + staff_count >= 2")
    )


def _find_duplicate_keys(
    table_name: str, df: DataFrame, key: Column, school: Column
) -> DataFrame:
    versions_df = df.groupBy(
        [column for column in df.columns if column != "row_no"]
    ).agg(expr("count(*) AS copies"), expr("min(row_no) AS row_no"))
    return (
        versions_df.groupBy(
            lit(table_name).alias("source_table"),
            key.alias("key_value"),
            school.alias("school_number"),
        )
        .agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS version_count"),
            expr("min(row_no) AS first_row_no"),
        )
        .filter("key_value IS NOT NULL AND row_count >= 2")
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Profile string columns in one scan, counting values first so only distinct values are trimmed and measured."""
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    unpivoted_df = df.select(
        posexplode(array(*string_columns)).alias("place", "value"),
        lit(1).alias("copies"),
    )
    # Add a zero-count row per column so that an empty table still appears in the results.
    placeholders_df = df.sparkSession.range(0, len(string_columns), 1, 1).selectExpr(
        "CAST(id AS int) AS place", "0 AS copies"
    )
    value_counts_df = (
        union_by_name([unpivoted_df, placeholders_df])
        .groupBy("place", "value")
        .agg(expr("sum(copies) AS copies"))
    )
    stats_df = (
        value_counts_df.withColumn("trimmed", strip("value"))
        .groupBy("place")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
            expr("sum(if(trimmed = '', copies, 0)) AS blank_count"),
            expr("sum(if(trimmed NOT IN ('', value), copies, 0)) AS padded_count"),
            expr("count(value) AS distinct_count"),
            expr("zeroifnull(max(length(value))) AS max_length"),
        )
    )
    label_columns = lit(table_name).alias("source_table"), get(
        lit(string_columns), "place"
    ).alias("column_name")
    return stats_df.select(*label_columns, "*").drop("place")
