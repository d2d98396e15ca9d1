"""Impute a grade for students who would otherwise be exported as ungraded.

The model is naive Bayes over four features: birth year, school, homeroom and courses. It has one row per
feature value and grows with the number of schools, so it is kept as a DataFrame: trained by aggregation
and applied with a join. A student's own grade text is never used as a feature.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    exp,
    expr,
    get,
    lit,
    nullif,
    when,
    year,
    zip_with,
)

from rosterspark.functions.dates import birth_date
from rosterspark.functions.grades import UNGRADED
from rosterspark.functions.text import clean, is_present
from rosterspark.models.holdout import is_held_out
from rosterspark.operators.first_rows import keep_first
from rosterspark.operators.joins import lookup
from rosterspark.operators.sizing import estimate_task_count
from rosterspark.plans.roster import Roster

# A student's courses are highly correlated, so each is down-weighted relative to the other features.
COURSE_WEIGHT = 0.35

# Additive smoothing: the pseudo-count added to each feature value, distributed according to the grade priors.
SMOOTHING = 1.0


def suggest_grades(roster: Roster) -> DataFrame:
    """Return ``student_number, known_grade, held_out, predicted_grade, confidence`` for every student.

    ``predicted_grade`` and ``confidence`` are null only if the training set is empty.
    """
    students = roster.scratch.table("students", _label_students(roster))
    known_grades = students.select("student_number", "known_grade", "held_out")
    priors = _compute_grade_priors(students)
    if not priors:
        return known_grades.selectExpr(
            "*", "string(NULL) AS predicted_grade", "double(NULL) AS confidence"
        )

    features, row_count = roster.scratch.counted_table(
        "clues", _extract_features(students, roster.inputs.schedule)
    )
    feature_lifts = lookup(
        features, _fit_log_lifts(features, priors), ["kind", "clue"], "inner"
    )
    # The join spreads a student's features across partitions. Repartition first, because partial aggregation
    # would otherwise hold a buffer for nearly every input row.
    feature_lifts = feature_lifts.repartition(
        estimate_task_count(features.sparkSession, row_count), "student_number"
    )
    lift_sums = array(*(F.sum(f"lift_{idx}") for idx in range(len(priors))))
    student_lifts = feature_lifts.groupBy("student_number").agg(
        lift_sums.alias("lifts")
    )

    log_priors = lit([math.log(prior) for prior in priors.values()])
    scores = coalesce(
        zip_with("lifts", log_priors, lambda lift, log_prior: lift + log_prior),
        log_priors,
    )
    scored = known_grades.join(student_lifts, "student_number", "left").withColumn(
        "scores", scores
    )
    return scored.select(*known_grades.columns, *_prediction_columns(list(priors)))


def _compute_grade_priors(students: DataFrame) -> dict[str, float]:
    """Return each grade's share of the training set. Safe to collect: there are at most about 20 grade codes."""
    counts = dict(
        students.filter("label IS NOT NULL").groupBy("label").count().collect()
    )
    return {grade: counts[grade] / sum(counts.values()) for grade in sorted(counts)}


def _label_students(roster: Roster) -> DataFrame:
    """Return the first row per student number with its training ``label``, which is null if held out or ungraded."""
    students_with_id = roster.students.filter(is_present("user_id"))
    deduplicated = keep_first(
        students_with_id,
        ["user_id"],
        ["grade", "date_of_birth", "school_code", "homeroom"],
    )
    held_out = is_held_out("user_id")
    school = clean("school_code")
    return deduplicated.select(
        col("user_id").alias("student_number"),
        col("grade").alias("known_grade"),
        held_out.alias("held_out"),
        when(~held_out, nullif("grade", lit(UNGRADED))).alias("label"),
        year(birth_date("date_of_birth")).cast("string").alias("birth_year"),
        school.alias("school"),
        concat(school, lit("\t"), clean("homeroom")).alias("homeroom"),
    )


def _extract_features(students: DataFrame, schedule: DataFrame) -> DataFrame:
    demographics = students.unpivot(
        ["student_number", "label"],
        ["birth_year", "school", "homeroom"],
        "kind",
        "clue",
    )
    courses = schedule.select(
        col("student_id").alias("student_number"), clean("course_code").alias("clue")
    )
    # Repartition before distinct(): duplicates are rare, so map-side deduplication would buffer nearly every row.
    courses = courses.dropna().repartition(
        estimate_task_count(schedule.sparkSession, schedule.count()), *courses.columns
    )
    labelled = lookup(
        courses.distinct(),
        students.select("student_number", "label"),
        ["student_number"],
        "inner",
    )
    return demographics.unionByName(labelled.withColumn("kind", lit("course"))).filter(
        "clue IS NOT NULL"
    )


def _fit_log_lifts(features: DataFrame, priors: Mapping[str, float]) -> DataFrame:
    """Compute ``lift_<n>`` for each feature value: the weighted log lift of the n-th grade over its prior."""
    label_index = array_position(lit(list(priors)), col("label")) - 1
    labelled = features.filter("label IS NOT NULL").withColumn("place", label_index)
    weight = f"if(kind = 'course', {COURSE_WEIGHT}D, 1D)"
    lift_exprs = (
        f"{weight} * ln((count_if(place = {idx}) / {prior}D + {SMOOTHING}D) / (count(*) + {SMOOTHING}D)) AS lift_{idx}"
        for idx, prior in enumerate(priors.values())
    )
    return labelled.groupBy("kind", "clue").agg(*map(expr, lift_exprs))


def _prediction_columns(grades: list[str]) -> list[Column]:
    """Return columns for the grade with the highest log score in ``scores`` and its softmax probability."""
    max_score = array_max("scores")
    grade = get(lit(grades), array_position("scores", max_score) - 1)
    sum_exp = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    return [grade.alias("predicted_grade"), (1 / sum_exp).alias("confidence")]
