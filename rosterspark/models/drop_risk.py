"""Predict the probability that a scheduled seat is dropped, using logistic regression.

All features are categorical and none identifies a school or a person, so there are far fewer distinct
feature combinations than seats. The model is trained on these combinations, weighted by seat count,
so training iterations never scan the schedule.
"""

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expr,
    from_json,
    get,
    lit,
    regexp_extract,
    unwrap_udt,
    when,
    zip_with,
)

from rosterspark.changes.schedule import DROP, SEAT_KEY, filter_valid_seats
from rosterspark.functions.grades import grade_code
from rosterspark.functions.text import folded, is_present
from rosterspark.models.holdout import is_held_out
from rosterspark.operators.first_rows import keep_first, union_by_name
from rosterspark.operators.joins import lookup
from rosterspark.scratch import Scratch

FEATURES = (
    "subject",
    "grade",
    "level_gap",
    "status",
    "withdrawing",
    "section_size",
    "course_load",
)

NUM_HASHED_FEATURES = 1 << 14
MAX_ITERATIONS = 40
# L2 penalty, expressed as the precision of a Gaussian prior on each weight. Its effect shrinks with more training data.
PRIOR_PRECISION = 4.0


def predict_drop_risk(
    schedule: DataFrame, demographics: DataFrame, changes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``student_id, section_id, dropped, held_out, risk`` for every seat in the schedule."""
    seats = scratch.table("seats", _label_seats(schedule, changes))
    seats = scratch.table("seat-features", _with_features(seats, demographics))
    label_counts = seats.groupBy(*FEATURES).agg(
        expr("count_if(NOT held_out AND dropped) AS drops"),
        expr("count_if(NOT held_out AND NOT dropped) AS stays"),
    )
    risks = _fit_and_score(scratch.table("cells", label_counts))
    return lookup(seats, risks, FEATURES, nulls_match=True).select(
        *SEAT_KEY, "dropped", "held_out", "risk"
    )


def _label_seats(schedule: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each seat with the grade and course from its first row, labelled by whether it was ever ``dropped``."""
    scheduled = filter_valid_seats(schedule).select(
        *SEAT_KEY, "row_no", "grade", "district_course_code"
    )
    drops = filter_valid_seats(changes.filter(col("change_type") == DROP)).select(
        *SEAT_KEY, "change_id"
    )
    return (
        union_by_name([scheduled, drops])
        .groupBy(*SEAT_KEY)
        .agg(
            expr(
                "min_by(struct(grade, district_course_code AS course), row_no) AS first"
            ),
            expr("count(change_id) > 0 AS dropped"),
        )
        .filter("first IS NOT NULL")
        .select(*SEAT_KEY, "first.*", "dropped")
    )


def _with_features(seats: DataFrame, demographics: DataFrame) -> DataFrame:
    statuses = keep_first(
        demographics, ["student_number"], ["enrolment_status", "withdraw_date"]
    ).select(
        col("student_number").alias("student_id"),
        folded("enrolment_status").alias("status"),
        is_present("withdraw_date").alias("withdrawing"),
    )
    loads = seats.groupBy("student_id").agg(
        expr("floor(6 * log2(count(*))) AS course_load")
    )
    sizes = seats.groupBy("section_id").agg(
        expr("floor(log2(count(*))) AS section_size")
    )
    enriched = lookup(
        lookup(seats, sizes, ["section_id"]),
        loads.join(statuses, "student_id", "left"),
        ["student_id"],
    )

    # A course code is an alphabetic subject prefix followed by the course's target grade level.
    course_level = regexp_extract("course", r"\A\D+(\d\d)\D*\z", 1).try_cast("int")
    return (
        enriched.withColumn("grade", grade_code("grade"))
        .withColumns(
            {
                "subject": regexp_extract("course", r"\p{L}+", 0),
                "level_gap": course_level
                - when(col("grade").rlike(r"\A\d+\z"), col("grade").cast("int")),
                "held_out": is_held_out("student_id"),
            }
        )
        .select(*SEAT_KEY, "dropped", "held_out", *FEATURES)
    )


def _fit_and_score(label_counts: DataFrame) -> DataFrame:
    """Fit the model and return the ``risk`` for each feature combination.

    Falls back to the smoothed overall drop rate if either class is missing from the training data.
    """
    drops, stays = label_counts.selectExpr(
        "zeroifnull(sum(drops))", "zeroifnull(sum(stays))"
    ).first()
    if not drops or not stays:
        return label_counts.select(
            *FEATURES, lit((drops + 1) / (drops + stays + 2)).alias("risk")
        )

    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(FEATURES),
        categoricalCols=list(FEATURES),
        outputCol="features",
    )
    hashed = hasher.transform(label_counts)
    train_df = hashed.selectExpr(
        "features", "stack(2, 1D, drops, 0D, stays) AS (label, seats)"
    ).filter("seats > 0")
    estimator = LogisticRegression(
        weightCol="seats",
        regParam=PRIOR_PRECISION / (drops + stays),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    return hashed.select(
        *FEATURES,
        _predict_probability(estimator.fit(train_df), "features").alias("risk")
    )


def _predict_probability(model: LogisticRegressionModel, features_col: str) -> Column:
    """Build a column expression that computes the predicted probability from sparse feature vectors.

    Avoids ``model.transform``, which would send the training summary to the executors. The summary references
    the SparkSession, which is not serialisable once it has been used with an ``Observation``.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = unwrap_udt(features_col)
    terms = zip_with(
        vector["indices"],
        vector["values"],
        lambda idx, value: get(weights, idx) * value,
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(model.intercept), lambda acc, term: acc + term))
    )
