import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from rosterspark import Delivery, Roster
from rosterspark.models import queries
from rosterspark.models.drop_risk import predict_drop_risk
from rosterspark.models.grades import suggest_grades
from rosterspark.models.holdout import is_held_out
from rosterspark.sources.tables import read_table
from tests.support import assert_same_rows, extract, rows


def get_suggested_grades(spark, **tables):
    return suggest_grades(Roster(Delivery.from_frames(spark, tables)))


def area_under_curve(scores: pd.Series, labels: pd.Series):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_grade_imputation_is_accurate_on_holdout(spark, medium_tables):
    students = queries.grade_imputation(spark, medium_tables).toArrow().to_pandas()
    assert students.student_number.is_unique
    assert students.confidence.between(0, 1).all()
    assert set(students.predicted_grade) <= set(
        students.known_grade[~students.held_out]
    ) - {"UG"}
    holdout = students[students.held_out & (students.known_grade != "UG")]
    assert (holdout.predicted_grade == holdout.known_grade).mean() >= 0.9


def test_holdout_and_schedule_grades_do_not_leak_into_predictions(spark, odd_tables):
    students, schedule = (
        read_table(spark, odd_tables, name)
        for name in ("student_demographic", "student_schedule")
    )
    altered_students = students.withColumn(
        "grade", when(is_held_out("student_number"), "13").otherwise(col("grade"))
    )
    baseline_df = get_suggested_grades(
        spark, student_demographic=students, student_schedule=schedule
    )
    altered_schedule = schedule.withColumn("grade", lit("1"))
    actual_df = get_suggested_grades(
        spark, student_demographic=altered_students, student_schedule=altered_schedule
    )
    assert_same_rows(
        actual_df.drop("known_grade"), baseline_df.drop("known_grade").dropna()
    )


def test_no_grade_is_suggested_without_training_data(spark):
    students = extract(spark, "student_number,grade\n10,8\n11,KG\n ,8")
    expected = [("10", "08", True, None, None), ("11", "UG", False, None, None)]
    assert_same_rows(
        get_suggested_grades(spark, student_demographic=students), expected
    )


def test_drop_risk_meets_auc_and_calibration_targets_on_holdout(spark, medium_tables):
    predictions = queries.section_drop_risk(spark, medium_tables).toArrow().to_pandas()
    assert predictions.risk.between(0, 1).all()
    holdout = predictions[predictions.held_out]
    assert area_under_curve(holdout.risk, holdout.dropped) >= 0.7
    assert holdout.risk.mean() == pytest.approx(holdout.dropped.mean(), abs=0.01)


def test_drop_risk_is_uniformly_low_without_drop_events(
    spark, scratch, odd_tables, empty_tables
):
    schedule = read_table(spark, odd_tables, "student_schedule")
    students, changes = (
        read_table(spark, empty_tables, name)
        for name in ("student_demographic", "schedule_changes")
    )
    ((risk,),) = rows(
        predict_drop_risk(schedule, students, changes, scratch)
        .select("risk")
        .distinct()
    )
    assert 0 < risk < 0.01
