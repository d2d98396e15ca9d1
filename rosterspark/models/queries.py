"""Queries that train and apply the models on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.models.drop_risk import predict_drop_risk
from rosterspark.models.grades import suggest_grades
from rosterspark.plans.table_folder import Folder, load_roster
from rosterspark.scratch import Scratch
from rosterspark.sources.tables import (
    DEMOGRAPHICS,
    SCHEDULE,
    SCHEDULE_CHANGES,
    read_table,
)


def grade_imputation(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict a grade for every student, for use where the grade text is missing or unrecognised."""
    return suggest_grades(load_roster(spark, folder))


def section_drop_risk(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict the drop probability of each scheduled seat, to forecast roster churn."""
    tables = (
        read_table(spark, folder, name)
        for name in (SCHEDULE, DEMOGRAPHICS, SCHEDULE_CHANGES)
    )
    return predict_drop_risk(*tables, Scratch(spark))
