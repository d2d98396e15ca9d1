"""Report queries that run on a folder of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.plans.table_folder import Folder, load_roster
from rosterspark.reports import classes, families, schools


def class_sizes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count students and teachers per class to identify overcrowded and unstaffed classes."""
    return classes.class_sizes(load_roster(spark, folder))


def approx_class_size_quantiles(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate the median and upper quantiles of class size for each grade across all schools."""
    return classes.estimate_class_size_quantiles(load_roster(spark, folder))


def teacher_loads(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count classes, seats and distinct students per teacher."""
    return classes.teacher_loads(load_roster(spark, folder))


def approx_classmate_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate the number of distinct classmates for each student."""
    return classes.estimate_classmate_counts(load_roster(spark, folder))


def school_grade_headcounts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count students by school, grade and status, with subtotals and a grand total."""
    return schools.compute_headcounts(load_roster(spark, folder))


def school_transfer_flows(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the top three feeder schools for each school."""
    return schools.find_top_feeders(load_roster(spark, folder))


def course_pair_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count the students shared by each pair of courses in a school, for planning a timetable without clashes."""
    return schools.course_pairs(load_roster(spark, folder))


def approx_scheduled_users(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate distinct students, teachers and sections per school as a sanity check on a new schedule."""
    return schools.estimate_scheduled_users(load_roster(spark, folder))


def family_accounts(spark: SparkSession, folder: Folder) -> DataFrame:
    """One family account per email address."""
    return families.build_family_accounts(load_roster(spark, folder))


def class_family_contacts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the family mailing list for each class."""
    return families.build_class_mailing_lists(load_roster(spark, folder))
