"""Entry points for running the matching jobs on a folder of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.matching import duplicates, groups, linkage, sections
from rosterspark.plans.table_folder import Folder, load_roster


def duplicate_student_candidates(spark: SparkSession, folder: Folder) -> DataFrame:
    """Pairs of student numbers that probably belong to one child who was registered twice."""
    return duplicates.duplicate_candidates(load_roster(spark, folder))


def student_record_linkage(spark: SparkSession, folder: Folder) -> DataFrame:
    """One identity for each child across their student numbers, with twins kept apart."""
    return linkage.link_students(load_roster(spark, folder))


def student_households(spark: SparkSession, folder: Folder) -> DataFrame:
    """Group students into households by shared adults."""
    return groups.find_households(load_roster(spark, folder))


def blend_clusters(spark: SparkSession, folder: Folder) -> DataFrame:
    """Cluster blends by shared sections to find teaching groups that the export splits."""
    return groups.find_blend_clusters(load_roster(spark, folder))


def similar_sections(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find sections with nearly the same students, which could be one combined class."""
    return sections.find_similar_sections(load_roster(spark, folder))
