"""Find households and blend clusters as connected components over shared members."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from rosterspark.functions.classes import blend_id
from rosterspark.functions.people import mailbox
from rosterspark.functions.text import folded, is_present
from rosterspark.operators.components import connected_components, build_star_edges
from rosterspark.operators.joins import lookup
from rosterspark.plans.roster import Roster

ADULT_KEYS = ("email", "first_name", "last_name")


def get_student_adults(roster: Roster) -> DataFrame:
    """Return ``student_number`` and the :data:`ADULT_KEYS`. A null key means the row identifies no adult.

    Names are part of the key so that a placeholder email address does not link unrelated students.
    """
    return roster.family.filter(is_present("student_user_id")).select(
        col("student_user_id").alias("student_number"),
        mailbox("email").alias("email"),
        folded("first_name").alias("first_name"),
        folded("last_name").alias("last_name"),
    )


def find_households(roster: Roster) -> DataFrame:
    """Cluster students transitively by shared adults, returning ``student_number, household_id, household_size``."""
    adults = get_student_adults(roster)
    students = adults.select("student_number").distinct()
    components = connected_components(
        students, build_star_edges(adults, "student_number", ADULT_KEYS), roster.scratch
    )
    return components.toDF("student_number", "household_id", "household_size")


def find_blend_clusters(roster: Roster) -> DataFrame:
    """Cluster blends transitively by shared sections into ``class_id, cluster_id, blend_count, section_count``."""
    members = roster.blends.members.select(
        blend_id("session_key", roster.inputs.year).alias("class_id"), "section_id"
    )
    edges = build_star_edges(members, "class_id", ["section_id"])
    clusters = connected_components(
        members.select("class_id").distinct(), edges, roster.scratch
    )
    clusters = clusters.toDF("class_id", "cluster_id", "blend_count")
    by_cluster = lookup(members, clusters, ["class_id"]).groupBy("cluster_id")
    return lookup(
        clusters,
        by_cluster.agg(count_distinct("section_id").alias("section_count")),
        ["cluster_id"],
    )
