"""Find sections with nearly the same students using MinHash LSH, then verify with exact Jaccard similarity.

Sections with identical student sets, such as a cohort's subjects, are first deduplicated into one *group*.
Two groups become a candidate pair if all MinHash values in any one band match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    xxhash64,
)

from rosterspark.functions.text import is_present
from rosterspark.operators.joins import lookup, salted_join
from rosterspark.operators.overlaps import LARGE_GROUP_THRESHOLD, expand_member_pairs
from rosterspark.operators.sizing import estimate_task_count
from rosterspark.plans.roster import Roster
from rosterspark.scratch import Scratch

MIN_SIMILARITY = 0.8
MIN_STUDENTS = 5

# A pair at the similarity threshold matches on at least one band with probability 1 - (1 - 0.8^4)^12, or 99.8%.
NUM_BANDS = 12
HASHES_PER_BAND = 4

# All of a student's hashes share the same low bits, which identify the student that produced a MinHash value.
_OWNER_MASK = (1 << 20) - 1


def find_similar_sections(roster: Roster) -> DataFrame:
    """Return ``section_a, section_b, shared_students, similarity`` for pairs at or above :data:`MIN_SIMILARITY`."""
    scratch = roster.scratch
    schedule = roster.inputs.schedule
    keys = ("section_id", "student_id")
    valid_enrollments = schedule.filter(
        isnotnull("section_id") & is_present("student_id")
    ).select(*keys)
    # Range partitioning co-locates a typical section's rows while still splitting very large sections.
    partitioned = valid_enrollments.repartitionByRange(
        estimate_task_count(scratch.spark, schedule.count()), *keys
    )
    enrollments = scratch.table("seats", partitioned.distinct())
    sections = scratch.table(
        "section-signatures",
        _fingerprint_sections(enrollments).join(
            _compute_lsh_bands(enrollments), "section_id"
        ),
    )

    groups = sections.groupBy("group", "size", "bands").agg(
        F.min("section_id").alias("section_id")
    )
    similar = _verify_candidates(
        scratch.table("candidates", _candidates(groups, scratch)), enrollments, scratch
    )
    for key, group_column in (
        ("section_id", "group"),
        ("other_section", "other_group"),
    ):
        similar = lookup(
            similar,
            sections.select("section_id", "group").toDF(key, group_column),
            [key],
        ).drop(key)
    duplicates = sections.groupBy("group", "size").count().filter("count > 1")
    exact = duplicates.selectExpr(
        "group", "group AS other_group", "size AS shared_students", "1D AS similarity"
    )
    matches = scratch.table("matches", exact.unionByName(similar))
    pairs = expand_member_pairs(
        matches, sections.selectExpr("group", "section_id AS member")
    )
    return pairs.toDF("section_a", "section_b", "shared_students", "similarity")


def _fingerprint_sections(enrollments: DataFrame) -> DataFrame:
    """Return ``section_id, size, group``, where ``group`` is a 128-bit fingerprint of the section's student set."""
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), "student_id"))) for seed in range(2))
    sections = enrollments.groupBy("section_id").agg(
        expr("count(*) AS size"), concat_ws("-", *hashes).alias("group")
    )
    return sections.filter(col("size") >= MIN_STUDENTS)


def _compute_lsh_bands(enrollments: DataFrame) -> DataFrame:
    """Return ``section_id`` and ``bands``, an array with one hash per LSH band.

    A section's rows are co-located, so partial aggregation reduces them to one before the shuffle. A band is null if
    all its MinHash values come from one student. This barely affects recall, and prevents a placeholder student
    enrolled in every section from making all pairs candidates.
    """
    minhash_exprs, band_exprs = [], []
    for band in range(NUM_BANDS):
        seeds = range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        minhash_exprs += [
            f"min((xxhash64({seed}, student) & ~{_OWNER_MASK}) | owner) AS least_{seed}"
            for seed in seeds
        ]
        minhashes = ", ".join(f"least_{seed}" for seed in seeds)
        owners = ", ".join(f"least_{seed} & {_OWNER_MASK}" for seed in seeds)
        band_exprs.append(
            f"if(least({owners}) < greatest({owners}), xxhash64({minhashes}), NULL)"
        )
    return (
        enrollments.withColumn("student", xxhash64("student_id"))
        .withColumn("owner", col("student").bitwiseAND(_OWNER_MASK))
        .groupBy("section_id")
        .agg(*map(expr, minhash_exprs))
        .selectExpr("section_id", f"array({', '.join(band_exprs)}) AS bands")
    )


def _candidates(groups: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``section_id, size, other_section, other_size``. Most bands are unique and are dropped before the join."""
    bands = groups.select(explode("bands").alias("band"), "section_id", "size").filter(
        "band IS NOT NULL"
    )
    shared_bands = (
        bands.groupBy("band")
        .agg(count("section_id").alias("count"))
        .filter("count > 1")
    )
    bands = scratch.table("bands", lookup(bands, shared_bands, ["band"], "semi"))
    return (
        salted_join(
            bands,
            bands.toDF("band", "other_section", "other_size"),
            ["band"],
            "section_id",
        )
        .filter("section_id < other_section")
        .filter(
            least("size", "other_size") / greatest("size", "other_size")
            >= MIN_SIMILARITY
        )
        .drop("band")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, enrollments: DataFrame, scratch: Scratch
) -> DataFrame:
    """Filter by exact Jaccard similarity, returning ``section_id, other_section, shared_students, similarity``."""
    is_large = greatest("size", "other_size") >= LARGE_GROUP_THRESHOLD
    endpoints = candidates.select(
        explode(array("section_id", "other_section")).alias("end"),
        is_large.alias("large"),
    )
    size_flags = endpoints.groupBy(col("end").alias("section_id")).agg(
        expr("bool_or(large) AS in_large"), expr("bool_or(NOT large) AS in_small")
    )
    enrollments = scratch.table(
        "compared-seats", lookup(enrollments, size_flags, ["section_id"], "inner")
    )
    return (
        _count_shared_by_arrays(
            candidates.filter(~is_large), enrollments.filter("in_small")
        )
        .unionByName(
            _count_shared_by_rows(
                candidates.filter(is_large), enrollments.filter("in_large")
            )
        )
        .withColumn(
            "similarity",
            expr("shared_students / (size + other_size - shared_students)"),
        )
        .filter(col("similarity") >= MIN_SIMILARITY)
        .select("section_id", "other_section", "shared_students", "similarity")
    )


def _count_shared_by_arrays(candidates: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Add ``shared_students`` to pairs of small sections by array intersection, avoiding one row per student."""
    student_lists = enrollments.groupBy("section_id").agg(
        collect_list("student_id").alias("students")
    )
    with_left = lookup(candidates, student_lists, ["section_id"], "inner")
    joined = lookup(
        with_left,
        student_lists.toDF("other_section", "others"),
        ["other_section"],
        "inner",
    )
    return joined.selectExpr(
        *candidates.columns,
        "bigint(size(array_intersect(students, others))) AS shared_students",
    )


def _count_shared_by_rows(candidates: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Add ``shared_students`` using row-level joins, so a section's students need not fit in a single task."""
    enrollments = enrollments.select("section_id", "student_id")
    with_left = salted_join(
        enrollments,
        candidates.select("section_id", "other_section"),
        ["section_id"],
        "student_id",
    )
    shared = lookup(
        with_left,
        enrollments.toDF("other_section", "student_id"),
        ["other_section", "student_id"],
        "inner",
    )
    counts = shared.groupBy("section_id", "other_section").agg(
        expr("count(*) AS shared_students")
    )
    return candidates.join(counts, ["section_id", "other_section"])
