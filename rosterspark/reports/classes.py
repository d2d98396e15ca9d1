"""Class size, teacher load and classmate count reports for the exported classes."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    count_distinct,
    dense_rank,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from rosterspark.functions.people import INACTIVE, STUDENT, TEACHER
from rosterspark.functions.text import clean, is_present
from rosterspark.operators.first_rows import keep_first
from rosterspark.operators.joins import lookup
from rosterspark.operators.overlaps import count_distinct_members
from rosterspark.plans.enrollments import student_claims, teacher_claims
from rosterspark.plans.roster import Roster
from rosterspark.scratch import Scratch
from rosterspark.session import run_concurrently

SIZE_QUANTILES = {"size_p50": 0.5, "size_p90": 0.9, "size_p99": 0.99}

# HLL sketches with 2^12 buckets have a standard error of about 1.6% and are nearly exact below a few hundred students.
CLASSMATE_SKETCH_BITS = 12
# Target seats per sketch union batch. Timetables with more than MANY_CLASSES classes (e.g. placeholders) are not batched.
SEATS_PER_BATCH = 50_000
MANY_CLASSES = 100


def class_sizes(roster: Roster) -> DataFrame:
    """Return each class's student, teacher and inactive student counts, and its ``size_rank`` within its school."""
    inactive_flags = roster.students.groupBy("user_id").agg(
        bool_and(col("enroll_status") == INACTIVE).alias("inactive")
    )
    counts = (
        lookup(
            roster.enrollments.filter("user_id IS NOT NULL"),
            inactive_flags.filter("inactive"),
            ["user_id"],
        )
        .groupBy("class_id")
        .agg(
            expr(f"count_if(user_role = '{STUDENT}') AS student_count"),
            expr(f"count_if(user_role = '{TEACHER}') AS teacher_count"),
            expr(f"count_if(user_role = '{STUDENT}' AND inactive) AS inactive_count"),
        )
    )
    classes = roster.classes.select("class_id", "school_id", "class_kind")
    sizes = roster.scratch.table(
        "class-sizes", classes.join(counts, "class_id", "left").fillna(0)
    )

    # Rank each school's distinct sizes rather than its classes, so window partitions stay small for any school.
    size_window = Window.partitionBy("school_id").orderBy(desc("student_count"))
    rank = F.sum("count").over(size_window) - col("count") + 1
    ranks = (
        sizes.groupBy("school_id", "student_count")
        .count()
        .withColumn("size_rank", rank.cast("int"))
    )
    return lookup(
        sizes, ranks.drop("count"), ["school_id", "student_count"], nulls_match=True
    )


def estimate_class_size_quantiles(roster: Roster) -> DataFrame:
    """Return the class count, maximum class size and approximate :data:`SIZE_QUANTILES` for each grade."""
    counts = roster.seats.groupBy("class_id").agg(
        count_distinct("user_id").alias("size")
    )
    quantiles = percentile_approx("size", list(SIZE_QUANTILES.values()))
    return (
        roster.classes.join(counts, "class_id")
        .groupBy("grade")
        .agg(
            expr("count(*) AS class_count"),
            expr("max(size) AS max_size"),
            *(quantiles[i].alias(name) for i, name in enumerate(SIZE_QUANTILES)),
        )
    )


def teacher_loads(roster: Roster) -> DataFrame:
    """Return each teacher's staff role and counts of exported classes, seats and distinct students."""
    teacher_classes = teacher_claims(roster.blends).selectExpr(
        "user_id AS holder", "class_id AS group"
    )
    seats = roster.seats.toDF("group", "member")
    materialized_dfs = run_concurrently(
        roster.delivery.spark,
        lambda df: roster.scratch.table("enrolled", df.distinct()),
        (teacher_classes, seats),
    )
    loads = count_distinct_members(*materialized_dfs, roster.scratch).toDF(
        "teacher_id", "class_count", "seat_count", "student_count"
    )
    roles = keep_first(
        roster.staff.withColumn("teacher_id", clean("user_id")),
        ["teacher_id"],
        ["user_role"],
    )
    return loads.join(roles, "teacher_id", "left").selectExpr(
        "teacher_id",
        "user_role AS staff_role",
        "class_count",
        "seat_count",
        "student_count",
    )


def estimate_classmate_counts(roster: Roster) -> DataFrame:
    """Estimate each student's distinct classmates, returning ``user_id, class_count, classmate_estimate``.

    The number of classmate pairs is quadratic in class size, so each class is aggregated into a bounded-size
    HyperLogLog sketch instead. Students with the same timetable (set of classes) have the same count, so sketches
    are merged for only one representative student per timetable. Timetables are keyed by a 128-bit fingerprint.
    """
    enrollments = student_claims(roster.blends).filter(is_present("user_id"))
    seats = enrollments.groupBy("class_id", "user_id").agg(
        expr("min(hash(school_id)) AS school")
    )
    seats = roster.scratch.table("seats", seats)
    fingerprint_parts = (bit_xor(xxhash64(lit(seed), "class_id")) for seed in range(2))
    students = seats.groupBy("user_id").agg(
        expr("count(*) AS class_count"),
        struct(*fingerprint_parts).alias("timetable"),
        expr("struct(min(school) AS school, min(hash(class_id)) AS class) AS home"),
    )
    students = roster.scratch.table("timetables", students)
    min_exprs = (F.min(name).alias(name) for name in ("user_id", "home"))
    representatives = students.groupBy("timetable", "class_count").agg(*min_exprs)
    representatives = roster.scratch.table("examples", representatives)

    sketches = seats.groupBy("class_id").agg(
        hll_sketch_agg("user_id", CLASSMATE_SKETCH_BITS).alias("sketch")
    )
    is_oversized = col("class_count") > MANY_CLASSES
    estimates = _union_sketches_in_batches(
        representatives.filter(~is_oversized), seats, sketches, roster.scratch
    )
    if not representatives.filter(is_oversized).isEmpty():
        seat_sketches = lookup(
            lookup(seats, representatives.filter(is_oversized), ["user_id"], "inner"),
            sketches,
            ["class_id"],
        )
        estimates = estimates.union(
            seat_sketches.groupBy("timetable").agg(
                hll_sketch_estimate(hll_union_agg("sketch"))
            )
        )
    return lookup(students, estimates, ["timetable"]).selectExpr(
        "user_id", "class_count", "with_self - 1 AS classmate_estimate"
    )


def _union_sketches_in_batches(
    representatives: DataFrame, seats: DataFrame, sketches: DataFrame, scratch: Scratch
) -> DataFrame:
    """Estimate the distinct students across each representative's classes, returning ``timetable, with_self``.

    Each sketch is shuffled once per batch that needs it, rather than once per seat. Timetables are range-partitioned
    by ``home``, a locality key of a school and one of their classes, so most classes are needed by only one batch.
    """
    seat_count = representatives.agg(zeroifnull(F.sum("class_count"))).first()[0]
    num_batches = max(math.ceil(seat_count / SEATS_PER_BATCH), 1)
    partitioned = representatives.repartitionByRange(num_batches, "home", "user_id")
    batched = scratch.table(
        "batched",
        partitioned.select("user_id", "timetable", spark_partition_id().alias("batch")),
    )

    sketch_index = (
        dense_rank().over(Window.partitionBy("batch").orderBy("class_id")) - 1
    )
    batch_seats = lookup(seats, batched, ["user_id"], "inner").select(
        "batch", "timetable", "class_id", sketch_index.alias("place")
    )
    batch_seats = scratch.table(
        "taken", batch_seats.sortWithinPartitions("batch", "timetable")
    )
    batch_sketches = lookup(
        batch_seats.select("batch", "place", "class_id").distinct(),
        sketches,
        ["class_id"],
    )
    sketch_array_expr = expr(
        "sort_array(collect_list(struct(place, sketch))).sketch AS sketches"
    )
    timetables = (
        batch_seats.repartition(num_batches, "batch")
        .groupBy("batch", "timetable")
        .agg(expr("sort_array(collect_list(place)) AS places"))
        .groupBy("batch")
        .agg(expr("collect_list(struct(timetable, places)) AS timetables"))
    )
    tail_sql = "slice(it.places, 2, size(it.places))"
    union_sql = f"aggregate({tail_sql}, sketches[it.places[0]], (so_far, place) -> hll_union(so_far, sketches[place]))"
    estimate_sql = f"struct(it.timetable AS timetable, hll_sketch_estimate({union_sql}) AS with_self)"
    sketch_arrays = (
        batch_sketches.repartition(num_batches, "batch")
        .groupBy("batch")
        .agg(sketch_array_expr)
    )
    return timetables.join(sketch_arrays.hint("merge"), "batch").selectExpr(
        f"inline(transform(timetables, it -> {estimate_sql}))"
    )
