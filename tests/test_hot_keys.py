"""Test that skewed many-to-many joins distribute a hot key's output across tasks. All data is synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from rosterspark import Delivery, Roster
from rosterspark.matching import duplicates, linkage, sections
from rosterspark.operators import overlaps
from rosterspark.operators.joins import salted_join
from rosterspark.quality import classes
from rosterspark.reports import families
from tests.support import assert_same_rows, settings


def make_roster(spark, **tables):
    """Build a roster from table specs, each a row count followed by SQL column expressions over ``id``."""
    dfs = {
        role: spark.range(size).selectExpr("id AS row_no", *columns)
        for role, (size, *columns) in tables.items()
    }
    return Roster(Delivery.from_frames(spark, dfs))


@pytest.fixture
def assert_spread(spark, monkeypatch):
    def check_skew(module, job, joins=1):
        """Run a job and check its first ``joins`` salted joins: each task must get under half the hottest key's rows."""
        recorded_joins = []

        def record_salted_join(left_df, right_df, keys, spread_by):
            recorded_joins.append(
                (salted_join(left_df, right_df, keys, spread_by), keys)
            )
            return recorded_joins[-1][0]

        monkeypatch.setattr(module, "salted_join", record_salted_join)
        job()
        assert len(recorded_joins) >= joins
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            for joined_df, keys in recorded_joins[:joins]:
                partition_counts = (
                    joined_df.groupBy(*keys, spark_partition_id())
                    .count()
                    .groupBy(*keys)
                )
                key_counts_df = partition_counts.agg(
                    F.sum("count").alias("all"), F.max("count").alias("most")
                ).orderBy(desc("all"))
                assert 0 < key_counts_df.first().most < key_counts_df.first().all / 2

    return check_skew


def test_salts_join_for_second_large_class_with_many_teachers(
    spark, scratch, assert_spread
):
    assignments_df = spark.range(50).selectExpr(
        "id AS holder", "explode(array(1, 2)) AS group"
    )
    members_df = spark.range(2001).selectExpr("1 + id % 2 AS group", "id AS member")
    assert_spread(
        overlaps,
        lambda: overlaps.count_distinct_members(assignments_df, members_df, scratch),
    )


def test_salts_join_for_placeholder_student_with_many_classes_and_contacts(
    spark, assert_spread
):
    roster = make_roster(
        spark,
        student_schedule=(
            400,
            "'0' AS student_id",
            "'9' AS grade",
            "string(id) AS master_timetable_id",
        ),
        emergency_contacts=(
            50,
            "'0' AS student_number",
            "id || '@example.org' AS email_address",
        ),
    )
    assert_spread(families, lambda: families.build_class_mailing_lists(roster))


def test_salts_joins_for_many_near_duplicate_sections(spark, assert_spread):
    student_expr = "string(if(id % 200 = 0, id + 200, id % 200)) AS student_id"
    roster = make_roster(
        spark,
        student_schedule=(
            24_000,
            student_expr,
            "string(id div 200) AS master_timetable_id",
        ),
    )
    assert_spread(sections, lambda: sections.find_similar_sections(roster), joins=2)


@pytest.mark.parametrize(
    ("module", "job"),
    [(duplicates, "duplicate_candidates"), (linkage, "link_students")],
)
def test_salts_join_for_many_similar_names(spark, assert_spread, module, job):
    identity_exprs = (
        "'an' || (100 + id) AS legal_first_name",
        "'Lee' AS legal_surname",
        "'2012-03-14' AS date_of_birth",
    )
    roster = make_roster(
        spark,
        student_demographic=(100, "string(id) AS student_number", *identity_exprs),
    )
    assert_spread(module, lambda: getattr(module, job)(roster))


def test_timetable_clashes_avoid_row_explosion_for_large_section(spark):
    size = 100_000
    section_expr = f"if(id < {size}, 'huge', 'other') AS master_timetable_id"
    roster = make_roster(
        spark,
        student_schedule=(
            size + 1,
            "'2025' AS school_year",
            f"string(id % {size}) AS student_id",
            section_expr,
        ),
        class_info=(
            size + 1,
            "'T' AS teacher_id",
            "'A' AS day_code",
            f"string(id % {size}) AS period_code",
            section_expr,
        ),
    )
    clashes_df = classes.find_timetable_clashes(roster).select(
        "student_id", "period_code", "class_ids"
    )
    assert_same_rows(clashes_df, [("0", "0", ("huge_2025", "other_2025"))])


def test_salts_join_for_second_section_with_many_slots_and_students(
    spark, assert_spread
):
    section_expr = "string(id % 2) AS master_timetable_id"
    roster = make_roster(
        spark,
        student_schedule=(
            200,
            "'2025' AS school_year",
            "string(id div 2) AS student_id",
            section_expr,
        ),
        class_info=(
            800,
            "'T' AS teacher_id",
            "'A' AS day_code",
            "string(id div 2) AS period_code",
            section_expr,
        ),
    )
    counts = []
    assert_spread(
        classes, lambda: counts.append(classes.find_timetable_clashes(roster).count())
    )
    assert counts == [100 * 400]


def test_item_block_size_is_bounded_for_placeholder_owner(spark, scratch):
    items_df = spark.range(60_000).selectExpr(
        "if(id < 40000, NULL, id div 4) AS owner", "id % 20000 AS item"
    )
    blocks_df = overlaps.build_item_blocks(items_df, ["owner"], "item", scratch)
    total_items, max_block_size = blocks_df.selectExpr(
        "sum(size(items))", "max(size(items))"
    ).first()
    assert total_items == 40_000 and max_block_size < 2 * overlaps.BLOCK_SIZE
