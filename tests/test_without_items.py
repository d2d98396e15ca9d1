"""Tests for excluding enrollments while keeping non-skewed sections in one partition each. All data is synthetic."""

from pyspark.sql.functions import spark_partition_id

from rosterspark.operators.overlaps import exclude_items
from tests.support import assert_same_rows, make_df, rows, settings


def test_keeps_unmatched_rows_and_splits_only_skewed_sections(spark, scratch):
    enrollments = [
        (section, student)
        for section in ("few", "many", "none", None)
        for student in (*range(200), None)
    ] * 2
    exclusions = [
        ("few", 1),
        ("few", 1),
        ("few", None),
        (None, 2),
        ("absent", 3),
        *(("many", i) for i in range(100)),
    ]
    input_dfs = (
        make_df(spark, "section string, student int", data)
        for data in (enrollments, exclusions)
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result_df = exclude_items(
            *input_dfs, "section", "student", scratch, block_size=4
        )
        assert_same_rows(
            result_df,
            [row for row in enrollments if None in row or row not in exclusions],
        )
        partition_counts = dict(
            rows(
                result_df.select("section", spark_partition_id())
                .distinct()
                .groupBy("section")
                .count()
            )
        )
    assert (
        partition_counts["few"]
        == partition_counts["none"]
        == 1
        < partition_counts["many"]
    )
