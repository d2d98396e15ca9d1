import datetime
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, row_number, spark_partition_id, struct

from rosterspark.operators.components import connected_components, build_star_edges
from rosterspark.operators.differences import diff_by_key
from rosterspark.operators.first_rows import (
    PRIORITY_ORDER,
    keep_first,
    keep_last,
    union_with_priority,
)
from rosterspark.operators.joins import lookup, salted_join, salted_lookup
from rosterspark.operators.overlaps import count_distinct_members, count_cooccurrences
from rosterspark.operators.sequences import with_sequence_columns
from tests.odd_tables import START
from tests.support import assert_same_rows, make_df, get_physical_plan, settings


def test_keep_first_and_keep_last_preserve_nulls_after_repartition(spark):
    records = [
        (3, "a", "x", "y"),
        (1, "a", None, None),
        (2, None, "p", None),
        (4, None, None, "q"),
    ]
    df = make_df(
        spark, "row_no bigint, key string, one string, two string", records
    ).repartition(3)
    assert_same_rows(
        keep_first(df, ["key"], ["one", "two"]), [("a", None, None), (None, "p", None)]
    )
    assert_same_rows(
        keep_last(df, ["key"], ["one"], ["row_no"]), [("a", "x"), (None, None)]
    )


def test_union_priority_takes_precedence_over_row_order(spark):
    primary_df = make_df(spark, "row_no bigint, key string", [(9, "a")])
    fallback_df = make_df(
        spark,
        "row_no bigint, key string, extra string",
        [(1, "a", "lost"), (2, "b", "kept")],
    )
    actual_df = keep_first(
        union_with_priority([primary_df, fallback_df]),
        ["key"],
        ["extra"],
        PRIORITY_ORDER,
    )
    assert_same_rows(actual_df, [("a", None), ("b", "kept")])


def test_lookup_null_safe_matching_is_opt_in(spark):
    left_df = make_df(spark, "key string", [("a",), ("",), (None,)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_same_rows(
        lookup(left_df, lookup_df, ["key"]), [("a", 1), ("", None), (None, None)]
    )
    assert_same_rows(lookup(left_df, lookup_df, ["key"], "anti"), [("",), (None,)])
    assert_same_rows(
        lookup(left_df, lookup_df, ["key"], "inner", nulls_match=True),
        [("a", 1), (None, 2)],
    )


def test_lookup_allows_aqe_skew_optimization_unlike_plain_join(spark):
    skewed_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    counts_df = skewed_df.groupBy("key").count()
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }

    def uses_skew_join(joined_df):
        agg_df = (
            joined_df.groupBy("key")
            .agg(F.max("payload"), F.max("count"))
            .filter("key = 0 OR `max(payload)` = 0")
        )
        agg_df.collect()
        return "skew=true" in get_physical_plan(agg_df)

    with settings(spark, cluster_like_conf):
        assert uses_skew_join(lookup(skewed_df, counts_df, ["key"]))
        assert not uses_skew_join(skewed_df.join(counts_df, "key", "left"))


def max_task_share(spark, df):
    fixed_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, fixed_partition_conf):
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


def test_salted_lookup_distributes_hot_and_null_keys_without_aqe(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "decode(id % 3, 0, 0, 1, NULL, id) AS key", "id AS row_no"
    )
    lookup_df = spark.range(4_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup(skewed_df, lookup_df, "key", typical=skewed_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert max_task_share(spark, joined_df) < 0.15


def test_salted_join_distributes_many_to_many_hot_key(spark):
    left_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id AS one"
    )
    right_df = left_df.toDF("key", "other")
    joined_df = salted_join(left_df, right_df, ["key"], "one").select(
        "key", "one", "other"
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_task_share(spark, joined_df) < 0.2


def test_sequence_columns_match_window_partitioned_by_key(spark):
    rng = random.Random(1)
    timestamps = [
        None,
        *(START + datetime.timedelta(minutes=20 * step) for step in range(-5, 20)),
    ]
    records = [
        (rng.choice("ab"), rng.choice(timestamps), i, rng.choice([None, "x"]))
        for i in range(90)
    ]
    df = make_df(spark, "key string, at timestamp, id int, value string", records)
    window = Window.partitionBy("key").orderBy("at", "id")
    values = struct("value")
    expected_df = df.select(
        "*",
        row_number().over(window),
        lag(values).over(window),
        lead(values).over(window),
    )
    assert_same_rows(
        with_sequence_columns(df, ["key"], ["at", "id"], ["value"]), expected_df
    )


def test_diff_distinguishes_null_values_from_missing_rows(spark):
    schema = "key string, value string"
    before_df = make_df(
        spark, schema, [("same", None), ("gone", None), ("filled", None), (None, "x")]
    )
    after_df = make_df(
        spark, schema, [("same", None), ("new", None), ("filled", ""), (None, "x")]
    )
    assert_same_rows(
        diff_by_key(before_df, after_df, ["key"], ["value"]),
        [
            ("gone", (None,), None, "removed"),
            ("new", None, (None,), "added"),
            ("filled", (None,), ("",), "updated"),
        ],
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark, scratch):
    shuffled = [f"s{i:03}" for i in random.Random(1).sample(range(150), 150)]
    ordered = [f"o{i:03}" for i in range(150)]
    star = [f"h{i:03}" for i in range(300)]
    isolated = ["alone"]
    links = [
        (node, pair[0])
        for chain in (shuffled, ordered)
        for pair in itertools.pairwise(chain)
        for node in pair
    ]
    links += [(node, "hub") for node in star * 2] + [
        (node, None) for node in (*isolated, star[5])
    ]
    members = make_df(spark, "node string, link string", links)

    nodes = members.select("node").distinct()
    edges = build_star_edges(members, "node", ["link"])
    expected = [
        (node, min(group), len(group))
        for group in (shuffled, ordered, star, isolated)
        for node in group
    ]
    assert_same_rows(connected_components(nodes, edges, scratch), expected)


@pytest.mark.parametrize("block_size", [1, 3, 64])
def test_cooccurrence_counts_are_independent_of_block_size(spark, scratch, block_size):
    rng = random.Random(2)
    records = [
        (rng.choice("xy"), min(rng.randrange(12), 8), rng.randrange(14))
        for _ in range(200)
    ]
    items_by_owner = defaultdict(set)
    for scope, owner, item in records:
        items_by_owner[scope, owner].add(item)
    expected = Counter(
        (scope, *pair)
        for (scope, _), items in items_by_owner.items()
        for pair in itertools.combinations_with_replacement(sorted(items), 2)
    )
    df = make_df(spark, "scope string, owner int, item int", records)
    counts_df = count_cooccurrences(df, ["scope"], "owner", "item", scratch, block_size)
    assert_same_rows(counts_df, [(*pair, count) for pair, count in expected.items()])


def test_cooccurrence_counts_include_null_owners_and_scopes_but_not_null_items(
    spark, scratch
):
    df = make_df(
        spark,
        "scope string, owner int, item int",
        [(None, None, item) for item in (1, 2, 2, 3, None)],
    )
    expected = [
        (None, *pair, 1)
        for pair in itertools.combinations_with_replacement([1, 2, 3], 2)
    ]
    assert_same_rows(
        count_cooccurrences(df, ["scope"], "owner", "item", scratch, 1), expected
    )


def test_count_distinct_members_avoids_join_explosion_on_large_shared_group(
    spark, scratch
):
    size = 200_000
    holder_groups = spark.range(size).selectExpr(
        "id AS holder", "explode(array(-1, id)) AS group"
    )
    members = spark.range(size).selectExpr(
        "stack(3, -1L, id, id, id, id, -id - 1) AS (group, member)"
    )
    counts_df = (
        count_distinct_members(holder_groups, members, scratch)
        .groupBy("groups", "places", "reached")
        .count()
    )
    assert_same_rows(counts_df, [(2, size + 2, size + 1, size)])
