"""Exact counts over overlapping sets, avoiding the row explosion of a plain join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from rosterspark.operators.joins import lookup, salted_join
from rosterspark.scratch import Scratch

BLOCK_SIZE = 64
LARGE_GROUP_THRESHOLD = 100


def count_cooccurrences(
    df: DataFrame,
    scope: Sequence[str],
    owner_col: str,
    item_col: str,
    scratch: Scratch,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Count the owners that have both items of each pair, as ``scope, item_a, item_b, owners``.

    Pairs satisfy ``item_a <= item_b``. Items are paired within and across blocks from :func:`build_item_blocks`.
    Each pair of an owner's blocks has its own grouping key, so no task holds all the items of a large owner.
    Identical blocks from different owners are aggregated first and exploded only once. Null items are ignored,
    while a null owner or scope is treated as a regular value.
    """
    blocks = build_item_blocks(df, [*scope, owner_col], item_col, scratch, block_size)
    self_pairs = blocks.select(
        *scope, col("items").alias("block_a"), col("items").alias("block_b")
    )
    cross_pairs = (
        blocks.filter("blocks > 1")
        .withColumn("met", expr("explode(sequence(0, blocks - 1))"))
        .groupBy(*scope, owner_col, least("block", "met"), greatest("block", "met"))
        .agg(F.min("items").alias("block_a"), F.max("items").alias("block_b"))
        .filter("block_a != block_b")
    )
    return (
        self_pairs.union(cross_pairs.select(self_pairs.columns))
        .groupBy(self_pairs.columns)
        .agg(expr("count(*) AS owners"), expr("block_a != block_b AS is_across"))
        .withColumn("one", explode("block_a"))
        .withColumn("other", explode("block_b"))
        .filter("is_across OR one <= other")
        .groupBy(
            *scope,
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
        .agg(F.sum("owners").alias("owners"))
    )


def build_item_blocks(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    scratch: Scratch,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Hash each key's distinct items into sorted blocks, returning ``keys, blocks, block, items``.

    Items are counted before being collected, and each key gets one block per ``block_size`` items.
    ``blocks`` is the key's block count. Empty blocks produce no row.
    """
    items = df.filter(isnotnull(item_col)).select(*keys, item_col)
    block_counts = items.groupBy(*keys).agg(
        ceil(count_distinct(item_col) / block_size).alias("blocks")
    )
    # Materialise the hot keys so Spark knows the table is small before it shuffles every row for the join.
    hot_keys = scratch.table("crowded", block_counts.filter("blocks > 1"))
    joined = lookup(items, hot_keys, keys, nulls_match=True).fillna({"blocks": 1})
    block_id = pmod(xxhash64(item_col), col("blocks")).alias("block")
    return joined.groupBy(*keys, "blocks", block_id).agg(
        sort_array(collect_set(item_col)).alias("items")
    )


def exclude_items(
    df: DataFrame,
    exclusions: DataFrame,
    key: str,
    item_col: str,
    scratch: Scratch,
    block_size: int = 4 * BLOCK_SIZE,
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``exclusions`` on ``key`` and ``item_col``. Nulls never match.

    An anti join on both columns would spread a key's rows across partitions. Joining to the output of
    :func:`build_item_blocks` keeps them co-located unless the key has multiple blocks, so they compress well
    and downstream steps can pre-aggregate them before a shuffle.
    """
    blocks = build_item_blocks(
        exclusions.filter(isnotnull(key)), [key], item_col, scratch, block_size
    )
    blocks = scratch.table("listed", blocks.toDF(key, "_blocks", "_block", "_items"))
    hot_keys = scratch.table(
        "crowded", blocks.filter("_blocks > 1").select(key, "_blocks").distinct()
    )
    bucketed = lookup(df, hot_keys, [key]).withColumn(
        "_block", zeroifnull(pmod(xxhash64(item_col), "_blocks"))
    )
    joined = lookup(bucketed, blocks.drop("_blocks"), [key, "_block"])
    return joined.filter(
        ~array_contains("_items", col(item_col)).eqNullSafe(True)
    ).drop("_blocks", "_block", "_items")


def expand_member_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand matched groups into ``member_a, member_b`` pairs, keeping the other columns of ``matches``.

    ``matches`` must list each pair of groups once, as ``group, other_group``; a group may match itself.
    ``members`` must have distinct ``group, member`` rows. ``member_a`` is the smaller of the two members.
    """
    left_members = salted_join(members, matches, ["group"], "member")
    right_members = members.selectExpr("group AS other_group", "member AS other_member")
    extra_cols = [
        name for name in matches.columns if name not in ("group", "other_group")
    ]
    return (
        salted_join(left_members, right_members, ["other_group"], "member")
        .filter("group != other_group OR member < other_member")
        .selectExpr(
            "least(member, other_member) AS member_a",
            "greatest(member, other_member) AS member_b",
            *extra_cols,
        )
    )


def count_distinct_members(
    holder_groups: DataFrame, members: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each ``holder`` with its count of ``groups``, memberships (``places``) and distinct members (``reached``).

    ``holder_groups`` must have distinct ``holder, group`` rows and ``members`` distinct ``group, member`` rows.
    Groups with no member rows are excluded, and null members are not counted. If a holder's largest group reaches
    :data:`LARGE_GROUP_THRESHOLD`, only its size is used, which avoids join fan-out for a huge group with many
    holders. Members of the holder's other groups are then counted only if they are not also in that group.
    """
    group_sizes = members.groupBy("group").agg(count("member").alias("size"))
    holder_stats = scratch.table(
        "holders",
        lookup(holder_groups, group_sizes, ["group"], "inner")
        .groupBy("holder")
        .agg(
            expr("count(*) AS groups"),
            expr("sum(size) AS places"),
            expr(
                f"max(struct(size, group)) FILTER (WHERE size >= {LARGE_GROUP_THRESHOLD}) AS large"
            ),
        ),
    )
    largest = holder_stats.selectExpr("holder", "large.group").filter(
        "group IS NOT NULL"
    )
    valid_members = members.filter("member IS NOT NULL")

    other_groups = lookup(
        holder_groups, largest.toDF("holder", "large_group"), ["holder"]
    ).filter("NOT group <=> large_group")
    candidates = salted_join(
        valid_members, other_groups, ["group"], "member"
    ).selectExpr("holder", "large_group AS group", "member")
    in_largest = lookup(
        valid_members, largest.select("group").distinct(), ["group"], "semi"
    )
    not_in_largest = lookup(
        candidates.filter("group IS NOT NULL"), in_largest, ["group", "member"], "anti"
    )
    extra_members = candidates.filter("group IS NULL").unionByName(not_in_largest)
    extra_counts = extra_members.groupBy("holder").agg(
        count_distinct("member").alias("new")
    )
    return holder_stats.join(extra_counts, "holder", "left").selectExpr(
        "holder",
        "groups",
        "places",
        "zeroifnull(large.size) + zeroifnull(new) AS reached",
    )
