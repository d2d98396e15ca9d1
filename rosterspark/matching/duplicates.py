"""Pairs of student numbers with the same birth date and nearly the same name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    levenshtein,
    lit,
    struct,
    when,
)

from rosterspark.functions.dates import birth_date
from rosterspark.functions.spelling import edit_signatures
from rosterspark.functions.text import folded, is_present
from rosterspark.operators.first_rows import keep_first
from rosterspark.operators.joins import lookup, salted_join
from rosterspark.operators.overlaps import expand_member_pairs
from rosterspark.plans.roster import Roster

MAX_EDITS = 2

# For blocks with up to this many spellings, an all-pairs comparison is cheaper than generating signatures.
MAX_ALL_PAIRS_SPELLINGS = 32

SPELLING_COLUMNS = ("birth_date", "first_name", "last_name")
BLOCKING_KEYS = ("birth_date", "first_varies", "fixed")


def registrations(roster: Roster, *extra_columns: str) -> DataFrame:
    """Return the first row per ``student_number``, with lowercased :data:`SPELLING_COLUMNS` and ``extra_columns``."""
    students = roster.students.filter(is_present("user_id"))
    return keep_first(
        students,
        ["user_id"],
        ["date_of_birth", "first_name", "last_name", *extra_columns],
    ).select(
        col("user_id").alias("student_number"),
        birth_date("date_of_birth").alias("birth_date"),
        folded("first_name").alias("first_name"),
        folded("last_name").alias("last_name"),
        *extra_columns,
    )


def duplicate_candidates(
    roster: Roster, few_spellings: int = MAX_ALL_PAIRS_SPELLINGS
) -> DataFrame:
    """Return all pairs with the same birth date, one identical name and the other within :data:`MAX_EDITS` edits.

    Distinct spellings are matched first, and only the matches are then expanded to student numbers.
    """
    students = roster.scratch.table("registrations", registrations(roster).dropna())
    spellings = (
        students.groupBy(*SPELLING_COLUMNS)
        .count()
        .withColumn("group", struct(*SPELLING_COLUMNS))
    )
    duplicates = spellings.filter("count > 1")
    exact = duplicates.selectExpr(
        "group", "group AS other_group", "birth_date", "0 AS name_distance"
    )
    matches = roster.scratch.table(
        "matches", _find_similar_spellings(spellings, few_spellings).unionByName(exact)
    )
    members = students.select(
        struct(*SPELLING_COLUMNS).alias("group"), col("student_number").alias("member")
    )
    return expand_member_pairs(matches, members).toDF(
        "student_number_a", "student_number_b", "birth_date", "name_distance"
    )


def _find_similar_spellings(spellings: DataFrame, few_spellings: int) -> DataFrame:
    """Return distinct pairs of similar, non-identical spellings. Large blocks are joined on edit signatures."""
    is_large_block = col("block_size") > few_spellings
    signatures = when(
        is_large_block, edit_signatures(col("varying"), MAX_EDITS)
    ).otherwise(array(lit(0)))
    left = _build_name_blocks(spellings).withColumn("signature", explode(signatures))
    right = left.selectExpr(
        *BLOCKING_KEYS, "signature", "varying AS other", "group AS other_group"
    )
    return (
        salted_join(left, right, [*BLOCKING_KEYS, "signature"], "varying")
        .withColumn("name_distance", levenshtein("varying", "other", MAX_EDITS))
        .filter("varying < other AND name_distance > 0")
        .select("group", "other_group", "birth_date", "name_distance")
        .distinct()
    )


def _build_name_blocks(df: DataFrame) -> DataFrame:
    """Assign each row to two blocks by :data:`BLOCKING_KEYS` (birth date plus either name), dropping singletons.

    ``varying`` is the other name and ``block_size`` is the number of rows in the block.
    """
    stacked = df.selectExpr(
        "*",
        "stack(2, true, last_name, first_name, false, first_name, last_name) AS (first_varies, fixed, varying)",
    )
    shared_blocks = (
        stacked.groupBy(*BLOCKING_KEYS)
        .agg(expr("count(*) AS block_size"))
        .filter("block_size > 1")
    )
    return lookup(stacked, shared_blocks, BLOCKING_KEYS, "inner")
