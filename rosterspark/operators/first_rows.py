"""Deduplicate to one row per key, by file order or version.

These operators use aggregations rather than windows or ``dropDuplicates``. Partial aggregation reduces a
hot key to one row per task before the shuffle, and the result never depends on partitioning.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

FILE_ORDER = ("row_no",)
PRIORITY_ORDER = ("priority", "row_no")


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Return ``keys`` and ``value_cols`` from each key's first row by ``order_by``, including null values."""
    return _deduplicate_by("min", df, keys, value_cols, order_by)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return ``keys`` and ``value_cols`` from each key's last row by ``order_by``, including null values."""
    return _deduplicate_by("max", df, keys, value_cols, order_by)


def distinct_with_first_row_no(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, each with the ``row_no`` of its first occurrence.

    This needs no sort, so it is a cheap way to reduce heavily duplicated data before :func:`keep_first`.
    """
    return df.groupBy(*columns).agg(F.min("row_no").alias("row_no"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_priority(dfs: Iterable[DataFrame]) -> DataFrame:
    """Like :func:`union_by_name`, but add a ``priority`` column so :func:`keep_first` can prefer earlier inputs."""
    return union_by_name(
        df.withColumn("priority", lit(priority)) for priority, df in enumerate(dfs)
    )


def _deduplicate_by(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    struct_fields = ", ".join(
        f"`{name}`" for name in dict.fromkeys([*order_by, *value_cols])
    )
    deduplicated = df.groupBy(*keys).agg(
        expr(f"{agg_func}(struct({struct_fields})) AS chosen")
    )
    return deduplicated.selectExpr(
        *(f"`{key}`" for key in keys), *(f"chosen.`{name}`" for name in value_cols)
    )
