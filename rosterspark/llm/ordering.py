"""Global row indexing and lookups in small sorted tables, without moving all rows to a single partition."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from rosterspark.scratch import Scratch

_IDS_PER_PARTITION = 1 << 33


def numbers(values: Sequence[int]) -> Column:
    """Build a constant array of longs. Spark folds it into one literal, whereas ``lit`` would create one per element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def get_partition_value(partition_col: str, values: Mapping[int, int]) -> Column:
    """Look up each row's entry in ``values`` by ``partition_col``, the ID of the partition that produced the row."""
    return get(
        numbers([values.get(i, 0) for i in range(max(values, default=0) + 1)]),
        col(partition_col).cast("int"),
    )


def compute_partition_offsets(
    df: DataFrame, partition_col: str, amount: str | Column
) -> Column:
    """Return, for each row, the sum of ``amount`` over all partitions with a lower ID.

    One total per partition is collected to the driver.
    """
    totals = dict(sorted(df.groupBy(partition_col).agg(F.sum(amount)).collect()))
    return get_partition_value(
        partition_col,
        dict(zip(totals, accumulate(totals.values(), initial=0), strict=False)),
    )


def add_row_index(df: DataFrame, index_col: str, scratch: Scratch) -> DataFrame:
    """Materialize the rows and add a zero-based index, ordered by partition and then by position within it."""
    local_index = monotonically_increasing_id().bitwiseAND(_IDS_PER_PARTITION - 1)
    materialized = scratch.table(
        index_col,
        df.withColumns({"_part": spark_partition_id(), index_col: local_index}),
    )
    return materialized.withColumn(
        index_col,
        compute_partition_offsets(materialized, "_part", lit(1)) + col(index_col),
    ).drop("_part")


def add_interval_index(
    df: DataFrame, index_col: str, value_col: str, starts: Sequence[int]
) -> DataFrame:
    """Add the index of the last entry in ``starts`` that is at most ``value_col``, or -1 if there is none.

    Uses binary search, so ``starts`` must be in ascending order.
    """
    starts_array = numbers(starts)
    df = df.withColumn(index_col, lit(-1))
    for bit in reversed(range(len(starts).bit_length())):
        probe_index = col(index_col) + (1 << bit)
        df = df.withColumn(
            index_col,
            when(
                get(starts_array, probe_index) <= col(value_col), probe_index
            ).otherwise(col(index_col)),
        )
    return df
