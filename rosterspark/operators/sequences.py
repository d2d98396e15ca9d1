"""Time-ordered row numbers, lag and lead, without sorting all rows of a key in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from rosterspark.functions.dates import SECONDS_PER_HOUR, to_time_bucket

_MIN_TIMESTAMP = -(2**63)


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the ``previous`` and ``next`` rows' values.

    The first ``order_by`` column must be a timestamp; nulls sort first. Rows are sorted only within hourly buckets.
    A second window, over one summary row per key and hour, supplies row offsets and values across bucket boundaries.
    """
    bucket_keys = [*keys, "_hour"]
    df = df.withColumns(
        {
            "_hour": coalesce(
                to_time_bucket(order_by[0], SECONDS_PER_HOUR), lit(_MIN_TIMESTAMP)
            ),
            "_values": struct(*value_cols),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy("_hour")
    bucket_boundaries = (
        df.groupBy(bucket_keys)
        .agg(
            count(lit(1)).alias("size"),
            min_by("_values", struct(*order_by)).alias("first"),
            max_by("_values", struct(*order_by)).alias("last"),
        )
        .select(
            *bucket_keys,
            (F.sum("size").over(key_window) - col("size")).alias("position"),
            lag("last").over(key_window).alias("previous"),
            lead("first").over(key_window).alias("next"),
        )
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy(*order_by)
    sequence_cols = {
        "position": col("position") + row_number().over(bucket_window),
        "previous": coalesce(lag("_values").over(bucket_window), "previous"),
        "next": coalesce(lead("_values").over(bucket_window), "next"),
    }
    return (
        df.join(bucket_boundaries, bucket_keys)
        .withColumns(sequence_cols)
        .drop("_hour", "_values")
    )
