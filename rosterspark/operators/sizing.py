"""Estimate task counts from row counts, so that per-task memory stays bounded as tables grow.

Spark sizes tasks by compressed bytes. IDs and codes compress so well that one task can receive many millions of rows.
"""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count of one per :data:`ROWS_PER_TASK` rows, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )
