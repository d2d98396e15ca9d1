"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, min_by, struct, when

from rosterspark.operators.first_rows import union_by_name

ADDED = "added"
REMOVED = "removed"
UPDATED = "updated"


def diff_by_key(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Return ``keys, before, after, change_kind`` for every changed key, using null-safe comparison.

    The ``before`` and ``after`` columns are structs of ``value_cols``, or null where the key is absent. Duplicate
    keys within a snapshot resolve to the first row by ``order_by``. The diff needs only one shuffle. If
    ``num_partitions`` is set, rows are sorted only after the shuffle, in that many evenly sized partitions,
    which avoids an additional map-side sort.
    """
    snapshots = {"before": before, "after": after}
    combined = union_by_name(
        df.withColumn("_version", lit(idx)) for idx, df in enumerate(snapshots.values())
    )
    if num_partitions:
        combined = combined.repartition(num_partitions, *keys)
    agg_exprs = (
        min_by(
            struct(*value_cols),
            when(col("_version") == idx, struct("_version", *order_by)),
        ).alias(name)
        for idx, name in enumerate(snapshots)
    )
    change_kind = (
        when(isnull("before"), ADDED).when(isnull("after"), REMOVED).otherwise(UPDATED)
    )
    return (
        combined.groupBy(*keys)
        .agg(*agg_exprs)
        .filter("NOT before <=> after")
        .withColumn("change_kind", change_kind)
    )
