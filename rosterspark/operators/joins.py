"""Join operators for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

NUM_SALTS = 128
ROWS_PER_SALT = 8
HOT_KEY_FRACTION = 0.01


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys``, keeping the join eligible for skew optimisation.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the join's
    own shuffle and no downstream operator relies on the join's partitioning. A plain join to a table that was
    just grouped by the key meets neither condition, leaving the hot key in a single task. A null-safe join
    is partitioned by its own derived expressions, so both conditions always hold.

    No broadcast hint is applied: Spark broadcasts ``lookup_df`` only if it is under the size threshold.
    Null keys never match unless ``nulls_match`` is set.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform a salted many-to-many inner join, for outputs that can be far larger than the inputs.

    AQE detects skew from input sizes, so it would leave a high fan-out key in a single task. Instead, ``left`` is
    salted by a hash of ``salt_by`` and ``right`` is replicated for each salt. A key gets one salt per
    :data:`ROWS_PER_SALT` rows in ``left``, capped at :data:`NUM_SALTS`, so low-frequency keys are not replicated.
    """
    salt_counts = left.groupBy(*keys).agg(
        expr(f"least(ceil(count(*) / {ROWS_PER_SALT}), {NUM_SALTS}) AS _salts")
    )
    hot_keys = salt_counts.filter("_salts > 1")
    num_salts = coalesce("_salts", lit(1))
    salted = lookup(left, hot_keys, keys).withColumn(
        "_salt", pmod(xxhash64(salt_by), num_salts)
    )
    replicated = lookup(right, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Force a sort-merge join: small inputs would otherwise be broadcast, which defeats the salting.
    return lookup(
        replicated.drop("_salts"),
        salted.drop("_salts").hint("merge"),
        [*keys, "_salt"],
        "inner",
    ).drop("_salt")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, typical: DataFrame
) -> DataFrame:
    """Perform a left :func:`lookup` with salted hot keys, for stateful streams where Spark does not handle skew.

    The hot keys are null and any key with at least :data:`HOT_KEY_FRACTION` of the rows in the representative
    dataset ``typical``, so there are few of them. Their rows in ``df`` are salted by ``row_no``, and their rows
    in ``lookup_df`` are replicated for each salt.
    """
    hot_keys = typical.freqItems([key], HOT_KEY_FRACTION).first()[0]
    num_salts = when(isnull(key) | col(key).isin(hot_keys), NUM_SALTS).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash("row_no"), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted, replicated, [key, "_salt"]).drop("_salt")
