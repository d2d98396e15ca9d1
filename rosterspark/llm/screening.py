"""A Bloom filter built from Spark expressions, used to avoid shuffling rows that cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, get, zeroifnull

from rosterspark.scratch import Scratch

# Maximum filter size in 64-bit words (8 MiB), regardless of the number of keys. The filter is effective up to about
# ten million keys; far beyond that it saturates and every row passes.
FILTER_WORDS = 1 << 20
_WORDS_PER_ROW = 64


def flag_possible_matches(
    df: DataFrame, keys: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Add a ``may_match`` column that is false only if the row's ``key`` is definitely not in ``keys``."""
    row_index = expr(
        f"pmod(shiftright(xxhash64({key}), 32), {FILTER_WORDS // _WORDS_PER_ROW})"
    )
    word_index = expr(f"int(pmod(shiftright(xxhash64({key}), 6), {_WORDS_PER_ROW}))")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    words = keys.groupBy(row_index.alias("_row"), word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    sparse_rows = (
        words.repartition(1)
        .groupBy("_row")
        .agg(expr("map_from_entries(collect_list((word, bits))) AS bits"))
    )
    dense_expr = f"transform(sequence(0, {_WORDS_PER_ROW - 1}), word -> zeroifnull(try_element_at(bits, word))) AS _words"
    bloom_filter = scratch.table("filter", sparse_rows.selectExpr("_row", dense_expr))
    joined = df.withColumn("_row", row_index).join(
        broadcast(bloom_filter), "_row", "left"
    )
    is_set = zeroifnull(get("_words", word_index)).bitwiseAND(bit_mask) != 0
    return joined.withColumn("may_match", is_set).drop("_row", "_words")


def filter_possible_matches(
    df: DataFrame, keys: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys``, plus any false positives."""
    return (
        flag_possible_matches(df, keys, key, scratch)
        .filter("may_match")
        .drop("may_match")
    )
