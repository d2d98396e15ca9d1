"""Group the words of a corpus with much more frequent words at edit distance 1.

Each prefix has an ID in a trie of the words, and each suffix has an ID in a trie of the reversed words (following
Belazzougui, 2009). A word is indexed under the (prefix ID, suffix ID) pair around each letter and each gap between
letters. Words in the same bucket differ only in the single letter, or none, between that prefix and suffix. They are
therefore exact neighbours and need no verification, and bucket size is bounded by the alphabet size plus one. Buckets
are aggregated, never expanded into word pairs.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    reverse,
    struct,
    translate,
    when,
)

from rosterspark.llm.tables import select_texts
from rosterspark.llm.tries import build_trie_paths
from rosterspark.operators.joins import lookup
from rosterspark.scratch import Scratch

# The ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_FREQUENCY_RATIO = 5


def extract_word_occurrences(
    documents: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id, word`` for every maximal run of at least ``min_length`` ``letters``, lowercasing only A to Z.

    Long text is never truncated, and null or empty text produces no words. Duplicate rows are each counted, and other
    columns are ignored.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)
    ascii_lowered = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length("run") == length("run"), lower("run")).otherwise(
        ascii_lowered
    )
    return (
        select_texts(documents)
        .select("doc_id", explode(tokens).alias("run"))
        .select("doc_id", word.alias("word"))
    )


def group_variants(
    occurrences: DataFrame,
    scratch: Scratch,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = MIN_FREQUENCY_RATIO,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each word that meets ``min_length`` and ``min_count``.

    ``n`` is the word's row count, and ``n_near`` counts the words that differ by one inserted, deleted or substituted
    code point. The most frequent of these, with ties going to the first in sort order, is the canonical ``form`` if it
    occurs at least ``dominance`` times as often; otherwise ``form`` and ``form_n`` are null. ``root`` is the end of the
    chain of forms. Null words and other columns are ignored, words have no maximum length, and empty input gives empty
    output.
    """
    if dominance <= 1:
        raise ValueError("A form must be more frequent than its variants")
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    counts = scratch.table(
        "counts",
        counts.filter((length("word") >= min_length) & (col("n") >= min_count)),
    )
    prefixes = build_trie_paths(counts.select("word"), scratch).toDF(
        "word", "rank", "prefixes"
    )
    suffixes = build_trie_paths(counts.select(reverse("word")), scratch).select(
        reverse("key"), "path"
    )
    words = scratch.table(
        "words",
        counts.join(prefixes, "word").join(suffixes.toDF("word", "suffixes"), "word"),
    )

    canonical = when(col("best.n") >= dominance * col("n"), col("best"))
    with_canonical = _aggregate_neighbors(words).select(
        "rank",
        "n",
        "n_near",
        (-canonical["earliness"]).alias("form_rank"),
        canonical["n"].alias("form_n"),
    )
    result = _resolve_roots(with_canonical, scratch)
    for rank_col, word_col in (
        ("rank", "word"),
        ("form_rank", "form"),
        ("root_rank", "root"),
    ):
        result = lookup(
            result, words.select("rank", "word").toDF(rank_col, word_col), [rank_col]
        )
    return result.select("word", "form", "root", "n", "n_near", "form_n")


def _aggregate_neighbors(words: DataFrame) -> DataFrame:
    """Return ``rank, n, n_near, best`` for each word.

    ``best`` holds the ``n, earliness`` (count and negated rank) of the most frequent among the word and its neighbours.
    Deleting any letter in a run of identical letters gives the same word, so only the first counts as a deletion.
    """
    positions = words.selectExpr(
        "rank",
        "n",
        "inline(arrays_zip(prefixes, reverse(suffixes), slice(reverse(suffixes), 2, length(word)),"
        " split(word, ''), array_prepend(split(word, ''), ''))) AS (prefix, from_here, after, letter, previous)",
    )
    unpivot_expr = "stack(2, from_here, true, false, after, false, letter != previous) AS (suffix, gap, cut)"
    entries = positions.selectExpr("rank", "n", "prefix", unpivot_expr).filter(
        "suffix IS NOT NULL"
    )

    bucket_window = Window.partitionBy("prefix", "suffix")
    n_gaps, n_deletions, n_letters = (
        count_if(condition).over(bucket_window)
        for condition in (col("gap"), col("cut"), ~col("gap"))
    )
    n_neighbors = (
        when(col("gap"), n_deletions)
        .when(col("cut"), n_letters - 1 + n_gaps)
        .otherwise(n_letters - 1)
    )
    most_frequent = F.max(struct("n", (-col("rank")).alias("earliness"))).over(
        bucket_window
    )
    neighbor_stats = entries.select(
        "rank", "n", n_neighbors.alias("near"), most_frequent.alias("best")
    )
    return neighbor_stats.groupBy("rank", "n").agg(
        F.sum("near").alias("n_near"), F.max("best").alias("best")
    )


def _resolve_roots(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``root_rank`` by pointer doubling. Counts grow geometrically along a chain, so few iterations are needed."""
    pointers = words.withColumns(
        {"root_rank": coalesce("form_rank", "rank"), "moved": isnotnull("form_rank")}
    )
    while True:
        words, n_updated = scratch.counted_table("roots", pointers, "moved")
        if not n_updated:
            return words
        next_hops = words.filter("form_rank IS NOT NULL").selectExpr(
            "rank AS root_rank", "root_rank AS further"
        )
        updates = {
            "root_rank": coalesce("further", "root_rank"),
            "moved": isnotnull("further"),
        }
        pointers = (
            lookup(words, next_hops, ["root_rank"]).withColumns(updates).drop("further")
        )
