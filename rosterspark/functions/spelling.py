"""Signatures used as blocking keys in fuzzy joins to avoid an all-pairs comparison.

Strings within edit distance ``max_edits`` always share a signature; other pairs rarely do.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    concat,
    flatten,
    floor,
    greatest,
    least,
    left,
    lit,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

# At this length, deletion neighborhoods become too large and segments become long enough to be selective.
LONG_TEXT_THRESHOLD = 18


def edit_signatures(text: Column, max_edits: int) -> Column:
    """Return an array of distinct signature hashes.

    Strings with a length near :data:`LONG_TEXT_THRESHOLD` get both deletion and segment signatures.
    """
    length = F.length(text)
    empty = array().cast("array<bigint>")
    short_hashes = when(
        length < LONG_TEXT_THRESHOLD + max_edits, _deletion_hashes(text, max_edits)
    ).otherwise(empty)
    long_hashes = when(
        length >= LONG_TEXT_THRESHOLD, _segment_hashes(text, max_edits)
    ).otherwise(empty)
    return array_union(short_hashes, long_hashes)


def _deletion_hashes(text: Column, max_edits: int) -> Column:
    """Hash the deletion neighborhood. Similar strings are equal once their edited positions are deleted."""

    def generate_deletions(word: Column) -> Column:
        positions = sequence(lit(0), F.length(word))
        return transform(
            positions, lambda pos: concat(left(word, pos), substr(word, pos + 2))
        )

    variants = array(text)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, generate_deletions)))
    return transform(variants, lambda variant: xxhash64(variant))


def _segment_hashes(text: Column, max_edits: int) -> Column:
    """Hash the candidate substrings for each segment.

    Of the shorter string's ``max_edits + 1`` segments, at least one is unchanged and shifted by at most ``max_edits``.
    See Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity joins" (VLDB 2012).
    """
    length = F.length(text)
    num_segments = max_edits + 1
    widths = sequence(
        floor((length - max_edits) / num_segments), floor(length / num_segments)
    )

    def hash_segment(width: Column, segment_index: int) -> Column:
        base = width * segment_index + 1
        starts = sequence(
            greatest(base - max_edits, lit(1)),
            least(base + max_edits, length - width + 1),
        )
        return transform(
            starts,
            lambda start: xxhash64(lit(segment_index), substr(text, start, width)),
        )

    return flatten(
        transform(
            widths,
            lambda width: concat(
                *(hash_segment(width, i) for i in range(num_segments))
            ),
        )
    )
