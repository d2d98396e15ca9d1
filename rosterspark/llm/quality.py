"""Document quality filtering with two fixed rules and a decision list learned from labelled documents.

The statistics and rules are row-level Spark expressions, so evaluating a corpus takes a single scan, with no
shuffle or Python UDF.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from rosterspark.llm.decision_lists import DecisionList, learn_decision_list
from rosterspark.llm.expressions import let
from rosterspark.llm.labels import draw, sample_training_data

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_PER_CLASS = 4000
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Features for the learned rules: ratios of counts from :func:`compute_text_counts`, so none scales with text length.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "shouted_word_share": ("n_shouted_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_text_counts(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a repeated trigram, including its first occurrence.
    """

    def build_counts(full_text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(full_text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_punctuation": regexp_count(full_text, lit(r"\p{Punct}")),
            "n_shouted_words": regexp_count(full_text, lit(r"\p{Lu}\p{Lu}+")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    full_text = coalesce(text, lit(""))
    words = regexp_extract_all(full_text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(
        words,
        lambda words: let(lines, lambda lines: build_counts(full_text, words, lines)),
    )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS
) -> DecisionList:
    """Learn rules that identify documents whose ``labels.quality`` is 0.

    Trains on the statistics of at most ``per_class`` documents per label, excluding held-out documents and those that
    fail the fixed rules. Returns no rules if either label has no examples, as with an empty table.
    """
    sample = sample_training_data(documents, labels, "quality", per_class)
    with_counts = sample.select(
        "doc_id",
        "label",
        explode(array(compute_text_counts(col("text")))).alias("counts"),
    )
    ratios = with_counts.filter(~_fails_fixed_rules(col("counts"))).select(
        draw().alias("draw"),
        "label",
        *(_compute_ratio(col("counts"), name).alias(name) for name in RATIOS),
    )
    rows = ratios.distinct().orderBy(*ratios.columns).limit(2 * per_class).collect()
    features = {name: np.array([row[name] for row in rows]) for name in RATIOS}
    return learn_decision_list(
        features, np.array([row.label == 0 for row in rows], bool)
    )


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, main counts, ``base_failed``, ``kept`` and first matching learned ``rule``.

    The fixed rules reject text with fewer than 50 words (including null or empty text) and text in which more than
    half of the words are repeated. Long text is never truncated. Duplicate rows and null IDs are evaluated like any
    other row. Other columns are ignored, and empty input gives empty output.
    """
    result = let(
        compute_text_counts(col("text")),
        lambda counts: _build_quality_result(counts, rules),
    )
    return documents.select("doc_id", inline(array(result)))


def filter_by_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    return documents.filter(
        let(
            compute_text_counts(col("text")),
            lambda counts: _build_quality_result(counts, rules)["kept"],
        )
    )


def _fails_fixed_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _build_quality_result(counts: Column, rules: DecisionList) -> Column:
    base_failed = _fails_fixed_rules(counts)
    rule = rules.first_match(lambda name: _compute_ratio(counts, name))
    return struct(
        *(counts[name].alias(name) for name in _REPORTED_COUNTS),
        base_failed.alias("base_failed"),
        (~base_failed & rule.isNull()).alias("kept"),
        rule.alias("rule"),
    )


def _compute_ratio(counts: Column, name: str) -> Column:
    numerator, denominator = RATIOS[name]
    return counts[numerator] / greatest(counts[denominator], lit(1))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Trigrams are suffixed with their position and sorted, which makes duplicates adjacent.
    """

    def count_covered_words(entries: Column, trigrams: Column) -> Column:
        equal_to_next = F.filter(
            sequence(lit(0), size(trigrams) - 2),
            lambda i: trigrams[i] == trigrams[i + 1],
        )
        duplicate_indices = flatten(transform(equal_to_next, lambda i: array(i, i + 1)))
        starts = transform(
            array_distinct(duplicate_indices),
            lambda i: substring_index(entries[i], " ", -1).cast("int"),
        )
        return size(
            array_distinct(flatten(transform(starts, lambda i: array(i, i + 1, i + 2))))
        )

    def count_from_sorted(entries: Column) -> Column:
        trigrams = transform(entries, lambda entry: substring_index(entry, " ", 3))
        return let(trigrams, lambda trigrams: count_covered_words(entries, trigrams))

    positions = sequence(lit(0), size(words) - 3)
    entries = transform(
        positions, lambda i: concat_ws(" ", words[i], words[i + 1], words[i + 2], i)
    )
    return when(size(words) > 3, let(sort_array(entries), count_from_sorted)).otherwise(
        0
    )
