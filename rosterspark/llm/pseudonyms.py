"""Format-preserving pseudonymization of PII such as identifiers, dates and addresses.

Each value is validated, mapped by a keyed permutation over all valid values of its format, and rendered in its original
layout. The mapping is one-to-one and deterministic across documents and runs, and needs no lookup table, shuffle or
Python UDF. Anyone with the key can reverse it, as can anyone with access to the job's query plans, which contain a
value derived from the key.

Candidate spans often overlap, for example when a year precedes a card number or a currency follows an IBAN, so all
candidates are validated first. The longest valid span at each start position is kept, and overlaps are then resolved
from left to right.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from rosterspark.llm.expressions import interleave, let
from rosterspark.llm.feistel import permute
from rosterspark.llm.pii_formats import FORMATS, MATCH_WINDOW_PATTERN, PiiFormat

log = logging.getLogger(__name__)

# Spark redacts configs with "secret" in their name wherever it lists the configuration.
SECRET_CONFIG_KEY = "spark.rosterspark.pseudonyms.secret"
_TRIAL_KEY = "for trial runs only"

# A match must not be part of a longer word or dotted number. A date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"
_PREFILTER_PATTERN = "[0-9@]"


def session_key(spark: SparkSession) -> str:
    """Return the key configured in :data:`SECRET_CONFIG_KEY`.

    If it is unset, log a warning and fall back to a public key that keeps trial runs reproducible.
    """
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        log.warning(
            "%s is not set: anyone can turn these pseudonyms back", SECRET_CONFIG_KEY
        )
    return key or _TRIAL_KEY


def require_key(spark: SparkSession) -> None:
    """Exit if no key is configured, so the command cannot run with the public trial key."""
    if not spark.conf.get(SECRET_CONFIG_KEY, None):
        raise SystemExit(
            f"error: set {SECRET_CONFIG_KEY} to the key for the pseudonyms"
        )


def pseudonymize(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms. Only full month names can change in length.

    Values that fail validation, such as 30 February or a card number with a wrong check digit, are left unchanged.
    Null text stays null, and long text is never truncated. Rows are processed independently, so duplicate rows and
    other columns are preserved, and empty input gives empty output.
    """
    return documents.withColumn("text", _replace_pii(col("text"), key, formats)["text"])


def depseudonymize(
    documents: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    among: Column | None = None,
) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key.

    A pseudonym and its adjacent digits can form a valid value by chance, causing a false match. To prevent this, pass
    ``pseudonyms.value`` from :func:`build_pseudonym_report` as the ``among`` allowlist.
    """
    return documents.withColumn(
        "text", _replace_pii(col("text"), key, formats, True, among)["text"]
    )


def build_pseudonym_report(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Return each row's ``doc_id``, new ``text``, ordered ``pseudonyms`` (``kind, value``) and ``n_replaced``."""
    pseudonymized = documents.select(
        "doc_id", inline(array(_replace_pii(col("text"), key, formats)))
    )
    return pseudonymized.withColumn("n_replaced", F.size("pseudonyms"))


def _replace_pii(
    text: Column,
    key: str,
    formats: Sequence[PiiFormat],
    inverse: bool = False,
    among: Column | None = None,
) -> Column:
    """Return a struct of the rewritten ``text`` and its ``pseudonyms``.

    The text is split into segments at every candidate start position to avoid lookups by string offset.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    start_pattern = f"{_LEFT_BOUNDARY}(?={_combine_patterns(formats)}{_RIGHT_BOUNDARY})"
    # The leading space guarantees a segment before the first candidate.
    padded = concat(lit(" "), text)

    def build_pseudonym(span: Column) -> Column:
        match = span["match"]
        index = span["index"]
        number = span["number"]
        kind = lit([fmt.kind for fmt in formats])[index]
        digits = permute(
            number["digits"],
            number["radices"],
            concat_ws("|", kind, number["tweak"]),
            key,
            inverse,
        )
        value = let(
            digits,
            lambda digits: _select_by_index(
                index, [fmt.render(match, digits) for fmt in formats]
            ),
        )
        return struct(kind.alias("kind"), value.alias("value"))

    def rewrite_segment(segment: Column, overlap: Column) -> Column:
        replacement = when(
            (overlap == 0) & segment["span"].isNotNull(),
            build_pseudonym(segment["span"]),
        )
        return struct(
            replacement.alias("replaced"),
            substr(segment["text"], _consumed_length(segment, overlap) + 1).alias(
                "rest"
            ),
        )

    def build_result(prefix: Column, rewritten: Column) -> Column:
        joined = interleave(rewritten["replaced"]["value"], rewritten["rest"])
        new_text = when(
            F.size(rewritten) > 0, concat(substr(prefix, lit(2)), joined)
        ).otherwise(text)
        return struct(
            new_text.alias("text"),
            array_compact(rewritten["replaced"]).alias("pseudonyms"),
        )

    def rewrite_text(splits: Column) -> Column:
        search_text = when(F.size(splits) > 1, padded).otherwise("")
        windows = regexp_extract_all(
            search_text, lit(f"{start_pattern}(?=({MATCH_WINDOW_PATTERN}))"), 1
        )
        spans = transform(
            windows, lambda window: _find_longest_valid_match(window, formats, among)
        )
        segments = transform(
            spans,
            lambda span, i: struct(splits[i + 1].alias("text"), span.alias("span")),
        )
        rewritten = let(
            segments,
            lambda segments: zip_with(segments, _covered(segments), rewrite_segment),
        )
        return let(rewritten, lambda rewritten: build_result(splits[0], rewritten))

    return let(
        split(
            when(text.rlike(_PREFILTER_PATTERN), padded).otherwise(""), start_pattern
        ),
        rewrite_text,
    )


def _find_longest_valid_match(
    window: Column, formats: Sequence[PiiFormat], among: Column | None
) -> Column:
    """Return the longest valid ``match`` at the start of ``window``, its format ``index`` and its parsed ``number``."""

    def build_prefixes(tokens: Column) -> Column:
        return transform(
            sequence(F.size(tokens), lit(1)),
            lambda size: concat_ws("", F.slice(tokens, 1, size)),
        )

    def is_candidate(match: Column) -> Column:
        return (
            match.rlike(rf"\A{_combine_patterns(formats)}\z")
            if among is None
            else array_contains(among, match)
        )

    def parse_candidate(match: Column) -> Column:
        def build_span(number: Column, index: Column) -> Column:
            return struct(
                match.alias("match"), index.alias("index"), number.alias("number")
            )

        numbers = (
            when(match.rlike(rf"\A(?:{fmt.pattern})\z"), fmt.parse(match))
            for fmt in formats
        )
        return transform(array(*numbers), build_span)

    candidates = F.filter(
        let(split(window, f"(?<=[A-Za-z0-9]){_RIGHT_BOUNDARY}"), build_prefixes),
        is_candidate,
    )
    return get(
        F.filter(
            flatten(transform(candidates, parse_candidate)),
            lambda span: span["number"].isNotNull(),
        ),
        0,
    )


def _covered(segments: Column) -> Column:
    """Return how far a span from an earlier segment extends past the start of each segment.

    The lengths are accumulated in a string because appending to one is fast.
    """

    def accumulate_overlap(acc: Column, segment: Column) -> Column:
        remaining = greatest(
            _consumed_length(segment, acc["covered"]) - length(segment["text"]), lit(0)
        )
        return struct(
            remaining.alias("covered"),
            concat_ws(" ", acc["list"], acc["covered"]).alias("list"),
        )

    overlaps_str = aggregate(
        segments,
        struct(lit(0).alias("covered"), lit("").alias("list")),
        accumulate_overlap,
    )["list"]
    return regexp_extract_all(overlaps_str, lit(r"\d+"), 0).cast("array<int>")


def _consumed_length(segment: Column, overlap: Column) -> Column:
    return when(overlap > 0, overlap).otherwise(
        zeroifnull(length(segment["span"]["match"]))
    )


def _combine_patterns(formats: Sequence[PiiFormat]) -> str:
    return f"(?:{'|'.join(fmt.pattern for fmt in formats)})"


def _select_by_index(index: Column, choices: list[Column]) -> Column:
    return coalesce(*(when(index == i, choice) for i, choice in enumerate(choices)))
