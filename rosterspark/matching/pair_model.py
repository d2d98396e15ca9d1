"""Classify registration pairs as the same child, siblings (including twins) or unrelated students.

Following Fellegi and Sunter, "A theory for record linkage" (1969), the model estimates the probability of each
comparison outcome given the pair's class. It needs no training labels: rules label the unambiguous pairs, and
expectation maximization (EM) over all pairs infers the rest. Spark compares and aggregates the pairs, so the
fit only needs one count per comparison pattern, of which there are at most 6^6.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    least,
    levenshtein,
    lit,
    regexp_replace,
    substr,
    when,
)

from rosterspark.operators.columns import Columns

COMPARISONS = ("first_name", "last_name", "birth_date", "school", "grade", "contacts")

# Comparison outcomes. NEAR means one typo or a transfer between the two schools; SIMILAR means two typos.
# ALIKE means equally close but distinct first names, common among twins: Daniel and Daniela, Jayden and Kayden.
OUTCOMES = UNKNOWN, SAME, NEAR, SIMILAR, ALIKE, DIFFERENT = range(6)
PAIR_KINDS = ONE_CHILD, SIBLINGS, STRANGERS = range(3)
UNLABELED = -1

# Minimum frequency, absolute and relative to the more common spelling, to count as a distinct name rather than a typo.
MIN_NAME_USES = 3
MIN_NAME_SHARE = 0.1

_EM_ITERATIONS = 50
_SMOOTHING = 0.5


def compare_records(left: Column, right: Column, has_shared_adult: Column) -> Columns:
    """Compare two registration structs and return an outcome column for each of the :data:`COMPARISONS`."""
    names_swapped = (
        (left.first_name != right.first_name)
        & (left.first_name == right.last_name)
        & (left.last_name == right.first_name)
    )
    one_day_apart = F.abs(datediff(left.birth_date, right.birth_date)) == 1
    day_and_month_swapped = right.birth_date.cast("string") == regexp_replace(
        left.birth_date, "-(..)-(..)", "-$2-$1"
    )
    is_near = one_day_apart | day_and_month_swapped
    dob_outcome = _compare_edit_distance(
        left.birth_date.cast("string"), right.birth_date.cast("string")
    )
    is_transfer = (left.school != right.school) & (
        (left.school == right.old_school) | (right.school == left.old_school)
    )
    both_have_adults = left.adults.isNotNull() & right.adults.isNotNull()
    return {
        "first_name": when(names_swapped, NEAR).otherwise(
            _compare_first_names(left, right)
        ),
        "last_name": when(names_swapped, NEAR).otherwise(
            _compare_edit_distance(left.last_name, right.last_name)
        ),
        "birth_date": when(dob_outcome == SAME, SAME)
        .when(is_near, NEAR)
        .otherwise(dob_outcome),
        "school": when(is_transfer, NEAR).otherwise(
            _compare_exact(left.school, right.school)
        ),
        "grade": _compare_exact(left.grade, right.grade),
        "contacts": when(has_shared_adult, SAME)
        .when(both_have_adults, DIFFERENT)
        .otherwise(UNKNOWN),
    }


def rule_based_label() -> Column:
    """Return a pair's class if its comparison outcomes are unambiguous, otherwise :data:`UNLABELED`.

    Matching names and birth dates are not sufficient, since they can coincide in a large population: a match
    also requires a shared adult or school. Pairs with other discrepancies are left to the model.
    """
    first_name, last_name, dob, school, _, contacts = map(col, COMPARISONS)
    is_corroborated = (contacts == SAME) | (
        school.isin(SAME, NEAR) & (contacts == UNKNOWN)
    )
    is_non_match = (
        (first_name == DIFFERENT)
        | (dob == DIFFERENT)
        | ((first_name == ALIKE) & (school == SAME))
    )
    is_unrelated = (contacts == DIFFERENT) & (
        (school == DIFFERENT) | (last_name == DIFFERENT)
    )
    return (
        when(
            first_name.isin(SAME, NEAR)
            & (last_name == SAME)
            & (dob == SAME)
            & is_corroborated,
            ONE_CHILD,
        )
        .when(is_non_match & (contacts == SAME), SIBLINGS)
        .when(is_non_match | is_unrelated, STRANGERS)
        .otherwise(UNLABELED)
    )


def with_match_probability(pairs: DataFrame) -> DataFrame:
    """Fit the model on the compared ``pairs`` and add each pair's ``match_probability`` of being the same child."""
    patterns = (
        pairs.groupBy(*COMPARISONS)
        .count()
        .withColumn("kind", rule_based_label())
        .toArrow()
    )
    outcomes = np.column_stack([patterns[name].to_numpy() for name in COMPARISONS])
    posteriors = _fit(
        outcomes, patterns["count"].to_numpy(), patterns["kind"].to_numpy()
    )
    scores = patterns.select(list(COMPARISONS)).append_column(
        "match_probability", pa.array(posteriors[:, ONE_CHILD])
    )
    return pairs.join(pairs.sparkSession.createDataFrame(scores), list(COMPARISONS))


def _compare_first_names(left: Column, right: Column) -> Column:
    """Compare first names, treating close spellings as distinct names if both are common or only the initial differs.

    Many names differ only in their ending, so a different last letter counts as two typos.
    """
    edit_outcome = _compare_edit_distance(left.first_name, right.first_name)
    min_count = least(left.name_uses, right.name_uses)
    max_count = greatest(left.name_uses, right.name_uses)
    both_common = (min_count >= MIN_NAME_USES) & (
        min_count >= MIN_NAME_SHARE * max_count
    )
    same_after_initial = substr(left.first_name, lit(2)) == substr(
        right.first_name, lit(2)
    )
    last_letter_differs = F.right(left.first_name, lit(1)) != F.right(
        right.first_name, lit(1)
    )
    adjusted_outcome = when(both_common | same_after_initial, ALIKE).when(
        last_letter_differs, SIMILAR
    )
    return coalesce(
        when(edit_outcome.isin(NEAR, SIMILAR), adjusted_outcome), edit_outcome
    )


def _compare_edit_distance(left: Column, right: Column) -> Column:
    edits = levenshtein(left, right, threshold=2)
    outcome = (
        when(edits.isNull(), UNKNOWN)
        .when(edits == 0, SAME)
        .when(edits == 1, NEAR)
        .when(edits == 2, SIMILAR)
    )
    return outcome.otherwise(DIFFERENT)


def _compare_exact(left: Column, right: Column) -> Column:
    return when(left == right, SAME).when(left != right, DIFFERENT).otherwise(UNKNOWN)


def _fit(outcomes: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Run EM and return the posterior class probabilities of each comparison pattern.

    In the einsum subscripts, p is the pattern, c the comparison, o the outcome and k the class.
    """
    one_hot = np.eye(len(OUTCOMES))[outcomes]
    is_unlabeled = labels == UNLABELED
    posteriors = np.where(
        is_unlabeled[:, None], 1 / len(PAIR_KINDS), np.eye(len(PAIR_KINDS))[labels]
    )
    for _ in range(_EM_ITERATIONS):
        weights = posteriors * counts[:, None]
        # Rules label nearly all siblings. Exclude unlabeled pairs so the sibling class does not learn typo patterns.
        weights[is_unlabeled, SIBLINGS] = 0
        expected_counts = np.einsum("pk,pco->kco", weights, one_hot) + _SMOOTHING
        log_probs = np.log(expected_counts / expected_counts.sum(axis=2, keepdims=True))
        joint = (weights.sum(axis=0) + _SMOOTHING) * np.exp(
            np.einsum("pco,kco->pk", one_hot, log_probs)
        )
        posteriors[is_unlabeled] = (joint / joint.sum(axis=1, keepdims=True))[
            is_unlabeled
        ]
    return posteriors
