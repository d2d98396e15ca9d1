"""Learn an ordered list of threshold rules by sequential covering, based on RIPPER (Cohen, 1995).

The examples not covered by earlier rules are split into a growing set (two thirds) and a pruning set (one third).
Each rule adds the condition with the highest information gain until it is pure, then is pruned to its best prefix.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``statistic > threshold`` if ``above`` is set, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on a NumPy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class. The first match explains the prediction; no match means negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistic: Callable[[str], Column]) -> Column:
        """Build a single CASE expression that returns the text of the first matching rule, or null."""
        case_expr = None
        for rule in self.rules:
            matches = reduce(
                operator.and_,
                (condition.holds(statistic(condition.statistic)) for condition in rule),
            )
            case_expr = (F if case_expr is None else case_expr).when(
                matches, _format_rule(rule)
            )
        return lit(None).cast("string") if case_expr is None else case_expr

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))


def learn_decision_list(
    examples: Examples,
    target: np.ndarray,
    min_precision: float = 0.9,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that match the rows where ``target`` is true. The rows should be in random order.

    Learning stops at the first rule that, among the rows still uncovered, matches fewer than ``min_support``
    positives or has a precision below ``min_precision``.
    """
    rules = []
    while target.any() and not target.all():
        prune_mask = np.where(target, np.cumsum(target), np.cumsum(~target)) % 3 == 0
        unpruned_rule = _grow_rule(
            _select_examples(examples, ~prune_mask), target[~prune_mask]
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(
            unpruned_rule, _select_examples(examples, prune_mask), target[prune_mask]
        )
        covered = _compute_coverage_mask(rule, examples)
        if (
            target[covered].sum() < min_support
            or target[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        examples = _select_examples(examples, ~covered)
        target = target[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(examples: Examples, target: np.ndarray) -> Rule:
    rule = []
    while not target.all():
        splits = [
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values, target)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        covered = _compute_coverage_mask((condition,), examples)
        examples, target = _select_examples(examples, covered), target[covered]
    return tuple(rule)


def _find_best_splits(
    name: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return ``(gain, margin, condition)`` for the best threshold in each direction. The wider margin breaks ties."""
    levels, level_indices = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    rows_below, positives_below = (
        np.cumsum(np.bincount(level_indices, weights))[:-1]
        for weights in (None, target)
    )
    sides = {
        False: (rows_below, positives_below),
        True: (len(target) - rows_below, target.sum() - positives_below),
    }
    splits = []
    for above, (row_counts, positive_counts) in sides.items():
        gains = positive_counts * np.log2(
            np.maximum(positive_counts, 1) / row_counts / target.mean()
        )
        low, high = levels[gains.argmax() :][:2].tolist()
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(name, above, (low + high) / 2),
            )
        )
    return splits


def _prune_rule(rule: Rule, examples: Examples, target: np.ndarray) -> Rule:
    """Return the shortest prefix with the best Laplace-corrected precision, with redundant conditions removed."""

    def laplace_precision(prefix: Rule) -> float:
        covered_labels = target[_compute_coverage_mask(prefix, examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=laplace_precision
    )
    return tuple(
        {
            (condition.statistic, condition.above): condition
            for condition in best_prefix
        }.values()
    )


def _compute_coverage_mask(rule: Rule, examples: Examples) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples[condition.statistic]) for condition in rule]
    )


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))
