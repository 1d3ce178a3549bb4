"""Learn an ordered list of threshold rules by sequential covering (Cohen, 1995).

Each rule is grown on two thirds of the remaining examples by greedily adding the threshold with
the highest information gain, then pruned to the prefix that performs best on the held-out third.
The examples it covers are removed, and the next rule is learned from the rest.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]

_COMPARISONS = {">": operator.gt, "<": operator.lt}

_NUM_SPLIT_TRIALS = 5


@dataclass(frozen=True)
class Threshold:
    """A comparison between a statistic and a constant."""

    statistic: str
    comparison: str
    value: float

    def holds(self, values: Any) -> Any:
        """Apply the comparison to an array or a Spark column."""
        return _COMPARISONS[self.comparison](values, self.value)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds, with counts of the positive and negative examples it covered."""

    thresholds: tuple[Threshold, ...]
    positives: int
    negatives: int

    def condition(self, statistics: Column) -> Column:
        """Return a boolean column that is true where the rule matches a struct of statistics."""
        predicates = (
            threshold.holds(statistics[threshold.statistic])
            for threshold in self.thresholds
        )
        return reduce(operator.and_, predicates)

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_match(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.condition(statistics), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    is_positive: np.ndarray,
    *,
    min_precision: float = 0.9,
    min_covered: int = 2,
) -> list[Rule]:
    """Learn rules that match the positive examples and return them in evaluation order.

    A rule must reach ``min_precision`` and cover at least ``min_covered`` remaining positives per
    threshold. Learning stops when several consecutive splits yield no such rule. No rules are
    returned unless both classes are present.
    """
    rules: list[Rule] = []
    remaining, failures = np.arange(len(is_positive)), 0
    shuffle = np.random.default_rng(0).permutation
    while failures < _NUM_SPLIT_TRIALS and 0 < is_positive[remaining].sum() < len(
        remaining
    ):
        remaining = shuffle(remaining)
        remaining = remaining[np.argsort(~is_positive[remaining], kind="stable")]
        is_holdout = np.arange(len(remaining)) % 3 == 2
        thresholds = _grow_rule(examples, is_positive, remaining[~is_holdout])
        prefixes = (
            _evaluate_rule(thresholds[: n + 1], examples, is_positive, remaining)
            for n in range(len(thresholds))
        )
        eligible_rules = [
            rule
            for rule in prefixes
            if rule.positives >= min_covered * len(rule.thresholds)
            and rule.positives >= min_precision * (rule.positives + rule.negatives)
        ]
        failures = 0 if eligible_rules else failures + 1
        if eligible_rules:
            rules.append(
                _prune_rule(
                    eligible_rules, examples, is_positive, remaining[is_holdout]
                )
            )
            remaining = np.setdiff1d(
                remaining, _covered_rows(rules[-1].thresholds, examples, remaining)
            )
    return rules


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, rows: np.ndarray
) -> list[Threshold]:
    thresholds = []
    while not is_positive[rows].all():
        candidates = [
            _best_threshold(statistic, comparison, values[rows], is_positive[rows])
            for statistic, values in examples.items()
            for comparison in _COMPARISONS
        ]
        gain, _, threshold = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        thresholds.append(threshold)
        rows = _covered_rows([threshold], examples, rows)
    return thresholds


def _best_threshold(
    statistic: str, comparison: str, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float, Threshold | None]:
    """Return the best split's FOIL information gain, tie-breaking margin and threshold."""
    sort_indices = np.argsort(values if comparison == "<" else -values, kind="stable")
    values = values[sort_indices]
    positives = np.cumsum(is_positive[sort_indices])
    split_points = np.flatnonzero((values[1:] != values[:-1]) & (positives[:-1] > 0))
    if not len(split_points):
        return 0.0, 0.0, None
    gains = positives[split_points] * np.log2(
        positives[split_points] / (split_points + 1) / is_positive.mean()
    )
    last_covered, first_uncovered = values[split_points[gains.argmax()] :][:2]
    threshold = Threshold(
        statistic, comparison, float(last_covered + first_uncovered) / 2
    )
    return gains.max(), abs(last_covered - first_uncovered) / values.std(), threshold


def _prune_rule(
    prefixes: list[Rule], examples: Examples, is_positive: np.ndarray, rows: np.ndarray
) -> Rule:
    """Return the shortest prefix with the best precision, Laplace-smoothed for small samples."""

    def estimate_precision(prefix: Rule) -> float:
        holdout = _evaluate_rule(prefix.thresholds, examples, is_positive, rows)
        return (holdout.positives + 1) / (holdout.positives + holdout.negatives + 2)

    return max(prefixes, key=estimate_precision)


def _evaluate_rule(
    thresholds: Sequence[Threshold],
    examples: Examples,
    is_positive: np.ndarray,
    rows: np.ndarray,
) -> Rule:
    """Build a rule with its coverage of ``rows``, dropping thresholds that a later one tightens."""
    tightest = {
        (threshold.statistic, threshold.comparison): threshold
        for threshold in thresholds
    }
    covered_labels = is_positive[_covered_rows(thresholds, examples, rows)]
    return Rule(
        tuple(tightest.values()),
        int(covered_labels.sum()),
        int((~covered_labels).sum()),
    )


def _covered_rows(
    thresholds: Sequence[Threshold], examples: Examples, rows: np.ndarray
) -> np.ndarray:
    for threshold in thresholds:
        rows = rows[threshold.holds(examples[threshold.statistic][rows])]
    return rows
