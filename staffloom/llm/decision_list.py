"""Ordered threshold rules, learned by sequential covering and applied as one CASE expression.

Each rule is grown on two thirds of the examples that are still uncovered and pruned on the other
third, as in incremental reduced-error pruning (Fürnkranz and Widmer 1994; Cohen 1995).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

MAX_RULES = 32
MAX_CONDITIONS = 4
MIN_SUPPORT = 2

# A rule can fail because of an unlucky split, so stop only after this many consecutive failures.
_MAX_ATTEMPTS = 3

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: ``>`` if ``above`` is set, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the predicate on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: Sequence[Condition]

    def holds(self, features: Mapping):
        """Return whether all conditions hold."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Return the text of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(examples: Examples, positives: np.ndarray) -> list[Rule]:
    """Learn rules that cover the positive examples, each with a precision above 50%."""
    rng = np.random.default_rng(0)
    uncovered = np.ones(len(positives), bool)
    rules: list[Rule] = []
    failures = 0
    while (
        (positives & uncovered).any()
        and len(rules) < MAX_RULES
        and failures < _MAX_ATTEMPTS
    ):
        prune_mask = np.zeros(len(positives), bool)
        for class_mask in (positives, ~positives):
            prune_mask[
                rng.permutation(np.flatnonzero(uncovered & class_mask))[2::3]
            ] = True
        conditions = _grow_rule(examples, positives, uncovered & ~prune_mask)
        rule = (
            _prune_rule(conditions, examples, positives, prune_mask)
            if conditions
            else None
        )
        if rule and _passes_validation(
            rule.holds(examples) & uncovered, positives, prune_mask
        ):
            rules.append(rule)
            uncovered &= ~rule.holds(examples)
            failures = 0
        else:
            failures += 1
    return rules


def _grow_rule(
    examples: Examples, positives: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until no negative example is covered."""
    conditions: list[Condition] = []
    while (covered & ~positives).any() and len(conditions) < MAX_CONDITIONS:
        candidates = [
            _find_best_threshold(feature, above, values[covered], positives[covered])
            for feature, values in examples.items()
            for above in (True, False)
        ]
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_threshold(
    feature: str, above: bool, values: np.ndarray, positives: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the FOIL gain and condition of the best split between adjacent values."""
    distinct, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    if len(distinct) < 2 or not positives.any():
        return 0.0, None
    true_pos = np.cumsum(np.bincount(inverse, positives))[:-1]
    num_covered = np.cumsum(counts)[:-1]
    if above:
        true_pos = positives.sum() - true_pos
        num_covered = len(values) - num_covered
    gains = true_pos * np.log2(np.maximum(true_pos, 1) / num_covered / positives.mean())
    split = int(gains.argmax())
    return float(gains[split]), Condition(
        feature, above, float(distinct[split : split + 2].mean())
    )


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    positives: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the rule with the fewest errors on the pruning set."""
    prefixes = [Rule(tuple(conditions[: last + 1])) for last in range(len(conditions))]
    return max(
        prefixes,
        key=lambda rule: _net_correct_count(
            rule.holds(examples) & prune_mask, positives
        ),
    )


def _passes_validation(
    covered: np.ndarray, positives: np.ndarray, prune_mask: np.ndarray
) -> bool:
    """Check a rule's net correct count, both overall and on the pruning set.

    It must reach ``MIN_SUPPORT`` overall and 1 on the pruning set (0 if that set has no positives).
    """
    min_net_correct = 1 if (prune_mask & positives).any() else 0
    passes_pruning = (
        _net_correct_count(covered & prune_mask, positives) >= min_net_correct
    )
    return passes_pruning and _net_correct_count(covered, positives) >= MIN_SUPPORT


def _net_correct_count(covered: np.ndarray, positives: np.ndarray) -> int:
    return int((covered & positives).sum() - (covered & ~positives).sum())
