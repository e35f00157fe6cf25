"""Ordered threshold rules, learned by sequential covering and applied as one CASE expression.

The learner follows Cohen, "Fast Effective Rule Induction" (1995). Each rule is grown on two thirds
of the examples, one threshold at a time, and pruned on the remaining third. The examples it covers
are then removed, and the next rule is learned from the rest.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


@dataclass(frozen=True)
class Threshold:
    """Predicate ``feature > value`` if ``above``, else ``feature <= value``. Nulls never match."""

    feature: str
    above: bool
    value: float

    def holds(self, values):
        """Evaluate the predicate on a Spark column or a NumPy array."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}"


@dataclass(frozen=True)
class Rule:
    """Predicts ``verdict`` when every predicate in ``tests`` is true."""

    tests: tuple[Threshold, ...]
    verdict: bool

    def condition(self) -> Column:
        conjunction = lit(True)
        for threshold in self.tests:
            conjunction &= threshold.holds(col(threshold.feature))
        return conjunction

    def __str__(self) -> str:
        return " AND ".join(map(str, self.tests))


@dataclass(frozen=True)
class DecisionList:
    """Predicts using the first matching rule, falling back to ``default``."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self) -> Column:
        return self._case([lit(rule.verdict) for rule in self.rules], lit(self.default))

    def deciding_rule(self) -> Column:
        """Return the text of the first matching rule, or null if none matches."""
        return self._case(
            [lit(str(rule)) for rule in self.rules], lit(None).cast("string")
        )

    def to_sql(self) -> str:
        """Render the rules as a Spark SQL expression for review or reuse in other jobs."""
        branches = "".join(
            f"  WHEN {rule} THEN {rule.verdict}\n" for rule in self.rules
        )
        return (
            f"CASE\n{branches}  ELSE {self.default}\nEND"
            if branches
            else str(self.default)
        )

    def _case(self, results: list[Column], default: Column) -> Column:
        if not self.rules:
            return default
        case_expr = when(self.rules[0].condition(), results[0])
        for rule, result in zip(self.rules[1:], results[1:]):
            case_expr = case_expr.when(rule.condition(), result)
        return case_expr.otherwise(default)


def learn_decision_list(
    features: Sequence[str],
    examples: Sequence[Sequence[float]],
    labels: Sequence[bool],
    min_precision: float = 0.7,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules for the minority class from examples that are already in random order.

    The default prediction is the majority class, or true for a tie or empty input. Training stops
    at the first rule with fewer than ``min_support`` true positives, or with precision below
    ``min_precision`` on the held-out pruning set.
    """
    table = np.array(
        list(map(tuple, examples)), [(name, np.float64) for name in features]
    )
    default = 2 * sum(labels) >= len(labels)
    is_target = np.array(labels, bool) != default
    grow_mask = np.arange(len(table)) % 3 != 2
    rules = []
    while thresholds := _grow_rule(table[grow_mask], is_target[grow_mask]):
        thresholds = _prune_rule(thresholds, table[~grow_mask], is_target[~grow_mask])
        covered = _coverage_mask(thresholds, table)
        holdout_correct = is_target[covered & ~grow_mask]
        if is_target[
            covered
        ].sum() < min_support or holdout_correct.sum() < min_precision * len(
            holdout_correct
        ):
            break
        rules.append(Rule(thresholds, not default))
        table = table[~covered]
        is_target = is_target[~covered]
        grow_mask = grow_mask[~covered]
    return DecisionList(tuple(rules), default)


def _coverage_mask(thresholds: Sequence[Threshold], table: np.ndarray) -> np.ndarray:
    return np.all(
        [threshold.holds(table[threshold.feature]) for threshold in thresholds], axis=0
    )


def _grow_rule(table: np.ndarray, is_target: np.ndarray) -> tuple[Threshold, ...]:
    """Greedily add thresholds by gain until only the target class is covered or no gain remains."""
    thresholds = []
    while is_target.any() and not is_target.all():
        candidates = [
            _find_best_threshold(name, above, table[name], is_target)
            for name in table.dtype.names
            for above in (True, False)
        ]
        gain, threshold = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = threshold.holds(table[threshold.feature])
        table, is_target = table[covered], is_target[covered]
    return tuple(thresholds)


def _find_best_threshold(
    feature: str, above: bool, values: np.ndarray, is_target: np.ndarray
):
    """Return the FOIL gain and threshold of the best split between adjacent distinct values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    n_correct, n_covered = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (is_target, None)
    )
    if above:
        n_correct = is_target.sum() - n_correct
        n_covered = len(is_target) - n_covered
    gains = n_correct * np.log2(np.maximum(n_correct, 1) / n_covered / is_target.mean())
    best_idx = int(gains.argmax())
    return gains[best_idx], Threshold(
        feature,
        above,
        _round_split_point(unique_values[best_idx], unique_values[best_idx + 1]),
    )


def _round_split_point(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    candidates = (
        value
        for value in rounded
        if abs(value - midpoint) <= (high - low) / 4 and value < high
    )
    return next(candidates, float(low))


def _prune_rule(
    thresholds: tuple, table: np.ndarray, is_target: np.ndarray
) -> tuple[Threshold, ...]:
    """Return the shortest rule prefix that maximizes true minus false positives on holdout data."""

    def score_prefix(length: int) -> int:
        is_correct = is_target[_coverage_mask(thresholds[:length], table)]
        return 2 * is_correct.sum() - len(is_correct)

    return thresholds[: max(range(1, len(thresholds) + 1), key=score_prefix)]
