"""Decision lists over numeric columns, learned by sequential covering.

The learner follows Cohen, "Fast Effective Rule Induction" (1995): grow a conjunction on two thirds
of the examples, prune it on the remaining third, remove the examples it covers, and repeat.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Examples = Mapping[str, np.ndarray]

_COMPARISONS = {"<": operator.lt, ">": operator.gt}


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``statistic < threshold`` or ``statistic > threshold``."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on the given values of its statistic."""
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects the rows it matches."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        """Return a boolean column that is true for rows matching the rule."""
        return reduce(
            operator.and_, [c.holds(col(c.statistic)) for c in self.conditions]
        )

    def covers(self, examples: Examples) -> np.ndarray:
        """Return a boolean mask of the examples matching the rule."""
        return reduce(
            operator.and_, [c.holds(examples[c.statistic]) for c in self.conditions]
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.column(), str(rule))
    return case_expr


@dataclass(frozen=True)
class SequentialCoveringLearner:
    """A sequential covering rule learner and its hyperparameters.

    Positive examples are those that should be rejected. A rule is accepted if, among the examples
    not covered by earlier rules, it covers at least ``min_support`` positives with a precision of
    at least ``min_precision``.
    """

    max_rules: int = 16
    max_conditions: int = 4
    min_support: int = 2
    min_precision: float = 0.9

    def learn(self, examples: Examples, labels: np.ndarray) -> tuple[Rule, ...]:
        """Learn rules that reject the examples whose ``labels`` are true.

        Returns no rules unless both classes are present.
        """
        rules: list[Rule] = []
        remaining = np.ones(len(labels), bool)
        while (
            len(rules) < self.max_rules
            and (remaining & labels).any()
            and (remaining & ~labels).any()
        ):
            holdout = _holdout_mask(remaining & labels) | _holdout_mask(
                remaining & ~labels
            )
            conditions = self._grow(examples, labels, remaining & ~holdout)
            prefixes = [Rule(conditions[:n]) for n in range(1, len(conditions) + 1)]
            accepted = [
                r
                for r in prefixes
                if self._accepts(labels[remaining & r.covers(examples)])
            ]
            if not accepted:
                break
            rules.append(
                max(
                    accepted,
                    key=lambda r: _smoothed_precision(
                        labels[holdout & r.covers(examples)]
                    ),
                )
            )
            remaining &= ~rules[-1].covers(examples)
        return tuple(rules)

    def _grow(
        self, examples: Examples, labels: np.ndarray, covered: np.ndarray
    ) -> tuple[Condition, ...]:
        """Greedily add the highest-gain condition until no negative example is covered."""
        conditions: list[Condition] = []
        while len(conditions) < self.max_conditions and not labels[covered].all():
            splits = [
                split
                for name, values in examples.items()
                for split in _find_best_splits(name, values[covered], labels[covered])
            ]
            if not splits:
                break
            _, best = max(splits, key=operator.itemgetter(0))
            conditions.append(best)
            covered = covered & best.holds(examples[best.statistic])
        return tuple(conditions)

    def _accepts(self, labels: np.ndarray) -> bool:
        return labels.sum() >= max(
            self.min_support, self.min_precision * len(labels), 1
        )


def _holdout_mask(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % 3 == 0)


def _smoothed_precision(labels: np.ndarray) -> float:
    """Compute a rule's Laplace-smoothed precision from the labels of the examples it covers."""
    return (labels.sum() + 1) / (len(labels) + 2)


def _find_best_splits(
    statistic: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Find the best split in each direction, scored by FOIL gain with margin as the tiebreaker."""
    distinct, codes = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    n_below = np.cumsum(np.bincount(codes))[:-1]
    n_pos_below = np.cumsum(np.bincount(codes, labels))[:-1]
    counts = {
        "<": (n_pos_below, n_below),
        ">": (labels.sum() - n_pos_below, len(labels) - n_below),
    }
    splits = []
    for comparison, (n_pos, n_covered) in counts.items():
        gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_covered / labels.mean())
        best = gains.argmax()
        if gains[best] > 0:
            low, high = distinct[best : best + 2]
            condition = Condition(statistic, comparison, float(low + high) / 2)
            splits.append(((gains[best], (high - low) / values.std()), condition))
    return splits
