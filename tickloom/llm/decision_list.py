"""Ordered lists of threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Table = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A threshold predicate on one feature. Supports both NumPy arrays and Spark columns."""

    feature: str
    is_above: bool
    value: float

    def holds(self, features):
        return (
            features[self.feature] > self.value
            if self.is_above
            else features[self.feature] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features):
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class RuleLearningConfig:
    """Search limits. Learning stops after ``patience`` consecutive rules are rejected for low support or precision."""

    max_rules: int = 24
    max_thresholds: int = 4
    min_support: int = 3
    min_precision: float = 0.8
    patience: int = 4
    seed: int = 0


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Table,
    is_target: np.ndarray,
    config: RuleLearningConfig = RuleLearningConfig(),
) -> list[Rule]:
    """Learn rules that predict the target rows, fitting each rule on the rows not covered by earlier ones.

    Each rule is grown on a random two thirds of those rows, then pruned and validated on the held-out third.
    """
    rng = np.random.default_rng(config.seed)
    rules: list[Rule] = []
    failures = 0
    while (
        len(rules) < config.max_rules
        and failures < config.patience
        and is_target.sum() >= config.min_support
    ):
        in_grow_set = rng.random(len(is_target)) < 2 / 3
        thresholds = _grow(
            _rows(features, in_grow_set), is_target[in_grow_set], config.max_thresholds
        )
        rule = _prune(
            thresholds, _rows(features, ~in_grow_set), is_target[~in_grow_set]
        )
        is_covered = rule.holds(features) if rule else np.zeros(len(is_target), bool)
        if is_target[is_covered].sum() < max(
            config.min_support, config.min_precision * is_covered.sum()
        ):
            failures += 1
            continue
        rules.append(rule)
        features = _rows(features, ~is_covered)
        is_target = is_target[~is_covered]
        failures = 0
    return rules


def _rows(features: Table, mask: np.ndarray) -> Table:
    return {name: values[mask] for name, values in features.items()}


def _grow(
    features: Table, is_target: np.ndarray, max_thresholds: int
) -> list[Threshold]:
    """Greedily add the highest-gain threshold, up to ``max_thresholds`` times, until only target rows are covered."""
    thresholds: list[Threshold] = []
    while len(thresholds) < max_thresholds and is_target.any() and not is_target.all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values, is_target)
        ]
        if not splits:
            break
        *_, best = max(splits, key=lambda split: split[:2])
        thresholds.append(best)
        is_covered = best.holds(features)
        features, is_target = _rows(features, is_covered), is_target[is_covered]
    return thresholds


def _find_best_splits(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return (gain, relative gap, threshold) for the best split in each direction, if its FOIL gain is positive.

    Split points are midpoints between adjacent values. The gap breaks ties in gain, since a wider one is more robust.
    """
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return []
    rows_below, targets_below = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, is_target)
    )
    counts = {
        False: (rows_below, targets_below),
        True: (len(values) - rows_below, is_target.sum() - targets_below),
    }
    splits = []
    for is_above, (n_rows, n_targets) in counts.items():
        gains = n_targets * np.log2(
            np.maximum(n_targets, 1e-9) / n_rows / is_target.mean()
        )
        low, high = uniques[gains.argmax() :][:2].tolist()
        if gains.max() > 1e-9:
            splits.append(
                (
                    gains.max(),
                    (high - low) / np.ptp(uniques),
                    Threshold(name, is_above, (low + high) / 2),
                )
            )
    return splits


def _prune(
    thresholds: Sequence[Threshold], features: Table, is_target: np.ndarray
) -> Rule | None:
    """Return the shortest rule prefix that minimizes errors on held-out rows, or None if no prefix reduces them."""
    best_rule, best_score = None, 0
    for length in range(1, len(thresholds) + 1):
        rule = Rule(tuple(thresholds[:length]))
        covered_labels = is_target[rule.holds(features)]
        score = covered_labels.sum() - (~covered_labels).sum()
        if score > best_score:
            best_rule, best_score = rule, score
    return best_rule
