"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers, by adding the
condition with the best FOIL gain, and is then pruned on the remaining third. This is incremental
reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995).
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A predicate: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.12g}"

    def holds(self, features: pd.DataFrame | Mapping[str, Column]):
        """Evaluate the condition on a pandas DataFrame, or build it as a Spark expression."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self, features: pd.DataFrame | Mapping[str, Column]):
        """Evaluate the rule on a pandas DataFrame, or build it as a Spark expression."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )


def first_match(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression for the text of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: pd.DataFrame, target: str, min_support: int = 3, seed: int = 0
) -> list[Rule]:
    """Learn rules that predict a true boolean `target`, using all other columns as features.

    Learning stops at the first rule whose true positives do not exceed its false positives by at
    least `min_support` per condition. Ties between conditions are broken by the widest margin,
    then by column order.
    """
    rules: list[Rule] = []
    while examples[target].any():
        shuffled = examples.sample(frac=1, random_state=seed)
        is_holdout = shuffled.groupby(target).cumcount() % 3 == 2
        conditions = _grow_rule(shuffled[~is_holdout], target)
        if not conditions:
            break
        rule = _prune_rule(conditions, shuffled[is_holdout], target)
        is_covered = rule.holds(examples)
        if _class_margin(examples[target][is_covered]) < min_support * len(
            rule.conditions
        ):
            break
        rules.append(rule)
        examples = examples[~is_covered]
    return rules


def _class_margin(labels: pd.Series) -> int:
    return 2 * int(labels.sum()) - len(labels)


def _grow_rule(examples: pd.DataFrame, target: str) -> tuple[Condition, ...]:
    conditions: tuple[Condition, ...] = ()
    while not examples[target].all():
        labels = examples[target].to_numpy()
        candidates = [
            _find_best_split(feature, above, examples[feature].to_numpy(float), labels)
            for feature in examples.columns.drop(target)
            for above in (True, False)
        ]
        _, best = max(candidates, key=operator.itemgetter(0))
        if best is None:
            break
        conditions += (best,)
        examples = examples[best.holds(examples)]
    return conditions


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return `((gain, margin), condition)` for the best split of a feature in one direction."""
    order = np.argsort(-values if above else values)
    values = values[order]
    split_indices = np.flatnonzero(values[1:] != values[:-1])
    true_positives = np.cumsum(labels[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / labels.mean()
    )
    if gains.max(initial=0) <= 1e-9:
        return (0, 0), None
    low, high = sorted(values[split_indices[gains.argmax()] :][:2])
    return (gains.max(), (high - low) / values.std()), Condition(
        feature, above, _rounded_midpoint(low, high)
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint with as few significant digits as possible."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 13))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4),
        float(low),
    )


def _prune_rule(
    conditions: tuple[Condition, ...], holdout: pd.DataFrame, target: str
) -> Rule:
    """Return the shortest best-scoring rule prefix, or the full rule if `holdout` has no positives."""
    if not holdout[target].any():
        return Rule(conditions)
    prefixes = (Rule(conditions[:length]) for length in range(1, len(conditions) + 1))
    return max(
        prefixes, key=lambda rule: _class_margin(holdout[target][rule.holds(holdout)])
    )
