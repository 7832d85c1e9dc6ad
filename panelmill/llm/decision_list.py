"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Sample = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: `> threshold` if `above` is true, otherwise `<= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        return reduce(
            and_,
            [
                condition.holds(col(condition.statistic))
                for condition in self.conditions
            ],
        )

    def covers(self, sample: Sample) -> np.ndarray:
        return reduce(
            and_,
            [
                condition.holds(sample[condition.statistic])
                for condition in self.conditions
            ],
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a single CASE expression that returns the first matching rule as a string, or null if none match."""
    no_match = when(lit(False), lit(None).cast("string"))
    return reduce(lambda acc, rule: acc.when(rule.column(), str(rule)), rules, no_match)


def learn_rules(
    sample: Sample, target: np.ndarray, min_precision: float = 0.8, seed: int = 0
) -> list[Rule]:
    """Learn rules that cover the positive (`target`) rows. `sample` maps each statistic to an array of finite values.

    Each rule is grown on two thirds of the rows not covered by earlier rules and pruned on the remaining third.
    Learning stops at the first rule whose precision is below `min_precision` or whose information gain is less than
    its description length. No rules are returned unless both classes are present.
    """
    rng, rules = np.random.default_rng(seed), []
    while target.any() and not target.all():
        grow_mask = _stratified_split_mask(target, rng)
        conditions = _grow_rule(_subset(sample, grow_mask), target[grow_mask])
        if not conditions:
            break
        rule = _prune_rule(conditions, _subset(sample, ~grow_mask), target[~grow_mask])
        covered = rule.covers(sample)
        description_length = len(rule.conditions) * np.log2(len(sample) * len(target))
        gain = _information_gain(target[covered].sum(), covered.sum(), target.mean())
        if target[covered].mean() < min_precision or gain < description_length:
            break
        rules.append(rule)
        sample = _subset(sample, ~covered)
        target = target[~covered]
    return rules


def _subset(sample: Sample, mask: np.ndarray) -> Sample:
    return {name: values[mask] for name, values in sample.items()}


def _stratified_split_mask(target: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    grow_mask = np.ones(len(target), bool)
    for class_mask in (target, ~target):
        grow_mask[rng.permutation(np.flatnonzero(class_mask))[2::3]] = False
    return grow_mask


def _information_gain(
    n_positives: np.ndarray, n_covered: np.ndarray, prior: float
) -> np.ndarray:
    """Return the FOIL information gain in bits for `n_positives` among `n_covered` rows, given base rate `prior`."""
    return n_positives * np.log2(np.maximum(n_positives, 1) / n_covered / prior)


def _grow_rule(sample: Sample, target: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive rows are covered or no split has positive gain."""
    conditions = []
    while not target.all():
        candidates = [
            split
            for name, values in sample.items()
            for split in _find_best_splits(name, values, target)
        ]
        if not candidates:
            break
        _, condition = max(candidates, key=lambda split: split[0])
        conditions.append(condition)
        covered = condition.holds(sample[condition.statistic])
        sample, target = _subset(sample, covered), target[covered]
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best split in each direction, scored by information gain with the normalized margin as tiebreaker."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    rows_below, positives_below = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, target)
    )
    counts_by_side = {
        False: (positives_below, rows_below),
        True: (target.sum() - positives_below, len(target) - rows_below),
    }
    candidates = []
    for above, (n_positives, n_covered) in counts_by_side.items():
        gains = _information_gain(n_positives, n_covered, target.mean())
        if gains.max(initial=0) > 0:
            low, high = unique_values[gains.argmax() :][:2]
            threshold = min((low + high) / 2, np.nextafter(high, low))
            candidates.append(
                (
                    (gains.max(), (high - low) / values.std()),
                    Condition(name, above, float(threshold)),
                )
            )
    return candidates


def _prune_rule(
    conditions: list[Condition], sample: Sample, target: np.ndarray
) -> Rule:
    """Return the shortest prefix of `conditions` that minimizes errors on the held-out pruning set."""
    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return min(
        prefixes, key=lambda rule: np.count_nonzero(rule.covers(sample) != target)
    )
