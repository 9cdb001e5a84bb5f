"""Decision lists of threshold conjunctions, learned by sequential covering with reduced-error pruning.

See Fuernkranz and Widmer, "Incremental Reduced Error Pruning" (1994).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a structured array of examples."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is rejected by the first matching rule, and accepted if none match."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build a ``CASE WHEN`` over a feature struct that returns the first matching rule as text, or null."""
        cases = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            cases = cases.when(_covers(rule, features), " and ".join(map(str, rule)))
        return cases

    def to_json(self) -> str:
        """Serialize the rules to JSON so they can be stored, reviewed and edited."""
        return json.dumps(
            [[astuple(condition) for condition in rule] for rule in self.rules]
        )

    @classmethod
    def from_json(cls, text: str) -> DecisionList:
        """Deserialize a decision list produced by ``to_json``."""
        return cls(
            tuple(
                tuple(Condition(*fields) for fields in rule)
                for rule in json.loads(text)
            )
        )


def learn_decision_list(
    feature_names: Sequence[str],
    rows: Sequence[Sequence[float]],
    rejected: Sequence[bool],
    max_conditions: int = 4,
    min_support: int = 2,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn a decision list that covers the rejected rows.

    Each rule is grown on two thirds of the uncovered rows and pruned on the remaining holdout set. Learning stops at
    the first rule that covers fewer than ``min_support`` rejected rows, or whose precision is below ``min_precision``
    on the holdout set or on all uncovered rows. The list is empty unless both classes are present.
    """
    examples = np.array(
        [tuple(row) for row in rows], dtype=[(name, float) for name in feature_names]
    )
    labels = np.array(rejected, bool)
    rules = []
    while labels.any() and not labels.all():
        holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 2
        unpruned_rule = _grow_rule(examples[~holdout], labels[~holdout], max_conditions)
        if not unpruned_rule:
            break
        rule = _prune_rule(
            unpruned_rule, examples[holdout], labels[holdout], min_precision
        )
        covered = _covers(rule, examples)
        is_precise = all(
            mask.any() and labels[mask].mean() >= min_precision
            for mask in (covered, covered & holdout)
        )
        if labels[covered].sum() < min_support or not is_precise:
            break
        rules.append(_drop_redundant_conditions(rule))
        examples, labels = examples[~covered], labels[~covered]
    return DecisionList(tuple(rules))


def _covers(rule: Rule, features: Column | np.ndarray) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _drop_redundant_conditions(rule: Rule) -> Rule:
    """Drop conditions implied by a later condition with the same feature and direction."""
    return tuple(
        {(condition.feature, condition.above): condition for condition in rule}.values()
    )


def _grow_rule(examples: np.ndarray, labels: np.ndarray, max_conditions: int) -> Rule:
    """Greedily add up to ``max_conditions`` conditions, until only rejected rows are covered or no split has gain."""
    rule: Rule = ()
    while not labels.all() and len(rule) < max_conditions:
        splits = (
            _find_best_split(examples, labels, name, above)
            for name in examples.dtype.names
            for above in (True, False)
        )
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        rule += (condition,)
        covered = condition.holds(examples)
        examples, labels = examples[covered], labels[covered]
    return rule


def _find_best_split(
    examples: np.ndarray, labels: np.ndarray, name: str, above: bool
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and its condition. Thresholds are midpoints between adjacent feature values."""
    order = np.argsort(-examples[name] if above else examples[name], kind="stable")
    values = examples[name][order]
    split_indices = np.flatnonzero(values[:-1] != values[1:])
    if not len(split_indices):
        return 0.0, None
    true_positives = np.cumsum(labels[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / labels.mean()
    )
    best_index = split_indices[gains.argmax()]
    return float(gains.max()), Condition(
        name, above, float(values[best_index : best_index + 2].mean())
    )


def _prune_rule(
    rule: Rule, examples: np.ndarray, labels: np.ndarray, min_precision: float
) -> Rule:
    """Return the highest-scoring prefix of the rule, preferring the shortest on ties.

    Trailing conditions are dropped if the rows they exclude have a rejection rate of at least ``min_precision``.
    """

    def score_prefix(prefix: Rule) -> float:
        covered = _covers(prefix, examples)
        return labels[covered].sum() - min_precision * covered.sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
