"""Learn an ordered list of readable threshold rules by sequential covering (Cohen, "Fast Effective Rule Induction").

Each rule is grown one condition at a time on two thirds of the examples and pruned on the remaining third. If it is
accepted, the examples it covers are removed and the next rule is learned from the rest. Each condition requires
one Spark aggregation; only histograms are collected to the driver, never the examples.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count, groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count_if,
    floor,
    inline,
    isnan,
    lit,
    struct,
    when,
)

# Bins are about 6% wide at any magnitude above _VALUE_RESOLUTION, so each statistic has at most a few hundred bins.
_BINS_PER_UNIT = 16
_VALUE_RESOLUTION = 1e-3


@dataclass(frozen=True)
class Condition:
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, features: Column) -> Column:
        """Evaluate the condition on a struct of features. Null and NaN values never match."""
        value = features[self.statistic]
        predicate = value > self.threshold if self.is_above else value <= self.threshold
        return value.isNotNull() & ~isnan(value) & predicate

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Column) -> Column:
        return reduce(
            operator.and_,
            (condition.holds(features) for condition in self.conditions),
            lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build a CASE expression returning the text of the first rule that matches a struct of features, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


@dataclass(frozen=True)
class CoveringConfig:
    """Limits on rule count and length, and each rule's minimum support (positives covered) and precision."""

    max_rules: int = 12
    max_conditions: int = 4
    min_support: int = 3
    min_precision: float = 0.8


@dataclass(frozen=True)
class _ClassCounts:
    """Counts of positive and negative examples in the growing and pruning sets."""

    grow_yes: int = 0
    grow_no: int = 0
    prune_yes: int = 0
    prune_no: int = 0

    def __add__(self, other: _ClassCounts) -> _ClassCounts:
        return _ClassCounts(
            *map(operator.add, vars(self).values(), vars(other).values())
        )

    def __sub__(self, other: _ClassCounts) -> _ClassCounts:
        return _ClassCounts(
            *map(operator.sub, vars(self).values(), vars(other).values())
        )

    def gain_over(self, parent: _ClassCounts) -> float:
        """Return the FOIL information gain of narrowing ``parent`` to this subset."""
        if not self.grow_yes:
            return 0.0
        precision, baseline = (
            counts.grow_yes / (counts.grow_yes + counts.grow_no)
            for counts in (self, parent)
        )
        return self.grow_yes * math.log2(precision / baseline)

    def holds_up(self, config: CoveringConfig) -> bool:
        positives = self.grow_yes + self.prune_yes
        negatives = self.grow_no + self.prune_no
        is_precise = (
            positives >= config.min_precision * (positives + negatives)
            and self.prune_yes >= self.prune_no
        )
        return positives >= config.min_support and is_precise


def learn_decision_list(
    examples: DataFrame, config: CoveringConfig = CoveringConfig()
) -> DecisionList:
    """Learn rules that cover the positive examples. The result does not depend on row order or partitioning.

    ``examples`` has a struct of numeric features ``values`` and the booleans ``is_positive`` and ``is_for_pruning``.
    It is scanned once per condition, so it should be materialized. No rules are learned if either class is missing.
    Ties between conditions are broken by the widest relative gap between example values.
    """
    rules: list[Rule] = []
    while len(rules) < config.max_rules and (rule := _learn_rule(examples, config)):
        rules.append(rule)
        examples = examples.filter(~rule.holds(col("values")))
    return DecisionList(tuple(rules))


def _learn_rule(examples: DataFrame, config: CoveringConfig) -> Rule | None:
    """Grow a rule until it covers no negatives, then prune it to the prefix that scores best on the pruning set."""
    rule, prefix_scores = Rule(()), {}
    while len(rule.conditions) < config.max_conditions:
        splits = _candidate_splits(
            _collect_histograms(examples.filter(rule.holds(col("values"))))
        )
        (gain, _), condition, counts = max(
            splits, key=operator.itemgetter(0), default=((0, 0), None, None)
        )
        if gain <= 0:
            break
        rule = Rule((*rule.conditions, condition))
        if counts.holds_up(config):
            prefix_scores[rule] = counts.prune_yes - counts.prune_no
        if not counts.grow_no:
            break
    return max(prefix_scores, key=prefix_scores.get, default=None)


def _collect_histograms(examples: DataFrame) -> list[Row]:
    names = examples.schema["values"].dataType.names
    pairs = (
        struct(lit(name), col("values")[name].cast("double").alias("value"))
        for name in names
    )
    unpivoted = examples.select(
        "is_positive",
        "is_for_pruning",
        inline(array(*pairs)).alias("statistic", "value"),
    )
    is_pos = col("is_positive")
    is_prune = col("is_for_pruning")
    counts = array(
        *map(
            count_if,
            (
                is_pos & ~is_prune,
                ~is_pos & ~is_prune,
                is_pos & is_prune,
                ~is_pos & is_prune,
            ),
        )
    )
    bin_index = floor(asinh(col("value") / _VALUE_RESOLUTION) * _BINS_PER_UNIT)
    bins = unpivoted.filter(F.abs("value") < math.inf).groupBy("statistic", bin_index)
    rows = bins.agg(
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        counts.alias("tally"),
    ).collect()
    return sorted(rows, key=lambda row: (names.index(row.statistic), row.least))


def _candidate_splits(
    histograms: Sequence[Row],
) -> Iterator[tuple[tuple[float, float], Condition, _ClassCounts]]:
    """Yield ``((gain, relative gap width), condition, class counts)`` for both sides of every gap between bins."""
    for statistic, group in groupby(histograms, key=lambda row: row.statistic):
        bins = list(group)
        *cumulative, total = accumulate(_ClassCounts(*row.tally) for row in bins)
        for below, (lower, upper) in zip(cumulative, pairwise(bins)):
            threshold = _simplest_threshold_between(lower.most, upper.least)
            gap_width = (upper.least - lower.most) / (
                abs(upper.least) + abs(lower.most)
            )
            for is_above, counts in ((True, total - below), (False, below)):
                yield (counts.gain_over(total), gap_width), Condition(
                    statistic, is_above, threshold
                ), counts


def _simplest_threshold_between(low: float, high: float) -> float:
    """Return the number with the fewest decimal places in the middle half of the interval."""
    mid = (low + high) / 2
    return next(
        rounded
        for places in count()
        if abs((rounded := round(mid, places)) - mid) <= (high - low) / 4
    )
