"""Decision lists learned by sequential covering, with each rule grown and then pruned (Cohen, 1995).

Spark computes all counts over the full dataset. Only fixed-resolution histograms are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    inline,
    lit,
    log2,
    nanvl,
    signum,
    struct,
    when,
    xxhash64,
)

from claimloom.functions import named
from claimloom.llm.scratch import ScratchDir

BINS_PER_DOUBLING = 16
MIN_BIN_WIDTH = 1e-3


@dataclass(frozen=True)
class Condition:
    """A threshold test on a feature: `>` if `above` is true, otherwise `<=`. Null values never match."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: Column) -> Column:
        """Return whether the feature value satisfies the condition."""
        return coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            lit(False),
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects rows matching all of its conditions.

    `right` and `wrong` count its true and false positives among the examples not covered by earlier rules.
    """

    conditions: tuple[Condition, ...]
    right: int
    wrong: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is rejected by the first matching rule, or kept if none matches."""

    rules: tuple[Rule, ...]

    def rejected_by(self) -> Column:
        """Build a CASE WHEN over the feature columns that returns the first matching rule as a string, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            matches = reduce(
                and_,
                [
                    condition.holds(named(condition.statistic))
                    for condition in rule.conditions
                ],
            )
            case_expr = case_expr.when(matches, str(rule))
        return case_expr


@dataclass(frozen=True)
class CoveringConfig:
    """Hyperparameters for sequential covering.

    A rule must reject at least `min_support` bad examples with a precision of at least `min_precision`.
    `max_rules` and `max_conditions` keep the list readable.
    """

    max_rules: int = 16
    max_conditions: int = 4
    min_support: int = 3
    min_precision: float = 0.8


def learn_decision_list(
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    is_bad: Column,
    config: CoveringConfig = CoveringConfig(),
) -> DecisionList:
    """Learn rules sequentially, each on the examples that no earlier rule covers.

    Each rule is grown by information gain on two thirds of the examples, then pruned to the prefix that scores best
    on the held-out third. `is_bad` marks the positive class, and examples where it is null are ignored. If there are
    no positive examples, the list is empty.
    """
    features = struct(
        *[
            nanvl(named(name).cast("double"), lit(None)).alias(name)
            for name in feature_cols
        ]
    )
    examples_df = examples_df.select(
        features.alias("values"), is_bad.alias("bad")
    ).where("bad IS NOT NULL")
    rules = []
    with ScratchDir(examples_df.sparkSession, "decision-list") as scratch:
        # Split on a hash of the features so that duplicates cannot leak between the training and holdout sets.
        uncovered_df = scratch.table(
            examples_df.withColumn("held_back", xxhash64("values") % 3 == 0)
        )
        while len(rules) < config.max_rules and (
            conditions := _grow_rule(uncovered_df.where("NOT held_back"), config)
        ):
            rule = _prune_rule(conditions, uncovered_df)
            if rule.right < max(
                config.min_support, config.min_precision * (rule.right + rule.wrong)
            ):
                break
            rules.append(rule)
            uncovered_df = uncovered_df.where(~_covered_by(rule.conditions))
    return DecisionList(tuple(rules))


def _covered_by(conditions: Sequence[Condition]) -> Column:
    return reduce(
        and_,
        [
            condition.holds(col("values")[condition.statistic])
            for condition in conditions
        ],
        lit(True),
    )


def _grow_rule(examples_df: DataFrame, config: CoveringConfig) -> list[Condition]:
    """Add the highest-gain condition until no false positives remain, no split has gain, or `max_conditions` is reached."""
    conditions = []
    while len(conditions) < config.max_conditions:
        splits = _candidate_splits(examples_df.where(_covered_by(conditions)))
        (gain, _), condition, false_pos = max(
            splits, key=lambda split: split[0], default=((0, 0), None, 0)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        if not false_pos:
            break
    return conditions


def _candidate_splits(
    examples_df: DataFrame,
) -> Iterator[tuple[tuple[float, int], Condition, int]]:
    """Yield `((gain, gap in bins), condition, false positives)` for each candidate split."""
    value = col("value")
    bin_index = floor(
        signum(value) * log2(1 + F.abs(value) / MIN_BIN_WIDTH) * BINS_PER_DOUBLING
    ).alias("cell")
    feature_names = examples_df.schema["values"].dataType.names
    pairs = [
        struct(lit(name).alias("statistic"), col("values")[name].alias("value"))
        for name in feature_names
    ]
    histogram_df = (
        examples_df.select("bad", inline(array(*pairs)))
        .where(F.abs(value) < math.inf)
        .groupBy("statistic", bin_index)
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count_if("bad").alias("bad"),
            count_if(~col("bad")).alias("good"),
        )
    )
    for feature, bins in groupby(
        sorted(histogram_df.collect()), key=lambda row: row.statistic
    ):
        bins = list(bins)
        total_bad = sum(row.bad for row in bins)
        total_good = sum(row.good for row in bins)
        cum_bad = cum_good = 0
        for lower, upper in pairwise(bins):
            cum_bad = cum_bad + lower.bad
            cum_good = cum_good + lower.good
            for above, true_pos, false_pos in (
                (False, cum_bad, cum_good),
                (True, total_bad - cum_bad, total_good - cum_good),
            ):
                if true_pos:
                    gain = true_pos * math.log2(
                        true_pos
                        / (true_pos + false_pos)
                        * (total_bad + total_good)
                        / total_bad
                    )
                    condition = Condition(
                        feature, above, _round_between(lower.high, upper.low)
                    )
                    yield (gain, upper.cell - lower.cell), condition, false_pos


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval [low, high]."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        candidate
        for candidate in candidates
        if abs(candidate - midpoint) <= (high - low) / 4
    )


def _prune_rule(conditions: Sequence[Condition], examples_df: DataFrame) -> Rule:
    """Prune the conditions to the shortest prefix with the best smoothed precision on the holdout set."""
    is_bad = col("bad")
    is_holdout = col("held_back")
    prefixes = [tuple(conditions[: i + 1]) for i in range(len(conditions))]
    predicates = (is_bad & is_holdout, is_holdout, is_bad, ~is_bad)
    counts = [
        array(*[count_if(_covered_by(prefix) & predicate) for predicate in predicates])
        for prefix in prefixes
    ]
    scored_rules = [
        (
            (holdout_true_pos + 1) / (holdout_covered + 2),
            Rule(prefix, true_pos, false_pos),
        )
        for prefix, (holdout_true_pos, holdout_covered, true_pos, false_pos) in zip(
            prefixes, examples_df.agg(*counts).first()
        )
    ]
    return max(scored_rules, key=lambda scored_rule: scored_rule[0])[1]
