"""Backtest rule changes on historical data to measure their effect on alert volume."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.numbers import zero_if_null, truncated_div
from tickwarden.functions.time import MINUTE, bucket_start
from tickwarden.operators.cooloff import count_firings
from tickwarden.operators.lookup import lookup_join
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.evaluation import completed_at, with_previous_row
from tickwarden.plans.features import current_features
from tickwarden.plans.rules import (
    COOLOFF_KEY,
    breaches,
    apply_rule_cooloff,
    build_readings,
)
from tickwarden.sources.rules import DEFAULT_COOLOFF, RuleBook
from tickwarden.sources.schemas import ALERT_KEY, MARKET_KEY, MARKET_TIME_KEY
from tickwarden.sources.scratch import materialise, truncate_lineage

BACKTEST_THRESHOLDS_BPS = (10, 15, 20, 25, 35, 50, 100)
BACKTEST_COOLOFF_MINUTES = (1, 3, 5, 15)

_THRESHOLDS_PER_STEP = 16

# Sentinel for spreads that overflow a bigint. It is not representable as a double, so it cannot
# collide with a real threshold.
_UNREACHABLE_THRESHOLD = 2**63 - 2


def backtest_thresholds(
    features: DataFrame,
    thresholds_bps: Sequence[int] = BACKTEST_THRESHOLDS_BPS,
    cooloffs_minutes: Sequence[int] = BACKTEST_COOLOFF_MINUTES,
) -> DataFrame:
    """Count spread rule breaches and alerts per venue for each threshold and cool-off pair."""

    def explode_parameter_grid(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "threshold_bps", F.explode(F.lit(list(thresholds_bps)))
        ).withColumn("cooloff_minutes", F.explode(F.lit(list(cooloffs_minutes))))

    grid_columns = ("threshold_bps", "cooloff_minutes")
    breaches_df = explode_parameter_grid(current_features(features)).filter(
        "spread_bps > threshold_bps"
    )
    per_market = count_firings(
        breaches_df,
        Timeline.of_series(breaches_df, (*MARKET_KEY, *grid_columns), "ts"),
        F.col("cooloff_minutes").cast("long") * MINUTE,
    )
    venue_grid = explode_parameter_grid(features.select("venue").distinct())
    return (
        per_market.unionByName(venue_grid, allowMissingColumns=True)
        .groupBy("venue", *grid_columns)
        .agg(
            zero_if_null(F.sum("events")).alias("breaches"),
            zero_if_null(F.sum("firings")).alias("alerts"),
            F.count("symbol").alias("markets_alerted"),
        )
    )


def compare_rule_sets(
    features: DataFrame, old_rules: RuleBook, new_rules: RuleBook
) -> DataFrame:
    """Replay history under two rule sets and count the unchanged, removed and added alerts."""
    max_lookback = max(old_rules.longest_lookback, new_rules.longest_lookback)
    history = materialise(with_previous_row(features, max_lookback))

    def replay(rules: RuleBook, is_new: bool) -> DataFrame:
        firings = apply_rule_cooloff(
            breaches(build_readings(history, completed_at(), rules), rules)
        )
        return firings.select(*ALERT_KEY, F.lit(is_new).alias("is_new"))

    in_old, in_new = F.col("in_old"), F.col("in_new")
    return (
        replay(old_rules, False)
        .unionByName(replay(new_rules, True))
        .groupBy(*ALERT_KEY)
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
        .groupBy(*COOLOFF_KEY)
        .agg(
            F.count_if(in_old & in_new).alias("in_both"),
            F.count_if(~in_new).alias("only_old"),
            F.count_if(~in_old).alias("only_new"),
        )
    )


def calibrate_thresholds(
    features: DataFrame, budget_percent: int = 2, cooloff: int = DEFAULT_COOLOFF
) -> DataFrame:
    """Find each market's lowest integer spread threshold that keeps its alerts within budget.

    The budget is ``budget_percent`` of the market's rows. Alert counts never increase with the
    threshold, so a k-ary search runs for all markets at once: each iteration evaluates evenly
    spaced candidates between a market's bounds and keeps the interval containing the answer.
    If no bigint threshold meets the budget, the market is returned with null threshold and alerts.
    """
    spread = F.greatest("spread_bps", F.lit(0.0))
    spread_ceiling = F.when(spread < 2.0**63, F.ceil(spread)).otherwise(
        _UNREACHABLE_THRESHOLD
    )
    spreads = materialise(
        current_features(features).select(
            *MARKET_TIME_KEY, spread_ceiling.alias("level")
        )
    )
    pending = materialise(_initial_threshold_bounds(spreads, budget_percent, cooloff))
    converged = []
    while not converged or not pending.isEmpty():
        narrowed = truncate_lineage(_narrow_threshold_bounds(spreads, pending, cooloff))
        converged.append(narrowed.filter("low = high"))
        pending = narrowed.filter("low < high").drop("alerts")
    has_threshold = F.col("high") < _UNREACHABLE_THRESHOLD
    return reduce(DataFrame.unionByName, converged).select(
        *MARKET_KEY,
        "budget",
        F.when(has_threshold, F.col("high")).alias("threshold_bps"),
        F.when(has_threshold, F.col("alerts")).alias("alerts"),
    )


def _initial_threshold_bounds(
    spreads: DataFrame, budget_percent: int, cooloff: int
) -> DataFrame:
    """Compute each market's alert ``budget`` and ``low`` and ``high`` bounds on its threshold.

    A time bucket as long as the cool-off contains at most one firing, and at least half of the
    buckets with a breach contain a firing. Counting buckets therefore bounds the threshold.
    """
    market_window = Window.partitionBy(*MARKET_KEY)
    cumulative_buckets = F.sum("cells").over(market_window.orderBy(F.desc("level")))
    budget = truncated_div(F.sum("rows").over(market_window) * budget_percent, 100)

    def max_level_exceeding(bucket_limit_sql: str) -> Column:
        return zero_if_null(
            F.max(F.when(F.expr(f"cells > {bucket_limit_sql}"), F.col("level")))
        )

    return (
        spreads.groupBy(bucket_start("ts", cooloff), *MARKET_KEY)
        .agg(F.count("*").alias("rows"), F.max("level").alias("level"))
        .groupBy(*MARKET_KEY, "level")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("cells"))
        .withColumns({"cells": cumulative_buckets, "budget": budget})
        .groupBy(*MARKET_KEY, "budget")
        .agg(
            max_level_exceeding("2 * budget").alias("low"),
            max_level_exceeding("budget").alias("high"),
        )
    )


def _narrow_threshold_bounds(
    spreads: DataFrame, bounds: DataFrame, cooloff: int
) -> DataFrame:
    """Run one search iteration, returning tighter bounds and the ``alerts`` at the new ``high``."""
    candidate = F.col("rung")
    stride = truncated_div(F.col("high") - F.col("low"), _THRESHOLDS_PER_STEP) + 1
    candidate_thresholds = F.explode(F.sequence("high", "low", -stride))
    breaches_df = (
        lookup_join(
            spreads, bounds, MARKET_KEY, spread_by=("ts",), table_rows=bounds.count()
        )
        .filter("level > low")
        .withColumn("rung", candidate_thresholds)
        .filter("level > rung")
    )
    firing_counts = count_firings(
        breaches_df, Timeline.of_series(spreads, (*MARKET_KEY, "rung"), "ts"), cooloff
    )
    firings = zero_if_null("firings")
    within_budget = firings <= F.col("budget")
    return (
        bounds.withColumn("rung", candidate_thresholds)
        .join(firing_counts, [*MARKET_KEY, "rung"], "left")
        .groupBy(*MARKET_KEY, "budget")
        .agg(
            F.max(F.when(within_budget, F.col("low")).otherwise(candidate + 1)).alias(
                "low"
            ),
            F.min(F.when(within_budget, candidate)).alias("high"),
            F.max(F.when(within_budget, firings)).alias("alerts"),
        )
    )
