"""Trace logged alerts back to the rules and features that were in effect when they fired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.time import MINUTE, elapsed_micros
from tickwarden.operators.lookup import lookup_join
from tickwarden.operators.running import with_forward_fill
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.evaluation import completed_at, with_previous_row
from tickwarden.plans.rules import breaches, build_readings, with_active_rule_set
from tickwarden.sources.rules import RuleBook
from tickwarden.sources.schemas import ALERT_KEY, MARKET_KEY, MARKET_TIME_KEY
from tickwarden.sources.scratch import materialise


def audit_alerts(alerts: DataFrame, features: DataFrame, rules: RuleBook) -> DataFrame:
    """Re-evaluate each alert against the rules and features available at its timestamp.

    ``verdict`` reports the first missing input or, if none is missing, whether any entry of the
    alert's rule is breached. Cool-off periods and the logged values are ignored.
    """
    inputs = materialise(
        _get_evaluation_inputs(
            alerts.select(*MARKET_TIME_KEY).distinct(), features, rules
        )
    )
    visible_features = inputs.dropna(subset="row").select(
        F.col("ts").alias("fired_at"), *MARKET_KEY, "row.*"
    )
    confirmed = (
        breaches(build_readings(visible_features, F.col("fired_at"), rules), rules)
        .groupBy(*ALERT_KEY)
        .agg(
            F.min("entry_id").alias("entry_id"),
            F.min_by("value", "entry_id").alias("value"),
        )
    )
    scopes = rules.entries.groupBy("set_id", "rule_id").agg(
        F.collect_set(F.struct("scope_venue", "scope_symbol")).alias("scopes")
    )
    enriched = (
        alerts.select("id", *ALERT_KEY)
        .join(
            inputs.selectExpr(*MARKET_TIME_KEY, "set_id", "row.ts AS feature_ts"),
            list(MARKET_TIME_KEY),
        )
        .join(confirmed, list(ALERT_KEY), "left")
    )
    verdict = (
        F.when(F.isnull("set_id"), "no_rule_set")
        .when(~F.exists("scopes", _scope_matches_market).eqNullSafe(True), "no_rule")
        .when(F.isnull("feature_ts"), "no_features")
        .when(F.isnull("entry_id"), "not_reproduced")
        .otherwise("confirmed")
    )
    return lookup_join(
        enriched, scopes, ("set_id", "rule_id"), ("id",), "left", rules.entry_count
    ).select(
        *("id", *ALERT_KEY, "set_id", "feature_ts"),
        verdict.alias("verdict"),
        "entry_id",
        F.col("value").alias("feature_value"),
    )


def _get_evaluation_inputs(
    alert_times: DataFrame, features: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return the active ``set_id`` and latest visible feature ``row`` per market and alert time."""
    completed_features = with_previous_row(features, rules.longest_lookback).select(
        completed_at().alias("ts"),
        *MARKET_KEY,
        F.struct("ts", "values", "previous").alias("row"),
    )
    events = completed_features.unionByName(alert_times, allowMissingColumns=True)
    events = materialise(events.withColumn("is_moment", F.isnull("row")))
    timeline = Timeline.of_ticks(events, MARKET_KEY, "ts", "is_moment")
    latest_features = with_forward_fill(events, timeline, "row", F.col("row")).filter(
        "is_moment"
    )
    is_recent = (
        elapsed_micros("row.ts", "ts") <= F.col("rule_set.lookback_minutes") * MINUTE
    )
    visible_row = F.when(is_recent & (F.col("rule_set.min_rows") >= 1), F.col("row"))
    return with_active_rule_set(latest_features, rules).select(
        *MARKET_TIME_KEY, "rule_set.set_id", visible_row.alias("row")
    )


def _scope_matches_market(scope: Column) -> Column:
    venue_matches, symbol_matches = (
        F.coalesce(scope[f"scope_{name}"], name) == F.col(name) for name in MARKET_KEY
    )
    return venue_matches & symbol_matches
