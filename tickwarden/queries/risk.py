"""Batch and streaming risk engine queries: rules, breaches, alerts and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.time import MINUTE, time_span
from tickwarden.jobs import alerts as jobs
from tickwarden.jobs.catalog import load_history
from tickwarden.jobs.features import backfill_features
from tickwarden.jobs.reports import write_risk_scores
from tickwarden.jobs.system import run_all
from tickwarden.plans import audit, dashboards, evaluation, rules
from tickwarden.sources.rules import RuleBook, RuleFile
from tickwarden.sources.schemas import (
    ALERTS,
    ENGINE_ALERTS,
    FEATURES,
    FRAMES,
    MARKET_KEY,
    QUOTES,
    RULE_SETS,
    RULES,
    SCORES,
    TRACED_ALERTS,
)
from tickwarden.sources.warehouse import Warehouse, read_tables
from tickwarden.streaming import alerts as streams
from tickwarden.streaming.features import read_feature_stream
from tickwarden.streaming.live import start_live_monitoring
from tickwarden.streaming.system import start_all


def rule_set_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every saved rule with defaults applied and its validation error, if any."""
    return rules.validate_rule_entries(*read_tables(spark, data_dir, RULE_SETS, RULES))


def rule_scope_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markets and feature rows in scope for each current rule."""
    source = Warehouse(spark, data_dir)
    return rules.scope_coverage(source.read(FEATURES), RuleBook.load(source).pin())


def rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feature row and current rule it breaches, before applying cool-offs."""
    source = Warehouse(spark, data_dir)
    current_rules = RuleBook.load(source).pin()
    readings = evaluation.build_replay_readings(source.read(FEATURES), current_rules)
    return rules.breaches(readings, current_rules).select(
        F.col("feature_ts").alias("ts"),
        *(
            *MARKET_KEY,
            "entry_id",
            "rule_id",
            "metric",
            "op",
            "value",
            "prev_value",
            "threshold",
        ),
    )


def recent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the next evaluation pass: each market's latest rows in the lookback."""
    source = Warehouse(spark, data_dir)
    current_rules = RuleBook.load(source).pin()
    now = _get_next_pass_time(source)
    num_rows = max((version.min_rows for version in current_rules.versions), default=0)
    return evaluation.get_recent_features(
        source.read(FEATURES), now, current_rules.longest_lookback, num_rows
    )


def risk_evaluation_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one evaluation pass as of the end of the latest feature minute and return new alerts."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, registered=True)
    load_history(target.create(ALERTS), source.read(ALERTS))
    rule_book = RuleBook.load(source)
    now = _get_next_pass_time(source)
    return jobs.run_alert_pass(source.table(FEATURES), rule_book, target, now).alerts


def risk_engine_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts from a pass every 30 seconds over all history, with point-in-time rules."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    jobs.run_pending_alert_passes(source.table(FEATURES), RuleBook.load(source), target)
    return target.read(ENGINE_ALERTS)


def risk_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rule set used, markets checked and alerts fired for each evaluation pass."""
    source = Warehouse(spark, data_dir)
    features = source.read(FEATURES)
    rule_book = RuleBook.load(source)
    pass_span = evaluation.get_pass_time_span(time_span(features, "ts"))
    readings = evaluation.build_multi_pass_readings(features, rule_book, pass_span)
    return evaluation.summarize_passes(
        readings,
        rules.apply_rule_cooloff(rules.breaches(readings, rule_book)),
        rule_book,
        pass_span,
    )


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored features against the current rules and return the alert log."""
    source = Warehouse(spark, data_dir)
    alert_log = Warehouse.scratch(spark).create(ALERTS)
    jobs.replay(source.table(FEATURES), RuleBook.load(source).pin(), alert_log)
    return alert_log.read().drop("id")


def standard_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill features from the stored quotes and return the alerts the standard rules raise."""
    target = Warehouse.scratch(spark)
    standard_rules = RuleBook.from_file(spark, RuleFile.standard())
    backfill_features(Warehouse(spark, data_dir).table(QUOTES), target)
    jobs.replay(target.table(FEATURES), standard_rules, target.create(ALERTS))
    return target.read(ALERTS).drop("id")


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the feature stream against the current rules and return the alert log."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    streams.start_alerts(
        read_feature_stream(source), RuleBook.load(source), target
    ).awaitTermination()
    return target.read(ALERTS).drop("id")


def alert_stream_live_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the feature stream against rules that change mid-stream and return the alert log."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    streams.start_live_rule_alerts(
        read_feature_stream(source), source, target
    ).awaitTermination()
    return target.read(TRACED_ALERTS).drop("id", "raised_by")


def frames_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end batch pipeline on the landed frames and return the alerts."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    run_all(source.read(FRAMES), RuleBook.load(source), target)
    return target.read(ALERTS).drop("id")


def frames_to_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline and return the alerts for finalised minutes."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    start_all(source.stream(FRAMES), RuleBook.load(source), target)
    return target.read(ALERTS).drop("id")


def live_monitoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run live monitoring on stored quotes and frames; return alerts raised as minutes close."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    frames = source.stream(FRAMES)
    stored_quotes = source.table(QUOTES)
    start_live_monitoring(frames, source, target, earlier_quotes=stored_quotes)
    return target.read(TRACED_ALERTS).drop("id", "raised_by")


def shared_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk monitor after the engine cycle and live-rule stream append to one log."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    load_history(target.create(ALERTS), source.read(ALERTS))
    jobs.run_pending_alert_passes(source.table(FEATURES), RuleBook.load(source), target)
    streams.start_live_rule_alerts(
        read_feature_stream(source), source, target
    ).awaitTermination()
    return dashboards.risk_monitor(
        target.read(TRACED_ALERTS),
        cycle_alerts=F.col("raised_by") == jobs.ENGINE_CYCLE,
        stream_alerts=F.col("raised_by") == streams.LIVE_RULE_STREAM,
    )


def alert_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged alert against the rules and features as of its timestamp."""
    source = Warehouse(spark, data_dir)
    return audit.audit_alerts(
        source.read(ALERTS), source.read(FEATURES), RuleBook.load(source)
    )


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rolling liquidity, volatility, infrastructure and composite scores."""
    return write_risk_scores(
        Warehouse(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def risk_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores from the feature stream and return the score table."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    streams.start_risk_scores(read_feature_stream(source), target).awaitTermination()
    return target.read(SCORES)


def _get_next_pass_time(source: Warehouse) -> int:
    """Return the end of the latest stored feature minute, when its row is complete."""
    return source.table(FEATURES).time_span().last + MINUTE
