"""Batch jobs for the risk engine: a single pass, scheduled passes, and historical replay."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.time import MINUTE, instant
from tickwarden.jobs.passes import get_pending_pass_span
from tickwarden.plans import evaluation
from tickwarden.plans.rules import get_last_firings, generate_alerts
from tickwarden.sources.rules import RuleBook
from tickwarden.sources.schemas import (
    ALERT_COLUMNS,
    ALERT_KEY,
    ALERTS,
    ENGINE_ALERTS,
    ENGINE_RUNS,
    TRACED_ALERTS,
)
from tickwarden.sources.scratch import materialise
from tickwarden.sources.tables import Table
from tickwarden.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ENGINE_CYCLE = "engine_cycle"


@dataclass(frozen=True)
class AlertPassResult:
    markets_checked: int
    alerts_fired: int
    alerts: DataFrame


def append_new_alerts(alert_log: Table, alerts: DataFrame) -> None:
    """Append alerts that are not yet logged. ``id`` is a key hash, so it is stable on retry."""
    alert_log.append_new(
        alerts.withColumn("id", F.shiftrightunsigned(F.xxhash64(*ALERT_KEY), 1))
    )


def run_alert_pass(
    features: Table, rules: RuleBook, warehouse: Warehouse, now: int
) -> AlertPassResult:
    """Evaluate the latest rules against each market's latest features and log the alerts.

    Cool-offs are read from the alert log, so they persist across restarts. The pass is skipped if
    there are no rules.
    """
    alert_log = warehouse.create(ALERTS)
    rules = rules.pin()
    if not rules.entry_count:
        log.warning("No rules are in force; the pass is skipped")
        return AlertPassResult(
            0, 0, alert_log.read().select(*ALERT_COLUMNS).filter(F.lit(False))
        )

    recent_features = features.read(now - rules.longest_lookback, now)
    readings = materialise(evaluation.build_pass_readings(recent_features, rules, now))
    prior_alerts = alert_log.read(start=now - rules.longest_cooloff)
    alerts = materialise(
        evaluation.build_pass_alerts(readings, rules, prior_alerts).select(
            *ALERT_COLUMNS
        )
    )
    append_new_alerts(alert_log, alerts)
    market_count = readings.count()
    alert_count = alerts.count()
    log.info("Pass tested %d markets and raised %d alerts", market_count, alert_count)
    return AlertPassResult(market_count, alert_count, alerts)


def run_pending_alert_passes(
    features: Table,
    rules: RuleBook,
    warehouse: Warehouse,
    until: int | None = None,
    interval: int = evaluation.PASS_INTERVAL,
) -> None:
    """Run every scheduled pass that is not yet logged, using the rules in effect at its time.

    Passes run from the first feature row to ``until``, or by default until the last row is
    complete. Alerts are written to the log shared by all jobs, but only alerts raised by these
    scheduled passes count towards their cool-offs.
    """
    alert_log = warehouse.create(TRACED_ALERTS)
    engine_alerts = warehouse.create(ENGINE_ALERTS)
    pass_log = warehouse.create(ENGINE_RUNS)
    full_span = evaluation.get_pass_time_span(features.time_span())
    if full_span.is_empty:
        return
    pending = get_pending_pass_span(
        pass_log,
        full_span if until is None else full_span._replace(last=until),
        interval,
    )
    if pending.is_empty:
        return
    features_with_lookback = features.read(
        pending.first - rules.longest_lookback, pending.last
    )
    readings = materialise(
        evaluation.build_multi_pass_readings(
            features_with_lookback, rules, pending, interval
        )
    )
    engine_alerts.append_new(
        generate_alerts(
            readings, rules, _get_active_cooloffs(engine_alerts, rules, pending.first)
        )
    )
    alerts = engine_alerts.read(pending.first, pending.last + 1)
    append_new_alerts(alert_log, alerts.withColumn("raised_by", F.lit(ENGINE_CYCLE)))
    pass_log.append_new(
        evaluation.summarize_passes(readings, alerts, rules, pending, interval)
    )


def replay(
    features: Table,
    rules: RuleBook,
    alert_log: Table,
    start: int | None = None,
    end: int | None = None,
) -> None:
    """Evaluate each feature row in ``[start, end)`` once and log the resulting alerts.

    Cool-offs carry over from alerts logged before the range, so replaying consecutive ranges
    produces the same log as a single replay of the combined range.
    """
    if start is None:
        readings = evaluation.build_replay_readings(features.read(end=end), rules)
        active_cooloffs = None
    else:
        features_with_lookback = features.read(start - rules.longest_lookback, end)
        in_range = F.col("feature_ts") >= instant(start)
        readings = evaluation.build_replay_readings(
            features_with_lookback, rules
        ).filter(in_range)
        active_cooloffs = _get_active_cooloffs(alert_log, rules, start + MINUTE)
    append_new_alerts(alert_log, generate_alerts(readings, rules, active_cooloffs))


def _get_active_cooloffs(
    alert_log: Table, rules: RuleBook, as_of: int
) -> DataFrame | None:
    """Return the last firings before ``as_of`` whose cool-off may still be active."""
    if alert_log.is_empty():
        return None
    return get_last_firings(alert_log.read(as_of - rules.longest_cooloff, as_of))
