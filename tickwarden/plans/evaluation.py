"""Rule evaluation modes: row-by-row replay, a single pass, or a pass every thirty seconds.

A minute's feature row is complete, and can be evaluated, one minute after its ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwarden.functions.numbers import zero_if_null
from tickwarden.functions.time import (
    MINUTE,
    SECOND,
    TimeSpan,
    elapsed_micros,
    instant,
    ceil_to_boundary,
    add_micros,
)
from tickwarden.operators.grid import generate_time_grid
from tickwarden.operators.nearby import neighbour, with_bounded_windows, with_lag
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.features import current_features
from tickwarden.plans.rules import (
    COOLOFF_KEY,
    format_alerts,
    previous_row_struct,
    breaches,
    get_last_firings,
    build_readings,
    with_active_rule_set,
    with_metric_array,
)
from tickwarden.sources.rules import RuleBook
from tickwarden.sources.schemas import ALERT_KEY, MARKET_KEY

PASS_INTERVAL = 30 * SECOND


def completed_at() -> Column:
    return add_micros("ts", MINUTE)


def with_previous_row(features: DataFrame, lookback: int) -> DataFrame:
    """Return current feature rows with ``values`` and the ``previous`` row within ``lookback``."""
    df = with_metric_array(current_features(features))
    timeline = Timeline.of_series(df, MARKET_KEY, "ts")
    return with_lag(df, timeline, "previous", previous_row_struct(), lookback)


def build_replay_readings(features: DataFrame, rules: RuleBook) -> DataFrame:
    """Build readings that evaluate each feature row once, at its completion time."""
    return build_readings(
        with_previous_row(features, rules.longest_lookback), completed_at(), rules
    )


def get_recent_features(
    features: DataFrame, now: int, lookback: int, count: int
) -> DataFrame:
    """Return each market's latest ``count`` complete rows within ``lookback``, ranked in ``place``."""
    is_visible = F.col("ts").between(instant(now - lookback), instant(now - MINUTE))
    return (
        current_features(features.filter(is_visible))
        .withColumn("place", F.row_number().over(_latest_first_window()))
        .filter(F.col("place") <= count)
        .drop("id")
    )


def build_pass_readings(features: DataFrame, rules: RuleBook, now: int) -> DataFrame:
    """Build readings for a pass at ``now`` from each market's latest complete row in the lookback."""
    latest_features = (
        with_metric_array(
            get_recent_features(features, now, rules.longest_lookback, count=2)
        )
        .withColumn(
            "previous", F.lead(previous_row_struct()).over(_latest_first_window())
        )
        .filter(F.col("place") == 1)
    )
    return build_readings(latest_features, instant(now), rules).filter(
        _is_within_lookback()
    )


def build_pass_alerts(
    readings: DataFrame, rules: RuleBook, logged_alerts: DataFrame
) -> DataFrame:
    """Build the alerts for one pass, suppressing rules still in cool-off after a logged alert."""
    first_entries = (
        breaches(readings, rules)
        .groupBy(*ALERT_KEY, "feature_ts", "cooloff")
        .agg(
            F.min("entry_id").alias("entry_id"),
            F.min_by("value", "entry_id").alias("value"),
        )
    )
    last_fired = get_last_firings(logged_alerts).withColumnRenamed("ts", "fired_at")
    can_fire = F.col("fired_at").isNull() | (
        elapsed_micros("fired_at", "ts") >= F.col("cooloff")
    )
    return format_alerts(
        first_entries.join(last_fired, list(COOLOFF_KEY), "left").filter(can_fire),
        rules,
    )


def build_multi_pass_readings(
    features: DataFrame,
    rules: RuleBook,
    pass_span: TimeSpan,
    interval: int = PASS_INTERVAL,
) -> DataFrame:
    """Compute ``build_pass_readings`` for each multiple of ``interval`` in ``pass_span``, in one plan.

    Instead of querying per pass, each row is exploded into the passes for which it is the latest:
    from its completion until the next row completes or it falls outside the lookback.
    """
    lookback = rules.longest_lookback
    df = with_metric_array(current_features(features))
    timeline = Timeline.of_series(df, MARKET_KEY, "ts")
    window_exprs = {
        "previous": neighbour(timeline, previous_row_struct(), -1, lookback),
        "next_ts": neighbour(timeline, F.col("ts"), 1, lookback),
    }
    valid_from = F.greatest(completed_at(), instant(pass_span.first))
    first_pass = F.unix_micros(ceil_to_boundary(valid_from, interval))
    valid_to = F.least(
        F.unix_micros("next_ts") + (MINUTE - 1),
        F.unix_micros("ts") + lookback,
        F.lit(pass_span.last),
    )
    pass_times = F.when(
        first_pass <= valid_to, F.sequence(first_pass, valid_to, F.lit(interval))
    )
    df = with_bounded_windows(
        df, timeline, window_exprs, behind=lookback, ahead=lookback
    )
    per_pass = df.withColumn("pass_time", F.explode(pass_times))
    return build_readings(per_pass, instant(F.col("pass_time")), rules).filter(
        _is_within_lookback()
    )


def get_pass_time_span(feature_span: TimeSpan) -> TimeSpan:
    """Return the span of passes to run, from the first feature row until the last is complete."""
    if feature_span.is_empty:
        return feature_span
    return TimeSpan(feature_span.first, feature_span.last + MINUTE)


def summarize_passes(
    readings: DataFrame,
    alerts: DataFrame,
    rules: RuleBook,
    pass_span: TimeSpan,
    interval: int = PASS_INTERVAL,
) -> DataFrame:
    """Return one row per pass with its rule set, skipped flag, and market and alert counts."""
    market_counts = readings.groupBy("ts").agg(F.count("*").alias("markets_checked"))
    alert_counts = alerts.groupBy("ts").agg(F.count("*").alias("alerts_fired"))
    return (
        with_active_rule_set(
            generate_time_grid(readings.sparkSession, *pass_span, interval), rules
        )
        .join(market_counts, "ts", "left")
        .join(alert_counts, "ts", "left")
        .select(
            "ts",
            "rule_set.set_id",
            (zero_if_null("rule_set.entry_count") == 0).alias("skipped"),
            zero_if_null("markets_checked").alias("markets_checked"),
            zero_if_null("alerts_fired").alias("alerts_fired"),
        )
    )


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy(*MARKET_KEY).orderBy(F.desc("ts"))


def _is_within_lookback() -> Column:
    return (F.col("min_rows") >= 1) & (
        elapsed_micros("feature_ts", "ts") <= F.col("lookback")
    )
