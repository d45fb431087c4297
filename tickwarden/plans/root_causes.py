"""Attribute alert bursts to a likely root cause and identify the market where each started.

Each alert is classified using evidence from the other tables for the minute it fired in and the two
preceding minutes, the period its feature row was computed from. The first matching cause applies:

* ``venue_outage``: the whole venue delivered no data for at least ``MIN_OUTAGE_DURATION``.
* ``feed_lag``: many of the market's rows arrived late, or the alert itself is a staleness alert.
* ``market_wide_stress``: a large share of the venue's markets had unusually wide spreads.
* ``market_liquidity``: none of the above, so the issue is specific to the market.

Alerts with the same cause are sessionized into bursts: per venue for outages and market-wide
stress, and per market for the other two causes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.limits import STALENESS_LIMIT, STALE_AFTER
from tickwarden.functions.numbers import indicator
from tickwarden.functions.time import (
    MINUTE,
    SECOND,
    bucket_start,
    elapsed_micros,
    add_micros,
)
from tickwarden.operators.grid import explode_spans
from tickwarden.operators.lookup import lookup_join
from tickwarden.operators.runs import sessionize
from tickwarden.plans.alert_log import INCIDENT_GAP
from tickwarden.plans.arrivals import raw_rows, find_venue_gaps
from tickwarden.plans.spread_history import get_non_null_spreads
from tickwarden.sources.schemas import MARKET_KEY
from tickwarden.sources.scratch import materialise

VENUE_OUTAGE = "venue_outage"
FEED_LAG = "feed_lag"
MARKET_WIDE_STRESS = "market_wide_stress"
MARKET_LIQUIDITY = "market_liquidity"

EVIDENCE_TTL = 2 * MINUTE
MIN_OUTAGE_DURATION = 30 * SECOND
MIN_LATE_SHARE = 0.25
STRESSED_SPREAD_FACTOR = 2
MIN_STRESSED_SHARE = 1 / 3
MIN_STRESSED_MARKETS = 3

_EVIDENCE_COLUMNS = ("outage_seconds", "late_share", "stressed_share", "feed_observed")


def attribute_root_causes(
    alerts: DataFrame, features: DataFrame, trades: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return one row per burst with its strongest evidence. Each alert belongs to exactly one burst.

    The evidence is the outage duration, the share of a market's rows that arrived late and the share
    of markets that were stressed, each null if below its threshold. ``feed_observed`` is false
    outside the raw data history, where an outage is undetectable and appears as feed lag at most.
    """
    is_venue_wide = F.col("cause").isin(VENUE_OUTAGE, MARKET_WIDE_STRESS)
    session_key = ["venue", "cause", "scope"]
    evidence_aggs = [F.max(name).alias(name) for name in _EVIDENCE_COLUMNS]
    alerts_per_minute = materialise(
        _with_causes(alerts, features, raw_rows(trades, quotes))
        .withColumn("scope", F.when(is_venue_wide, "").otherwise(F.col("symbol")))
        .groupBy("minute", *session_key, "symbol")
        .agg(
            F.count("*").alias("alerts"),
            F.min(F.struct("ts", "id", "symbol", "rule_id")).alias("origin"),
            F.max("ts").alias("burst_end"),
            *evidence_aggs,
        )
    )
    bursts = sessionize(
        alerts_per_minute.withColumnRenamed("minute", "ts"),
        session_key,
        INCIDENT_GAP,
        totals={},
    )
    burst_minutes = explode_spans(
        bursts, [*session_key, "first_ts"], "first_ts", "last_ts", MINUTE, "minute"
    )
    first_alert = F.min("origin")
    return (
        alerts_per_minute.join(burst_minutes, ["minute", *session_key])
        .groupBy(*session_key, "first_ts")
        .agg(
            first_alert["ts"].alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            first_alert["symbol"].alias("origin_symbol"),
            first_alert["rule_id"].alias("origin_rule_id"),
            F.count_distinct("symbol").alias("markets"),
            F.sum("alerts").alias("alerts"),
            *evidence_aggs,
        )
        .fillna(False, ["feed_observed"])
        .drop("scope", "first_ts")
    )


def _with_causes(
    alerts: DataFrame, features: DataFrame, arrivals: DataFrame
) -> DataFrame:
    is_late = elapsed_micros("ts", "received_at") > STALE_AFTER
    feed_stats = materialise(
        arrivals.groupBy(
            bucket_start("received_at", MINUTE).alias("since"), *MARKET_KEY
        ).agg(
            F.avg(indicator(is_late)).alias("late_share"),
            F.lit(True).alias("feed_observed"),
        )
    )
    evidence_sources = {
        "outage_seconds": (_find_outage_minutes(arrivals), ["venue"]),
        "stressed_share": (_find_stressed_minutes(features), ["venue"]),
        "feed_observed": (feed_stats, ["venue"]),
        "late_share": (
            feed_stats.filter(F.col("late_share") >= MIN_LATE_SHARE),
            list(MARKET_KEY),
        ),
    }
    alerts = alerts.withColumn("minute", bucket_start("ts", MINUTE))
    for name, (evidence, join_keys) in evidence_sources.items():
        alerts = (
            alerts.join(
                _expand_evidence_to_minutes(evidence, join_keys, name),
                ["minute", *join_keys],
                "left",
            )
            .withColumn(name, F.when(F.col("since") <= F.col("ts"), F.col(name)))
            .drop("since")
        )
    is_outage = F.col("outage_seconds").isNotNull()
    cause = (
        F.when(is_outage, VENUE_OUTAGE)
        .when(
            F.col("late_share").isNotNull()
            | (F.col("metric") == STALENESS_LIMIT.metric),
            FEED_LAG,
        )
        .when(F.col("stressed_share").isNotNull(), MARKET_WIDE_STRESS)
        .otherwise(MARKET_LIQUIDITY)
    )
    return alerts.withColumns(
        {"cause": cause, "feed_observed": is_outage | F.col("feed_observed")}
    )


def _expand_evidence_to_minutes(
    evidence: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Expand evidence to one row per key and minute, from its ``since`` minute through ``EVIDENCE_TTL``."""
    offsets = F.lit(list(range(0, EVIDENCE_TTL + 1, MINUTE)))
    minute = add_micros(bucket_start("since", MINUTE), F.col("delay"))
    return (
        evidence.withColumn("delay", F.explode(offsets))
        .groupBy(minute.alias("minute"), *keys)
        .agg(F.min("since").alias("since"), F.max(value_col).alias(value_col))
    )


def _find_outage_minutes(arrivals: DataFrame) -> DataFrame:
    duration = elapsed_micros("silent_from", "resumed_at")
    outages = find_venue_gaps(arrivals).filter(duration >= MIN_OUTAGE_DURATION)
    first_minute = bucket_start("silent_from", MINUTE)
    return explode_spans(
        outages, outages.columns, first_minute, "resumed_at", MINUTE, "minute"
    ).select(
        "venue",
        F.greatest("minute", "silent_from").alias("since"),
        (duration / SECOND).alias("outage_seconds"),
    )


def _find_stressed_minutes(features: DataFrame) -> DataFrame:
    """Find minutes in which many of a venue's markets had spreads well above their own geometric mean."""
    spreads = materialise(get_non_null_spreads(features).filter("spread_bps > 0"))
    baselines = spreads.groupBy(*MARKET_KEY).agg(
        F.exp(F.avg(F.ln("spread_bps"))).alias("typical")
    )
    is_wide = F.col("spread_bps") >= F.col("typical") * STRESSED_SPREAD_FACTOR
    return (
        lookup_join(spreads, baselines, MARKET_KEY, spread_by=("ts",))
        .groupBy(bucket_start("ts", MINUTE).alias("since"), *MARKET_KEY)
        .agg(F.max(indicator(is_wide)).alias("wide"))
        .groupBy("since", "venue")
        .agg(F.sum("wide").alias("markets"), F.avg("wide").alias("stressed_share"))
        .filter(F.col("markets") >= MIN_STRESSED_MARKETS)
        .filter(F.col("stressed_share") >= MIN_STRESSED_SHARE)
    )
