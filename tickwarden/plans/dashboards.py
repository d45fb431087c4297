"""Datasets for the operations, market health and risk dashboards."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.limits import (
    STALE_AFTER_MS,
    STANDARD_LIMITS,
    breaches_any,
    is_critical,
)
from tickwarden.functions.numbers import RUNNING_TOTAL_TYPE, zero_if_null, truncated_div
from tickwarden.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    bucket_start,
    elapsed_micros,
    instant,
    is_on_boundary,
    time_span,
    truncated_millis,
    utc_date,
)
from tickwarden.operators.grid import explode_spans
from tickwarden.operators.nearby import with_bounded_windows, with_lag
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.arrivals import count_arrivals_per_minute, raw_rows
from tickwarden.plans.features import current_features
from tickwarden.sources.rules import DEFAULT_LOOKBACK
from tickwarden.sources.schemas import MARKET_KEY, MARKET_TIME_KEY, METRIC_COLUMNS
from tickwarden.sources.scratch import materialise


def ingestion_health(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count rows received per market and minute, zero-filling gaps up to the latest arrival."""
    count_exprs = {
        "trades": F.count_if("is_trade"),
        "quotes": F.count_if(~F.col("is_trade")),
    }
    return (
        count_arrivals_per_minute(raw_rows(trades, quotes), count_exprs, with_open=True)
        .withColumn("silent", F.col("trades") + F.col("quotes") == 0)
        .drop("since")
    )


def market_coverage(quotes: DataFrame) -> DataFrame:
    """Return each market's quote time range and the fraction of its minutes that have quotes."""
    span = elapsed_micros(bucket_start("first_ts", MINUTE), "last_ts")
    return (
        quotes.groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("quotes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct(bucket_start("ts", MINUTE)).alias("active_minutes"),
        )
        .withColumn("span_minutes", truncated_div(span, MINUTE) + 1)
        .withColumn("coverage", F.col("active_minutes") / F.col("span_minutes"))
    )


def feed_freshness(
    trades: DataFrame, quotes: DataFrame, as_of: int | None = None
) -> DataFrame:
    """Return the age of each market's latest quote and trade at ``as_of`` (default: last arrival).

    A feed that has stopped produces no feature rows and so triggers no rule. It is flagged as
    stale here.
    """
    is_trade = F.col("is_trade")
    latest = (
        raw_rows(trades, quotes)
        .groupBy(*MARKET_KEY)
        .agg(
            F.max(F.when(~is_trade, F.col("ts"))).alias("last_quote_ts"),
            F.max(F.when(is_trade, F.col("ts"))).alias("last_trade_ts"),
            F.max("received_at").alias("received_at"),
        )
    )
    if as_of is None:
        latest = materialise(latest)
        as_of = time_span(latest, "received_at").last
    ages = {
        f"{kind}_age_ms": truncated_millis(
            elapsed_micros(f"last_{kind}_ts", instant(as_of))
        )
        for kind in ("quote", "trade")
    }
    is_stale = F.coalesce(F.col("quote_age_ms") > STALE_AFTER_MS, F.lit(True))
    return latest.drop("received_at").withColumns(ages).withColumn("stale", is_stale)


def venue_overview(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return hourly row counts, active markets and peak rows per second, by venue and in total."""
    arrivals = raw_rows(trades, quotes).withColumn(
        "hour_start", bucket_start("received_at", HOUR)
    )
    group_cols = ["hour_start", "venue", "is_total"]

    def add_rollup_rows(counts: DataFrame) -> DataFrame:
        return counts.withColumn(
            "is_total", F.explode(F.lit([False, True]))
        ).withColumn(
            "venue", F.when(F.col("is_total"), "all").otherwise(F.col("venue"))
        )

    market_counts = arrivals.groupBy("hour_start", *MARKET_KEY).agg(
        F.count_if("is_trade").alias("trades"),
        F.count_if(~F.col("is_trade")).alias("quotes"),
    )
    hourly_counts = (
        add_rollup_rows(market_counts)
        .groupBy(*group_cols)
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("quotes").alias("quotes"),
            F.count("*").alias("markets"),
        )
    )
    second = bucket_start("received_at", SECOND).alias("second")
    peak_rates = (
        add_rollup_rows(arrivals.groupBy("hour_start", "venue", second).count())
        .groupBy(*group_cols, "second")
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_cols)
        .agg(F.max("count").alias("peak_rows_per_second"))
    )
    return hourly_counts.join(peak_rates, group_cols)


def market_health(features: DataFrame) -> DataFrame:
    """Aggregate spread, imbalance, depth and freshness per market and hour."""
    percentiles = F.percentile("spread_bps", [0.5, 0.95])
    return (
        current_features(features)
        .groupBy(*MARKET_KEY, bucket_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("feature_rows"),
            F.avg("spread_bps").alias("avg_spread_bps"),
            F.max("spread_bps").alias("max_spread_bps"),
            percentiles[0].alias("median_spread_bps"),
            percentiles[1].alias("p95_spread_bps"),
            F.avg("imbalance").alias("avg_imbalance"),
            F.avg(F.col("depth_10bps_bid").cast("double")).alias("avg_bid_depth"),
            F.avg(F.col("depth_10bps_ask").cast("double")).alias("avg_ask_depth"),
            F.max("freshness_ms").alias("max_freshness_ms"),
        )
    )


def volume_trends(trades: DataFrame, bucket_width: int = 5 * MINUTE) -> DataFrame:
    """Aggregate volume and notional per market, stored side and time bucket.

    ``volume_change`` is the difference from the immediately preceding bucket.
    """
    series_keys = (*MARKET_KEY, "side")
    notional = F.col("price").cast("double") * F.col("size").cast("double")
    buckets = (
        trades.fillna("unknown", ["side"])
        .groupBy(*series_keys, bucket_start("ts", bucket_width).alias("bucket_start"))
        .agg(
            F.count("*").alias("trades"),
            zero_if_null(F.sum("size")).alias("volume"),
            zero_if_null(F.sum(notional)).alias("notional"),
        )
    )
    volume = F.col("volume").cast(RUNNING_TOTAL_TYPE)
    timeline = Timeline.of_series(buckets, series_keys, "bucket_start")
    return (
        with_lag(buckets, timeline, "volume_before", volume, reach=bucket_width)
        .withColumn("volume_change", volume - F.col("volume_before"))
        .drop("volume_before")
    )


def forward_fill_minute_series(
    features: DataFrame, max_age: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Build a dense minute series for charts, forward-filling from rows at most ``max_age`` old."""
    minute_aligned = features.filter(is_on_boundary("ts", MINUTE))
    spans = minute_aligned.groupBy(*MARKET_KEY).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    source_rows = current_features(minute_aligned).select(
        *MARKET_TIME_KEY,
        F.struct(F.col("ts").alias("source_ts"), *METRIC_COLUMNS).alias("source"),
    )
    minute_grid = explode_spans(spans, MARKET_KEY, "first", "last", MINUTE, "ts").join(
        source_rows, list(MARKET_TIME_KEY), "left"
    )
    timeline = Timeline.of_series(minute_grid, MARKET_KEY, "ts")
    latest_source = F.last("source", ignorenulls=True).over(timeline.up_to_own_row)
    return (
        with_bounded_windows(
            minute_grid, timeline, {"source": latest_source}, behind=max_age
        )
        .withColumn(
            "source",
            F.when(
                elapsed_micros("source.source_ts", "ts") <= max_age, F.col("source")
            ),
        )
        .select(*MARKET_TIME_KEY, "source.*")
    )


def worst_markets_hourly(features: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` markets per venue and hour by rows breaching the standard limits."""
    venue_hour_window = Window.partitionBy("venue", "hour_start")
    rank_window = venue_hour_window.orderBy(F.desc("unhealthy_rows"), "symbol")
    return (
        current_features(features)
        .groupBy(*MARKET_KEY, bucket_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.count_if(breaches_any(STANDARD_LIMITS)).alias("unhealthy_rows"),
            F.count("*").alias("feature_rows"),
        )
        .filter(F.col("unhealthy_rows") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "venue", "hour_start", "place", "symbol", "unhealthy_rows", "feature_rows"
        )
    )


def risk_monitor(alerts: DataFrame, **subtotals: Column) -> DataFrame:
    """Return total and last-hour alert counts and the latest value per market, rule and severity.

    Each entry in ``subtotals`` adds a column counting the alerts that match its condition.
    """
    hour_ago = instant(time_span(alerts, "ts").last - HOUR)
    latest_alert = F.max(F.struct("ts", "id", "value", "message"))
    return alerts.groupBy(*MARKET_KEY, "rule_id", "severity").agg(
        F.count("*").alias("alerts"),
        *(F.count_if(condition).alias(name) for name, condition in subtotals.items()),
        F.count_if(F.col("ts") > hour_ago).alias("alerts_last_hour"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        latest_alert["value"].alias("latest_value"),
        latest_alert["message"].alias("latest_message"),
    )


def daily_scorecard(
    quotes: DataFrame, trades: DataFrame, features: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Summarise quotes, trades, features and alerts in one row per market and UTC day."""
    group_cols = ("utc_date", *MARKET_KEY)

    def aggregate_daily(df: DataFrame, **aggregates: Column) -> DataFrame:
        grouped = df.withColumn("utc_date", utc_date("ts")).groupBy(*group_cols)
        return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))

    row_count = F.count("*")
    daily_summaries = (
        aggregate_daily(quotes, quotes=row_count),
        aggregate_daily(trades, trades=row_count, volume=F.sum("size")),
        aggregate_daily(
            alerts, alerts=row_count, critical_alerts=F.count_if(is_critical())
        ),
        aggregate_daily(
            current_features(features),
            feature_rows=row_count,
            fresh_rows=F.count_if(F.col("freshness_ms") <= STALE_AFTER_MS),
            avg_spread_bps=F.avg("spread_bps"),
        ),
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), daily_summaries
    )
    total_cols = [
        name for name in unioned.columns if name not in (*group_cols, "avg_spread_bps")
    ]
    return unioned.groupBy(*group_cols).agg(
        *(zero_if_null(F.max(name)).alias(name) for name in total_cols),
        F.max("avg_spread_bps").alias("avg_spread_bps"),
    )
