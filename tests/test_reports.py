"""Test reports against small, hand-computed cases, including non-default settings."""

from __future__ import annotations

import pytest

from tests.rows import (
    make_alert,
    at,
    column,
    make_feature,
    micros_at,
    quote,
    records,
    table,
    trade,
)
from tickwarden.functions.time import MINUTE, SECOND
from tickwarden.plans import (
    dashboards,
    quality,
    scores,
    spread_history,
    subscriptions,
    trading,
    tuning,
)
from tickwarden.sources.schemas import ALERTS, FEATURES, QUOTES, SUBSCRIPTIONS, TRADES


def values(df, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by the first column."""
    return [tuple(row[name] for name in columns) for row in records(df, columns[0])]


def make_spread_features(spark, *spreads):
    return table(
        spark,
        FEATURES,
        [make_feature(n, n, spread) for n, spread in enumerate(spreads)],
    )


def test_asof_join_matches_trade_to_latest_valid_quote(spark):
    quotes_df = table(
        spark, QUOTES, [quote(1, 10), quote(2, 10), quote(3, 11, bid=0), quote(4, 9999)]
    )
    trades_df = table(
        spark, TRADES, [trade(0, seconds) for seconds in (9, 10, 12, 9998)]
    )
    matched_df = trading.with_prevailing_quote(trades_df, quotes_df)
    assert column(matched_df, "quote_seq", "ts") == [None, 2, 2, 2]
    recent_df = trading.with_prevailing_quote(trades_df, quotes_df, max_age=2 * SECOND)
    assert column(recent_df, "quote_age_ms", "ts") == [None, 0, 2000, None]


def test_time_weighted_spread_holds_quote_until_next_and_across_minutes(spark):
    rows = [quote(1, 50), quote(2, 51, bid=None), quote(3, 57, bid="99.5", ask="100.5")]
    weighted_df = trading.time_weighted_spread(table(spark, QUOTES, rows))
    assert values(
        weighted_df, "minute_start", "covered_seconds", "mean_spread_bps"
    ) == [
        (at(0), 4.0, (20 + 3 * 100) / 4),
        (at(60), 2.0, 100.0),
    ]


def test_cross_venue_gap_accepts_custom_venues(spark):
    rows = [
        quote(1, 0, "99", 1, "99", 1, venue="cedar", symbol="abc-perp"),
        quote(2, 0, "101", 1, "101", 1, venue="elm", symbol="abc"),
    ]
    gaps_df = trading.cross_venue_gap(
        table(spark, QUOTES, rows), "cedar", "elm", "-perp"
    )
    assert values(gaps_df, "asset", "cedar_mid", "elm_mid", "gap_bps") == [
        ("abc", 99, 101, 200)
    ]


def test_feed_is_stale_only_beyond_five_seconds(spark):
    quotes_df = table(
        spark, QUOTES, [quote(1, 5, symbol="a"), quote(2, 4.999, symbol="b")]
    )
    trades_df = table(spark, TRADES, [trade(3, 10, symbol="c")])
    freshness_df = dashboards.feed_freshness(trades_df, quotes_df, as_of=micros_at(10))
    assert column(freshness_df, "stale", "symbol") == [False, True, True]


def test_minute_series_forward_fills_up_to_max_age(spark):
    features_df = table(
        spark, FEATURES, [make_feature(1, 0, 7.0), make_feature(2, 4, 9.0)]
    )
    series_df = dashboards.forward_fill_minute_series(features_df, max_age=2 * MINUTE)
    assert column(series_df, "spread_bps", "ts") == [7.0, 7.0, 7.0, None, 9.0]


def test_outage_counts_other_venue_rows_with_exclusive_bounds(spark):
    quotes_df = table(spark, QUOTES, [quote(1, 30), quote(2, 35), quote(3, 200)])
    trades_df = table(
        spark, TRADES, [trade(n, n, venue="birch") for n in range(0, 300, 5)]
    )
    outages_df = quality.find_venue_outages(trades_df, quotes_df)
    assert values(outages_df, "venue", "silent_ms", "other_venue_rows") == [
        ("alder", 165_000, 32)
    ]


def test_outliers_are_measured_from_the_lower_median(spark):
    trades_df = table(
        spark, TRADES, [trade(1, 0, price) for price in (89, 100, 110, 111)]
    )
    outliers_df = quality.find_outlier_trades(trades_df, min_trades=4, max_percent=10)
    assert values(outliers_df, "price", "deviation_bps") == [(89, -1100), (111, 1100)]


def test_breach_episode_ends_at_non_breaching_or_null_value(spark):
    episodes_df = spread_history.find_breach_episodes(
        make_spread_features(spark, 30.0, 40.0, 25.0, 26.0, None, 27.0)
    )
    assert values(episodes_df, "first_ts", "feature_rows", "worst_value") == [
        (at(0), 2, 40.0),
        (at(180), 1, 26.0),
        (at(300), 1, 27.0),
    ]


def test_stress_flag_applies_hysteresis(spark):
    features_df = make_spread_features(spark, 25.0, 35.0, 14.0, 14.0, 28.0)
    smoothed = records(
        spread_history.smoothed_spread(features_df, half_life=MINUTE), "ts"
    )
    assert [row["smoothed_bps"] for row in smoothed] == pytest.approx(
        [25, 30, 22, 18, 23]
    )
    assert [row["stressed"] for row in smoothed] == [False, True, True, False, False]


def test_calibration_searches_wide_range_iteratively(spark):
    features_df = make_spread_features(
        spark, 1.0, 1.0, 90_000.0, 80_000.0, 1.0, 1.0, 1.0, 1.0, 4320.5, 1.0
    )
    calibrated_df = tuning.calibrate_thresholds(features_df, budget_percent=10)
    assert values(calibrated_df, "budget", "threshold_bps", "alerts") == [(1, 4321, 1)]


def test_calibration_keeps_markets_with_extreme_spreads(spark):
    spreads = {"huge": 5e18, "plain": 7.5, "vast": 1e300}
    rows = [
        make_feature(n, 9 * n, spreads[symbol], symbol=symbol)
        for symbol in spreads
        for n in (0, 1)
    ]
    calibrated_df = tuning.calibrate_thresholds(table(spark, FEATURES, rows))
    assert values(calibrated_df, "symbol", "threshold_bps", "alerts") == [
        ("huge", 5 * 10**18, 0),
        ("plain", 8, 0),
        ("vast", None, None),
    ]


def test_subscriptions_match_per_venue_ignoring_symbol_case_and_whitespace(spark):
    symbol_lists = [("alder", " AbcUSD ,,abcusd"), ("birch", "xyzusd"), ("alder", None)]
    subscription_rows = [
        dict(subscription_id=0, venue=venue, symbol_list=text)
        for venue, text in symbol_lists
    ]
    trades_df = table(
        spark, TRADES, [trade(1, 0), trade(1, 0), trade(2, 0, symbol="xyzusd")]
    )
    subscribed_df = subscriptions.filter_subscribed(
        trades_df, table(spark, SUBSCRIPTIONS, subscription_rows)
    )
    assert column(subscribed_df, "seq") == [1, 1]


def test_ingestion_health_and_coverage_report_empty_minutes(spark):
    quotes_df = table(spark, QUOTES, [quote(1, 10), quote(2, 59), quote(3, 200)])
    health_df = dashboards.ingestion_health(
        table(spark, TRADES, [trade(4, 60)]), quotes_df
    )
    minute_stats = [
        row[1:]
        for row in values(health_df, "minute_start", "trades", "quotes", "silent")
    ]
    assert minute_stats == [(0, 2, False), (1, 0, False), (0, 0, True), (0, 1, False)]
    coverage_df = dashboards.market_coverage(quotes_df)
    assert values(coverage_df, "active_minutes", "span_minutes", "coverage") == [
        (2, 4, 0.5)
    ]


def test_market_health_uses_latest_version_of_each_minute(spark):
    rows = [
        make_feature(1, 0, 99.0),
        make_feature(2, 0, 10.0),
        make_feature(3, 1, 30.0),
        make_feature(4, 2, None),
    ]
    health_df = dashboards.market_health(table(spark, FEATURES, rows))
    stat_columns = [f"{stat}_spread_bps" for stat in ("avg", "max", "median", "p95")]
    assert values(health_df, "feature_rows", *stat_columns) == [
        pytest.approx((3, 20, 30, 20, 29))
    ]


def test_volume_change_compares_only_adjacent_buckets(spark):
    rows = [
        trade(1, 0, size=2),
        trade(2, 299, "50", 4),
        trade(3, 300),
        trade(4, 900, size=7),
    ]
    trends_df = dashboards.volume_trends(table(spark, TRADES, rows))
    assert values(trends_df, "bucket_start", "volume", "notional", "volume_change") == [
        (at(0), 6, 400, None),
        (at(300), 1, 100, -5),
        (at(900), 7, 700, None),
    ]


def test_risk_monitor_hourly_window_ends_at_latest_alert(spark):
    rows = [
        make_alert(1, 0, value=1.0),
        make_alert(3, 1, value=3.0),
        make_alert(2, 1, value=2.0),
    ]
    monitor_df = dashboards.risk_monitor(
        table(spark, ALERTS, [*rows, make_alert(4, 3600, "thin")])
    )
    assert values(
        monitor_df, "rule_id", "alerts", "alerts_last_hour", "latest_value"
    ) == [
        ("thin", 1, 1, None),
        ("wide", 3, 2, 3.0),
    ]


def test_risk_scores_are_percentages_over_trailing_fifteen_minutes(spark):
    rows = [
        make_feature(1, 0, 30.0),
        make_feature(2, 1, 10.0, freshness_ms=5001),
        make_feature(3, 2, 15.0),
    ]
    scores_df = scores.risk_scores(
        table(spark, FEATURES, [*rows, make_feature(4, 15, 15.0)])
    )
    actual = values(
        scores_df, "ts", "liq_score", "vol_score", "infra_score", "composite"
    )
    assert [row[1:] for row in actual] == [
        (100, 0, 0, 33),
        (50, 50, 50, 50),
        (33, 33, 33, 33),
        (0, 33, 33, 22),
    ]
