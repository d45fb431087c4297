"""Test that sketches stay within their error bounds and models beat baselines on held-out data."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal, run_sql
from tests.rows import (
    make_alert,
    at,
    make_feature,
    micros_at,
    quote,
    records,
    table,
    trade,
    write_table,
)
from tickwarden.functions.time import instant
from tickwarden.jobs import early_warning
from tickwarden.plans import fits, models, root_causes
from tickwarden.queries import dashboards, load_sql, trading, tuning
from tickwarden.sources.schemas import ALERTS, FEATURES, MARKET_KEY, QUOTES, TRADES
from tickwarden.sources.warehouse import read_table

REGIME_AXES = ["spread_z", "depth_z", "imbalance_z"]
METRIC_COLUMNS = ["spread_bps", "depth_10bps_bid", "depth_10bps_ask"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(load_sql(name), data_dir).to_pandas()


def load_current_features(data_dir: str) -> pd.DataFrame:
    features = run_reference_query("current_features", data_dir)
    return features.astype(dict.fromkeys(METRIC_COLUMNS, float)).sort_values("ts")


def quantile_bounds(
    values: pd.Series, quantile: float, rank_error: float
) -> tuple[float, float]:
    sorted_values, n = np.sort(values), len(values)
    low = math.floor((quantile - rank_error) * n)
    high = math.ceil((quantile + rank_error) * n) + 1
    return sorted_values[max(low, 1) - 1], sorted_values[min(high, n) - 1]


def test_spread_percentiles(spark, data_dir):
    spreads_by_market = run_reference_query("valid_quotes", data_dir).groupby(
        list(MARKET_KEY)
    )["spread_bps"]
    estimates = records(dashboards.approx_spread_percentiles(spark, data_dir))
    assert len(estimates) == len(spreads_by_market)
    for row in estimates:
        spreads = spreads_by_market.get_group((row["venue"], row["symbol"]))
        assert row["quotes"] == len(spreads)
        for percentile in (50, 95, 99):
            low, high = quantile_bounds(spreads, percentile / 100, 0.002)
            assert low - 1e-9 <= row[f"p{percentile}_bps"] <= high + 1e-9


def test_latency_percentiles(spark, data_dir):
    rows = run_reference_query("raw_rows", data_dir)
    venues = rows["venue"]
    received_at = rows["received_at"]
    latency_ms = (received_at - rows["ts"]) / pd.Timedelta(milliseconds=1)
    latencies_by_period = {
        (venue, grain, start): values
        for grain, unit in (("hour", "h"), ("day", "D"))
        for (venue, start), values in latency_ms.groupby(
            [venues, received_at.dt.floor(unit)]
        )
    }
    estimates = records(dashboards.approx_latency_rollup(spark, data_dir))
    assert len(estimates) == len(latencies_by_period)
    for row in estimates:
        values = latencies_by_period[row["venue"], row["grain"], row["period_start"]]
        assert row["row_count"] == len(values)
        for percentile in (50, 90, 99):
            low, high = quantile_bounds(values, percentile / 100, 0)
            assert (
                low - abs(low) / 200
                <= row[f"p{percentile}_ms"]
                <= high + abs(high) / 200
            )


def test_coverage_counts(spark, data_dir):
    sql = "SELECT venue, symbol, date_trunc('second', ts) AS ts FROM raw_book_l1"
    quotes = run_sql(sql, data_dir).to_pandas()
    hour = quotes["ts"].dt.floor("h")
    day = quotes["ts"].dt.floor("D")
    period_starts = {
        "hour": hour,
        "day": day,
        "all": day.groupby(quotes["venue"]).transform("min"),
    }
    quotes_by_period = {
        (venue, grain, start): rows
        for grain in period_starts
        for (venue, start), rows in quotes.groupby(["venue", period_starts[grain]])
    }
    estimates = records(dashboards.approx_coverage_rollup(spark, data_dir))
    assert len(estimates) == len(quotes_by_period)
    for row in estimates:
        rows = quotes_by_period[row["venue"], row["grain"], row["period_start"]]
        assert row["row_count"] == len(rows)
        assert row["markets"] == rows["symbol"].nunique()
        assert row["market_seconds"] == pytest.approx(
            len(rows.drop_duplicates()), rel=0.03
        )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    scores = (
        tuning.feature_anomaly_scores(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("ts")
    )
    features = load_current_features(data_dir)
    positive_rows = features[(features[METRIC_COLUMNS] > 0).all(axis=1)]
    eligible_rows = positive_rows.groupby(list(MARKET_KEY)).filter(
        lambda group: len(group) >= 30
    )
    assert len(scores) == len(eligible_rows) > 0
    for market, market_rows in eligible_rows.groupby(list(MARKET_KEY)):
        points = np.log(market_rows[METRIC_COLUMNS].to_numpy())
        centred = points - points.mean(axis=0)
        expected = (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(axis=1)
        actual = scores.groupby(list(MARKET_KEY)).get_group(market)
        np.testing.assert_allclose(actual["score"], expected, rtol=1e-8)
        assert list(actual["anomalous"]) == list(expected > 16.27)


def test_anomaly_scores_skip_market_with_collinear_depths(spark):
    rows = [
        make_feature(n, n, 1.0 + n % 7, depth_10bps_bid=n, depth_10bps_ask=n)
        for n in range(1, 41)
    ]
    assert fits.compute_anomaly_scores(table(spark, FEATURES, rows)).isEmpty()


def test_change_point_segments_cover_history_with_no_remaining_split(spark, data_dir):
    spreads = load_current_features(data_dir).query("spread_bps > 0")
    segments = records(tuning.spread_change_points(spark, data_dir))
    assert sum(segment["feature_rows"] for segment in segments) == len(spreads)
    for segment in segments:
        market_rows = spreads.groupby(list(MARKET_KEY)).get_group(
            (segment["venue"], segment["symbol"])
        )
        segment_rows = market_rows[
            market_rows["ts"].between(segment["first_ts"], segment["last_ts"])
        ]
        x = np.log(segment_rows["spread_bps"].to_numpy())
        assert len(x) == segment["feature_rows"]
        assert segment["typical_spread_bps"] == pytest.approx(np.exp(x.mean()))
        for split in range(15, len(x) - 14):
            assert (
                len(x) * x.var()
                - split * x[:split].var()
                - (len(x) - split) * x[split:].var()
                <= 5
            )


def test_regimes_are_compact_clusters_ordered_by_spread(spark, data_dir):
    regimes = tuning.liquidity_regimes(spark, data_dir).toArrow().to_pandas()
    joined = regimes.merge(load_current_features(data_dir), on=["ts", *MARKET_KEY])
    log_spreads = np.log(joined["spread_bps"]).groupby(
        [joined["venue"], joined["symbol"]]
    )
    z_scores = log_spreads.transform(lambda x: (x - x.mean()) / x.std(ddof=0)).fillna(0)
    np.testing.assert_allclose(joined["spread_z"], z_scores, atol=1e-9)

    points = regimes[REGIME_AXES].to_numpy()
    centroids = regimes.groupby("regime")[REGIME_AXES].mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids["spread_z"].is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == regimes["regime"]).mean() >= 0.98
    assert (
        distances[regimes.index, regimes["regime"]].mean()
        <= 0.55 * points.var(axis=0).sum()
    )


@pytest.mark.parametrize("count", [0, 1, 5])
def test_regimes_handle_too_few_distinct_points(spark, count):
    features_df = table(spark, FEATURES, [make_feature(n, n) for n in range(count)])
    regimes_df = models.cluster_liquidity_regimes(features_df)
    assert [(row["spread_z"], row["regime"]) for row in records(regimes_df)] == [
        (0.0, 0)
    ] * count


def generate_persistent_breaches() -> list[dict]:
    """Generate features with persistent breaches, including null, duplicate and off-minute rows."""
    rng, rows = Random(4), []
    for symbol in "abc":
        in_breach = False
        for minute in range(300):
            in_breach ^= rng.random() < 0.08
            spread = rng.choice([40.0 if in_breach else 4.0] * 20 + [None, -1.0, 1e300])
            offset = rng.choice([0] * 30 + [0.5, 1])
            rows.append(make_feature(len(rows), minute + offset, spread, symbol=symbol))
    return rows


@pytest.mark.parametrize("tables", ["realistic", "made up"])
def test_breach_prediction_beats_base_rate_on_held_out_rows(
    spark, sample_dir, tmp_path, tables
):
    write_table(tmp_path, FEATURES, generate_persistent_breaches())
    data_dir = sample_dir if tables == "realistic" else str(tmp_path)
    held_out = tuning.breach_prediction(spark, data_dir).toPandas()
    probability = held_out["probability"]
    label = held_out["label"]
    assert probability.between(0, 1).all()
    assert ((probability - label) ** 2).mean() <= 0.8 * label.var(ddof=0)


def test_saved_warning_model_scores_without_lookahead(spark, warehouse):
    features_table = warehouse.create(FEATURES)
    rows = generate_persistent_breaches()
    features_table.append(
        table(spark, FEATURES, [row for row in rows if row["ts"] <= at(9000)])
    )
    with pytest.raises(FileNotFoundError):
        early_warning.score(features_table, warehouse)
    early_warning.train(models.build_breach_examples(features_table.read()), warehouse)
    point_in_time_scores = (
        early_warning.score(features_table, warehouse, micros_at(8000))
        .drop("label")
        .toArrow()
    )

    features_table.append(
        table(spark, FEATURES, [row for row in rows if row["ts"] > at(9000)])
    )
    rescored_df = early_warning.score(features_table, warehouse).drop("label")
    assert_tables_equal(
        rescored_df.where(F.col("ts").between(at(8000), at(9000))), point_in_time_scores
    )


def test_forecast_beats_naive_baseline(spark, data_dir):
    forecasts = pd.DataFrame(
        records(trading.trade_rate_forecast(spark, data_dir), "minute_start")
    )
    joined = forecasts.merge(
        run_reference_query("ingestion_health", data_dir),
        on=[*MARKET_KEY, "minute_start"],
    )
    assert len(joined) == len(forecasts) and joined["trades_x"].equals(
        joined["trades_y"]
    )
    assert (
        np.isfinite(forecasts["forecast"]).all() and (forecasts["forecast"] >= 0).all()
    )
    naive_errors = forecasts.groupby(list(MARKET_KEY))["trades"].diff().dropna()
    errors = (forecasts["trades"] - forecasts["forecast"])[naive_errors.index]
    assert np.linalg.norm(errors) <= 0.9 * np.linalg.norm(naive_errors)


def test_forecast_has_no_lookahead_regardless_of_slicing(spark, sample_dir, request):
    trades_df = read_table(spark, sample_dir, TRADES)
    cutoff = instant(micros_at(3000))

    def forecast_at_cutoff(df):
        return (
            fits.forecast_trade_rate(df)
            .where(F.col("minute_start") == cutoff)
            .drop("trades")
        )

    full_history_forecast = forecast_at_cutoff(trades_df).toArrow()
    request.getfixturevalue("cramped")
    closing_trade_df = table(spark, TRADES, [trade(0, 3060, symbol="new")])
    truncated_df = trades_df.where(F.col("received_at") < cutoff).union(
        closing_trade_df
    )
    assert_tables_equal(forecast_at_cutoff(truncated_df), full_history_forecast)


def test_identifies_injected_root_causes(spark):
    symbols = "abcdef"
    outage_start = 600
    lag_start = 1500
    stress_start = 2400
    illiquidity_start = 3300
    quotes = [
        quote(
            second,
            second - 30 * (symbol == "b" and lag_start <= second < lag_start + 60),
            symbol=symbol,
        )
        | {"received_at": at(second)}
        for symbol in symbols
        for second in range(0, 3600, 4)
        if not outage_start <= second < outage_start + 90
    ]
    features = [
        make_feature(
            minute,
            minute,
            30.0 if 60 * minute == stress_start and symbol < "e" else 3.0,
            symbol=symbol,
        )
        for symbol in symbols
        for minute in range(60)
    ]
    alert_events = [
        *((outage_start + 60 + n, symbol) for n, symbol in enumerate("cabd")),
        (lag_start + 60, "b"),
        *((stress_start + 60 + n, symbol) for n, symbol in enumerate("dabdc")),
        *[(illiquidity_start, "f")] * 2,
        (-9000, "a"),
    ]
    alerts = [
        make_alert(n, seconds, symbol=symbol)
        for n, (seconds, symbol) in enumerate(alert_events)
    ]
    inputs = zip((ALERTS, FEATURES, TRADES, QUOTES), (alerts, features, [], quotes))
    input_dfs = [table(spark, spec, rows) for spec, rows in inputs]
    bursts = records(root_causes.attribute_root_causes(*input_dfs), "burst_start")
    summary_columns = ("cause", "origin_symbol", "markets", "alerts", "feed_observed")
    assert [tuple(burst[name] for name in summary_columns) for burst in bursts] == [
        (root_causes.MARKET_LIQUIDITY, "a", 1, 1, False),
        (root_causes.VENUE_OUTAGE, "c", 4, 4, True),
        (root_causes.FEED_LAG, "b", 1, 1, True),
        (root_causes.MARKET_WIDE_STRESS, "d", 4, 5, True),
        (root_causes.MARKET_LIQUIDITY, "f", 1, 2, True),
    ]
