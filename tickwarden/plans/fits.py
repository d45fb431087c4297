"""Per-market statistical models, fitted for all markets at once using aggregations."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.market import BASIS_POINTS, trade_direction
from tickwarden.functions.numbers import zero_if_null
from tickwarden.functions.time import (
    MINUTE,
    bucket_start,
    elapsed_micros,
    is_on_boundary,
)
from tickwarden.operators.lookup import lookup_join
from tickwarden.operators.nearby import with_bounded_windows
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.arrivals import count_arrivals_per_minute
from tickwarden.plans.features import current_features
from tickwarden.plans.trading import minute_returns
from tickwarden.sources.schemas import MARKET_KEY, MARKET_TIME_KEY
from tickwarden.sources.scratch import materialise

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_SCORE_THRESHOLD = 16.27

_EPSILON = 1e-12

# Moving-average windows for the forecast. Each average is weighted by its error over the longest one.
_FORECAST_SPANS = (2 * MINUTE, 6 * MINUTE, 20 * MINUTE)


def compute_anomaly_scores(features: DataFrame, min_points: int = 30) -> DataFrame:
    """Compute each row's squared Mahalanobis distance from its market's mean log spread and depths."""
    metric_columns = ("spread_bps", "depth_10bps_bid", "depth_10bps_ask")
    dims = range(len(metric_columns))
    dim_pairs = list(combinations_with_replacement(dims, 2))
    points = materialise(
        current_features(features)
        .filter(" AND ".join(f"{name} > 0" for name in metric_columns))
        .select(
            *MARKET_TIME_KEY, *(F.ln(metric_columns[i]).alias(f"x{i}") for i in dims)
        )
    )

    def covariance_name(i: int, j: int) -> str:
        return "c{}{}".format(*sorted((i % 3, j % 3)))

    def cofactor(i: int, j: int) -> Column:
        return F.expr(
            f"{covariance_name(i + 1, j + 1)} * {covariance_name(i + 2, j + 2)}"
            f" - {covariance_name(i + 1, j + 2)} * {covariance_name(i + 2, j + 1)}"
        )

    models = (
        points.groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("points"),
            *(F.avg(f"x{i}").alias(f"mean{i}") for i in dims),
            *(
                F.covar_samp(f"x{i}", f"x{j}").alias(covariance_name(i, j))
                for i, j in dim_pairs
            ),
        )
        .withColumn(
            "determinant",
            sum(F.col(covariance_name(0, j)) * cofactor(0, j) for j in dims),
        )
        .filter((F.col("points") >= min_points) & (F.col("determinant") > _EPSILON))
    )
    quadratic_form = sum(
        F.expr(f"(x{i} - mean{i}) * (x{j} - mean{j})")
        * cofactor(i, j)
        * (1 if i == j else 2)
        for i, j in dim_pairs
    )
    return (
        lookup_join(points, models, MARKET_KEY, spread_by=("ts",))
        .select(
            *MARKET_TIME_KEY, (quadratic_form / F.col("determinant")).alias("score")
        )
        .withColumn("anomalous", F.col("score") > ANOMALY_SCORE_THRESHOLD)
    )


def fit_price_impact(
    trades: DataFrame, quotes: DataFrame, min_observations: int = 10
) -> DataFrame:
    """Regress each minute's return, in basis points, on that minute's net order flow."""
    order_flow = (
        trades.filter(F.col("size") > 0)
        .groupBy(bucket_start("ts", MINUTE).alias("minute"), *MARKET_KEY)
        .agg(F.sum(F.col("size") * trade_direction().cast("decimal(1,0)")).alias("net"))
    )
    return (
        minute_returns(quotes)
        .dropna(subset="log_return")
        .join(order_flow, ["minute", *MARKET_KEY], "left")
        .withColumns(
            {
                "x": zero_if_null("net").cast("double"),
                "y": F.col("log_return") * BASIS_POINTS,
            }
        )
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("observations"),
            _slope().alias("slope"),
            (F.avg("y") - _slope() * F.avg("x")).alias("intercept"),
            F.when(F.min("y") < F.max("y"), _r_squared()).alias("r_squared"),
            (F.min("x") < F.max("x")).alias("x_varies"),
        )
        .filter((F.col("observations") >= min_observations) & F.col("x_varies"))
        .drop("x_varies")
    )


def fit_systemic_spread(features: DataFrame, min_observations: int = 30) -> DataFrame:
    """Regress each market's log spread on the concurrent mean of its venue's other markets.

    The leave-one-out mean is derived by subtracting the market's own value from the venue total,
    which avoids a pairwise self-join of markets.
    """
    log_spreads = materialise(
        current_features(features.filter(is_on_boundary("ts", MINUTE)))
        .filter("spread_bps > 0")
        .select(*MARKET_TIME_KEY, F.ln("spread_bps").alias("y"))
    )
    means = log_spreads.groupBy(*MARKET_KEY).agg(F.avg("y").alias("usual"))
    centred = lookup_join(log_spreads, means, MARKET_KEY, spread_by=("ts",)).withColumn(
        "y", F.expr("y - usual")
    )
    venue_totals = (
        centred.groupBy("ts", "venue")
        .agg(F.sum("y").alias("total"), (F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    return (
        lookup_join(centred, venue_totals, ("ts", "venue"), spread_by=("symbol",))
        .withColumn("x", F.expr("(total - y) / others"))
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("observations"),
            _slope().alias("beta"),
            _r_squared().alias("r_squared"),
            F.least(F.var_pop("x"), F.var_pop("y")).alias("least_variance"),
        )
        .filter(F.col("observations") >= min_observations)
        .filter(F.col("least_variance") > _EPSILON)
        .drop("least_variance")
    )


def forecast_trade_rate(trades: DataFrame, warm_up: int = 10 * MINUTE) -> DataFrame:
    """Return each market's trade count per closed minute, with a forecast from earlier minutes only.

    The forecast is a weighted ensemble of a fast, a medium and a slow moving average. Weights adapt
    per market: the lower an average's recent mean squared error, the higher its weight.
    """
    trade_counts = count_arrivals_per_minute(
        trades, {"trades": F.count("*")}, with_open=False
    )
    timeline = Timeline.of_series(trade_counts, MARKET_KEY, "minute_start")
    error_span = max(_FORECAST_SPANS)
    span_indices = range(len(_FORECAST_SPANS))

    def trailing_mean(value: Column, span: int) -> Column:
        return F.avg(value).over(timeline.within_slice.rowsBetween(-span // MINUTE, -1))

    def error_weight(forecast_col: str) -> Column:
        return F.pow(
            1
            + zero_if_null(
                trailing_mean(F.expr(f"pow(trades - {forecast_col}, 2)"), error_span)
            ),
            -2,
        )

    forecasts = {
        f"guess{i}": trailing_mean(F.col("trades"), _FORECAST_SPANS[i])
        for i in span_indices
    }
    weights = {f"trust{i}": error_weight(f"guess{i}") for i in span_indices}
    weighted_forecast = sum(F.expr(f"trust{i} * guess{i}") for i in span_indices) / sum(
        map(F.col, weights)
    )
    return (
        with_bounded_windows(
            trade_counts, timeline, forecasts, weights, behind=2 * error_span
        )
        .filter(elapsed_micros("since", "minute_start") >= warm_up)
        .select(
            *MARKET_KEY, "minute_start", "trades", weighted_forecast.alias("forecast")
        )
    )


def _slope() -> Column:
    return F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))


def _r_squared() -> Column:
    return F.try_divide(
        F.pow(F.covar_pop("x", "y"), 2), F.var_pop("x") * F.var_pop("y")
    )
