"""Rolling risk scores: the percentage of a market's rows flagged in the last fifteen minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.limits import LIQUIDITY_LIMITS, STALENESS_LIMIT, breaches_any
from tickwarden.functions.numbers import indicator, percent_change, truncated_div
from tickwarden.functions.time import MINUTE
from tickwarden.operators.nearby import trailing_sum, with_bounded_windows
from tickwarden.operators.running import with_forward_fill
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.features import current_features
from tickwarden.sources.schemas import MARKET_KEY, MARKET_TIME_KEY

SCORE_SPAN = 15 * MINUTE
SPREAD_JUMP_PERCENT = 50
SCORE_TO_FLAG = {"liq_score": "illiquid", "vol_score": "jumpy", "infra_score": "stale"}


def risk_scores(features: DataFrame) -> DataFrame:
    """Compute liquidity, volatility, infrastructure and composite scores (0-100) per feature row."""
    df = current_features(features)
    df = with_forward_fill(
        df,
        Timeline.of_series(df, MARKET_KEY, "ts"),
        "previous",
        F.struct("spread_bps"),
        include_own=False,
    )
    return compute_rolling_scores(compute_risk_flags(df))


def compute_risk_flags(features: DataFrame) -> DataFrame:
    """Compute a 0/1 flag per score for each feature row. Requires a ``previous`` row struct."""
    spread_change = percent_change(F.col("spread_bps"), F.col("previous.spread_bps"))
    return features.select(
        *MARKET_TIME_KEY,
        indicator(breaches_any(LIQUIDITY_LIMITS)).alias("illiquid"),
        indicator(spread_change > SPREAD_JUMP_PERCENT).alias("jumpy"),
        indicator(STALENESS_LIMIT.breached()).alias("stale"),
    )


def compute_rolling_scores(flags: DataFrame) -> DataFrame:
    """Replace each flag with the percentage of rows flagged in the market's trailing window."""
    timeline = Timeline.of_series(flags, MARKET_KEY, "ts")
    row_count = trailing_sum(timeline, F.lit(1), SCORE_SPAN)
    scores = {
        score: _integer_ratio(
            trailing_sum(timeline, F.col(flag), SCORE_SPAN) * 100, row_count
        )
        for score, flag in SCORE_TO_FLAG.items()
    }
    return (
        with_bounded_windows(flags, timeline, scores, behind=SCORE_SPAN)
        .withColumn("composite", _integer_ratio(sum(map(F.col, scores)), len(scores)))
        .drop(*SCORE_TO_FLAG.values())
    )


def _integer_ratio(numerator: Column, denominator: Column | int) -> Column:
    return truncated_div(numerator, denominator).cast("int")
