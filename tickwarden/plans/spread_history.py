"""Time series analysis of market features: breach episodes, baselines, smoothing, change points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.limits import STANDARD_LIMITS, WIDE_SPREAD_LIMIT, MetricLimit
from tickwarden.functions.numbers import zero_if_null
from tickwarden.functions.time import HOUR, MINUTE, instant
from tickwarden.operators.nearby import with_lag, with_trailing_partial_aggregates
from tickwarden.operators.running import with_forward_fill
from tickwarden.operators.runs import collapse_runs
from tickwarden.operators.segmentation import find_segments
from tickwarden.operators.smoothing import with_ewma
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.features import current_features
from tickwarden.sources.schemas import MARKET_KEY, MARKET_TIME_KEY
from tickwarden.sources.scratch import materialise

CALM_SPREAD_BPS = 20


def get_non_null_spreads(features: DataFrame) -> DataFrame:
    return (
        current_features(features)
        .select(*MARKET_TIME_KEY, "spread_bps")
        .dropna(subset="spread_bps")
    )


def find_breach_episodes(
    features: DataFrame, limits: tuple[MetricLimit, ...] = STANDARD_LIMITS
) -> DataFrame:
    """Find each market's runs of consecutive limit breaches, with the worst value in each run."""

    def breach_struct(limit: MetricLimit) -> Column:
        value = F.col(limit.metric).cast("double")
        details = F.struct(
            F.lit(limit.metric).alias("metric"),
            F.lit(-1 if limit.op.startswith("<") else 1).alias("sign"),
            (F.abs(value) if limit.op == "abs>" else value).alias("value"),
        )
        return F.when(limit.breached(), details)

    df = current_features(features)
    timeline = Timeline.of_series(df, MARKET_KEY, "ts")
    df = with_lag(df, timeline, "follows", F.col("ts"), reach=MINUTE)
    breaches_df = (
        df.select(
            *MARKET_TIME_KEY, "follows", F.inline(F.array(*map(breach_struct, limits)))
        )
        .dropna(subset="metric")
        .withColumns(
            {"badness": F.col("sign") * F.col("value"), "feature_rows": F.lit(1)}
        )
    )
    episodes = collapse_runs(
        breaches_df,
        Timeline.of_series(df, (*MARKET_KEY, "metric", "sign"), "ts"),
        lambda previous, current: current["follows"] == previous["ts"],
        totals={"feature_rows": F.sum, "badness": F.max},
        compared=("follows",),
    )
    return episodes.select(
        *MARKET_KEY,
        "metric",
        F.col("first.ts").alias("first_ts"),
        F.col("last.ts").alias("last_ts"),
        "feature_rows",
        (F.col("sign") * F.col("badness")).alias("worst_value"),
    )


def detect_baseline_alerts(
    features: DataFrame, span: int = HOUR, min_rows: int = 20, max_z: float = 3
) -> DataFrame:
    """Return spreads with a z-score above ``max_z`` against their market's preceding ``span``."""
    aggregates = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    df = with_trailing_partial_aggregates(
        get_non_null_spreads(features),
        MARKET_KEY,
        "ts",
        span,
        {name: (function, "spread_bps") for name, function in aggregates.items()},
        include_own_time=False,
    )

    def count_weighted_sum(name: str) -> Column:
        return sum(
            zero_if_null(F.expr(f"{part}.n * {part}.{name}"))
            for part in ("older", "newer")
        )

    # Pooling two variances (Chan, Golub and LeVeque 1979) avoids subtracting large sums.
    n = F.col("baseline_rows")
    between_group_term = zero_if_null(
        F.expr("pow(older.mean - newer.mean, 2) * older.n * newer.n")
    )
    sum_of_squares = count_weighted_sum("variance") + F.try_divide(
        between_group_term, n
    )
    has_variance = F.least("older.low", "newer.low") < F.greatest(
        "older.high", "newer.high"
    )
    return (
        df.withColumn("baseline_rows", F.col("older.n") + F.col("newer.n"))
        .withColumn("baseline_mean", F.try_divide(count_weighted_sum("mean"), n))
        .withColumn("baseline_sd", F.sqrt(F.try_divide(sum_of_squares, n - 1)))
        .withColumn(
            "z_score", F.try_divide(F.expr("spread_bps - baseline_mean"), "baseline_sd")
        )
        .filter((n >= min_rows) & has_variance & (F.col("z_score") > max_z))
        .drop("older", "newer")
    )


def smoothed_spread(features: DataFrame, half_life: int = 5 * MINUTE) -> DataFrame:
    """Compute the EWMA of the spread and a ``stressed`` flag with hysteresis.

    The flag is set above the wide-spread limit and cleared only below ``CALM_SPREAD_BPS``.
    """
    spreads = get_non_null_spreads(features)
    timeline = Timeline.of_series(spreads, MARKET_KEY, "ts")
    smoothed = materialise(
        with_ewma(spreads, timeline, "smoothed_bps", "spread_bps", half_life)
    )
    ewma = F.col("smoothed_bps")
    state_update = F.when(ewma > WIDE_SPREAD_LIMIT.threshold, True).when(
        ewma < CALM_SPREAD_BPS, False
    )
    return (
        with_forward_fill(smoothed, timeline, "stressed", state_update)
        .fillna(False, ["stressed"])
        .select(*smoothed.columns, "stressed")
    )


def detect_change_points(
    features: DataFrame, min_rows: int = 15, min_gain: float = 5
) -> DataFrame:
    """Split each market's history into segments at change points in the mean log spread."""
    log_spreads = (
        get_non_null_spreads(features)
        .filter("spread_bps > 0")
        .withColumn("x", F.ln("spread_bps"))
    )
    return find_segments(
        log_spreads,
        Timeline.of_series(log_spreads, MARKET_KEY, "ts"),
        "x",
        min_rows,
        min_gain,
    ).select(
        *MARKET_KEY,
        instant(F.col("first")).alias("first_ts"),
        instant(F.col("last")).alias("last_ts"),
        F.col("rows").alias("feature_rows"),
        F.exp("mean").alias("typical_spread_bps"),
    )
