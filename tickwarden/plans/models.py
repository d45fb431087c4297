"""MLlib models shared by all markets: breach prediction and liquidity regime clustering."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.limits import (
    LIQUIDITY_LIMITS,
    STALENESS_LIMIT,
    MetricLimit,
    breaches_any,
)
from tickwarden.functions.numbers import indicator, zero_if_null
from tickwarden.functions.time import MINUTE, is_on_boundary
from tickwarden.operators.lookup import lookup_join
from tickwarden.operators.nearby import neighbour, trailing_sum, with_bounded_windows
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.features import current_features
from tickwarden.sources.schemas import MARKET_KEY, MARKET_TIME_KEY
from tickwarden.sources.scratch import materialise

# The breach model uses a market's breach rate over each of these trailing windows as a feature.
BREACH_LOOKBACK = 60 * MINUTE
_RECENT_SPANS = (5 * MINUTE, 20 * MINUTE, BREACH_LOOKBACK)
_MAX_LOG_RATIO = 3.0

_REGIME_FEATURES = {
    "spread_z": "ln(spread_bps)",
    "depth_z": "ln(depth_10bps_bid + depth_10bps_ask)",
    "imbalance_z": "abs(imbalance)",
}
_REGIME_SEED = 7


def build_breach_examples(features: DataFrame) -> DataFrame:
    """Build examples with point-in-time features and a ``label`` from rows on minute boundaries.

    The label indicates whether the next minute breached a liquidity limit. It is null if that
    minute has no row, as is the case for the latest example.
    """
    minute_features = current_features(
        features.filter(is_on_boundary("ts", MINUTE))
    ).withColumn("breached", breaches_any(LIQUIDITY_LIMITS))
    timeline = Timeline.of_series(minute_features, MARKET_KEY, "ts")
    breached = F.col("breached")

    def breach_rate(span: int) -> Column:
        breach_count = trailing_sum(timeline, indicator(breached), span)
        return breach_count / trailing_sum(timeline, F.lit(1), span)

    feature_exprs = {
        "in_breach": breached,
        "stale": STALENESS_LIMIT.breached(),
        "lean": F.least(F.abs(zero_if_null("imbalance")), F.lit(1.0)),
        **{f"{limit.metric}_breached": limit.breached() for limit in LIQUIDITY_LIMITS},
        **{
            f"{limit.metric}_to_limit": _clipped_log_ratio(limit)
            for limit in LIQUIDITY_LIMITS
        },
        **{
            f"share_of_{span // MINUTE}_minutes": breach_rate(span)
            for span in _RECENT_SPANS
        },
    }
    columns = {name: expr.cast("double") for name, expr in feature_exprs.items()}
    columns["label"] = neighbour(timeline, breached, 1, MINUTE)
    examples = with_bounded_windows(
        minute_features, timeline, columns, behind=BREACH_LOOKBACK, ahead=MINUTE
    )
    return examples.select(*MARKET_TIME_KEY, *columns)


def train_breach_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the labelled examples.

    One all-zero example per class is added as a prior. This keeps the fit well defined, and the
    predicted probabilities away from 0 and 1, when the history is empty or has no breaches.
    """
    prior_examples = examples.sparkSession.range(0, 2, numPartitions=1).toDF("label")
    training_set = (
        examples.dropna(subset="label")
        .withColumn("label", F.col("label").cast("long"))
        .unionByName(prior_examples, allowMissingColumns=True)
        .fillna(0)
    )
    return LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(
        _with_feature_vector(training_set)
    )


def predict_breach_probabilities(
    examples: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Predict the probability that each example's market breaches a liquidity limit in the next minute."""
    predictions = model.transform(_with_feature_vector(examples))
    probability = vector_to_array("probability")[1].alias("probability")
    return predictions.select(*MARKET_TIME_KEY, "label", probability)


def cluster_liquidity_regimes(features: DataFrame, num_regimes: int = 4) -> DataFrame:
    """Cluster all market-minutes into regimes, numbered from the tightest spreads to the widest.

    Features are first standardised to z-scores per market, so that regimes reflect liquidity
    conditions rather than market size.
    """
    points = materialise(_standardise_features(features)).withColumn(
        "features", array_to_vector(F.array(*_REGIME_FEATURES))
    )
    if points.isEmpty():
        return points.select(
            *MARKET_TIME_KEY, *_REGIME_FEATURES, F.lit(0).alias("regime")
        )
    k_means = KMeans(
        k=num_regimes, seed=_REGIME_SEED, maxIter=50, tol=5e-3, solver="row"
    )
    clustered = k_means.fit(points).transform(points)
    cluster_means = clustered.groupBy("prediction").agg(F.avg("spread_z").alias("mean"))
    clusters_by_spread = cluster_means.orderBy("mean", "prediction").take(num_regimes)
    sorted_cluster_ids = F.lit([cluster.prediction for cluster in clusters_by_spread])
    regime = (F.array_position(sorted_cluster_ids, F.col("prediction")) - 1).cast("int")
    return clustered.select(*MARKET_TIME_KEY, *_REGIME_FEATURES, regime.alias("regime"))


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    feature_columns = examples.drop(*MARKET_TIME_KEY, "label").columns
    return examples.withColumn("features", array_to_vector(F.array(*feature_columns)))


def _clipped_log_ratio(limit: MetricLimit) -> Column:
    """Return the log ratio of a metric to its threshold, clipped to limit the influence of outliers."""
    value = F.col(limit.metric).cast("double")
    log_ratio = F.ln(F.greatest(value / limit.threshold, F.exp(F.lit(-_MAX_LOG_RATIO))))
    return F.when(value.isNull(), 0.0).otherwise(
        F.least(log_ratio, F.lit(_MAX_LOG_RATIO))
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    unscaled = materialise(
        current_features(features)
        .filter("spread_bps > 0 AND depth_10bps_bid > 0 AND depth_10bps_ask > 0")
        .dropna(subset="imbalance")
        .selectExpr(
            *MARKET_TIME_KEY,
            *(f"{sql} AS {name}" for name, sql in _REGIME_FEATURES.items()),
        )
    )
    market_stats = unscaled.groupBy(*MARKET_KEY).agg(
        *(F.avg(name).alias(f"{name}_mean") for name in _REGIME_FEATURES),
        *(
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias(
                f"{name}_deviation"
            )
            for name in _REGIME_FEATURES
        ),
    )
    z_scores = (
        zero_if_null(
            F.expr(f"try_divide({name} - {name}_mean, {name}_deviation)")
        ).alias(name)
        for name in _REGIME_FEATURES
    )
    return lookup_join(unscaled, market_stats, MARKET_KEY, spread_by=("ts",)).select(
        *MARKET_TIME_KEY, *z_scores
    )
