"""Queries on the feature history to tune thresholds and detect anomalies that thresholds miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.time import instant, time_span
from tickwarden.jobs import early_warning
from tickwarden.plans import fits, models, spread_history, tuning
from tickwarden.sources.rules import RuleBook
from tickwarden.sources.schemas import FEATURES
from tickwarden.sources.scratch import materialise
from tickwarden.sources.warehouse import Warehouse, read_table


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the spread rule's alerts over a grid of thresholds and cool-offs."""
    return tuning.backtest_thresholds(read_table(spark, data_dir, FEATURES))


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's tightest spread threshold that alerts on at most 2% of its rows."""
    return tuning.calibrate_thresholds(read_table(spark, data_dir, FEATURES))


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alerts retained, removed and added by the latest rule set versus the previous one."""
    source = Warehouse(spark, data_dir)
    rule_book = RuleBook.load(source)
    return tuning.compare_rule_sets(
        source.read(FEATURES), rule_book.pin(versions_back=1), rule_book.pin()
    )


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous breaches of the standard thresholds, with start, end and worst value."""
    return spread_history.find_breach_episodes(read_table(spark, data_dir, FEATURES))


def spread_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spreads that are anomalous relative to the market's trailing one-hour baseline."""
    return spread_history.detect_baseline_alerts(read_table(spark, data_dir, FEATURES))


def smoothed_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially smoothed spread and a stress flag that avoids flapping."""
    return spread_history.smoothed_spread(read_table(spark, data_dir, FEATURES))


def spread_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each market's history at change points where the spread level shifts persistently."""
    return spread_history.detect_change_points(read_table(spark, data_dir, FEATURES))


def feature_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each minute's spread and depth jointly deviate from the market's baseline."""
    return fits.compute_anomaly_scores(read_table(spark, data_dir, FEATURES))


def systemic_spread_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly each market's spread co-moves with the rest of its venue."""
    return fits.fit_systemic_spread(read_table(spark, data_dir, FEATURES))


def liquidity_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster market-minutes into four liquidity regimes, from calm to stressed."""
    return models.cluster_liquidity_regimes(read_table(spark, data_dir, FEATURES))


def breach_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the breach model on the first 75% of the time range, then score the rest."""
    examples = materialise(
        models.build_breach_examples(read_table(spark, data_dir, FEATURES))
    )
    min_ts, max_ts = time_span(examples, "ts")
    is_holdout = F.col("ts") >= instant(min_ts + (max_ts - min_ts) * 3 // 4)
    model = early_warning.train(examples.filter(~is_holdout), Warehouse.scratch(spark))
    return models.predict_breach_probabilities(
        examples.filter(is_holdout).dropna(subset="label"), model
    )
