"""Batch and streaming queries that build per-quote, per-minute and snapshot features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.time import time_span
from tickwarden.jobs import features as jobs
from tickwarden.jobs.catalog import load_history
from tickwarden.plans import features as plans
from tickwarden.sources.schemas import (
    FEATURES,
    MARKET_TIME_KEY,
    METRIC_COLUMNS,
    LATEST_QUOTES,
    QUOTES,
    SNAPSHOTS,
)
from tickwarden.sources.tables import Table
from tickwarden.sources.warehouse import Warehouse, read_table
from tickwarden.streaming.features import start_minute_features, start_latest_quotes


def quote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mid price, spread, depth, imbalance and age on arrival for each valid quote."""
    return plans.quote_features(read_table(spark, data_dir, QUOTES))


def minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spread, depth, imbalance and freshness for each market and minute with a quote."""
    return plans.minute_features(read_table(spark, data_dir, QUOTES))


def feature_table_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the feature table, deduplicated by key by the bootstrap job."""
    target = Warehouse.scratch(spark, registered=True)
    load_history(target.create(FEATURES), read_table(spark, data_dir, FEATURES))
    return jobs.bootstrap_features(target).read()


def minute_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature table as of the last arrival time; ``rebuilt`` flags the rows written."""
    quotes = _quotes(spark, data_dir)
    target = _create_feature_warehouse(spark, data_dir)
    rebuilt_df = jobs.refresh_features(
        quotes, target, now=_get_last_arrival_time(quotes)
    )
    return _with_key_match_flag(target.read(FEATURES).drop("id"), rebuilt_df, "rebuilt")


def minute_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all closed minutes and return the feature table with each row's ``outcome``."""
    quotes = _quotes(spark, data_dir)
    target = _create_feature_warehouse(spark, data_dir)
    rebuilt_df = jobs.backfill_features(
        quotes, target, end=_get_last_arrival_time(quotes)
    )
    stored_df = read_table(spark, data_dir, FEATURES)
    outcome = (
        F.when(~F.col("rebuilt"), "kept")
        .when(F.col("stored"), "replaced")
        .otherwise("inserted")
    )
    flagged_df = _with_key_match_flag(
        _with_key_match_flag(target.read(FEATURES), rebuilt_df, "rebuilt"),
        stored_df,
        "stored",
    )
    return flagged_df.select(
        *MARKET_TIME_KEY, *METRIC_COLUMNS, outcome.alias("outcome")
    )


def minute_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with the streaming job, dropping quotes that arrive too late."""
    target = Warehouse.scratch(spark)
    start_minute_features(_quotes(spark, data_dir).stream(), target).awaitTermination()
    return target.read(FEATURES).drop("id")


def latest_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all quotes and return the latest best bid and ask for each market."""
    target = Warehouse.scratch(spark)
    start_latest_quotes(_quotes(spark, data_dir).stream(), target).awaitTermination()
    return target.read(LATEST_QUOTES)


def snapshot_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each market whose latest quote is valid, as of the last arrival time."""
    quotes = _quotes(spark, data_dir)
    target = Warehouse.scratch(spark)
    jobs.take_snapshot(quotes, target, now=_get_last_arrival_time(quotes))
    return target.read(SNAPSHOTS)


def snapshot_feature_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a point-in-time snapshot for every minute, so inactive markets show rising quote age."""
    target = Warehouse.scratch(spark)
    jobs.take_minute_snapshots(_quotes(spark, data_dir), target)
    return target.read(SNAPSHOTS)


def _quotes(spark: SparkSession, data_dir: str) -> Table:
    return Warehouse(spark, data_dir).table(QUOTES)


def _get_last_arrival_time(quotes: Table) -> int:
    return time_span(quotes.read(), "received_at").last


def _create_feature_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with a copy of the stored features, deduplicated by key."""
    target = Warehouse.scratch(spark)
    stored_df = read_table(spark, data_dir, FEATURES)
    load_history(target.create(FEATURES), plans.current_features(stored_df))
    return target


def _with_key_match_flag(
    features: DataFrame, other_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other_df``."""
    keys_df = (
        other_df.select(*MARKET_TIME_KEY).distinct().withColumn(flag_col, F.lit(True))
    )
    return features.join(keys_df, list(MARKET_TIME_KEY), "left").fillna(
        False, [flag_col]
    )
