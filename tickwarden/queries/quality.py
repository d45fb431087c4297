"""Data quality queries: batch reports on historical data and streaming monitors on live feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwarden.plans import quality
from tickwarden.sources.schemas import (
    FEATURES,
    FRAMES,
    QUOTES,
    DUPLICATE_FRAMES,
    TRADES,
)
from tickwarden.sources.warehouse import Warehouse, read_table, read_tables
from tickwarden.streaming import feed_monitors, off_market


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, invalid, crossed and locked quotes per market and hour."""
    return quality.quote_quality(read_table(spark, data_dir, QUOTES))


def quote_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each market's quotes arrive."""
    return quality.measure_out_of_order_quotes(read_table(spark, data_dir, QUOTES))


def late_quote_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report market-minutes whose features are missing or stale due to late-arriving quotes."""
    return quality.late_quote_impact(read_table(spark, data_dir, QUOTES))


def missing_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges that have quotes but no stored features."""
    return quality.find_missing_feature_ranges(
        *read_tables(spark, data_dir, QUOTES, FEATURES)
    )


def venue_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a venue sent no data, and flag whether other venues stayed active."""
    return quality.find_venue_outages(*read_tables(spark, data_dir, TRADES, QUOTES))


def frozen_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a feed repeated the same quote with new timestamps."""
    return quality.find_frozen_quote_runs(read_table(spark, data_dir, QUOTES))


def outlier_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced far from the median of their five-minute window."""
    return quality.find_outlier_trades(read_table(spark, data_dir, TRADES))


def feed_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all quotes through the feed gap monitor and return the closed and ongoing gaps."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    feed_monitors.start_feed_gap_monitor(
        source.stream(QUOTES), target
    ).awaitTermination()
    return feed_monitors.get_feed_gaps(target)


def resent_frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the duplicate monitor and return the frames that duplicate a recent frame."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    feed_monitors.start_duplicate_monitor(
        source.stream(FRAMES), target
    ).awaitTermination()
    return target.read(DUPLICATE_FRAMES).drop("received_at")


def off_market_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades priced outside the range quoted in the preceding five seconds."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    off_market.start_off_market_check(source, target).awaitTermination()
    return off_market.off_market_trades(target)
