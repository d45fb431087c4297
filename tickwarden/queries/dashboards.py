"""Queries for the operations, market health and risk dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwarden.jobs import reports
from tickwarden.plans import dashboards, sketches
from tickwarden.sources.schemas import ALERTS, FEATURES, QUOTES, TRADES
from tickwarden.sources.warehouse import Warehouse, read_table, read_tables


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades and quotes received per market and minute, including minutes with no data."""
    return dashboards.ingestion_health(*read_tables(spark, data_dir, TRADES, QUOTES))


def market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start time and completeness of each market's quote history."""
    return dashboards.market_coverage(read_table(spark, data_dir, QUOTES))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each market's latest quote and trade, and flag stale feeds."""
    return dashboards.feed_freshness(*read_tables(spark, data_dir, TRADES, QUOTES))


def venue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise hourly load, peak rate and active markets, per venue and in total."""
    return dashboards.venue_overview(*read_tables(spark, data_dir, TRADES, QUOTES))


def market_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spread, imbalance, depth and freshness per market and hour."""
    return dashboards.market_health(read_table(spark, data_dir, FEATURES))


def volume_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and notional per market, side and five-minute window, with the change."""
    return dashboards.volume_trends(read_table(spark, data_dir, TRADES))


def filled_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the features into gap-free minute series for charts."""
    return dashboards.forward_fill_minute_series(read_table(spark, data_dir, FEATURES))


def worst_markets_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five least healthy markets per venue and hour."""
    return dashboards.worst_markets_hourly(read_table(spark, data_dir, FEATURES))


def risk_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count and latest metric value per rule and market."""
    return dashboards.risk_monitor(read_table(spark, data_dir, ALERTS))


def daily_market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily feed, trading, feature and alert totals per market."""
    return reports.write_scorecard(
        Warehouse(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def approx_spread_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spread percentiles per market over all valid quotes."""
    return sketches.spread_percentiles(read_table(spark, data_dir, QUOTES))


def approx_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed latency percentiles by hour and day from stored hourly histograms."""
    table = reports.write_latency_summaries(
        Warehouse(spark, data_dir), Warehouse.scratch(spark)
    )
    return sketches.latency_rollup(table.read())


def approx_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct markets and market-seconds by hour, day and overall from saved sketches."""
    table = reports.write_coverage_summaries(
        Warehouse(spark, data_dir), Warehouse.scratch(spark)
    )
    return sketches.coverage_rollup(table.read())


def approx_busiest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top markets by quote count for each hour."""
    return sketches.busiest_markets(read_table(spark, data_dir, QUOTES))
