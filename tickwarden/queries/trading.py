"""Trading and liquidity queries: replay tape, bars, effective spreads, order books and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwarden.jobs.reports import write_tape
from tickwarden.operators.parallelism import ensure_parallelism
from tickwarden.plans import books, fits, trading
from tickwarden.sources.schemas import FRAMES, QUOTES, TRADE_FLOW, TRADES
from tickwarden.sources.warehouse import Warehouse, read_table, read_tables
from tickwarden.streaming.features import start_trade_flow


def replay_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the tape: each market's trades and quotes, numbered in event-time order."""
    return write_tape(Warehouse(spark, data_dir), Warehouse.scratch(spark)).read()


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-minute price and volume bars."""
    return trading.build_trade_bars(read_table(spark, data_dir, TRADES))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing best bid and ask."""
    return trading.with_prevailing_quote(*read_tables(spark, data_dir, TRADES, QUOTES))


def effective_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effective spread with the quoted spread, per market and hour."""
    return trading.effective_spread(*read_tables(spark, data_dir, TRADES, QUOTES))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's average spread, weighted by how long each quote was in effect."""
    return trading.time_weighted_spread(read_table(spark, data_dir, QUOTES))


def consolidated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's running best bid and ask across both venues."""
    return trading.consolidate_quotes(read_table(spark, data_dir, QUOTES))


def cross_venue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the two venues' mid prices, per asset and minute."""
    return trading.cross_venue_gap(read_table(spark, data_dir, QUOTES))


def realised_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly realised volatility and maximum drawdown of each market's mid price."""
    return trading.realised_volatility(read_table(spark, data_dir, QUOTES))


def trade_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trades and return buy versus sell flow over a five-minute sliding window."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    start_trade_flow(source.stream(TRADES), target).awaitTermination()
    return target.read(TRADE_FLOW)


def book_depth_10bps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the depth within ten basis points of the mid price from full order books."""
    return books.compute_depth_near_mid(_read_order_books(spark, data_dir))


def book_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slippage for market orders of three sizes against each order book."""
    return books.compute_slippage(_read_order_books(spark, data_dir))


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's price impact per unit of net order flow."""
    return fits.fit_price_impact(*read_tables(spark, data_dir, TRADES, QUOTES))


def trade_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's trades per minute alongside the one-minute-ahead forecast."""
    return fits.forecast_trade_rate(read_table(spark, data_dir, TRADES))


def _read_order_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.parse_order_books(
        ensure_parallelism(read_table(spark, data_dir, FRAMES), "seq")
    )
