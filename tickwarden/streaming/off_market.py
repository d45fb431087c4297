"""Flag trades priced outside the bid-ask range that was quoted just before them.

A stream-stream interval join would pair every trade with every nearby quote of its market, in one
task per market. Instead, both are unioned into one timeline and the range is a rolling min and max.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.limits import STALE_AFTER
from tickwarden.functions.market import BASIS_POINTS, has_valid_prices
from tickwarden.functions.time import TimeSpan, elapsed_micros, instant, time_spans
from tickwarden.operators.copies import CollapsedRows
from tickwarden.operators.lookup import lookup_join
from tickwarden.operators.nearby import with_trailing_partial_aggregates
from tickwarden.plans.features import REFRESH_LOOKBACK
from tickwarden.sources.schemas import (
    MARKET_KEY,
    MARKET_TIME_KEY,
    OFF_MARKET_TRADES,
    PROVISIONAL_OFF_MARKET_TRADES,
    QUOTES,
    TRADES,
)
from tickwarden.sources.scratch import materialise
from tickwarden.sources.warehouse import Warehouse
from tickwarden.streaming.runtime import ArrivalWatermarks, start

TOLERANCE_BPS = 10


def start_off_market_check(
    source: Warehouse,
    warehouse: Warehouse,
    max_delay: int = REFRESH_LOOKBACK,
    every: int | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain provisional and finalized off-market trades from the raw tables of ``source``.

    A result is provisional, and is updated or retracted as quotes arrive, until its venue's quote
    watermark is ``max_delay`` past the trade. It is then appended to the finalized table. Rows that
    arrive more than ``max_delay`` late are ignored.

    No trades or quotes are held in state, so either input may be idle. Each batch determines the
    time ranges to re-evaluate, and the rows in those ranges are read from the raw tables.
    """
    trade_table = source.table(TRADES)
    quote_table = source.table(QUOTES)
    finalized_table = warehouse.create(OFF_MARKET_TRADES)
    provisional_table = warehouse.create(PROVISIONAL_OFF_MARKET_TRADES)
    watermarks = ArrivalWatermarks([quote_table], warehouse, OFF_MARKET_TRADES.name)
    is_on_time = elapsed_micros("ts", "received_at") <= max_delay
    join_keys = list(OFF_MARKET_TRADES.key)
    is_final = (elapsed_micros("ts", "now") > max_delay).eqNullSafe(True)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        venue_watermarks = watermarks.advance(batch_id, batch.filter("is_quote"))
        previous_results = provisional_table.read().filter("standing").drop("standing")
        # Before finalizing a result, recheck it against quotes that the stream has not read yet.
        to_finalize = previous_results.join(venue_watermarks, "venue").filter(is_final)
        affected_times = (
            batch.filter(is_on_time).select("ts").union(to_finalize.select("ts"))
        )
        spans = [
            TimeSpan(first, last + STALE_AFTER)
            for first, last in time_spans(affected_times, "ts")
        ]
        recomputed = _find_off_market_trades(
            trade_table.read_spans(spans).filter(is_on_time),
            quote_table.read_spans(
                TimeSpan(a - STALE_AFTER, b) for a, b in spans
            ).filter(is_on_time),
        )
        unaffected = previous_results
        for span in spans:
            unaffected = unaffected.filter(~F.col("ts").between(*map(instant, span)))
        results = materialise(
            recomputed.unionByName(unaffected)
            .join(venue_watermarks, "venue", "left")
            .select(*OFF_MARKET_TRADES.columns, (~is_final).alias("standing"))
        )
        finalized_table.append_new(results.filter("NOT standing"))
        provisional = results.filter("standing")
        tombstones = previous_results.join(
            provisional, join_keys, "left_anti"
        ).withColumn("standing", F.lit(False))
        provisional_table.replace_partitions(provisional.unionByName(tombstones))

    trade_stream, quote_stream = (
        table.stream(files_per_batch).select(
            "venue", "ts", "received_at", F.lit(table is quote_table).alias("is_quote")
        )
        for table in (trade_table, quote_table)
    )
    return start(
        trade_stream.union(quote_stream),
        warehouse,
        OFF_MARKET_TRADES.name,
        process_batch,
        every,
    )


def off_market_trades(warehouse: Warehouse) -> DataFrame:
    """Return both finalized and provisional off-market trades."""
    provisional = (
        warehouse.read(PROVISIONAL_OFF_MARKET_TRADES)
        .filter("standing")
        .drop("standing")
    )
    return warehouse.read(OFF_MARKET_TRADES).unionByName(provisional).drop("trade_id")


def _is_outside_range(min_price_col: str, max_price_col: str) -> Column:
    is_below = F.col(min_price_col) * BASIS_POINTS < F.col("low_bid") * (
        BASIS_POINTS - TOLERANCE_BPS
    )
    is_above = F.col(max_price_col) * BASIS_POINTS > F.col("high_ask") * (
        BASIS_POINTS + TOLERANCE_BPS
    )
    return is_below | is_above


def _find_off_market_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return off-market trades, pre-aggregating by market and timestamp before any sort."""
    trades = trades.filter(F.col("price") > 0)
    price_ranges = (
        trades.unionByName(quotes.filter(has_valid_prices()), allowMissingColumns=True)
        .groupBy(*MARKET_TIME_KEY)
        .agg(
            F.min("bid_price").alias("bid_price"),
            F.max("ask_price").alias("ask_price"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
    )
    aggregations = {"low": (F.min, "bid_price"), "high": (F.max, "ask_price")}
    candidate_times = (
        with_trailing_partial_aggregates(
            price_ranges, MARKET_KEY, "ts", STALE_AFTER, aggregations
        )
        .withColumn("low_bid", F.least("older.low", "newer.low"))
        .withColumn("high_ask", F.greatest("older.high", "newer.high"))
        .filter(_is_outside_range("lowest", "highest"))
        .select(*MARKET_TIME_KEY, "low_bid", "high_ask")
    )
    flagged_trades = (
        lookup_join(
            trades, candidate_times, MARKET_TIME_KEY, spread_by=("seq", "price")
        )
        .filter(_is_outside_range("price", "price"))
        .groupBy(*(name for name in OFF_MARKET_TRADES.columns if name != "trade_id"))
        .agg(F.count("*").alias("copies"))
    )
    return (
        CollapsedRows(flagged_trades, has_multiples=True)
        .unfold(flagged_trades)
        .withColumn("trade_id", F.xxhash64("price", "size", "copy_no"))
        .select(*OFF_MARKET_TRADES.columns)
    )
