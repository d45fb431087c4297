"""Liquidity metrics from full order books. The raw tables store only the top of book.

Each book is processed within a single row, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.market import BASIS_POINTS, has_valid_prices
from tickwarden.functions.numbers import AMOUNT_TYPE, RUNNING_TOTAL_TYPE, TOTAL_TYPE
from tickwarden.plans.feeds import (
    DEFAULT_VENUES,
    QUOTE,
    Venues,
    filter_accepted,
    book_records,
)

ORDER_SIZES = (5, 50, 500)


def parse_order_books(frames: DataFrame, venues: Venues = DEFAULT_VENUES) -> DataFrame:
    """Parse the order books that ingestion accepts, with their valid ``bids`` and ``asks``."""
    return filter_accepted(
        book_records(frames.filter(F.col("venue").isin(*venues.book))), QUOTE
    )


def compute_depth_near_mid(books: DataFrame, band_bps: int = 10) -> DataFrame:
    """Compute each side's total size and level count within ``band_bps`` of the mid price."""
    twice_mid = F.col("bid_price") + F.col("ask_price")
    scale = 2 * BASIS_POINTS
    within_band = (
        books.filter(has_valid_prices())
        .withColumns(
            {
                "lowest": twice_mid * (BASIS_POINTS - band_bps),
                "highest": twice_mid * (BASIS_POINTS + band_bps),
            }
        )
        .withColumns(
            {
                "bids": F.filter(
                    "bids", lambda level: level["px"] * scale >= F.col("lowest")
                ),
                "asks": F.filter(
                    "asks", lambda level: level["px"] * scale <= F.col("highest")
                ),
            }
        )
    )
    return within_band.select(
        "seq",
        "ts",
        "symbol",
        _total_size("bids").alias("bid_depth"),
        _total_size("asks").alias("ask_depth"),
        F.size("bids").alias("bid_levels"),
        F.size("asks").alias("ask_levels"),
    )


def compute_slippage(
    books: DataFrame, order_sizes: Sequence[int] = ORDER_SIZES
) -> DataFrame:
    """Simulate filling a market order of each size and side against each book."""
    levels_by_side = F.create_map(
        *(F.lit("buy"), _sort_fillable_levels("asks", cheapest_first=True)),
        *(F.lit("sell"), _sort_fillable_levels("bids", cheapest_first=False)),
    )
    filled_size = F.col("order_size") - F.col("fill.open")
    return (
        books.select(
            "seq", "ts", "symbol", F.explode(levels_by_side).alias("side", "ladder")
        )
        .withColumn("order_size", F.explode(F.lit(list(order_sizes))))
        .withColumn("fill", _simulate_fill(F.col("ladder"), F.col("order_size")))
        .select(
            "seq",
            "side",
            "order_size",
            "ts",
            "symbol",
            filled_size.cast(AMOUNT_TYPE).alias("filled"),
            F.try_divide("fill.cost", filled_size.cast("double")).alias("avg_price"),
            F.col("fill.price").alias("worst_price"),
        )
    )


def _total_size(levels_col: str) -> Column:
    return F.aggregate(
        levels_col,
        F.lit(0).cast(RUNNING_TOTAL_TYPE),
        lambda total, level: (total + level["sz"]).cast(RUNNING_TOTAL_TYPE),
    ).cast(TOTAL_TYPE)


def _sort_fillable_levels(levels_col: str, cheapest_first: bool) -> Column:
    fillable = F.filter(levels_col, lambda level: (level["px"] > 0) & (level["sz"] > 0))
    return F.sort_array(fillable, asc=cheapest_first)


def _simulate_fill(levels: Column, order_size: Column) -> Column:
    """Consume levels in order and return the unfilled size (``open``), ``cost`` and last ``price``."""

    def make_state(remaining: Column, cost: Column, price: Column) -> Column:
        return F.struct(
            remaining.cast(AMOUNT_TYPE).alias("open"),
            cost.alias("cost"),
            price.alias("price"),
        )

    def consume_level(state: Column, level: Column) -> Column:
        fill_size = F.least(state["open"], level["sz"])
        cost = state["cost"] + fill_size.cast("double") * level["px"].cast("double")
        next_state = make_state(state["open"] - fill_size, cost, level["px"])
        return F.when(state["open"] > 0, next_state).otherwise(state)

    return F.aggregate(
        levels,
        make_state(order_size, F.lit(0.0), F.lit(None).cast(AMOUNT_TYPE)),
        consume_level,
    )
