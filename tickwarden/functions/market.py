"""Row-level metrics for quotes and trades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwarden.functions.numbers import ratio

BASIS_POINTS = 10_000

# Side codes sent by the venues, normalized to lowercase.
BUY_SIDES = ("buy", "b")
SELL_SIDES = ("sell", "a")


def has_valid_prices() -> Column:
    return (F.col("bid_price") > 0) & (F.col("ask_price") > 0)


def mid_price() -> Column:
    return (F.col("bid_price") + F.col("ask_price")).cast("double") / 2


def spread_bps() -> Column:
    """Return the bid-ask spread in basis points of mid; null unless both prices are positive."""
    bid, ask = F.col("bid_price"), F.col("ask_price")
    return ratio(
        ask - bid, F.when(has_valid_prices(), ask + bid), scale=2 * BASIS_POINTS
    )


def imbalance(default: float | None = None) -> Column:
    """Return order book imbalance, from -1 (all ask) to 1 (all bid); ``default`` if it is empty."""
    bid, ask = F.col("bid_size"), F.col("ask_size")
    total = bid + ask
    size_imbalance = ratio(bid - ask, F.when(total > 0, total))
    return (
        size_imbalance
        if default is None
        else F.coalesce(size_imbalance, F.when(total <= 0, default))
    )


def trade_direction() -> Column:
    """Return 1 for a buy, -1 for a sell and null for any other side, regardless of venue."""
    side = F.col("side")
    return F.when(side.isin(*BUY_SIDES), 1).when(side.isin(*SELL_SIDES), -1)
