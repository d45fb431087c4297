"""Arrival-time metrics for the raw tables, independent of row contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.limits import STALE_AFTER
from tickwarden.functions.time import (
    MINUTE,
    bucket_start,
    elapsed_micros,
    instant,
    time_span,
)
from tickwarden.operators.grid import explode_spans
from tickwarden.operators.running import with_running_max
from tickwarden.operators.timeline import Timeline
from tickwarden.sources.schemas import MARKET_KEY, MARKET_TIME_KEY
from tickwarden.sources.scratch import materialise


def raw_rows(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union trades and quotes into one DataFrame of arrivals with an ``is_trade`` flag."""
    common_cols = (*MARKET_TIME_KEY, "received_at")
    return trades.select(*common_cols, F.lit(True).alias("is_trade")).unionByName(
        quotes.select(*common_cols, F.lit(False).alias("is_trade"))
    )


def count_arrivals_per_minute(
    arrivals: DataFrame, count_exprs: dict[str, Column], with_open: bool
) -> DataFrame:
    """Aggregate ``count_exprs`` per market and minute, filling missing minutes with zero.

    Each market's series runs from its first arrival (``since``) to the minute of the latest arrival
    across all markets. That minute is still open, so it is excluded unless ``with_open`` is set.
    """
    minute = bucket_start("received_at", MINUTE).alias("minute_start")
    aggregates = (expr.alias(name) for name, expr in count_exprs.items())
    minute_counts = materialise(arrivals.groupBy(*MARKET_KEY, minute).agg(*aggregates))
    last_minute = instant(
        time_span(minute_counts, "minute_start").last - (0 if with_open else MINUTE)
    )
    markets = minute_counts.groupBy(*MARKET_KEY).agg(
        F.min("minute_start").alias("since")
    )
    return (
        explode_spans(
            markets,
            (*MARKET_KEY, "since"),
            "since",
            last_minute,
            MINUTE,
            "minute_start",
        )
        .join(minute_counts, [*MARKET_KEY, "minute_start"], "left")
        .fillna(0, list(count_exprs))
    )


def find_venue_gaps(arrivals: DataFrame) -> DataFrame:
    """Find gaps of more than five seconds between a venue's consecutive arrivals.

    Such a gap cannot fit inside a five-second bucket, so each bucket is pre-aggregated to its first
    and last arrival, which minimises the shuffle.
    """
    buckets = arrivals.groupBy("venue", bucket_start("received_at", STALE_AFTER)).agg(
        F.min("received_at").alias("resumed_at"),
        F.max("received_at").alias("last_arrival"),
    )
    timeline = Timeline.of_series(buckets, ("venue",), "resumed_at")
    return (
        with_running_max(
            buckets, timeline, "silent_from", F.col("last_arrival"), include_own=False
        )
        .filter(elapsed_micros("silent_from", "resumed_at") > STALE_AFTER)
        .select("venue", "silent_from", "resumed_at")
    )
