"""Approximate percentiles and distinct counts over all raw rows, using small mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.market import has_valid_prices, spread_bps
from tickwarden.functions.time import (
    DAY,
    HOUR,
    MILLISECOND,
    SECOND,
    bucket_start,
    elapsed_micros,
)
from tickwarden.operators.lookup import lookup_join
from tickwarden.plans.arrivals import raw_rows
from tickwarden.sources.schemas import MARKET_KEY
from tickwarden.sources.scratch import materialise

SPREAD_PERCENTILES = {"p50_bps": 0.5, "p95_bps": 0.95, "p99_bps": 0.99}
LATENCY_PERCENTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# The rank error of a spread percentile is at most the market's quote count divided by this value.
_PERCENTILE_ACCURACY = 5_000

# Width ratio of consecutive latency bins (Masson, Rim and Lee 2019). A bin's midpoint is within
# 0.5% of every value in the bin, and even latencies of years need only 3,200 bins.
_BIN_GROWTH = 1.01

# 2**14 HyperLogLog registers give a standard error of 0.8%, in at most 8 KB.
_HLL_LG_CONFIG_K = 14


def spread_percentiles(quotes: DataFrame) -> DataFrame:
    """Estimate spread percentiles per market over all valid quotes."""
    estimates = F.percentile_approx(
        "spread", list(SPREAD_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        quotes.filter(has_valid_prices())
        .select(*MARKET_KEY, spread_bps().alias("spread"))
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("quotes"),
            *(estimates[i].alias(name) for i, name in enumerate(SPREAD_PERCENTILES)),
        )
    )


def latency_summaries(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build a latency histogram with logarithmic bins for each venue and arrival hour."""
    latency = elapsed_micros("ts", "received_at")
    magnitude_bin = F.floor(F.ln(F.abs(latency)) / math.log(_BIN_GROWTH)) + 1
    signed_bin = F.coalesce(F.signum(latency) * magnitude_bin, F.lit(0)).cast("int")
    return (
        raw_rows(trades, quotes)
        .withColumns(
            {"hour_start": bucket_start("received_at", HOUR), "bin": signed_bin}
        )
        .groupBy("venue", "hour_start", "bin")
        .count()
        .groupBy("venue", "hour_start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "histogram"
            )
        )
    )


def latency_rollup(summaries: DataFrame) -> DataFrame:
    """Compute hourly and daily latency percentiles per venue, using only the hourly histograms."""
    period_key = ("venue", "grain", "period_start")
    period_window = Window.partitionBy(*period_key)
    midpoint_ms = (
        F.signum("bin") * F.pow(F.lit(_BIN_GROWTH), F.abs("bin") - 0.5) / MILLISECOND
    )

    def percentile(quantile: float) -> Column:
        return F.min(F.when(F.col("up_to") >= F.col("total") * quantile, midpoint_ms))

    return (
        _explode_by_grain(
            summaries,
            {"hour": F.col("hour_start"), "day": bucket_start("hour_start", DAY)},
        )
        .select(*period_key, F.explode("histogram").alias("bin", "count"))
        .withColumn("up_to", F.sum("count").over(period_window.orderBy("bin")))
        .withColumn("total", F.sum("count").over(period_window))
        .groupBy(*period_key)
        .agg(
            F.sum("count").alias("row_count"),
            *(
                percentile(quantile).alias(name)
                for name, quantile in LATENCY_PERCENTILES.items()
            ),
        )
    )


def coverage_summaries(quotes: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the quoted markets and market-seconds per venue and hour."""
    market_second = F.xxhash64("symbol", bucket_start("ts", SECOND))
    return quotes.groupBy("venue", bucket_start("ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_LG_CONFIG_K).alias("markets"),
        F.hll_sketch_agg(market_second, _HLL_LG_CONFIG_K).alias("market_seconds"),
    )


def coverage_rollup(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate markets and market-seconds per venue by hour, day and overall."""
    day = bucket_start("hour_start", DAY)
    return (
        _explode_by_grain(
            summaries, {"hour": F.col("hour_start"), "day": day, "all": F.lit(None)}
        )
        .groupBy("venue", "grain", F.col("period_start").alias("period"))
        .agg(
            F.min(F.coalesce("period_start", day)).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("markets", "market_seconds")
            ),
        )
        .drop("period")
    )


def busiest_markets(quotes: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the markets that account for at least ``min_percent`` of an hour's quotes.

    Partial aggregation reduces the data to one row per market and hour before the shuffle, so
    exact counts cost no more than a heavy-hitter sketch would.
    """
    counts = materialise(
        quotes.groupBy(
            bucket_start("received_at", HOUR).alias("hour_start"), *MARKET_KEY
        ).agg(F.count("*").alias("quotes"))
    )
    totals = counts.groupBy("hour_start").agg(F.sum("quotes").alias("hour_quotes"))
    return lookup_join(counts, totals, on=("hour_start",), spread_by=MARKET_KEY).filter(
        F.col("quotes") * 100 >= F.col("hour_quotes") * min_percent
    )


def _explode_by_grain(
    summaries: DataFrame, period_starts: Mapping[str, Column]
) -> DataFrame:
    """Explode each hourly summary into one row per grain, with that grain's ``period_start``."""
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return summaries.select("*", F.explode(periods).alias("grain", "period_start"))
