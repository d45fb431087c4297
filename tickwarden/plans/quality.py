"""Data quality reports on the raw data: invalid, late, missing, frozen and outlier rows."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.limits import STALE_AFTER
from tickwarden.functions.market import BASIS_POINTS, has_valid_prices
from tickwarden.functions.numbers import zero_if_null, ratio
from tickwarden.functions.time import (
    HOUR,
    MINUTE,
    align_down,
    bucket_start,
    elapsed_micros,
    instant,
    add_micros,
    time_span,
    truncated_millis,
)
from tickwarden.operators.copies import collapse_duplicates
from tickwarden.operators.grid import explode_spans
from tickwarden.operators.lookup import lookup_join
from tickwarden.operators.running import with_running_max
from tickwarden.operators.runs import collapse_runs, gap_at_most
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.arrivals import raw_rows, find_venue_gaps
from tickwarden.plans.features import (
    QUOTE_ORDER,
    REFRESH_LOOKBACK,
    arrived_in_time,
    deduplicate_quotes,
)
from tickwarden.sources.schemas import MARKET_KEY, MARKET_TIME_KEY, QUOTE_VALUE_COLUMNS
from tickwarden.sources.scratch import materialise


def quote_quality(quotes: DataFrame) -> DataFrame:
    """Count duplicate, incomplete, invalid, crossed and locked quotes per market and hour."""
    bid, bid_size, ask, ask_size = map(F.col, QUOTE_VALUE_COLUMNS)
    checks = {
        "missing_price": bid.isNull() | ask.isNull(),
        "bad_price": (bid <= 0) | (ask <= 0),
        "crossed_books": has_valid_prices() & (bid > ask),
        "locked_books": has_valid_prices() & (bid == ask),
        "missing_size": bid_size.isNull() | ask_size.isNull(),
        "bad_size": (bid_size <= 0) | (ask_size <= 0),
    }
    hour_key = (*MARKET_KEY, "hour_start")
    return (
        quotes.withColumns(
            {name: check.eqNullSafe(True) for name, check in checks.items()}
        )
        .withColumn("hour_start", bucket_start("ts", HOUR))
        .groupBy("seq", *hour_key, *checks)
        .count()
        .groupBy(*hour_key)
        .agg(
            F.count("*").alias("quotes"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            *(F.count_if(name).alias(name) for name in checks),
            F.count_if(~reduce(or_, map(F.col, checks))).alias("clean"),
        )
    )


def measure_out_of_order_quotes(quotes: DataFrame) -> DataFrame:
    """Measure how far each market's quotes lag behind the latest event time received so far."""
    timeline = Timeline.of_counter(quotes, MARKET_KEY, "seq")
    unique_quotes = deduplicate_quotes(quotes.select("seq", *MARKET_TIME_KEY))
    lag = elapsed_micros("ts", "newest_ts")
    return (
        with_running_max(unique_quotes, timeline, "newest_ts", F.col("ts"))
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(lag > 0).alias("out_of_order"),
            F.count_if(lag > REFRESH_LOOKBACK).alias("over_3_minutes"),
            truncated_millis(F.max(lag)).alias("max_lag_ms"),
        )
    )


def late_quote_impact(quotes: DataFrame, lookback: int = REFRESH_LOOKBACK) -> DataFrame:
    """Report minutes with quotes that arrived too late for the refresh, and the effect on their feature row."""
    minute_key = ("minute_start", *MARKET_KEY)
    quotes = quotes.withColumns(
        {"minute_start": bucket_start("ts", MINUTE), "late": ~arrived_in_time(lookback)}
    )
    affected_minutes = quotes.filter("late").select(*minute_key).distinct()
    affected_quotes = deduplicate_quotes(
        lookup_join(quotes, affected_minutes, minute_key, ("seq",), "left_semi")
    )
    effect = (
        F.when(F.bool_and("late"), "missing")
        .when(F.max(F.struct(*QUOTE_ORDER, "late"))["late"], "outdated")
        .otherwise("none")
    )
    return (
        affected_quotes.groupBy(*minute_key)
        .agg(
            F.count("*").alias("quotes"),
            F.count_if("late").alias("late_quotes"),
            effect.alias("effect"),
        )
        .select(*MARKET_KEY, "minute_start", "quotes", "late_quotes", "effect")
    )


def find_missing_feature_ranges(quotes: DataFrame, features: DataFrame) -> DataFrame:
    """Find ranges to backfill: consecutive closed minutes that have quotes but no feature row."""
    open_minute = align_down(time_span(quotes, "received_at").last, MINUTE)
    missing_minutes = (
        quotes.filter(F.col("ts") < instant(open_minute))
        .groupBy(bucket_start("ts", MINUTE).alias("ts"), *MARKET_KEY)
        .agg(F.count_distinct("seq").alias("quotes"), F.lit(1).alias("minute_count"))
        .join(
            features.select(*MARKET_TIME_KEY).distinct(),
            list(MARKET_TIME_KEY),
            "left_anti",
        )
    )
    ranges = collapse_runs(
        missing_minutes,
        Timeline.of_series(missing_minutes, MARKET_KEY, "ts"),
        gap_at_most("ts", MINUTE),
        totals={"minute_count": F.sum, "quotes": F.sum},
    )
    return ranges.select(
        *MARKET_KEY,
        F.col("first.ts").alias("first_minute"),
        F.col("last.ts").alias("last_minute"),
        "minute_count",
        "quotes",
    )


def find_frozen_quote_runs(quotes: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Find runs in which a feed resent the same quote with new timestamps, masking staleness."""

    def is_unchanged(previous: Column, current: Column) -> Column:
        return reduce(
            and_,
            (previous[name].eqNullSafe(current[name]) for name in QUOTE_VALUE_COLUMNS),
        )

    timeline = Timeline.of_ticks(quotes, MARKET_KEY, *QUOTE_ORDER)
    runs = collapse_runs(
        collapse_duplicates(quotes, timeline).rows.withColumn("quotes", F.lit(1)),
        timeline,
        is_unchanged,
        totals={"quotes": F.sum},
        compared=QUOTE_VALUE_COLUMNS,
        keep=(F.col("quotes") >= min_quotes)
        & (elapsed_micros("first.ts", "last.ts") > STALE_AFTER),
        count_copies=False,
    )
    return runs.select(
        F.col("first.seq").alias("first_seq"),
        *MARKET_KEY,
        F.col("first.ts").alias("first_ts"),
        F.col("last.ts").alias("last_ts"),
        "quotes",
        *(f"first.{name}" for name in QUOTE_VALUE_COLUMNS),
    )


def find_venue_outages(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Find periods in which a venue delivered no data, and count the rows from other venues in each.

    Any row received during an outage must be from another venue. Minutes fully inside an outage use
    pre-aggregated counts, so only its first and last minutes need a row-level join.
    """
    arrivals = raw_rows(trades, quotes)
    outages = materialise(find_venue_gaps(arrivals))
    outage_columns = outages.columns
    first_minute = bucket_start("silent_from", MINUTE)
    last_minute = bucket_start("resumed_at", MINUTE)
    arrivals = arrivals.select(
        "received_at", bucket_start("received_at", MINUTE).alias("minute")
    )

    interior_minutes = explode_spans(
        outages,
        outage_columns,
        add_micros(first_minute, MINUTE),
        add_micros(last_minute, -MINUTE),
        MINUTE,
        "minute",
    )
    interior_counts = interior_minutes.join(
        arrivals.groupBy("minute").count(), "minute"
    ).drop("minute")
    boundaries = F.array_distinct(F.array(first_minute, last_minute))
    boundary_minutes = outages.withColumn("minute", F.explode(boundaries))
    boundary_counts = (
        lookup_join(
            arrivals, boundary_minutes, on=("minute",), spread_by=("received_at",)
        )
        .filter("silent_from < received_at AND received_at < resumed_at")
        .select(*outage_columns, F.lit(1).alias("count"))
    )
    return (
        interior_counts.unionByName(boundary_counts)
        .unionByName(outages, allowMissingColumns=True)
        .groupBy(*outage_columns)
        .agg(
            truncated_millis(elapsed_micros("silent_from", "resumed_at")).alias(
                "silent_ms"
            ),
            zero_if_null(F.sum("count")).alias("other_venue_rows"),
        )
    )


def find_outlier_trades(
    trades: DataFrame,
    bucket_width: int = 5 * MINUTE,
    min_trades: int = 5,
    max_percent: int = 2,
) -> DataFrame:
    """Find trades priced more than ``max_percent`` from the median of their market and time bucket.

    The median is exact. It is computed from counts per distinct price, which stay small even for
    busy markets. Only buckets whose min or max price is an outlier are joined back to their trades.
    """
    bucket_key = ("bucket", *MARKET_KEY)
    valid_trades = trades.filter(F.col("price") > 0).withColumn(
        "bucket", bucket_start("ts", bucket_width)
    )
    median = F.col("median_price")

    def is_outlier(price_col: str) -> Column:
        return F.abs(F.col(price_col) - median) * 100 > median * max_percent

    bucket_window = Window.partitionBy(*bucket_key)
    cumulative_count = F.sum("count").over(bucket_window.orderBy("price"))
    is_at_or_above_median = 2 * cumulative_count >= F.sum("count").over(bucket_window)
    outlier_buckets = (
        valid_trades.groupBy(*bucket_key, "price")
        .count()
        .withColumn("upper_price", F.when(is_at_or_above_median, F.col("price")))
        .groupBy(*bucket_key)
        .agg(
            F.sum("count").alias("trades"),
            F.min("upper_price").alias("median_price"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .filter(
            (F.col("trades") >= min_trades) & (is_outlier("low") | is_outlier("high"))
        )
        .select(*bucket_key, "median_price")
    )
    deviation = ratio(F.col("price") - median, median, scale=BASIS_POINTS)
    return (
        lookup_join(valid_trades, outlier_buckets, on=bucket_key, spread_by=("seq",))
        .filter(is_outlier("price"))
        .select(
            "seq",
            *MARKET_TIME_KEY,
            "price",
            "size",
            median,
            deviation.alias("deviation_bps"),
        )
    )
