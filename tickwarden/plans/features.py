"""Spread, depth, imbalance and freshness features, per quote, per minute and as snapshots.

Features always come from a single quote, never from an average. Despite their names, the
``depth_10bps_*`` columns hold the best bid and ask sizes, as a proxy for depth within ten basis
points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.market import (
    has_valid_prices,
    imbalance,
    mid_price,
    spread_bps,
)
from tickwarden.functions.time import (
    MINUTE,
    bucket_start,
    elapsed_micros,
    instant,
    ceil_to_boundary,
    rounded_millis,
    add_micros,
    truncated_millis,
)
from tickwarden.operators.grid import explode_spans
from tickwarden.operators.latest import get_latest_rows
from tickwarden.operators.running import with_running_max
from tickwarden.operators.timeline import Timeline
from tickwarden.sources.schemas import (
    MARKET_KEY,
    MARKET_TIME_KEY,
    METRIC_COLUMNS,
    QUOTE_VALUE_COLUMNS,
)
from tickwarden.sources.scratch import materialise

# Order quotes by venue timestamp, breaking ties by arrival sequence.
QUOTE_ORDER = ("ts", "seq")

# Allowed lateness: how long after a minute closes late quotes can still update it.
REFRESH_LOOKBACK = 3 * MINUTE

_MAX_ID = 2**63 - 1


def current_features(features: DataFrame) -> DataFrame:
    """Deduplicate by market and minute, keeping the last inserted row regardless of its values."""
    insert_order = F.coalesce("id", F.lit(_MAX_ID))
    return features.groupBy(*MARKET_TIME_KEY).agg(
        *(F.max_by(name, insert_order).alias(name) for name in ("id", *METRIC_COLUMNS))
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Drop exact duplicates left by retried writes. Most are removed before the shuffle."""
    row_num = F.row_number().over(Window.partitionBy("seq").orderBy("seq"))
    return quotes.withColumn("copy_no", row_num).filter("copy_no = 1").drop("copy_no")


def quote_features(quotes: DataFrame) -> DataFrame:
    """Compute features for every valid quote. Freshness is the quote's age on arrival."""
    age_ms = truncated_millis(elapsed_micros("ts", "received_at"))
    valid_quotes = quotes.filter(has_valid_prices())
    return deduplicate_quotes(
        valid_quotes.select(
            "seq",
            *MARKET_TIME_KEY,
            mid_price().alias("mid_price"),
            *_metric_columns(age_ms),
        )
    )


def last_quote_per_minute(
    quotes: DataFrame, value_cols: tuple[str, ...] = QUOTE_VALUE_COLUMNS
) -> DataFrame:
    """Return the closing quote per market and ``minute``. Minutes without quotes are omitted."""
    minute = bucket_start("ts", MINUTE).alias("minute")
    return get_latest_rows(
        quotes.select(minute, *MARKET_KEY, *QUOTE_ORDER, *value_cols),
        ("minute", *MARKET_KEY),
        QUOTE_ORDER,
    )


def minute_mids(quotes: DataFrame) -> DataFrame:
    """Return the last valid quote per market and ``minute``, with its ``mid`` price."""
    closing_quotes = last_quote_per_minute(
        quotes.filter(has_valid_prices()), ("bid_price", "ask_price")
    )
    return closing_quotes.withColumn("mid", mid_price()).drop(*QUOTE_ORDER)


def minute_features(quotes: DataFrame, as_of: int | None = None) -> DataFrame:
    """Compute one feature row per market and minute from its last quote, even if it is invalid."""
    return closing_quote_features(last_quote_per_minute(quotes), as_of)


def closing_quote_features(
    closing_quotes: DataFrame, as_of: int | None = None
) -> DataFrame:
    """Compute feature rows from each minute's closing quote.

    Freshness is the quote's age at ``as_of``. By default it is measured at the end of the minute,
    so the result does not depend on when it is computed.
    """
    measured_at = add_micros("minute", MINUTE) if as_of is None else instant(as_of)
    return closing_quotes.select(
        F.col("minute").alias("ts"),
        *MARKET_KEY,
        *_metric_columns(rounded_millis(elapsed_micros("ts", measured_at))),
    )


def finalized_at(lookback: int) -> Column:
    """Return the time at which a quote's minute stops accepting late data."""
    return add_micros(bucket_start("ts", MINUTE), MINUTE + lookback)


def arrived_in_time(lookback: int) -> Column:
    return F.col("received_at") < finalized_at(lookback)


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each market's latest quote with a ``valid`` flag."""
    latest = get_latest_rows(
        quotes.select(*MARKET_KEY, *QUOTE_ORDER, *QUOTE_VALUE_COLUMNS),
        MARKET_KEY,
        QUOTE_ORDER,
    )
    return latest.withColumn("valid", has_valid_prices().eqNullSafe(True))


def snapshot_features(quotes: DataFrame, as_of: int) -> DataFrame:
    """Compute point-in-time features from each market's latest quote received by ``as_of``."""
    received_quotes = quotes.filter(F.col("received_at") <= instant(as_of))
    return _build_snapshot(get_latest_quotes(received_quotes), instant(as_of))


def snapshot_history(quotes: DataFrame, first_pass: int, last_pass: int) -> DataFrame:
    """Compute ``snapshot_features`` for each minute from ``first_pass`` to ``last_pass`` in one plan.

    Quotes are grouped by the first pass that can see them, keeping the latest in each group. A
    running maximum then forward-fills that quote until a newer one arrives.
    """
    first_visible_at = F.greatest(
        ceil_to_boundary("received_at", MINUTE), instant(first_pass)
    )
    quote_updates = materialise(
        quotes.filter(F.col("received_at") <= instant(last_pass))
        .groupBy(first_visible_at.alias("pass_ts"), *MARKET_KEY)
        .agg(F.max(F.struct(*QUOTE_ORDER, *QUOTE_VALUE_COLUMNS)).alias("quote"))
    )
    markets = quote_updates.groupBy(*MARKET_KEY).agg(F.min("pass_ts").alias("since"))
    passes = explode_spans(
        markets, MARKET_KEY, "since", instant(last_pass), MINUTE, "pass_ts"
    )
    forward_filled = with_running_max(
        quote_updates.withColumn("is_pass", F.lit(False)).unionByName(
            passes.withColumn("is_pass", F.lit(True)), allowMissingColumns=True
        ),
        Timeline.of_series(quotes, MARKET_KEY, "pass_ts", "is_pass"),
        "quote",
        F.col("quote"),
    )
    latest_quotes = forward_filled.filter("is_pass").select(
        "pass_ts", *MARKET_KEY, "quote.*"
    )
    return _build_snapshot(latest_quotes, F.col("pass_ts"))


def _build_snapshot(latest_quotes: DataFrame, snapshot_ts: Column) -> DataFrame:
    """Build snapshot rows, omitting markets whose latest quote is invalid (no fallback to older ones)."""
    age_ms = truncated_millis(elapsed_micros("ts", snapshot_ts))
    return latest_quotes.filter(has_valid_prices()).select(
        snapshot_ts.alias("ts"),
        *MARKET_KEY,
        *_metric_columns(age_ms, empty_book_imbalance=0.0),
    )


def _metric_columns(
    freshness_ms: Column, empty_book_imbalance: float | None = None
) -> list[Column]:
    return [
        spread_bps().alias("spread_bps"),
        F.col("bid_size").alias("depth_10bps_bid"),
        F.col("ask_size").alias("depth_10bps_ask"),
        imbalance(empty_book_imbalance).alias("imbalance"),
        freshness_ms.alias("freshness_ms"),
    ]
