"""Event-time trade and quote analytics: tape, bars, prevailing quotes, spreads and volatility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.limits import STALE_AFTER
from tickwarden.functions.market import (
    BASIS_POINTS,
    has_valid_prices,
    spread_bps,
    trade_direction,
)
from tickwarden.functions.numbers import (
    TOTAL_TYPE,
    floor_to_multiple,
    zero_if_null,
    ratio,
)
from tickwarden.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    bucket_start,
    elapsed_micros,
    instant,
    truncated_millis,
)
from tickwarden.operators.copies import collapse_duplicates
from tickwarden.operators.latest import get_latest_rows
from tickwarden.operators.nearby import neighbour, with_bounded_windows, with_lag
from tickwarden.operators.running import with_forward_fill, with_running_totals
from tickwarden.operators.timeline import Timeline
from tickwarden.plans.features import QUOTE_ORDER, minute_mids
from tickwarden.plans.feeds import QUOTE, TRADE
from tickwarden.sources.schemas import (
    MARKET_KEY,
    MARKET_TIME_KEY,
    QUOTE_VALUE_COLUMNS,
    TAPE,
    TRADE_VALUE_COLUMNS,
)


def build_tape(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union trades and quotes, and number each market's rows from 1 in event-time order."""
    events = trades.withColumn("kind", F.lit(TRADE)).unionByName(
        quotes.withColumn("kind", F.lit(QUOTE)), allowMissingColumns=True
    )
    timeline = Timeline.of_ticks(
        events, MARKET_KEY, "ts", "seq", "kind", *TRADE_VALUE_COLUMNS
    )
    collapsed = collapse_duplicates(events.drop("received_at"), timeline)
    numbered = with_running_totals(
        collapsed.rows, timeline, {"last_no": F.col("copies")}
    )
    tape_no = F.col("last_no") - F.col("copy_no")
    return (
        collapsed.unfold(numbered).withColumn("tape_no", tape_no).select(*TAPE.columns)
    )


def build_trade_bars(trades: DataFrame) -> DataFrame:
    """Build one-minute OHLCV bars with the volume-weighted average price (VWAP)."""
    price, size = F.col("price"), F.col("size")
    ordered_price = F.struct("ts", "seq", "price")
    notional = F.sum(price.cast("double") * size.cast("double"))
    bars = (
        trades.filter((price > 0) & (size > 0))
        .groupBy(bucket_start("ts", MINUTE).alias("minute_start"), *MARKET_KEY)
        .agg(
            F.min(ordered_price)["price"].alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            F.max(ordered_price)["price"].alias("close_price"),
            F.count("*").alias("trades"),
            F.sum(size).alias("volume"),
            (notional / F.sum(size).cast("double")).alias("vwap"),
        )
    )
    return bars.select(*MARKET_KEY, *bars.drop(*MARKET_KEY).columns)


def with_prevailing_quote(
    trades: DataFrame, quotes: DataFrame, max_age: int | None = None
) -> DataFrame:
    """As-of join each trade to the latest valid quote at or before it, or to nulls if none exists.

    The tables are unioned into one timeline rather than joined pairwise. Quotes older than
    ``max_age`` are treated as missing, which avoids the pass that forward-fills across long gaps.
    """
    quote = F.struct(
        F.col("seq").alias("quote_seq"),
        "bid_price",
        "ask_price",
        F.col("ts").alias("quote_ts"),
    )
    events = trades.select(
        "seq", *MARKET_TIME_KEY, *TRADE_VALUE_COLUMNS, F.lit(True).alias("is_trade")
    )
    events = events.unionByName(
        quotes.filter(has_valid_prices()).select(
            "seq",
            *MARKET_TIME_KEY,
            quote.alias("quote"),
            F.lit(False).alias("is_trade"),
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.of_ticks(events, MARKET_KEY, "ts", "is_trade", "seq")
    collapsed = collapse_duplicates(events, timeline)
    quote_age = elapsed_micros("quote.quote_ts", "ts")
    if max_age is None or timeline.cuts is not None:
        events = with_forward_fill(collapsed.rows, timeline, "quote", F.col("quote"))
    else:
        last_quote = F.last("quote", ignorenulls=True).over(timeline.up_to_own_row)
        events = with_bounded_windows(
            collapsed.rows, timeline, {"quote": last_quote}, behind=max_age
        )
    if max_age is not None:
        events = events.withColumn(
            "quote", F.when(quote_age <= max_age, F.col("quote"))
        )
    return collapsed.unfold(events.filter("is_trade")).select(
        *("seq", *MARKET_TIME_KEY, *TRADE_VALUE_COLUMNS),
        *("quote.quote_seq", "quote.bid_price", "quote.ask_price"),
        truncated_millis(quote_age).alias("quote_age_ms"),
    )


def effective_spread(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the size-weighted effective and quoted spreads per market and hour."""
    price, size = F.col("price"), F.col("size")
    valid_trades = trades.filter(
        (price > 0) & (size > 0) & trade_direction().isNotNull()
    )
    twice_mid = F.col("bid_price") + F.col("ask_price")
    effective_bps = trade_direction() * ratio(
        price * 2 - twice_mid, twice_mid, scale=2 * BASIS_POINTS
    )
    weight = size.cast("double")
    return (
        with_prevailing_quote(valid_trades, quotes, max_age=STALE_AFTER)
        .filter(F.col("quote_seq").isNotNull())
        .groupBy(*MARKET_KEY, bucket_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("trades"),
            F.sum(size).alias("volume"),
            (F.sum(effective_bps * weight) / F.sum(weight)).alias("effective_bps"),
            (F.sum(spread_bps() * weight) / F.sum(weight)).alias("quoted_bps"),
        )
    )


def time_weighted_spread(quotes: DataFrame) -> DataFrame:
    """Compute each minute's spread, weighted by quote duration (capped at five seconds).

    Among quotes with the same timestamp only the last has a non-zero duration, so duplicates do
    not affect the result.
    """
    spreads = quotes.select(*MARKET_KEY, *QUOTE_ORDER, spread_bps().alias("spread"))
    timeline = Timeline.of_ticks(spreads, MARKET_KEY, *QUOTE_ORDER)
    if timeline.is_crowded:
        spreads = get_latest_rows(spreads, MARKET_TIME_KEY, ("seq",))
    start = timeline.position
    end = F.col("end")
    minute = F.col("minute")
    valid_until = F.least(
        neighbour(timeline, start, 1, STALE_AFTER), start + STALE_AFTER
    )
    minutes = F.sequence(
        floor_to_multiple(start, MINUTE),
        floor_to_multiple(end - 1, MINUTE),
        F.lit(MINUTE),
    )
    duration = F.least(end, minute + MINUTE) - F.greatest(start, minute)
    return (
        with_bounded_windows(spreads, timeline, {"end": valid_until}, ahead=STALE_AFTER)
        .filter((end > start) & F.col("spread").isNotNull())
        .withColumn("minute", F.explode(minutes))
        .groupBy(*MARKET_KEY, instant(minute).alias("minute_start"))
        .agg(
            (F.sum(duration) / SECOND).alias("covered_seconds"),
            (F.sum(F.col("spread") * duration) / F.sum(duration)).alias(
                "mean_spread_bps"
            ),
            F.max("spread").alias("max_spread_bps"),
        )
    )


def consolidate_quotes(
    quotes: DataFrame,
    base_venue: str = "alder",
    other_venue: str = "birch",
    base_suffix: str = "usd",
) -> DataFrame:
    """Compute each asset's best bid and ask across two venues at every quote timestamp.

    A venue's latest quote is used only while it is fresh, valid and not crossed; there is no
    fallback to an older quote. Symbols map to assets as described in ``cross_venue_gap``.
    """
    venues = {"on_base": base_venue, "on_other": other_venue}
    quote = F.struct(*QUOTE_ORDER, *QUOTE_VALUE_COLUMNS)
    quotes = _normalise_symbols_to_assets(
        quotes, base_venue, other_venue, base_suffix
    ).withColumnRenamed("symbol", "asset")
    pivoted = quotes.groupBy("asset", "ts").agg(
        *(
            F.max(F.when(F.col("venue") == venues[name], quote)).alias(name)
            for name in venues
        )
    )
    timeline = Timeline.of_ticks(quotes, ("asset",), "ts")
    latest_quotes = {name: F.max(name).over(timeline.up_to_own_row) for name in venues}

    def is_live(quote: Column) -> Column:
        is_fresh = elapsed_micros(quote["ts"], "ts") <= STALE_AFTER
        return (
            is_fresh
            & (quote["bid_price"] > 0)
            & (quote["bid_price"] <= quote["ask_price"])
        )

    def size_at_best(side: str) -> Column:
        def venue_size(quote: Column) -> Column:
            price = quote[f"{side}_price"]
            size = quote[f"{side}_size"]
            return zero_if_null(
                F.when((price == F.col(f"best_{side}")) & (size > 0), size)
            )

        total = venue_size(F.get("live", 0)) + venue_size(F.get("live", 1))
        return F.when(F.size("live") > 0, total.cast(TOTAL_TYPE)).alias(f"{side}_size")

    return (
        with_bounded_windows(pivoted, timeline, latest_quotes, behind=STALE_AFTER)
        .withColumn("live", F.filter(F.array(*venues), is_live))
        .withColumn("best_bid", F.array_max("live.bid_price"))
        .withColumn("best_ask", F.array_min("live.ask_price"))
        .select(
            *("asset", "ts", F.size("live").alias("live_venues")),
            *("best_bid", size_at_best("bid"), "best_ask", size_at_best("ask")),
            F.expr("(best_bid > best_ask) IS TRUE").alias("crossed"),
        )
    )


def cross_venue_gap(
    quotes: DataFrame,
    base_venue: str = "alder",
    other_venue: str = "birch",
    base_suffix: str = "usd",
) -> DataFrame:
    """Compute the mid-price gap (other minus base) per asset and minute quoted on both venues.

    Symbols on ``base_venue`` are the asset name followed by ``base_suffix``; symbols on
    ``other_venue`` are the asset name alone.
    """
    is_base_venue = F.col("venue") == base_venue
    twice_mid = F.col("bid_price") + F.col("ask_price")
    base_twice_mid = F.col("here")
    other_twice_mid = F.col("there")
    return (
        minute_mids(
            _normalise_symbols_to_assets(quotes, base_venue, other_venue, base_suffix)
        )
        .groupBy(F.col("symbol").alias("asset"), F.col("minute").alias("minute_start"))
        .agg(
            F.max(F.when(is_base_venue, twice_mid)).alias("here"),
            F.max(F.when(~is_base_venue, twice_mid)).alias("there"),
        )
        .dropna()
        .select(
            "asset",
            "minute_start",
            (base_twice_mid.cast("double") / 2).alias(f"{base_venue}_mid"),
            (other_twice_mid.cast("double") / 2).alias(f"{other_venue}_mid"),
            ratio(
                other_twice_mid - base_twice_mid,
                other_twice_mid + base_twice_mid,
                scale=2 * BASIS_POINTS,
            ).alias("gap_bps"),
        )
    )


def minute_returns(quotes: DataFrame) -> DataFrame:
    """Return minute mids with ``log_return``, which is null if the previous minute has no mid."""
    mids = minute_mids(quotes).select("minute", *MARKET_KEY, "mid")
    timeline = Timeline.of_series(mids, MARKET_KEY, "minute")
    return (
        with_lag(mids, timeline, "mid_before", F.col("mid"), reach=MINUTE)
        .withColumn("log_return", F.ln(F.col("mid") / F.col("mid_before")))
        .drop("mid_before")
    )


def realised_volatility(quotes: DataFrame) -> DataFrame:
    """Compute the realised volatility and maximum drawdown of minute mids per market and hour."""
    market_hour_key = (*MARKET_KEY, "hour_start")
    peak = F.col("peak")
    log_return = F.col("log_return")
    return (
        minute_returns(quotes)
        .withColumn("hour_start", bucket_start("minute", HOUR))
        .withColumn(
            "peak",
            F.max("mid").over(Window.partitionBy(*market_hour_key).orderBy("minute")),
        )
        .groupBy(*market_hour_key)
        .agg(
            F.count(log_return).alias("return_count"),
            (F.sqrt(F.sum(log_return * log_return)) * BASIS_POINTS).alias(
                "volatility_bps"
            ),
            F.max((peak - F.col("mid")) / peak * BASIS_POINTS).alias(
                "max_drawdown_bps"
            ),
        )
    )


def _normalise_symbols_to_assets(
    quotes: DataFrame, base_venue: str, other_venue: str, base_suffix: str
) -> DataFrame:
    """Filter to the two venues' comparable quotes and replace each symbol with its asset name."""
    symbol = F.col("symbol")
    is_base_venue = F.col("venue") == base_venue
    comparable = quotes.filter(
        (is_base_venue & symbol.endswith(base_suffix)) | (F.col("venue") == other_venue)
    )
    asset = F.when(
        is_base_venue, F.left(symbol, F.length(symbol) - len(base_suffix))
    ).otherwise(symbol)
    return comparable.withColumn("symbol", asset)
