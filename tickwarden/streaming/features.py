"""Streaming jobs that maintain the minute feature, latest quote and trade flow tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.market import trade_direction
from tickwarden.functions.numbers import RUNNING_TOTAL_TYPE, zero_if_null, ratio
from tickwarden.functions.time import (
    MINUTE,
    bucket_start,
    elapsed_micros,
    add_micros,
    time_spans,
)
from tickwarden.operators.latest import get_latest_rows
from tickwarden.operators.lookup import lookup_join
from tickwarden.plans.features import (
    QUOTE_ORDER,
    REFRESH_LOOKBACK,
    arrived_in_time,
    closing_quote_features,
    last_quote_per_minute,
    get_latest_quotes,
    minute_features,
)
from tickwarden.sources.schemas import (
    CLOSING_QUOTES,
    FEATURES,
    MARKET_KEY,
    LATEST_QUOTES,
    FINALIZED_FEATURES,
    FINALIZED_RANGES,
    TRADE_FLOW,
)
from tickwarden.sources.scratch import materialise
from tickwarden.sources.tables import Table, write_concurrently
from tickwarden.sources.warehouse import Warehouse
from tickwarden.streaming.runtime import (
    ArrivalWatermarks,
    BatchStateStore,
    Notices,
    start,
)

TRADE_FLOW_WINDOW_MINUTES = 5


def start_minute_features(
    quotes: DataFrame,
    warehouse: Warehouse,
    lookback: int = REFRESH_LOOKBACK,
    every: int | None = None,
) -> StreamingQuery:
    """Upsert each minute's features from the quotes that arrived within ``lookback`` of its end.

    The open minute is written too, so alerts should consume ``start_finalized_features`` instead.
    """
    feature_table = warehouse.create(FEATURES)
    closing_quote_table = warehouse.create(CLOSING_QUOTES)

    def process_batch(batch: DataFrame, _: int) -> None:
        candidates = _union_with_existing(
            closing_quote_table, last_quote_per_minute(batch)
        )
        closing_quotes = materialise(
            get_latest_rows(candidates, CLOSING_QUOTES.key, QUOTE_ORDER)
        )
        write_concurrently(
            warehouse.spark,
            lambda: closing_quote_table.upsert(closing_quotes),
            lambda: feature_table.upsert(closing_quote_features(closing_quotes)),
        )

    return start(
        quotes.filter(arrived_in_time(lookback)),
        warehouse,
        FEATURES.name,
        process_batch,
        every,
    )


def start_finalized_features(
    quote_tables: Sequence[Table],
    warehouse: Warehouse,
    delay: int = REFRESH_LOOKBACK,
    every: int | None = None,
    files_per_batch: int | None = None,
    revise_for: int | None = None,
) -> StreamingQuery:
    """Append each minute's features once, when its venue's watermark is ``delay`` past its end.

    With ``revise_for``, those minutes are also upserted into the feature table, where quotes that
    arrive within that time of their end still update them. Ties between quotes are resolved in
    favour of the later table in ``quote_tables``.
    """
    finalized_table = warehouse.create(FINALIZED_FEATURES)
    range_table = warehouse.create(FINALIZED_RANGES)
    feature_table = None if revise_for is None else warehouse.create(FEATURES)
    watermarks = ArrivalWatermarks(quote_tables, warehouse, FINALIZED_FEATURES.name)
    since, until = (
        bucket_start(add_micros(name, -delay), MINUTE) for name in ("before", "now")
    )

    def read_quotes(first: int | None, end: int | None) -> DataFrame:
        ranked_quotes = (
            table.read(first, end).withColumn("seq", F.struct("seq", F.lit(rank)))
            for rank, table in enumerate(quote_tables)
        )
        return reduce(DataFrame.unionByName, ranked_quotes)

    def compute_features(ranges: DataFrame, lookback: int) -> DataFrame:
        return minute_features(
            _read_in_ranges(read_quotes, ranges).filter(arrived_in_time(lookback))
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ranges = watermarks.advance(batch_id, batch).withColumns(
            {"since": since, "until": until}
        )
        finalized_ranges = ranges.filter("NOT since <=> until")
        finalized_table.append_new(compute_features(finalized_ranges, delay))
        range_table.append_new(finalized_ranges)
        if feature_table is not None:
            affected_minutes = batch.filter(arrived_in_time(revise_for)).select(
                "venue", bucket_start("ts", MINUTE).alias("since")
            )
            ranges = ranges.unionByName(affected_minutes, allowMissingColumns=True)
            feature_table.upsert(compute_features(ranges, revise_for))

    quote_stream = reduce(
        DataFrame.union, (table.stream(files_per_batch) for table in quote_tables)
    )
    arrivals = quote_stream.select("venue", "ts", "received_at")
    return start(arrivals, warehouse, FINALIZED_FEATURES.name, process_batch, every)


def read_feature_stream(
    source: Warehouse, files_per_batch: int | None = None
) -> DataFrame | Notices:
    """Return a warehouse's feature rows as a stream, for jobs that process each row only once.

    If a streaming job updates the feature table, the finalized rows are read instead, so an open
    minute is never evaluated. Each append is loaded whole, which preserves per-market ordering.
    """
    range_table = source.table(FINALIZED_RANGES)
    if not (
        range_table.folder.exists() or source.table(CLOSING_QUOTES).folder.exists()
    ):
        return source.stream(FEATURES, files_per_batch)
    range_table.folder.create()
    return Notices(
        range_table.stream(),
        partial(_read_in_ranges, source.table(FINALIZED_FEATURES).read),
    )


def start_latest_quotes(
    quotes: DataFrame, warehouse: Warehouse, every: int | None = None
) -> StreamingQuery:
    """Maintain the latest best bid and ask for each market."""
    table = warehouse.create(LATEST_QUOTES)

    def process_batch(batch: DataFrame, _: int) -> None:
        existing = table.read()
        table.replace_partitions(
            get_latest_quotes(batch.unionByName(existing, allowMissingColumns=True))
        )

    return start(quotes, warehouse, LATEST_QUOTES.name, process_batch, every)


def start_trade_flow(
    trades: DataFrame,
    warehouse: Warehouse,
    max_delay: int = REFRESH_LOOKBACK,
    every: int | None = None,
) -> StreamingQuery:
    """Maintain buy and sell volume per market over five-minute windows that slide by one minute."""
    table = warehouse.create(TRADE_FLOW)
    change_store = BatchStateStore(warehouse, TRADE_FLOW.name, "changes")
    volume_directions = {"buy_volume": 1, "sell_volume": -1}
    buy_volume, sell_volume = map(F.col, volume_directions)

    def sum_volume(name: str, size: Column) -> Column:
        return zero_if_null(F.sum(size)).cast(RUNNING_TOTAL_TYPE).alias(name)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        minute_totals = batch.groupBy(
            bucket_start("ts", MINUTE).alias("minute"), *MARKET_KEY
        ).agg(
            F.count("*").alias("trades"),
            *(
                sum_volume(name, F.when(trade_direction() == direction, F.col("size")))
                for name, direction in volume_directions.items()
            ),
        )
        window_starts = F.array(
            *(
                add_micros("minute", -i * MINUTE)
                for i in range(TRADE_FLOW_WINDOW_MINUTES)
            )
        )
        increments = minute_totals.withColumn(
            "window_start", F.explode(window_starts)
        ).drop("minute")
        window_totals = (
            _union_with_existing(table, increments)
            .groupBy(*TRADE_FLOW.key)
            .agg(
                F.sum("trades").alias("trades"),
                *(sum_volume(name, F.col(name)) for name in volume_directions),
            )
            .withColumn(
                "flow_imbalance",
                ratio(buy_volume - sell_volume, buy_volume + sell_volume),
            )
        )
        # A retried batch reuses its saved result so that volumes are not double-counted.
        table.upsert(change_store.save(batch_id, window_totals))

    on_time_trades = trades.filter(elapsed_micros("ts", "received_at") <= max_delay)
    valid_trades = on_time_trades.filter(
        (F.col("size") > 0) & trade_direction().isNotNull()
    )
    return start(valid_trades, warehouse, TRADE_FLOW.name, process_batch, every)


def _read_in_ranges(
    read: Callable[[int | None, int], DataFrame], ranges: DataFrame
) -> DataFrame:
    """Read each venue's rows from its earliest ``since`` to its latest ``until`` (exclusive).

    A venue with any null ``since`` has no lower bound.
    """
    min_since = F.when(F.bool_and(F.isnotnull("since")), F.min("since")).alias("since")
    max_until = F.max("until").alias("until")
    ranges = materialise(
        ranges.groupBy("venue").agg(min_since, max_until).dropna(subset="until")
    )
    venue_count, first, end = ranges.agg(
        F.count("*"), *map(F.unix_micros, (min_since, max_until))
    ).first()
    df = read(first, end) if venue_count else read(0, 0)
    return (
        lookup_join(df, ranges, ("venue",), spread_by=("ts",), table_rows=venue_count)
        .filter("(since IS NULL OR ts >= since) AND ts < until")
        .select(*df.columns)
    )


def _union_with_existing(table: Table, new_rows: DataFrame) -> DataFrame:
    """Union the new rows with the existing rows that have the same keys."""
    if table.is_empty():
        return new_rows
    new_rows = materialise(new_rows)
    existing = table.read_spans(time_spans(new_rows, table.spec.time)).select(
        *new_rows.columns
    )
    return new_rows.unionByName(
        existing.join(new_rows, list(table.spec.key), "left_semi")
    )
