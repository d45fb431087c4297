"""Update the minute feature table and the snapshot table from raw quotes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.numbers import zero_if_null
from tickwarden.functions.time import (
    HOUR,
    MINUTE,
    TimeSpan,
    align_down,
    align_up,
    time_span,
)
from tickwarden.jobs.passes import get_pending_pass_span
from tickwarden.operators.grid import generate_time_grid
from tickwarden.plans.features import (
    QUOTE_ORDER,
    REFRESH_LOOKBACK,
    current_features,
    minute_features,
    snapshot_features,
    snapshot_history,
)
from tickwarden.sources.bookmark import unread_rows
from tickwarden.sources.schemas import (
    FEATURES,
    MARKET_KEY,
    QUOTE_VALUE_COLUMNS,
    SNAPSHOT_RUNS,
    SNAPSHOTS,
    STANDING_QUOTES,
)
from tickwarden.sources.scratch import materialise
from tickwarden.sources.tables import Table, write_concurrently
from tickwarden.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ARRIVAL_AGGREGATES = {"first_arrival": F.min, "last_arrival": F.max}


def bootstrap_features(
    warehouse: Warehouse, start: int | None = None, end: int | None = None
) -> Table:
    """Create the feature table and its view, and deduplicate it by key so it can be upserted.

    If a range is given, only the hourly partitions that overlap it are checked.
    """
    table = warehouse.create(FEATURES)
    warehouse.offer_view(table)
    if table.is_empty():
        return table
    duplicate_span = _get_duplicate_time_span(_read_hour_partitions(table, start, end))
    if not duplicate_span.is_empty:
        bounds = duplicate_span.first, duplicate_span.last + 1
        table.replace_partitions(
            current_features(_read_hour_partitions(table, *bounds))
        )
        if not _get_duplicate_time_span(_read_hour_partitions(table, *bounds)).is_empty:
            raise RuntimeError(
                f"{table.path} still repeats keys; is another job writing to it?"
            )
    return table


def refresh_features(
    quotes: Table, warehouse: Warehouse, now: int, lookback: int = REFRESH_LOOKBACK
) -> DataFrame:
    """Recompute the closed minutes within ``lookback`` of ``now`` and return the upserted rows.

    Freshness is measured at ``now``, so a minute appears staler when it is recomputed later.
    """
    open_minute = align_down(now, MINUTE)
    first_minute = align_down(open_minute - lookback, MINUTE)
    features = materialise(
        minute_features(quotes.read(first_minute, open_minute), as_of=now)
    )
    bootstrap_features(warehouse, first_minute, open_minute).upsert(features)
    return features


def backfill_features(
    quotes: Table,
    warehouse: Warehouse,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Recompute every minute in ``[start, end)``, with both bounds rounded down to the minute.

    Late-arriving quotes are always included. Returns the upserted rows.
    """
    bounds = (
        None if bound is None else align_down(bound, MINUTE) for bound in (start, end)
    )
    features = materialise(minute_features(quotes.read(*bounds)))
    warehouse.create(FEATURES).upsert(features)
    return features


def take_snapshot(quotes: Table, warehouse: Warehouse, now: int) -> int:
    """Append every market's features as of ``now`` and return the number of rows inserted."""
    snapshots = warehouse.create(SNAPSHOTS)
    existing_count = 0 if snapshots.is_empty() else snapshots.read(now, now + 1).count()
    with unread_rows(quotes, warehouse, STANDING_QUOTES.name) as new_quotes:
        history = _QuoteHistory(quotes, warehouse, new_quotes)
        features = snapshot_features(history.deciding_from(now), now)
        write_concurrently(
            warehouse.spark, lambda: snapshots.append_new(features), history.remember
        )
    inserted_count = snapshots.read(now, now + 1).count() - existing_count
    log.info("Snapshot added %d rows", inserted_count)
    return inserted_count


def take_minute_snapshots(
    quotes: Table, warehouse: Warehouse, until: int | None = None
) -> None:
    """Take a snapshot at every minute boundary not yet logged, and log its row count.

    Passes run from the first quote arrival to ``until``, which defaults to the last arrival.
    """
    snapshots = warehouse.create(SNAPSHOTS)
    pass_log = warehouse.create(SNAPSHOT_RUNS)
    with unread_rows(quotes, warehouse, STANDING_QUOTES.name) as new_quotes:
        history = _QuoteHistory(quotes, warehouse, new_quotes)
        span = history.arrivals()
        if span.is_empty:
            return
        pending = get_pending_pass_span(
            pass_log, span if until is None else span._replace(last=until), MINUTE
        )
        if pending.is_empty:
            history.remember()
            return
        features = snapshot_history(history.deciding_from(pending.first), *pending)
        write_concurrently(
            warehouse.spark, lambda: snapshots.append_new(features), history.remember
        )
    row_counts = snapshots.read(pending.first, pending.last + 1).groupBy("ts").count()
    passes = generate_time_grid(warehouse.spark, *pending, MINUTE).join(
        row_counts, "ts", "left"
    )
    pass_log.append_new(passes.withColumn("rows_inserted", zero_if_null("count")))


class _QuoteHistory:
    """Incremental view of a quote table: ``new_quotes`` plus each market's latest prior quote."""

    def __init__(self, quotes: Table, warehouse: Warehouse, new_quotes: DataFrame):
        self._quotes = quotes
        self._standing = warehouse.create(STANDING_QUOTES)
        self._rows = new_quotes.withColumns(
            dict.fromkeys(_ARRIVAL_AGGREGATES, F.col("received_at"))
        )
        self._stands_from = None
        if not self._standing.is_empty():
            saved_quotes = materialise(self._standing.read())
            self._rows = self._rows.unionByName(saved_quotes)
            self._stands_from = time_span(saved_quotes, "received_at").last

    def arrivals(self) -> TimeSpan:
        return time_span(
            self._rows.select(F.explode(F.array(*_ARRIVAL_AGGREGATES)).alias("at")),
            "at",
        )

    def deciding_from(self, start: int) -> DataFrame:
        """Return the quotes needed to compute correct snapshots at or after ``start``.

        The full table is read only if ``start`` precedes the arrival of a quote in the saved state.
        """
        needs_full_scan = self._stands_from is not None and start < self._stands_from
        return self._quotes.read() if needs_full_scan else self._rows

    def remember(self) -> None:
        latest_quotes = self._rows.groupBy(*MARKET_KEY).agg(
            F.max(F.struct(*QUOTE_ORDER, *QUOTE_VALUE_COLUMNS, "received_at")).alias(
                "quote"
            ),
            *(
                agg_func(name).alias(name)
                for name, agg_func in _ARRIVAL_AGGREGATES.items()
            ),
        )
        self._standing.replace_partitions(
            latest_quotes.select(*MARKET_KEY, "quote.*", *_ARRIVAL_AGGREGATES)
        )


def _read_hour_partitions(
    table: Table, start: int | None, end: int | None
) -> DataFrame:
    """Read all rows of the hourly partitions that overlap ``[start, end)``."""
    return table.read(
        None if start is None else align_down(start, HOUR),
        None if end is None else align_up(end, HOUR),
    )


def _get_duplicate_time_span(features: DataFrame) -> TimeSpan:
    return time_span(
        features.groupBy(*FEATURES.key).count().filter(F.col("count") > 1), "ts"
    )
