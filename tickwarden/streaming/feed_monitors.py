"""Feed health monitors that detect gaps in a market's quotes and duplicate frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.limits import STALE_AFTER
from tickwarden.functions.time import (
    MINUTE,
    bucket_start,
    elapsed_micros,
    instant,
    time_span,
    truncated_millis,
)
from tickwarden.operators.latest import get_latest_rows
from tickwarden.operators.nearby import with_lag
from tickwarden.operators.running import with_running_maxima
from tickwarden.operators.timeline import Timeline
from tickwarden.sources.schemas import (
    CLOSED_FEED_GAPS,
    FEED_STATUS,
    MARKET_KEY,
    DUPLICATE_FRAMES,
)
from tickwarden.sources.scratch import cached, materialise
from tickwarden.sources.warehouse import Warehouse
from tickwarden.streaming.runtime import BatchStateStore, after, start

DUPLICATE_WINDOW = 3 * MINUTE

_PAYLOAD_KEY = ("venue", "digest")
_ARRIVAL_ORDER = ("received_at", "seq")
_UNBOUNDED = 2**60


def start_feed_gap_monitor(
    quotes: DataFrame, warehouse: Warehouse, every: int | None = None
) -> StreamingQuery:
    """Record every gap of more than five seconds in a market's quotes; see ``get_feed_gaps``.

    Each batch compares every market with the latest arrival across all markets, so an ongoing gap
    is visible in the status table. A quote that is read out of order shortens or splits the gap in
    which it arrived. The two tables are the job's state, and their write order makes a batch safe
    to retry after a failure at any point.
    """
    gap_table = warehouse.create(CLOSED_FEED_GAPS)
    status_table = warehouse.create(FEED_STATUS)

    def process_batch(batch: DataFrame, _: int) -> None:
        arrival_span = time_span(batch, "received_at")
        previous_status = status_table.read()
        if arrival_span.is_empty:
            return
        stored_gaps = gap_table.read(arrival_span.first).filter(
            F.col("silent_from") < instant(arrival_span.last)
        )
        updates = materialise(
            _compute_gap_updates(
                batch, _get_candidate_gaps(batch, previous_status, stored_gaps)
            )
        )
        gap_table.append_new(updates.filter("NOT is_stored"))
        gap_table.upsert(updates.filter("is_stored"))
        status_table.replace_partitions(_compute_feed_status(batch, previous_status))

    return start(
        quotes.select(*MARKET_KEY, "received_at"),
        warehouse,
        FEED_STATUS.name,
        process_batch,
        every,
    )


def get_feed_gaps(warehouse: Warehouse) -> DataFrame:
    """Return all recorded feed gaps. Ongoing gaps have a null ``resumed_at``."""
    open_gaps = (
        warehouse.read(FEED_STATUS)
        .filter("silent")
        .selectExpr(
            *MARKET_KEY, "last_received_at AS silent_from", "quiet_ms AS silent_ms"
        )
    )
    closed_gaps = warehouse.read(CLOSED_FEED_GAPS).filter(_gap_duration() > STALE_AFTER)
    return closed_gaps.unionByName(open_gaps, allowMissingColumns=True)


def start_duplicate_monitor(
    frames: DataFrame,
    warehouse: Warehouse,
    horizon: int = DUPLICATE_WINDOW,
    every: int | None = None,
) -> StreamingQuery:
    """Record each frame that duplicates a payload sent by the same venue within ``horizon``.

    Payloads are compared by SHA-256 digest, which keeps them out of the shuffle and the state.
    """
    duplicate_table = warehouse.create(DUPLICATE_FRAMES)
    digest_store = BatchStateStore(warehouse, DUPLICATE_FRAMES.name, "recent")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(after(digest_store.before(batch_id), batch)) as seen_digests:
            duplicate_table.append_new(
                _find_duplicate_frames(seen_digests, horizon).filter("is_new")
            )
            retention_cutoff = instant(
                time_span(seen_digests, "received_at").last - horizon
            )
            retained_digests = seen_digests.filter(
                F.col("received_at") >= retention_cutoff
            ).drop("is_new")
            digest_store.save(
                batch_id,
                get_latest_rows(retained_digests, _PAYLOAD_KEY, _ARRIVAL_ORDER),
            )

    digests = frames.dropna(subset="payload").select(
        "venue", F.unhex(F.sha2("payload", 256)).alias("digest"), *_ARRIVAL_ORDER
    )
    return start(digests, warehouse, DUPLICATE_FRAMES.name, process_batch, every)


def _gap_duration() -> Column:
    return elapsed_micros("silent_from", "resumed_at")


def _get_candidate_gaps(
    batch: DataFrame, previous_status: DataFrame, stored_gaps: DataFrame
) -> DataFrame:
    """Return the intervals that can still contain gaps.

    These are the stored gaps, plus the time before a market's first quote and after its last. Each
    interval runs from ``received_at`` to ``until``. The arrival that ends it also gets a row.
    """
    min_ts = instant(-_UNBOUNDED)
    max_ts = instant(_UNBOUNDED)
    markets = (
        batch.select(*MARKET_KEY)
        .distinct()
        .join(previous_status, list(MARKET_KEY), "left")
    )
    unbounded_intervals = F.stack(
        F.lit(3),
        *(min_ts, F.col("first_received_at")),
        *(F.coalesce("first_received_at", min_ts), min_ts),
        *(F.coalesce("last_received_at", min_ts), max_ts),
    )
    stored_intervals = (
        "stack(2, silent_from, resumed_at, NULL, resumed_at, NULL, silent_from)"
    )
    return markets.select(
        *MARKET_KEY, unbounded_intervals.alias("received_at", "until")
    ).unionByName(
        stored_gaps.selectExpr(
            *MARKET_KEY, f"{stored_intervals} AS (received_at, until, stored_from)"
        ),
        allowMissingColumns=True,
    )


def _compute_gap_updates(arrivals: DataFrame, candidate_gaps: DataFrame) -> DataFrame:
    """Return the new gaps within the candidate intervals, and the stored gaps that arrivals shorten.

    A gap cannot fit inside a ``STALE_AFTER`` time bucket, so only the first and last arrival of
    each bucket are needed.
    """
    buckets = arrivals.groupBy(
        bucket_start("received_at", STALE_AFTER), *MARKET_KEY
    ).agg(F.array(F.min("received_at"), F.max("received_at")).alias("outer"))
    boundaries = materialise(
        buckets.select(*MARKET_KEY, F.explode("outer").alias("received_at"))
        .unionByName(candidate_gaps, allowMissingColumns=True)
        .groupBy(*MARKET_KEY, F.col("received_at").alias("resumed_at"))
        .agg(F.max("until").alias("until"), F.max("stored_from").alias("stored_from"))
    )
    timeline = Timeline.of_series(boundaries, MARKET_KEY, "resumed_at")
    running_max_cols = {"silent_from": F.col("resumed_at"), "until": F.col("until")}
    is_stored = F.col("stored_from").isNotNull()
    is_shorter = F.col("silent_from") > F.col("stored_from")
    return (
        with_running_maxima(boundaries, timeline, running_max_cols, include_own=False)
        .filter(F.col("silent_from") > instant(-_UNBOUNDED))
        .filter(F.col("resumed_at") <= F.col("until"))
        .filter(F.when(is_stored, is_shorter).otherwise(_gap_duration() > STALE_AFTER))
        .withColumns(
            {"is_stored": is_stored, "silent_ms": truncated_millis(_gap_duration())}
        )
    )


def _compute_feed_status(batch: DataFrame, previous_status: DataFrame) -> DataFrame:
    arrival_bounds = F.explode(F.array("first_received_at", "last_received_at")).alias(
        "received_at"
    )
    markets = materialise(
        batch.unionByName(previous_status.select(*MARKET_KEY, arrival_bounds))
        .groupBy(*MARKET_KEY)
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    idle_micros = elapsed_micros(
        "last_received_at", instant(time_span(markets, "last_received_at").last)
    )
    return markets.withColumns(
        {"quiet_ms": truncated_millis(idle_micros), "silent": idle_micros > STALE_AFTER}
    )


def _find_duplicate_frames(frames: DataFrame, horizon: int) -> DataFrame:
    timeline = Timeline.of_ticks(frames, _PAYLOAD_KEY, *_ARRIVAL_ORDER)
    return (
        with_lag(frames, timeline, "previous", F.struct(*_ARRIVAL_ORDER), reach=horizon)
        .dropna(subset="previous")
        .withColumn("previous_seq", F.col("previous.seq"))
        .withColumn(
            "gap_ms",
            truncated_millis(elapsed_micros("previous.received_at", "received_at")),
        )
    )
