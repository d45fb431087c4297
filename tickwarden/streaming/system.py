"""The end-to-end pipeline as three streams: raw ingestion, finalized minute features, and alerts.

After each batch, a stage appends its watermark to a progress table, which the next stage streams
from. As a result, no stage sees a partial write, each reads only the newly completed time range,
and each can be stopped and resumed independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.time import MINUTE, align_down, instant, time_span
from tickwarden.jobs.alerts import replay
from tickwarden.jobs.ingest import Ingestion
from tickwarden.plans.features import REFRESH_LOOKBACK, arrived_in_time, minute_features
from tickwarden.plans.feeds import DEFAULT_VENUES, Venues
from tickwarden.sources.rules import RuleBook
from tickwarden.sources.schemas import (
    ALERT_PROGRESS,
    ALERTS,
    FEATURE_PROGRESS,
    FEATURES,
    INGEST_PROGRESS,
    QUOTES,
    TableSpec,
)
from tickwarden.sources.warehouse import Warehouse
from tickwarden.streaming.runtime import start, start_stages_in_order

# Static rules, or a callable that returns the current rules.
RuleSource = RuleBook | Callable[[], RuleBook]


def start_all(
    frames: DataFrame,
    rules: RuleSource,
    warehouse: Warehouse,
    venues: Venues = DEFAULT_VENUES,
    lookback: int = REFRESH_LOOKBACK,
    every: int | None = None,
) -> list[StreamingQuery]:
    """Start all stages. Without ``every``, each processes its backlog before the next starts."""
    stages = (
        lambda: [start_raw_stage(frames, warehouse, venues, every)],
        lambda: [start_feature_stage(warehouse, lookback, every)],
        lambda: [start_alert_stage(rules, warehouse, every)],
    )
    return start_stages_in_order(stages, every)


def start_raw_stage(
    frames: DataFrame,
    warehouse: Warehouse,
    venues: Venues = DEFAULT_VENUES,
    every: int | None = None,
) -> StreamingQuery:
    """Ingest frames, which must be in arrival order. Even invalid frames advance the watermark."""
    ingestion = Ingestion(warehouse, venues)
    progress_table = warehouse.create(INGEST_PROGRESS)

    def process_batch(batch: DataFrame, _: int) -> None:
        ingestion.store(batch)
        progress_table.append_new(batch.agg(F.max("received_at").alias("ts")).dropna())

    return start(frames, warehouse, INGEST_PROGRESS.name, process_batch, every)


def start_feature_stage(
    warehouse: Warehouse, lookback: int = REFRESH_LOOKBACK, every: int | None = None
) -> StreamingQuery:
    """Append each minute's features once, when the arrival watermark is ``lookback`` past its end."""
    quote_table = warehouse.create(QUOTES)
    feature_table = warehouse.create(FEATURES)

    def build_features(since: int | None, until: int) -> None:
        on_time_quotes = quote_table.read(since, until).filter(
            arrived_in_time(lookback)
        )
        feature_table.append_new(minute_features(on_time_quotes))

    return _start_downstream_stage(
        warehouse, INGEST_PROGRESS, FEATURE_PROGRESS, lookback, build_features, every
    )


def start_alert_stage(
    rules: RuleSource, warehouse: Warehouse, every: int | None = None
) -> StreamingQuery:
    """Evaluate each finalized minute once, against the latest rule set at processing time."""
    feature_table = warehouse.create(FEATURES)
    alert_table = warehouse.create(ALERTS)

    def evaluate_rules(since: int | None, until: int) -> None:
        current_rules = rules() if callable(rules) else rules
        replay(feature_table, current_rules.pin(), alert_table, since, until)

    return _start_downstream_stage(
        warehouse, FEATURE_PROGRESS, ALERT_PROGRESS, 0, evaluate_rules, every
    )


def _start_downstream_stage(
    warehouse: Warehouse,
    upstream_spec: TableSpec,
    progress_spec: TableSpec,
    delay: int,
    process_range: Callable[[int | None, int], None],
    every: int | None,
) -> StreamingQuery:
    """Run ``process_range`` on whole minutes from this stage's watermark to upstream's minus ``delay``."""
    progress_table = warehouse.create(progress_spec)

    def process_batch(upstream_watermarks: DataFrame, _: int) -> None:
        since = None if progress_table.is_empty() else progress_table.time_span().last
        until = align_down(time_span(upstream_watermarks, "ts").last - delay, MINUTE)
        if since is None or until > since:
            process_range(since, until)
            progress_table.append(
                warehouse.spark.range(1).select(instant(until).alias("ts"))
            )

    return start(
        warehouse.create(upstream_spec).stream(),
        warehouse,
        progress_spec.name,
        process_batch,
        every,
    )
