"""The deployed pipeline: per-venue ingestion, and alerts from live rules as each minute closes.

Unlike ``system.start_all``, this does not wait for late quotes before evaluating a minute. Each
venue has its own watermark, so a lagging venue does not block the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickwarden.plans.features import REFRESH_LOOKBACK
from tickwarden.plans.feeds import DEFAULT_VENUES, Venues
from tickwarden.sources.schemas import QUOTES
from tickwarden.sources.tables import Table
from tickwarden.sources.warehouse import Warehouse
from tickwarden.streaming.alerts import start_live_rule_alerts
from tickwarden.streaming.features import read_feature_stream, start_finalized_features
from tickwarden.streaming.ingest import start_ingestion
from tickwarden.streaming.runtime import start_stages_in_order


def start_live_monitoring(
    frames: DataFrame,
    rule_store: Warehouse,
    warehouse: Warehouse,
    venues: Venues = DEFAULT_VENUES,
    rule_file: str | None = None,
    earlier_quotes: Table | None = None,
    lookback: int = REFRESH_LOOKBACK,
    every: int | None = None,
) -> list[StreamingQuery]:
    """Start all stages. Each reads the previous stage's tables and resumes independently.

    A minute is evaluated once, using the quotes that arrived before its end. Late quotes within
    ``lookback`` update its stored features but never its alerts. ``earlier_quotes`` is a table
    populated by another system, whose quotes are also included. They advance their venue's
    watermark too, so frames that arrived before them must be ingested by the time they are read.
    """
    venue_configs = [Venues(ticker=(name,)) for name in venues.ticker]
    venue_configs += [Venues(book=(name,)) for name in venues.book]
    quote_tables = [
        table
        for table in (earlier_quotes, warehouse.create(QUOTES))
        if table is not None
    ]

    def start_alerts() -> list[StreamingQuery]:
        finalized_features = read_feature_stream(warehouse)
        return [
            start_live_rule_alerts(
                finalized_features, rule_store, warehouse, rule_file, every
            )
        ]

    stages = (
        lambda: [
            start_ingestion(frames, warehouse, config, every)
            for config in venue_configs
        ],
        lambda: [
            start_finalized_features(
                quote_tables, warehouse, 0, every, revise_for=lookback
            )
        ],
        start_alerts,
    )
    return start_stages_in_order(stages, every)
