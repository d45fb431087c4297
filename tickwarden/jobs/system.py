"""End-to-end batch pipeline from frames to raw tables, minute features and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwarden.functions.time import MINUTE, TimeSpan, align_down, time_spans
from tickwarden.jobs.alerts import replay
from tickwarden.jobs.ingest import Ingestion
from tickwarden.plans.features import minute_features
from tickwarden.plans.feeds import DEFAULT_VENUES, Venues
from tickwarden.sources.bookmark import unread_rows
from tickwarden.sources.rules import RuleBook
from tickwarden.sources.schemas import ALERTS, FEATURES
from tickwarden.sources.warehouse import Warehouse


def run_all(
    frames: DataFrame,
    rules: RuleBook,
    warehouse: Warehouse,
    venues: Venues = DEFAULT_VENUES,
) -> None:
    """Run the ingestion, feature and alert stages in order.

    The stages share only tables, so each can also be run independently. Features are recomputed
    for the time spans of quotes added since the last successful run, including late arrivals, and
    rules are evaluated from the earliest affected minute onward. Logged alerts are never retracted.
    """
    ingestion = Ingestion(warehouse, venues)
    features = warehouse.create(FEATURES)
    alert_log = warehouse.create(ALERTS)
    ingestion.store(frames)
    with unread_rows(ingestion.quotes, warehouse, "run_all") as new_quotes:
        affected_spans = [
            TimeSpan(align_down(first, MINUTE), align_down(last, MINUTE) + MINUTE - 1)
            for first, last in time_spans(new_quotes, "ts")
        ]
        if affected_spans:
            features.upsert(
                minute_features(ingestion.quotes.read_spans(affected_spans))
            )
            replay(features, rules.pin(), alert_log, start=affected_spans[0].first)
