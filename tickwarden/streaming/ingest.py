"""Streaming ingestion of landed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.jobs.ingest import Ingestion
from tickwarden.plans.feeds import DEFAULT_VENUES, Venues
from tickwarden.sources.warehouse import Warehouse
from tickwarden.streaming.runtime import start


def start_ingestion(
    frames: DataFrame,
    warehouse: Warehouse,
    venues: Venues = DEFAULT_VENUES,
    every: int | None = None,
) -> StreamingQuery:
    """Append the venues' trades and quotes to the raw tables, and quarantine bad records."""
    ingestion = Ingestion(warehouse, venues)
    venue_names = sorted((*venues.ticker, *venues.book))
    return start(
        frames.filter(F.col("venue").isin(venue_names)),
        warehouse,
        "_".join(("ingest", *venue_names)),
        lambda batch, _: ingestion.store(batch),
        every,
    )
