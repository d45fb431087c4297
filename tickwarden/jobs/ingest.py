"""Ingest landed frames into the raw trade and quote tables, and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.numbers import zero_if_null
from tickwarden.functions.time import utc_date
from tickwarden.operators.parallelism import ensure_parallelism
from tickwarden.plans import feeds
from tickwarden.sources.schemas import (
    INGESTED_TRADES,
    MARKET_KEY,
    QUARANTINE,
    QUOTES,
    TRADES,
    TableSpec,
)
from tickwarden.sources.scratch import cached
from tickwarden.sources.tables import Table, write_concurrently
from tickwarden.sources.warehouse import Warehouse


class Ingestion:
    """Writes frames to the trade, quote and quarantine tables, which all venues share."""

    def __init__(
        self, warehouse: Warehouse, venues: feeds.Venues = feeds.DEFAULT_VENUES
    ):
        self.venues = venues
        self.trades = warehouse.create(INGESTED_TRADES)
        self.quotes = warehouse.create(QUOTES)
        self.quarantine = warehouse.create(QUARANTINE)

    def store(self, frames: DataFrame) -> None:
        """Parse ``frames`` once and append the results. Re-ingesting a frame adds no rows."""
        repartitioned = ensure_parallelism(frames, "seq")

        def append(table: Table, df: DataFrame) -> None:
            # If the frames were repartitioned for parsing, rebalance to avoid writing small files.
            table.append_new(
                df if repartitioned is frames else df.hint("rebalance", "seq")
            )

        with cached(feeds.feed_records(repartitioned, self.venues)) as records:
            # Run one write first to populate the cache, or each write might re-parse the frames.
            append(self.quotes, feeds.select_accepted_quotes(records))
            write_concurrently(
                frames.sparkSession,
                lambda: append(self.trades, feeds.select_accepted_trades(records)),
                lambda: append(self.quarantine, feeds.select_rejected_records(records)),
            )


def build_growth_report(before: Warehouse, after: Warehouse) -> DataFrame:
    """Summarize the raw tables by day and market, including the number of rows added."""
    group_keys = ["utc_date", *MARKET_KEY]

    def build_table_report(spec: TableSpec, size_col: str) -> DataFrame:
        grouped_before, grouped_after = (
            source.read(spec)
            .withColumn("utc_date", utc_date("ts"))
            .groupBy(*group_keys)
            for source in (before, after)
        )
        totals = grouped_after.agg(
            F.count("*").alias("row_count"),
            F.max("ts").alias("last_ts"),
            F.sum(size_col).alias("size_sum"),
        )
        return totals.join(grouped_before.count(), group_keys, "left").select(
            F.lit(spec.name).alias("table_name"),
            *group_keys,
            "row_count",
            (F.col("row_count") - zero_if_null("count")).alias("added_rows"),
            "last_ts",
            "size_sum",
        )

    return build_table_report(TRADES, "size").unionByName(
        build_table_report(QUOTES, "bid_size")
    )
