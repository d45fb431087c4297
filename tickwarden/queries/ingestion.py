"""Ingestion queries for feed frames, the raw tables and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.jobs import catalog
from tickwarden.jobs.ingest import Ingestion, build_growth_report
from tickwarden.operators.parallelism import ensure_parallelism
from tickwarden.plans import feeds, subscriptions
from tickwarden.sources.schemas import (
    FRAMES,
    INGESTED_TRADES,
    QUARANTINE,
    QUOTES,
    SUBSCRIPTIONS,
    TRADES,
)
from tickwarden.sources.warehouse import Warehouse, read_table, read_tables
from tickwarden.streaming.ingest import start_ingestion


def ingest_ticker_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticker-style venue's frames into raw tables and return the trades and quotes."""
    return _ingest_venues(
        spark, data_dir, feeds.Venues(ticker=feeds.DEFAULT_VENUES.ticker)
    ).drop("pos")


def ingest_book_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the book-style venue's frames into raw tables and return the trades and quotes."""
    return _ingest_venues(spark, data_dir, feeds.Venues(book=feeds.DEFAULT_VENUES.book))


def ingest_all_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the frame backlog into copies of the raw tables and report the table growth."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    catalog.load_historical_tables(
        [target.create(TRADES), target.create(QUOTES)], source
    )
    Ingestion(target).store(source.read(FRAMES))
    return build_growth_report(source, target)


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the catalog tables twice to simulate a restart, then describe them."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, registered=True)
    catalog.register_tables(target, history=source)
    return catalog.describe_tables(catalog.register_tables(target, history=source))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected records and their rejection reasons to the quarantine table and return it."""
    quarantine = Warehouse.scratch(spark).create(QUARANTINE)
    quarantine.append_new(
        feeds.select_rejected_records(feeds.feed_records(_read_frames(spark, data_dir)))
    )
    return quarantine.read().drop("received_at")


def frame_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed traffic per venue and minute, split into trades, quotes, ignored and invalid."""
    return feeds.count_frames_by_route(_read_frames(spark, data_dir))


def frame_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that each venue sends, to detect schema drift."""
    return feeds.profile_fields(_read_frames(spark, data_dir))


def subscribed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades for markets that at least one connector subscribes to."""
    trades, subscriptions_df = read_tables(spark, data_dir, TRADES, SUBSCRIPTIONS)
    return subscriptions.filter_subscribed(trades.drop("received_at"), subscriptions_df)


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscribed markets with no quotes and quoted markets with no subscription."""
    return subscriptions.subscription_coverage(
        *read_tables(spark, data_dir, SUBSCRIPTIONS, QUOTES)
    )


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, FRAMES), "seq")


def _ingest_venues(
    spark: SparkSession, data_dir: str, venues: feeds.Venues
) -> DataFrame:
    target = Warehouse.scratch(spark)
    start_ingestion(
        Warehouse(spark, data_dir).stream(FRAMES), target, venues
    ).awaitTermination()
    trades = target.read(INGESTED_TRADES).withColumn("kind", F.lit(feeds.TRADE))
    quotes = target.read(QUOTES).withColumns(
        {"kind": F.lit(feeds.QUOTE), "pos": F.lit(0)}
    )
    return trades.unionByName(quotes, allowMissingColumns=True).select(
        *feeds.RECORD_COLUMNS
    )
