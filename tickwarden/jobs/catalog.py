"""Startup jobs: create the monitoring tables and load historical data from a legacy system."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.numbers import zero_if_null
from tickwarden.sources.schemas import (
    ALERTS,
    FEATURES,
    MARKET_KEY,
    QUOTES,
    SCORES,
    TRADES,
)
from tickwarden.sources.tables import Table, write_concurrently
from tickwarden.sources.warehouse import Warehouse

CORE_TABLES = (TRADES, QUOTES, FEATURES, ALERTS, SCORES)

_HISTORY_LOADED = "_HISTORY_LOADED"


def register_tables(
    warehouse: Warehouse, history: Warehouse | None = None
) -> list[Table]:
    """Create the core tables and the feature view if missing, and load ``history`` once."""
    tables = [warehouse.create(spec) for spec in CORE_TABLES]
    warehouse.offer_view(tables[CORE_TABLES.index(FEATURES)])
    if history is not None:
        load_historical_tables(
            [table for table in tables if table.spec is not SCORES], history
        )
    return tables


def load_historical_tables(tables: Sequence[Table], history: Warehouse) -> None:
    """Load each table from the table of the same name in ``history``."""
    load_tasks = (
        partial(load_history, table, history.read(table.spec)) for table in tables
    )
    write_concurrently(history.spark, *load_tasks)


def load_history(table: Table, rows: DataFrame) -> None:
    """Append ``rows``, including duplicates, unless the table's history is already loaded."""
    if not table.folder.holds(_HISTORY_LOADED):
        table.append_new(rows)
        table.folder.mark(_HISTORY_LOADED)


def describe_tables(tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count, market count and time span, queried via the SQL catalog."""

    def describe(table: Table) -> DataFrame:
        market_stats = (
            table.spark.table(table.catalog_name)
            .groupBy(*MARKET_KEY)
            .agg(
                F.count("*").alias("rows"),
                F.min("ts").alias("first"),
                F.max("ts").alias("last"),
            )
        )
        return market_stats.agg(
            F.lit(table.spec.name).alias("table_name"),
            zero_if_null(F.sum("rows")).alias("row_count"),
            F.count("*").alias("markets"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )

    return reduce(DataFrame.unionByName, map(describe, tables))
