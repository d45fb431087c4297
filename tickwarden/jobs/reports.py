"""Derived tables for dashboards and export. A rerun overwrites the daily partitions it computes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwarden.plans import dashboards, scores, sketches, trading
from tickwarden.sources.schemas import (
    ALERTS,
    COVERAGE_SUMMARIES,
    FEATURES,
    LATENCY_SUMMARIES,
    QUOTES,
    SCORECARD,
    SCORES,
    TAPE,
    TRADES,
    TableSpec,
)
from tickwarden.sources.tables import Table
from tickwarden.sources.warehouse import Warehouse


def write_risk_scores(source: Warehouse, target: Warehouse) -> Table:
    return _written(target, SCORES, scores.risk_scores(source.read(FEATURES)))


def write_scorecard(source: Warehouse, target: Warehouse) -> Table:
    source_dfs = map(source.read, (QUOTES, TRADES, FEATURES, ALERTS))
    return _written(target, SCORECARD, dashboards.daily_scorecard(*source_dfs))


def write_tape(source: Warehouse, target: Warehouse) -> Table:
    """Write the tape, partitioned by day and sorted by time so range reads can skip most data."""
    return _written(
        target, TAPE, trading.build_tape(source.read(TRADES), source.read(QUOTES))
    )


def write_latency_summaries(source: Warehouse, target: Warehouse) -> Table:
    summaries = sketches.latency_summaries(source.read(TRADES), source.read(QUOTES))
    return _written(target, LATENCY_SUMMARIES, summaries)


def write_coverage_summaries(source: Warehouse, target: Warehouse) -> Table:
    return _written(
        target, COVERAGE_SUMMARIES, sketches.coverage_summaries(source.read(QUOTES))
    )


def _written(target: Warehouse, spec: TableSpec, df: DataFrame) -> Table:
    table = target.create(spec)
    table.replace_partitions(df)
    return table
