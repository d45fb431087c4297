"""Test that incremental runs read only new data, including late rows, and match a full run."""

from __future__ import annotations

from dataclasses import replace

from tests.comparison import assert_tables_equal
from tests.rows import at, frame, micros_at, quote, table, unopened
from tickwarden.jobs.alerts import replay
from tickwarden.jobs.features import (
    backfill_features,
    take_minute_snapshots,
    take_snapshot,
)
from tickwarden.jobs.ingest import Ingestion
from tickwarden.jobs.system import run_all
from tickwarden.plans.features import snapshot_features, snapshot_history
from tickwarden.sources.rules import RuleBook, RuleFile
from tickwarden.sources.schemas import ALERTS, FEATURES, FRAMES, QUOTES, SNAPSHOTS

MIDNIGHT, OLD_DAY = 3_600, "day=2025-03-11"


def test_incremental_snapshots_skip_old_quote_partitions(spark, warehouse):
    warehouse = replace(warehouse, root=f"{warehouse.root}/with a space")
    quotes_table = warehouse.create(QUOTES)
    stale_quote = quote(1, MIDNIGHT - 90, symbol="dead")
    quotes_table.append(table(spark, QUOTES, [stale_quote, quote(2, MIDNIGHT)]))
    take_minute_snapshots(quotes_table, warehouse)

    late_quote = quote(3, -86_400, symbol="late", received_at=at(MIDNIGHT + 5))
    quotes_table.append(
        table(spark, QUOTES, [late_quote, quote(4, MIDNIGHT + 70, bid="99")])
    )
    with unopened(quotes_table.path, OLD_DAY):
        take_minute_snapshots(quotes_table, warehouse)
        assert take_snapshot(quotes_table, warehouse, micros_at(MIDNIGHT + 75)) == 3
    assert take_snapshot(quotes_table, warehouse, micros_at(MIDNIGHT + 1)) == 2

    expected_df = snapshot_history(
        quotes_table.read(), micros_at(MIDNIGHT - 60), micros_at(MIDNIGHT + 60)
    )
    for seconds in (MIDNIGHT + 1, MIDNIGHT + 75):
        expected_df = expected_df.union(
            snapshot_features(quotes_table.read(), micros_at(seconds))
        )
    assert_tables_equal(warehouse.read(SNAPSHOTS), expected_df)


def test_incremental_pipeline_skips_old_quote_partitions(spark, warehouse):
    def make_frames_df(*seconds: int):
        wide_quote = {"s": "ABCUSD", "b": "99", "B": "9", "a": "101", "A": "9"}
        events = (wide_quote | {"E": micros_at(time) // 1_000} for time in seconds)
        payloads = ({"stream": "abcusd@bookTicker", "data": data} for data in events)
        return table(
            spark, FRAMES, map(frame, seconds, ["alder"] * len(seconds), payloads)
        )

    rules = RuleBook.from_file(spark, RuleFile.standard())
    initial_times = (0, MIDNIGHT + 10)
    incremental_times = (MIDNIGHT + 20, MIDNIGHT + 70, MIDNIGHT + 200, -3 * 86_400)
    run_all(make_frames_df(*initial_times), rules, warehouse)
    with unopened(warehouse.table(QUOTES).path, OLD_DAY):
        run_all(make_frames_df(*incremental_times), rules, warehouse)

    full_run_warehouse = replace(warehouse, root=f"{warehouse.root}/in_full")
    for seconds in (initial_times, incremental_times):
        Ingestion(full_run_warehouse).store(make_frames_df(*seconds))
        backfill_features(full_run_warehouse.table(QUOTES), full_run_warehouse)
        replay(
            full_run_warehouse.table(FEATURES), rules, full_run_warehouse.create(ALERTS)
        )
    for spec in (FEATURES, ALERTS):
        assert_tables_equal(warehouse.read(spec), full_run_warehouse.read(spec))
