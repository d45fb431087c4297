"""Continuous jobs must end with the same tables however their input is cut up.

Each job gets its input as several files, one per micro-batch: three made by the test, or those that
ingestion wrote. It crashes after doing all the work of the second batch but before Spark records
that, and is then started again.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from dataclasses import replace
from functools import partial
from pathlib import Path
from queue import Queue

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tests.comparison import assert_tables_equal, run_sql
from tests.rows import (
    make_alert,
    make_arrow_table,
    at,
    column,
    make_feature,
    quote,
    records,
    trade,
    unopened,
)
from tests.side_by_side import side_by_side
from tickwarden.functions.time import MILLISECOND, MINUTE, now_micros
from tickwarden.plans.features import arrived_in_time, minute_features
from tickwarden.plans.feeds import Venues
from tickwarden.queries import load_sql
from tickwarden.sources import schemas
from tickwarden.sources.rules import RuleBook, RuleFile
from tickwarden.sources.schemas import (
    ALERTS,
    FEATURES,
    FRAMES,
    QUOTES,
    TRADES,
    TableSpec,
)
from tickwarden.sources.warehouse import Warehouse
from tickwarden.streaming import (
    alerts,
    features,
    feed_monitors,
    incidents,
    off_market,
    system,
)
from tickwarden.streaming.ingest import start_ingestion
from tickwarden.streaming.live import start_live_monitoring
from tickwarden.streaming.periodic import start_periodic

CRASH_MESSAGE = "made-up crash"
CRASH_ENABLED = ContextVar("crashes", default=False)
SCENARIOS = []


class Landing:
    """A folder in which files appear one after another."""

    def __init__(self, source: Warehouse, folder: Path):
        self.source = source
        self.folder = folder
        self.landed = 0
        self.tables = Warehouse(source.spark, str(folder))

    def land(self, spec: TableSpec, rows: pa.Table, age_days: int = 0) -> None:
        self.landed += 1
        hidden = self.folder / f"{spec.name}.parquet" / "_arriving"
        hidden.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, hidden)
        os.utime(hidden, (time.time() + self.landed - age_days * 86_400,) * 2)
        hidden.rename(hidden.with_name(f"{self.landed}.parquet"))

    def in_thirds(self, spec: TableSpec, order: str = "received_at"):
        keys = [name for name in (order, "seq") if name in spec.columns]
        rows = pq.read_table(self.source.table(spec).path)
        rows = rows.sort_by([(name, "ascending") for name in keys])
        third = -(-rows.num_rows // 3)
        for start in range(0, rows.num_rows, third):
            self.land(spec, rows.slice(start, third))
        return self.tables.stream(spec, files_per_batch=1)

    def check(self, written: DataFrame, query_name: str) -> None:
        assert_tables_equal(written, run_sql(load_sql(query_name), self.source.root))


@pytest.fixture
def landing(source, tmp_path) -> Landing:
    return Landing(source, tmp_path / "landing")


def crash_and_restart(start: Callable[[], StreamingQuery]) -> None:
    doomed = CRASH_ENABLED.set(True)
    with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
        start().awaitTermination()
    CRASH_ENABLED.reset(doomed)
    start().awaitTermination()


def scenario(function: Callable[[Landing, Warehouse], None]) -> Callable:
    SCENARIOS.append(function)
    return function


@scenario
def stream_the_files_that_ingestion_wrote(landing, warehouse):
    # Without coalescing, a small batch is written as a large one is: each file spans all its time.
    spark = warehouse.spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    raw = Warehouse(spark, str(landing.folder), namespace=None)
    start_ingestion(
        replace(landing.source, spark=spark).stream(FRAMES), raw
    ).awaitTermination()
    assert len(raw.read(QUOTES).inputFiles()) > len(raw.table(QUOTES).partitions())

    def results(name: str, files: int | None, run: Callable) -> list[DataFrame]:
        tables = landing.tables
        target = replace(warehouse, root=f"{warehouse.root}/{name}")
        run(
            lambda: features.start_minute_features(tables.stream(QUOTES, files), target)
        )
        run(lambda: features.start_trade_flow(tables.stream(TRADES, files), target))
        run(
            lambda: feed_monitors.start_feed_gap_monitor(
                tables.stream(QUOTES, files), target
            )
        )
        run(
            lambda: off_market.start_off_market_check(
                tables, target, files_per_batch=files
            )
        )
        written = [target.read(spec) for spec in (FEATURES, schemas.TRADE_FLOW)]
        return [
            *written,
            feed_monitors.get_feed_gaps(target),
            off_market.off_market_trades(target),
        ]

    whole = results("whole", None, lambda start: start().awaitTermination())
    for cut_up, expected in zip(results("cut", 1, crash_and_restart), whole):
        assert_tables_equal(cut_up, expected)


@scenario
def live_monitoring_with_a_venue_that_lags(landing, warehouse):
    stored = pq.read_table(landing.source.table(QUOTES).path).sort_by("received_at")
    lags = pc.field("venue") == "alder"
    for part in (slice(900), slice(900, None)):
        landing.land(QUOTES, stored.filter(~lags)[part])
    earlier = landing.tables.table(QUOTES)
    frames = landing.source.stream(FRAMES)
    tables = [earlier, warehouse.create(QUOTES)]
    revise_for = 3 * MINUTE
    start_ingestion(frames, warehouse, Venues(book=("birch",))).awaitTermination()
    crash_and_restart(
        lambda: features.start_finalized_features(
            tables, warehouse, 0, None, 1, revise_for
        )
    )
    landing.land(QUOTES, stored.filter(lags))
    start_live_monitoring(frames, landing.source, warehouse, earlier_quotes=earlier)
    logged = warehouse.read(schemas.TRACED_ALERTS).drop("id", "raised_by")
    landing.check(logged, "live_monitoring_stream")

    quotes = earlier.read().unionByName(warehouse.read(QUOTES))
    clocks = quotes.groupBy("venue").agg(F.max("received_at").alias("clock"))
    revised = minute_features(quotes.filter(arrived_in_time(revise_for)))
    closed = revised.join(clocks, "venue").filter("ts + INTERVAL 1 MINUTE <= clock")
    assert_tables_equal(
        warehouse.read(FEATURES).drop("id"), closed.select(*revised.columns)
    )


@scenario
def stream_ingestion(landing, warehouse):
    frames = landing.in_thirds(FRAMES)
    crash_and_restart(lambda: start_ingestion(frames, warehouse))
    for spec, wanted in (
        (schemas.INGESTED_TRADES, "kind = 'trade' AND reason IS NULL"),
        (QUOTES, "kind = 'quote' AND reason IS NULL"),
        (schemas.QUARANTINE, "reason IS NOT NULL"),
    ):
        sql = f"SELECT {', '.join(spec.columns)} FROM ({load_sql('feed_records')}) WHERE {wanted}"
        assert_tables_equal(warehouse.read(spec), run_sql(sql, landing.source.root))


@scenario
def stream_minute_features(landing, warehouse):
    quotes = landing.in_thirds(QUOTES)
    crash_and_restart(lambda: features.start_minute_features(quotes, warehouse))
    landing.check(warehouse.read(FEATURES).drop("id"), "minute_feature_stream")


@scenario
def stream_trade_flow(landing, warehouse):
    trades = landing.in_thirds(TRADES)
    crash_and_restart(lambda: features.start_trade_flow(trades, warehouse))
    landing.check(warehouse.read(schemas.TRADE_FLOW), "trade_flow_stream")


@scenario
def stream_quote_board_in_any_order(landing, warehouse):
    quotes = landing.in_thirds(QUOTES, order="bid_size")
    crash_and_restart(lambda: features.start_latest_quotes(quotes, warehouse))
    landing.check(warehouse.read(schemas.LATEST_QUOTES), "latest_quote_stream")


@scenario
def stream_alerts(landing, warehouse):
    rows = landing.in_thirds(FEATURES, order="id")
    crash_and_restart(
        lambda: alerts.start_alerts(rows, RuleBook.load(landing.source), warehouse)
    )
    landing.check(warehouse.read(ALERTS).drop("id"), "alert_stream")


@scenario
def stream_live_rule_alerts(landing, warehouse):
    rows = landing.in_thirds(FEATURES, order="id")
    crash_and_restart(
        lambda: alerts.start_live_rule_alerts(rows, landing.source, warehouse)
    )
    logged = warehouse.read(schemas.TRACED_ALERTS).drop("id", "raised_by")
    landing.check(logged, "alert_stream_live_rules")


@scenario
def stream_risk_scores(landing, warehouse):
    rows = landing.in_thirds(FEATURES, order="id")
    crash_and_restart(lambda: alerts.start_risk_scores(rows, warehouse))
    landing.check(warehouse.read(schemas.SCORES), "risk_score_stream")


@scenario
def stream_silences(landing, warehouse):
    quotes = landing.in_thirds(QUOTES)
    crash_and_restart(lambda: feed_monitors.start_feed_gap_monitor(quotes, warehouse))
    landing.check(feed_monitors.get_feed_gaps(warehouse), "feed_silence_stream")


@scenario
def stream_resent_frames(landing, warehouse):
    frames = landing.in_thirds(FRAMES)
    crash_and_restart(lambda: feed_monitors.start_duplicate_monitor(frames, warehouse))
    resent = warehouse.read(schemas.DUPLICATE_FRAMES).drop("received_at")
    landing.check(resent, "resent_frame_stream")


@scenario
def stream_off_market_trades(landing, warehouse):
    for spec in (TRADES, QUOTES):
        landing.in_thirds(spec)
    crash_and_restart(
        lambda: off_market.start_off_market_check(
            landing.tables, warehouse, files_per_batch=1
        )
    )
    flagged = off_market.off_market_trades(warehouse)
    landing.check(flagged, "off_market_trade_stream")
    assert 0 < warehouse.read(schemas.OFF_MARKET_TRADES).count() < flagged.count()


@scenario
def stream_silences_in_any_order(landing, warehouse):
    quotes = landing.in_thirds(QUOTES, order="bid_size")
    crash_and_restart(lambda: feed_monitors.start_feed_gap_monitor(quotes, warehouse))
    landing.check(feed_monitors.get_feed_gaps(warehouse), "feed_silence_stream")


@scenario
def each_stage_of_the_system_resumes(landing, warehouse):
    rules = RuleBook.load(landing.source)
    frames = pq.read_table(landing.source.table(FRAMES).path)
    frames, half = frames.sort_by("seq"), frames.num_rows // 2
    landing.land(FRAMES, frames[:half])
    system.start_all(landing.tables.stream(FRAMES), rules, warehouse)
    landing.land(FRAMES, frames[half:])
    crash_and_restart(
        lambda: system.start_raw_stage(landing.tables.stream(FRAMES), warehouse)
    )
    crash_and_restart(lambda: system.start_feature_stage(warehouse))
    crash_and_restart(lambda: system.start_alert_stage(lambda: rules, warehouse))
    landing.check(warehouse.read(ALERTS).drop("id"), "frames_to_alerts_stream")


@scenario
def verdicts_are_withdrawn_or_settled_while_trades_are_silent(landing, warehouse):
    def after_quotes(*quotes: dict) -> list[list[int]]:
        landing.land(QUOTES, make_arrow_table(QUOTES, quotes))
        off_market.start_off_market_check(landing.tables, warehouse).awaitTermination()
        standing = warehouse.read(schemas.PROVISIONAL_OFF_MARKET_TRADES).filter(
            "standing"
        )
        return [
            column(standing, "seq"),
            column(warehouse.read(schemas.OFF_MARKET_TRADES), "seq"),
        ]

    landing.land(
        TRADES, make_arrow_table(TRADES, [trade(1, 2, "90"), *[trade(2, 2, "110")] * 2])
    )
    assert after_quotes(quote(3, 0)) == [[1, 2, 2], []]
    assert after_quotes(quote(4, 1, bid="90", received_at=at(100))) == [[2, 2], []]
    assert after_quotes(*(quote(seconds, seconds) for seconds in range(183, 999))) == [
        [],
        [2, 2],
    ]
    state = Path(warehouse.checkpoint(schemas.OFF_MARKET_TRADES.name)).rglob(
        "*.parquet"
    )
    assert max(pq.read_metadata(file).num_rows for file in state) == 1


@scenario
def quote_in_a_file_that_is_read_last_still_clears_a_trade(landing, warehouse):
    def flagged() -> list[int]:
        job = off_market.start_off_market_check(
            landing.tables, warehouse, files_per_batch=1
        )
        job.awaitTermination()
        return column(off_market.off_market_trades(warehouse), "seq")

    landing.land(TRADES, make_arrow_table(TRADES, [trade(1, 2, "90")]))
    landing.land(QUOTES, make_arrow_table(QUOTES, [quote(2, 0)]))
    assert flagged() == [1]
    for row in (quote(4, 500), quote(3, 1, bid="90", received_at=at(100))):
        landing.land(QUOTES, make_arrow_table(QUOTES, [row]))
    assert flagged() == []


@scenario
def chained_streams_never_test_an_open_minute(landing, warehouse):
    standard = RuleBook.from_file(warehouse.spark, RuleFile.standard())
    healthy = partial(quote, ask_size=6)
    raw = landing.tables.table(QUOTES)
    for quotes in (
        [healthy(1, 5)],
        [healthy(2, 59), healthy(3, 119, ask="101"), healthy(4, 301)],
    ):
        landing.land(QUOTES, make_arrow_table(QUOTES, quotes))
        features.start_minute_features(raw.stream(), warehouse).awaitTermination()
        features.start_finalized_features([raw], warehouse).awaitTermination()
        rows = features.read_feature_stream(warehouse)
        alerts.start_alerts(rows, standard, warehouse).awaitTermination()
    assert column(warehouse.read(FEATURES), "freshness_ms", "ts") == [
        1_000,
        1_000,
        59_000,
    ]
    assert column(warehouse.read(ALERTS), "rule_id") == ["wide_spread"]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, tmp_path_factory) -> Iterator[dict]:
    for_each_batch = DataStreamWriter.foreachBatch
    folder = tmp_path_factory.mktemp("streams")

    def with_planted_crash(writer, handle):
        def handle_then_crash(rows, batch_id):
            handle(rows, batch_id)
            if batch_id == 1:
                raise OSError(CRASH_MESSAGE)

        return for_each_batch(
            writer, handle_then_crash if CRASH_ENABLED.get() else handle
        )

    def play(job):
        landing = Landing(
            Warehouse(spark, awkward_dir), folder / job.__name__ / "landing"
        )
        job(
            landing,
            Warehouse(spark, str(folder / job.__name__ / "warehouse"), namespace=None),
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", with_planted_crash)
        with side_by_side(request, "job", play) as running:
            yield running


def test_late_alert_joins_two_incidents(landing, warehouse):
    for batch in (
        [make_alert(1, 3300), make_alert(2, 3900)],
        [make_alert(3, 3600, "thin")],
    ):
        landing.land(ALERTS, make_arrow_table(ALERTS, batch))
    incidents.start_incidents(
        landing.tables.stream(ALERTS, 1), warehouse
    ).awaitTermination()
    (joined,) = records(incidents.get_current_incidents(warehouse))
    assert (joined["last_ts"], joined["alerts"], joined["rule_count"]) == (
        at(3900),
        3,
        2,
    )
    assert column(warehouse.read(schemas.INCIDENTS), "merged_into", "first_ts") == [
        None,
        at(3300),
    ]


def test_finished_incidents_stay_shut(landing, warehouse):
    def add(*logged: dict) -> None:
        landing.land(ALERTS, make_arrow_table(ALERTS, logged))
        incidents.start_incidents(
            landing.tables.stream(ALERTS), warehouse
        ).awaitTermination()

    add(make_alert(1, -86_400), make_alert(2, 3590))
    with unopened(warehouse.table(schemas.INCIDENTS).path, "day=2025-03-10"):
        add(make_alert(3, 3610))
    assert column(incidents.get_current_incidents(warehouse), "alerts", "first_ts") == [
        1,
        2,
    ]


def test_all_stages_running_side_by_side(landing, source, warehouse):
    frames = landing.in_thirds(FRAMES)
    rules = RuleBook.load(source)
    stages = system.start_all(frames, rules, warehouse, every=200 * MILLISECOND)
    try:
        for stage in stages:
            stage.processAllAvailable()
    finally:
        for stage in stages:
            stage.stop()
    system.start_all(frames, rules, warehouse)
    landing.check(warehouse.read(ALERTS).drop("id"), "frames_to_alerts_stream")
    assert warehouse.read(schemas.ALERT_PROGRESS).count() > 1


def test_backlog_of_old_files_is_not_passed_over(landing, warehouse):
    for symbol, age_days in (("new", 0), ("old", 400)):
        landing.land(
            QUOTES, make_arrow_table(QUOTES, [quote(1, 0, symbol=symbol)]), age_days
        )
        features.start_latest_quotes(
            landing.tables.stream(QUOTES), warehouse
        ).awaitTermination()
    assert column(warehouse.read(schemas.LATEST_QUOTES), "symbol") == ["new", "old"]


def test_periodic_job_outlives_a_failed_pass(warehouse):
    passes = Queue()

    def job(now: int) -> None:
        passes.put(now)
        raise OSError(CRASH_MESSAGE)

    query = start_periodic(job, warehouse, "failing", every=50 * MILLISECOND)
    try:
        assert passes.get(timeout=60) < passes.get(timeout=60) <= now_micros()
    finally:
        query.stop()


def test_rule_file_is_followed_while_running(landing, warehouse, tmp_path):
    rule_file = tmp_path / "rules.yaml"
    rule = 'rules: [{{id: wide, metric: spread_bps, op: ">", threshold: {}}}]'
    rule_file.write_text(rule.format(20))
    endless = "defaults: {cooloff_minutes: .inf}"
    edits_before_minute = {0: None, 1: rule.format(10), 3: endless}

    landing.land(FEATURES, make_arrow_table(FEATURES, []))
    query = alerts.start_live_rule_alerts(
        landing.tables.stream(FEATURES),
        warehouse,
        warehouse,
        str(rule_file),
        100 * MILLISECOND,
    )
    try:
        for minute, text in edits_before_minute.items():
            if text:
                rule_file.write_text(text)
            landing.land(
                FEATURES,
                make_arrow_table(FEATURES, [make_feature(minute, minute, 30.0)]),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    logged = records(warehouse.read(ALERTS), "ts")
    assert [(row["ts"], row["threshold"]) for row in logged] == [
        (at(60), 20.0),
        (at(240), 10.0),
    ]
