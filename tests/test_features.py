"""Tests for computing features from quotes and for the jobs that persist them."""

from __future__ import annotations

from tests.comparison import assert_tables_equal, run_sql
from tests.rows import at, column, make_feature, micros_at, quote, records, table
from tickwarden.jobs import features as jobs
from tickwarden.plans.features import minute_features, snapshot_features
from tickwarden.queries import load_sql
from tickwarden.sources.schemas import FEATURES, QUOTES, SNAPSHOT_RUNS, SNAPSHOTS

NO_ROW = "no row"

# (bid, bid size, ask, ask size), then the expected spread, minute imbalance and snapshot imbalance.
ORDER_BOOK_CASES = [
    (("99.9", 6, "100.1", 2), 20.0, 0.5, 0.5),
    (("100.1", 2, "99.9", 6), -20.0, -0.5, -0.5),
    (("100", 17, "100", 3), 0.0, 0.7, 0.7),
    (("0.0000799", "0.085", "0.0000801", "0.015"), 25.0, 0.7, 0.7),
    (("99.9", 0, "100.1", 0), 20.0, None, 0.0),
    (("99.9", 6, "100.1", None), 20.0, None, None),
    ((0, 6, "100.1", 2), None, 0.5, NO_ROW),
    ((None, 6, "100.1", 2), None, 0.5, NO_ROW),
]


def test_uses_latest_quote_even_if_invalid(spark):
    earlier_quotes = [quote(n, 10, symbol=str(n)) for n in range(len(ORDER_BOOK_CASES))]
    latest_quotes = [
        quote(100 + n, 58, *values, symbol=str(n))
        for n, (values, *_) in enumerate(ORDER_BOOK_CASES)
    ]
    quotes_df = table(spark, QUOTES, earlier_quotes + latest_quotes)
    minute_rows = records(minute_features(quotes_df), "symbol")
    snapshot_rows = records(snapshot_features(quotes_df, micros_at(60)))
    snapshot_imbalances = {row["symbol"]: row["imbalance"] for row in snapshot_rows}
    assert [
        (
            row["spread_bps"],
            row["imbalance"],
            snapshot_imbalances.get(row["symbol"], NO_ROW),
        )
        for row in minute_rows
    ] == [tuple(expected) for _, *expected in ORDER_BOOK_CASES]


def test_minute_start_is_inclusive_and_seq_breaks_ties(spark):
    tied_quotes = [quote(2, 58, bid_size=1), quote(1, 58, bid_size=9)]
    quotes_df = table(spark, QUOTES, [*tied_quotes, quote(0, 60)])
    assert [
        (row["ts"], row["depth_10bps_bid"], row["freshness_ms"])
        for row in records(minute_features(quotes_df), "ts")
    ] == [(at(0), 1, 2_000), (at(60), 6, 60_000)]


def test_freshness_is_rounded_for_minutes_and_truncated_for_snapshots(spark):
    quotes_df = table(spark, QUOTES, [quote(1, 0)])
    as_of = micros_at(0.0015)
    assert column(minute_features(quotes_df, as_of), "freshness_ms") == [2]
    assert column(snapshot_features(quotes_df, as_of), "freshness_ms") == [1]


def test_refresh_upserts_three_closed_minutes_and_is_idempotent(spark, warehouse):
    quotes_table = warehouse.create(QUOTES)
    quote_rows = [quote(n, 60 * n + 5, bid=0 if n == 3 else "99.9") for n in range(6)]
    quotes_table.append(table(spark, QUOTES, quote_rows))
    existing_rows = [
        make_feature(1, 1, 7.0),
        make_feature(2, 1, 8.0),
        make_feature(3, 3, 9.0),
        make_feature(4, -90, 6.0),
    ]
    warehouse.create(FEATURES).append(table(spark, FEATURES, existing_rows))
    for _ in range(2):
        jobs.refresh_features(quotes_table, warehouse, micros_at(320))
        rows = records(warehouse.read(FEATURES), "ts")
        assert [(row["ts"], row["spread_bps"]) for row in rows] == [
            (at(-5400), 6.0),
            (at(60), 8.0),
            (at(120), 20.0),
            (at(180), None),
            (at(240), 20.0),
        ]


def test_bootstrap_rerun_rewrites_no_files(spark, warehouse):
    existing_rows = [
        make_feature(1, 0, 1.0),
        make_feature(5, 0, None),
        make_feature(2, 0, 2.0),
        make_feature(3, 0.5, 3.0),
    ]
    warehouse.create(FEATURES).append(table(spark, FEATURES, existing_rows))
    first_run_df = jobs.bootstrap_features(warehouse).read()
    assert column(first_run_df, "id") == [3, 5]
    assert (
        jobs.bootstrap_features(warehouse).read().inputFiles()
        == first_run_df.inputFiles()
    )


def test_snapshot_returns_inserted_row_count(spark, warehouse):
    quotes_table = warehouse.create(QUOTES)
    quote_rows = [
        quote(1, 0),
        quote(2, 0, symbol="other"),
        quote(3, 99, symbol="later"),
    ]
    quotes_table.append(table(spark, QUOTES, quote_rows))
    assert [
        jobs.take_snapshot(quotes_table, warehouse, micros_at(30)) for _ in range(2)
    ] == [2, 0]


def test_minute_snapshots_resume_from_previous_run(source, warehouse):
    for until in (micros_at(3400), None, None):
        jobs.take_minute_snapshots(source.table(QUOTES), warehouse, until)
    expected = run_sql(load_sql("snapshot_feature_loop"), source.root)
    assert_tables_equal(warehouse.read(SNAPSHOTS), expected)
    assert (
        sum(column(warehouse.read(SNAPSHOT_RUNS), "rows_inserted")) == expected.num_rows
    )
