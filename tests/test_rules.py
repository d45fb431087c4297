"""Test rule files, rule operators and the risk engine's batch jobs."""

from __future__ import annotations

import pytest

from tests.comparison import assert_tables_equal, run_sql
from tests.rows import at, column, make_feature, micros_at, records, table
from tickwarden.functions.limits import STANDARD_LIMITS
from tickwarden.jobs import alerts as jobs
from tickwarden.jobs.system import run_all
from tickwarden.plans.dashboards import risk_monitor
from tickwarden.plans.evaluation import build_replay_readings
from tickwarden.plans.rules import breaches, generate_alerts, with_active_rule_set
from tickwarden.queries import load_sql
from tickwarden.sources.rules import (
    DEFAULT_SETTINGS,
    RuleBook,
    RuleFile,
    RuleFileError,
    save_rule_set,
)
from tickwarden.sources.schemas import (
    ALERTS,
    ENGINE_ALERTS,
    ENGINE_RUNS,
    FEATURES,
    FRAMES,
    QUARANTINE,
    QUOTES,
    TRADES,
)

ALL_OPERATORS_YAML = """
rules:
  - {id: above, metric: spread_bps, op: ">", threshold: 25}
  - {id: at_least, metric: spread_bps, op: ">=", threshold: 25}
  - {id: below, metric: spread_bps, op: "<", threshold: 25}
  - {id: at_most, metric: spread_bps, op: "<=", threshold: 25}
  - {id: large, metric: spread_bps, op: "abs>", threshold: 25}
  - {id: moved, metric: spread_bps, op: "pct_change>", threshold: 50}
  - {id: wrong_case, metric: spread_bps, op: "abs>", threshold: 0, scope: {symbol: ABCUSD}}
  - {id: a_prefix, metric: spread_bps, op: "abs>", threshold: 0, scope: {symbol: abc}}
  - {id: elsewhere, metric: spread_bps, op: "abs>", threshold: 0, scope: {venue: birch}}
  - {id: unknown_op, metric: spread_bps, op: "==", threshold: 25}
  - {id: unfinished, metric: spread_bps, op: ">"}
"""


@pytest.fixture(scope="module")
def standard(spark) -> RuleBook:
    return RuleBook.from_file(spark, RuleFile.standard())


def test_operators_and_scopes(spark):
    rules = RuleBook.from_file(spark, RuleFile.parse(ALL_OPERATORS_YAML))
    expected = {
        (0, 25.0): {"at_least", "at_most"},
        (1, 12.5): {"below", "at_most"},
        (2, 0.0): {"below", "at_most", "moved"},
        (3, -30.0): {"below", "at_most", "large"},
        (7, 30.0): {"above", "at_least", "large", "moved"},
        (12, 1.0): {"below", "at_most"},
        (13, None): set(),
    }
    rows = [make_feature(minute, minute, spread) for minute, spread in expected]
    features_df = table(spark, FEATURES, rows)
    breach_rows = records(
        breaches(build_replay_readings(features_df, rules), rules).drop("previous")
    )
    for (minute, _), rule_ids in expected.items():
        assert {
            row["rule_id"]
            for row in breach_rows
            if row["feature_ts"] == at(60 * minute)
        } == rule_ids


@pytest.mark.parametrize(
    ("breached", "fired"), [(range(7), [0, 3, 6]), ([0, 2, 4], [0, 4])]
)
def test_cooloff_resets_only_when_alert_fires(spark, standard, breached, fired):
    rows = [
        make_feature(minute, minute, 30.0 if minute in breached else 1.0)
        for minute in range(7)
    ]
    features_df = table(spark, FEATURES, rows)
    alerts = records(
        generate_alerts(build_replay_readings(features_df, standard), standard), "ts"
    )
    assert [alert["ts"] for alert in alerts] == [
        at(60 * (minute + 1)) for minute in fired
    ]
    assert {
        name: alerts[0][name] for name in ("rule_id", "severity", "message", "actions")
    } == {
        "rule_id": "wide_spread",
        "severity": "warn",
        "message": (
            "Bid-ask spread unusually wide | spread_bps=30.000000 thr=25.000000 | alder:abcusd"
        ),
        "actions": ["reduce_position_size", "widen_slippage"],
    }


def test_standard_rules_match_standard_limits():
    entries = RuleFile.standard().entries
    conditions = [
        (entry["metric"], entry["op"], entry["threshold"]) for entry in entries
    ]
    assert conditions == [
        (limit.metric, limit.op, limit.threshold) for limit in STANDARD_LIMITS
    ]


def test_rule_file_applies_defaults_and_serializes_object_actions():
    defaults = {"lookback_minutes": 5, "min_rows": 2, "cooloff_minutes": 3}
    assert RuleFile.parse("") == RuleFile(defaults, [])
    assert (
        RuleFile.parse("defaults: {cooloff_minutes: 0}").settings["cooloff_minutes"]
        == 0
    )
    (entry,) = RuleFile.parse("rules: [{id: 7, actions: [a, {to: desk}]}]").entries
    assert (entry["rule_id"], entry["actions"]) == ("7", ["a", '{"to": "desk"}'])


@pytest.mark.parametrize(
    "text",
    [
        "rules: [",
        "- a list",
        "rules: [{threshold: high}]",
        "rules: [{threshold: .nan}]",
        "rules: [{scope: {venue: }}]",
        "defaults: {cooloff_minutes: .inf}",
        "defaults: {lookback_minutes: 99999999999}",
        "defaults: !!bool perhaps",
        b"\xff\x00 not text",
    ],
)
def test_invalid_rule_file_is_rejected(text):
    with pytest.raises(RuleFileError):
        RuleFile.parse(text)


def test_new_rule_set_is_saved_only_when_file_changes(warehouse):
    files = [RuleFile.standard(), RuleFile.standard(), RuleFile.parse("")]
    set_ids = [
        save_rule_set(warehouse, file, micros_at(n)) for n, file in enumerate(files)
    ]
    assert set_ids == [1, 1, 2]
    versions = RuleBook.load(warehouse).versions
    assert [(v.saved_at, v.entry_count) for v in versions] == [
        (micros_at(0), 5),
        (micros_at(2), 0),
    ]


def test_alert_pass_reads_cooloff_state_from_alert_log(spark, standard, warehouse):
    features_table = warehouse.create(FEATURES)
    features_table.append(
        table(
            spark,
            FEATURES,
            [make_feature(1, 0, 30.0), make_feature(2, 0, symbol="calm")],
        )
    )
    expected_by_time = {59: (0, 0), 60: (2, 1), 239: (2, 0), 240: (2, 1), 301: (0, 0)}
    for seconds, expected in [*expected_by_time.items(), (240, (2, 0))]:
        report = jobs.run_alert_pass(
            features_table, standard, warehouse, micros_at(seconds)
        )
        assert (report.markets_checked, report.alerts_fired) == expected
    assert column(warehouse.read(ALERTS), "ts") == [at(60), at(240)]


def test_alert_passes_are_skipped_without_rules(source, warehouse):
    features_table = source.table(FEATURES)
    empty_rules = RuleBook.load(warehouse)
    assert jobs.run_alert_pass(
        features_table, empty_rules, warehouse, micros_at(600)
    ).alerts.isEmpty()
    jobs.run_pending_alert_passes(features_table, empty_rules, warehouse)
    assert set(column(warehouse.read(ENGINE_RUNS), "skipped")) == {True}


def test_pending_alert_passes_resume_with_cooloff_state(source, warehouse):
    rules = RuleBook.load(source)
    for until in (micros_at(1500), None, None):
        jobs.run_pending_alert_passes(source.table(FEATURES), rules, warehouse, until)
    for spec, query_name in (
        (ENGINE_ALERTS, "risk_engine_loop"),
        (ENGINE_RUNS, "risk_run_counts"),
    ):
        assert_tables_equal(
            warehouse.read(spec), run_sql(load_sql(query_name), source.root)
        )
    alert_count = sum(column(risk_monitor(warehouse.read(ALERTS)), "alerts"))
    assert alert_count == sum(column(warehouse.read(ENGINE_RUNS), "alerts_fired")) > 0


def test_many_rule_sets_are_resolved_without_collecting_to_driver(spark):
    ids_df = spark.range(50_001)
    setting_exprs = [f"int(NULL) AS {name}" for name in DEFAULT_SETTINGS]
    rule_sets_df = ids_df.selectExpr(
        "id AS set_id", "timestamp_seconds(id div 2) AS saved_at", *setting_exprs
    )
    rules = RuleBook.from_tables(rule_sets_df, ids_df.selectExpr("id AS set_id"))
    assert rules.versions is None and rules.entry_count == 50_001
    assert [rules.pin(offset).versions[0].set_id for offset in (0, 1)] == [
        50_000,
        49_999,
    ]
    timestamps_df = spark.sql(
        "SELECT timestamp_seconds(col) AS ts FROM explode(array(-1, 7, 99999))"
    )
    active_df = with_active_rule_set(timestamps_df, rules).select(
        "ts", "rule_set.set_id"
    )
    assert column(active_df, "set_id", "ts") == [None, 15, 50_000]


def test_incremental_replay_matches_full_replay_and_is_idempotent(source, warehouse):
    rules = RuleBook.load(source).pin()
    alert_log = warehouse.create(ALERTS)
    expected = run_sql(load_sql("alert_replay"), source.root)
    for ranges in ([(None, micros_at(1260)), (micros_at(1260), None)], [(None, None)]):
        for start, end in ranges:
            jobs.replay(source.table(FEATURES), rules, alert_log, start, end)
        assert_tables_equal(alert_log.read().drop("id"), expected)


def test_full_pipeline_is_idempotent(source, warehouse):
    def run_and_count_rows() -> list[int]:
        run_all(source.read(FRAMES), RuleBook.load(source), warehouse)
        output_specs = (TRADES, QUOTES, QUARANTINE, FEATURES, ALERTS)
        return [warehouse.read(spec).count() for spec in output_specs]

    counts = run_and_count_rows()
    assert all(counts) and run_and_count_rows() == counts
