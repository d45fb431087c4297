"""End-to-end tests for the command-line interface."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest

from tests.comparison import assert_tables_equal, run_sql
from tests.rows import at
from tests.side_by_side import side_by_side
from tickwarden import cli
from tickwarden.queries import load_sql
from tickwarden.sources import schemas

OUTPUT_TABLE_BY_COMMAND = {
    "run-all --frames {frames} --rules standard": schemas.ALERTS,
    "stream-all --frames {frames} --book-venue birch --source {source}": schemas.ALERTS,
    "stream-resends --frames {frames}": schemas.DUPLICATE_FRAMES,
    "stream-features --source {source}": schemas.FEATURES,
    "snapshot-passes --source {source}": schemas.SNAPSHOT_RUNS,
    "evaluate-passes --source {source}": schemas.ENGINE_ALERTS,
    "stream-alerts --source {source}": schemas.ALERTS,
    "stream-live-rule-alerts --source {source}": schemas.ALERTS,
    "stream-live --frames {frames} --source {source}": schemas.ALERTS,
    "write-reports --source {source}": schemas.COVERAGE_SUMMARIES,
}


@pytest.fixture
def run(spark, warehouse, namespace):
    def run_command(*args: str) -> None:
        cli.main(
            [*args, "--warehouse", warehouse.root, "--namespace", namespace], spark
        )

    return run_command


def test_each_stage_runs_standalone_from_upstream_tables(
    spark, source, warehouse, namespace, run
):
    run("register-tables")
    run("ingest-frames", "--frames", source.table(schemas.FRAMES).path)
    run("backfill-features")
    run("replay", "--rules", source.root)
    alerts_df = spark.table(f"{namespace}.risk_events").select(*schemas.ALERT_COLUMNS)
    assert_tables_equal(alerts_df, run_sql(load_sql("frames_to_alerts"), source.root))

    output_path = str(Path(warehouse.root, "monitor"))
    cli.main(
        ["query", "risk_monitor", "--source", warehouse.root, "--output", output_path],
        spark,
    )
    assert (
        spark.read.parquet(output_path).groupBy().sum("alerts").first()[0]
        == alerts_df.count()
    )


def test_scheduled_jobs_run_with_standard_rules(source, warehouse, run):
    as_of_args = ("--as-of", at(3800).isoformat())
    run("save-rules", "--rules", "standard", *as_of_args)
    run(
        "refresh-features",
        "--source",
        source.root,
        "--lookback-minutes",
        "2",
        *as_of_args,
    )
    run("snapshot", "--source", source.root, *as_of_args)
    run("evaluate", *as_of_args)
    assert warehouse.read(schemas.FEATURES).select("ts").distinct().count() == 2
    assert warehouse.read(schemas.SNAPSHOTS).count() > 0
    assert (
        warehouse.read(schemas.ALERTS).filter("rule_id = 'stale_market_data'").count()
        > 0
    )


@pytest.fixture(scope="module")
def filled(request, spark, awkward_dir, tmp_path_factory) -> Iterator[dict]:
    base_dir = tmp_path_factory.mktemp("commands")
    paths = {"source": awkward_dir, "frames": Path(awkward_dir, "feed_frames.parquet")}

    def run_and_count_rows(command: str) -> int:
        name = command.split()[0].replace("-", "_")
        args = [arg.format(**paths) for arg in command.split()]
        cli.main(
            [*args, "--warehouse", str(base_dir / name), "--namespace", name], spark
        )
        return spark.table(f"{name}.{OUTPUT_TABLE_BY_COMMAND[command].name}").count()

    with side_by_side(request, "command", run_and_count_rows) as futures:
        yield futures


@pytest.mark.parametrize("command", OUTPUT_TABLE_BY_COMMAND)
def test_command_populates_output_table(filled, command):
    assert filled[command].result() > 0


def test_tape_and_warning_commands_print_results(source, run, capsys):
    run("write-tape", "--source", source.root)
    run("read-tape", "--start", at(3000).isoformat(), "--end", at(3010).isoformat())
    run("train-warning", "--source", source.root)
    run("score-warning", "--source", source.root, "--start", at(4620).isoformat())
    tape_output, _, warning_output = capsys.readouterr().out.partition("probability")
    assert "2025-03-11 23:50:05" in tape_output and "23:50:10" not in tape_output
    assert "2025-03-12 00:17:00" in warning_output


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "nonsense", "--source", "anywhere"])
    assert "minute_features" in capsys.readouterr().err
