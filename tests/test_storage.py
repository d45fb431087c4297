"""Test table storage, catalog registration and the shared scratch directory."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.rows import at, column, make_feature, micros_at, table, trade, write_table
from tickwarden.jobs.catalog import CORE_TABLES, register_tables
from tickwarden.sources import scratch
from tickwarden.sources.folders import Folder
from tickwarden.sources.schemas import FEATURES, SCORES, TRADES
from tickwarden.sources.tables import Table


def test_append_new_keeps_identical_trades_but_skips_existing_frames(spark, warehouse):
    trades_table = warehouse.create(TRADES)
    identical_trades = [trade(1, 0), trade(1, 0)]
    trades_table.append_new(table(spark, TRADES, identical_trades))
    trades_table.append_new(
        table(
            spark, TRADES, [*identical_trades, trade(2, 0), trade(2, 0), trade(3, 7200)]
        )
    )
    trades_table.append_new(table(spark, TRADES, []))
    assert column(trades_table.read(), "seq") == [1, 1, 2, 2, 3]


def test_orphaned_files_from_killed_writer_are_not_published(spark, warehouse):
    trades_table = warehouse.create(TRADES)
    orphan_dir = Path(
        trades_table.path, "_temporary/0/task_202503120000_0001_m_000000/day=2025-03-11"
    )
    orphan_dir.mkdir(parents=True)
    write_table(orphan_dir, TRADES, [trade(1, 0)])
    trades_table.append_new(table(spark, TRADES, [trade(1, 0)]))
    assert column(trades_table.read(), "seq") == [1]


def test_concurrent_appends_are_all_committed(spark, warehouse):
    def append(venue: str) -> None:
        rows = [trade(n, 86_400 * n, venue=venue) for n in range(3)]
        warehouse.create(TRADES).append_new(table(spark, TRADES, rows))

    with ThreadPoolExecutor() as pool:
        list(pool.map(append, "abcd"))
    assert column(warehouse.read(TRADES), "venue") == sorted("abcd" * 3)


def test_interrupted_append_is_completed_by_next_writer(spark, warehouse, monkeypatch):
    trades_table = warehouse.create(TRADES)
    original_move = Folder._move

    def fail_after_first_move(*args):
        original_move(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "_move", fail_after_first_move)
        trades_table.append(table(spark, TRADES, [trade(1, 0), trade(2, 86_400)]))
    assert trades_table.has_partial_append() and trades_table.read().count() == 1
    assert column(warehouse.create(TRADES).read(), "seq") == [1, 2]
    assert not trades_table.has_partial_append()


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    features_table = warehouse.create(FEATURES)
    features_table.upsert(
        table(
            spark,
            FEATURES,
            [make_feature(1, 0), make_feature(2, 61), make_feature(3, 62)],
        )
    )
    unaffected_files = [
        file for file in features_table.read().inputFiles() if "hour=2025031123" in file
    ]
    features_table.upsert(
        table(spark, FEATURES, [make_feature(4, 62), make_feature(5, 63)])
    )
    assert column(features_table.read(), "id") == [1, 2, 4, 5]
    assert unaffected_files and set(unaffected_files) < set(
        features_table.read().inputFiles()
    )
    assert features_table.time_span() == (micros_at(0), micros_at(63 * 60))


def test_interrupted_partition_swap_is_completed_by_next_writer(
    spark, warehouse, monkeypatch
):
    features_table = warehouse.create(FEATURES)
    features_table.upsert(
        table(spark, FEATURES, [make_feature(1, 0), make_feature(2, 1)])
    )

    def fail_after_deleting_old_files(self, staged):
        for file in Path(self.path).glob("hour=*/*.parquet"):
            file.unlink()
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_publish", fail_after_deleting_old_files)
        features_table.upsert(table(spark, FEATURES, [make_feature(3, 1)]))
    assert features_table.read().isEmpty()

    assert column(warehouse.create(FEATURES).read(), "id") == [1, 3]
    features_table.upsert(table(spark, FEATURES, [make_feature(4, 1)]))
    assert column(warehouse.create(FEATURES).read(), "id") == [1, 4]


@pytest.mark.parametrize("missing", ["ts", "venue", "symbol"])
def test_upsert_rejects_null_market_key_or_timestamp(spark, warehouse, missing):
    features_table = warehouse.create(FEATURES)
    features_table.append(table(spark, FEATURES, [make_feature(1, 0)]))
    with pytest.raises(PySparkException, match=f"{missing} may not be null"):
        features_table.upsert(
            table(
                spark,
                FEATURES,
                [make_feature(2, 0), make_feature(3, 0) | {missing: None}],
            )
        )
    assert column(features_table.read(), "id") == [1]


@pytest.mark.parametrize("spec", [TRADES, FEATURES], ids=["by day", "by hour"])
def test_range_read_is_half_open_and_prunes_partitions(spark, warehouse, spec):
    target_table = warehouse.create(spec)
    target_table.append(
        table(
            spark,
            spec,
            [trade(1, seconds) for seconds in (-90_000, 59, 60, 3599, 3600)],
        )
    )
    first_partition, _, last_partition = sorted(Path(target_table.path).glob("*=*"))
    for file in (*first_partition.glob("*.parquet"), *last_partition.glob("*.parquet")):
        file.write_text("corrupted on purpose: opening this file fails the test")
    assert column(target_table.read(micros_at(60), micros_at(3600)), "ts") == [
        at(60),
        at(3599),
    ]


def test_catalog_registration_is_idempotent_and_reflects_later_writes(
    spark, source, warehouse, namespace
):
    warehouse = replace(warehouse, namespace=namespace)
    for _ in range(2):
        register_tables(warehouse, history=source)
    for spec in CORE_TABLES:
        expected = 0 if spec is SCORES else source.read(spec).count()
        assert spark.table(f"{namespace}.{spec.name}").count() == expected

    warehouse.create(FEATURES).append(table(spark, FEATURES, [make_feature(1, 9_999)]))
    view_df = spark.table("default.features_1m")
    assert view_df.columns == list(FEATURES.columns)
    assert view_df.count() == source.read(FEATURES).count() + 1


def test_table_cannot_be_registered_at_two_locations(warehouse, namespace, tmp_path):
    replace(warehouse, namespace=namespace).create(FEATURES)
    with pytest.raises(ValueError, match="is registered at"):
        replace(warehouse, namespace=namespace, root=str(tmp_path / "other")).create(
            FEATURES
        )


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert scratch.create_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(fake_spark)
