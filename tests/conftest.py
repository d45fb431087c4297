from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.rows import write_table
from tickwarden import session
from tickwarden.sources.schemas import INPUT_TABLES
from tickwarden.sources.warehouse import Warehouse

# Force small datasets through the large-data code paths, using a non-UTC session time zone.
SMALL_SLICE_CONF = {
    session.TICK_SLICE_SECONDS.name: "7",
    session.SERIES_SLICE_SECONDS.name: "250",
    session.SLICE_ROWS.name: "8",
    session.BROADCAST_ROWS.name: "0",
    session.SEGMENT_TASK_ROWS.name: "40",
    session.INLINED_RULE_SETS.name: "1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        # Disable the JVM's optimising JIT compiler, which slows down the thousands of tiny test jobs.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    spark = session.build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, each with a few thousand rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for spec in INPUT_TABLES:
        write_table(data_dir, spec, [])
    return str(data_dir)


@pytest.fixture
def source(spark: SparkSession, awkward_dir: str) -> Warehouse:
    return Warehouse(spark, awkward_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), namespace=None)


@pytest.fixture
def namespace() -> str:
    return f"test_{uuid4().hex}"


@pytest.fixture
def cramped(spark: SparkSession) -> Iterator[None]:
    with session.temporary_settings(spark, SMALL_SLICE_CONF):
        yield
