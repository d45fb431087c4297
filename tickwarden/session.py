"""Spark session setup and library-specific session settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# These must be set before the session starts. Checkpoint cleanup matters for continuous jobs,
# where every batch leaves checkpoints in the shared directory.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode a single JVM runs every task, and its default heap is too small.
_LOCAL_MODE_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}

# Applied unless overridden by the cluster configuration.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter read from the session config. It never affects results."""

    name: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum time slice of one market's history that is sorted as a unit: the first for tick data
# (quotes, trades and frames), the second for series with about one row per minute.
TICK_SLICE_SECONDS = Setting("spark.tickwarden.tickSliceSeconds", 300)
SERIES_SLICE_SECONDS = Setting("spark.tickwarden.seriesSliceSeconds", 2 * 3600)

# Time slices of tick data are narrowed until the largest has about this many rows.
SLICE_ROWS = Setting("spark.tickwarden.sliceRows", 250_000)

# Lookup tables with more rows than this use a salted shuffle join instead of a broadcast join.
BROADCAST_ROWS = Setting("spark.tickwarden.broadcastRows", 200_000)

# Maximum number of saved rule sets inlined as plan literals. Above this, they are joined on time.
INLINED_RULE_SETS = Setting("spark.tickwarden.inlinedRuleSets", 1_000)

# Series ranges with more rows than this are segmented across the cluster, not in a single task.
SEGMENT_TASK_ROWS = Setting("spark.tickwarden.segmentTaskRows", 100_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also works with any session."""
    builder = SparkSession.builder.appName("tickwarden").config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
        if is_local(master):
            builder = builder.config(map=_LOCAL_MODE_SETTINGS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    to_restore = {
        name: value for name, value in previous.items() if value != settings[name]
    }
    for name in to_restore:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
