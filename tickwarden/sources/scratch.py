"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickwarden.session import is_local
from tickwarden.sources.folders import Folder, WorkFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        checkpoint_dir = configured_dir or _get_local_fallback_dir(spark)
        sc.setCheckpointDir(checkpoint_dir)
    return configured_dir or sc.getCheckpointDir()


def _get_local_fallback_dir(spark: SparkSession) -> str:
    if not is_local(spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _create_temp_dir(
        Folder(spark, f"file:{tempfile.gettempdir()}"), "tickwarden"
    )


def _create_temp_dir(parent: Folder, prefix: str) -> str:
    temp_dir = WorkFolder(parent, prefix)
    temp_dir.remove_at_exit()
    return temp_dir.path


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    return _create_temp_dir(Folder(spark, get_shared_dir(spark)), prefix)


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that repeated reads do not recompute them."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate the lineage of an iterative job.

    A checkpoint inherits its plan's size estimate, which compounds with every join in a loop.
    Reading from Parquet resets the estimate to the actual size.
    """
    path = create_scratch_dir(rows.sparkSession, "table")
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from the lineage."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
