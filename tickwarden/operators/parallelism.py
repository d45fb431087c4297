"""Increase parallelism for inputs that are small on disk but expensive to process per row."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Keeps a small micro-batch on a large cluster from becoming thousands of tiny tasks.
_MAX_TASKS_PER_SPLIT = 16


def ensure_parallelism(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    target_partitions = min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT)
    return (
        df.repartition(target_partitions, partition_col)
        if num_splits < target_partitions
        else df
    )
