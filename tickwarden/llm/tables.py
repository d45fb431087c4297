"""Table helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.sources.scratch import create_scratch_dir

_SAMPLING_RANGE = 2**62


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sample_by_hash(df: DataFrame, max_rows: int, by: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hashes of ``by``, without shuffling the rows.

    Rows that share a key are kept or dropped together. A key with more than ``max_rows`` rows is
    skipped.
    """
    key_hash = F.pmod(F.xxhash64(by), F.lit(_SAMPLING_RANGE))
    # Oversample before sorting: rank far more hashes than needed, but a number that does not grow
    # with the table.
    is_candidate = key_hash <= min(
        _SAMPLING_RANGE * 10 * max_rows // max(df.count(), 1), _SAMPLING_RANGE
    )
    hash_counts = (
        df.filter(is_candidate)
        .groupBy(key_hash.alias("draw"))
        .count()
        .orderBy("draw")
        .limit(max_rows)
    )
    max_hash = -1
    oversized_hashes = []
    remaining = max_rows
    for hash_value, count in zip(*hash_counts.toArrow().to_pydict().values()):
        if count > max_rows:
            oversized_hashes.append(hash_value)
        elif count <= remaining:
            max_hash = hash_value
            remaining = remaining - count
        else:
            break
    return df.filter((key_hash <= max_hash) & ~key_hash.isin(oversized_hashes))


def sum_batch_arrays(
    df: DataFrame, size: int, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn(batch)``, an integer array of length ``size``, over all Arrow batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(size, np.int64))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell long, total long")
    sparse_totals = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sparse_totals["cell"].to_numpy()] = sparse_totals["total"].to_numpy()
    return totals


def write_bucketed_table(df: DataFrame, by: str, num_buckets: int) -> DataFrame:
    """Write ``df`` to scratch storage bucketed on ``by``, so grouping on it needs no shuffle."""
    spark = df.sparkSession
    table_name = f"tickwarden_{uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = df.write.bucketBy(min(num_buckets, max_buckets), by).option(
        "compression", "zstd"
    )
    writer.saveAsTable(
        table_name, format="parquet", path=create_scratch_dir(spark, "buckets")
    )
    bucketed_df = spark.table(table_name)
    # The catalog entry is only needed to declare the bucketing. Dropping it keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
