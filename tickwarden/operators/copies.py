"""Handle skew from large numbers of duplicate rows, which time slicing cannot split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.operators.timeline import Timeline
from tickwarden.session import SLICE_ROWS
from tickwarden.sources.scratch import materialise

_NUM_BUCKETS = 4_096


@dataclass(frozen=True)
class CollapsedRows:
    """Rows with a ``copies`` column that counts the input rows each one represents."""

    rows: DataFrame
    has_multiples: bool

    def unfold(self, df: DataFrame) -> DataFrame:
        """Repeat each row of ``df`` ``copies`` times, adding a zero-based ``copy_no`` index."""
        if not self.has_multiples:
            return df.withColumn("copy_no", F.lit(0))
        spark = df.sparkSession
        chunk_start = F.col("_chunk")
        last_index = F.col("copies") - 1
        chunk_size = SLICE_ROWS.read(spark)
        chunk_indices = F.sequence(
            chunk_start, F.least(chunk_start + (chunk_size - 1), last_index)
        )
        return (
            df.withColumn(
                "_chunk", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
            )
            .repartition(spark.sparkContext.defaultParallelism, *df.columns, "_chunk")
            .withColumn("copy_no", F.explode(chunk_indices))
            .drop("_chunk")
        )


def collapse_duplicates(
    df: DataFrame, timeline: Timeline, sum_cols: Sequence[str] = ()
) -> CollapsedRows:
    """Collapse duplicate rows into one row with a count, if any group would overload a task.

    Collapsing requires a shuffle, so it only runs when the timeline has a skewed slice and a count
    by hash bucket shows one bucket far above the mean. The ``sum_cols`` are excluded from the
    duplicate comparison and summed.
    """
    if timeline.is_crowded:
        bucket = F.pmod(
            F.xxhash64(*timeline.keys, timeline.order[0]), F.lit(_NUM_BUCKETS)
        )
        max_excess_rows = F.max("count") - F.sum("count") / _NUM_BUCKETS
        if df.groupBy(bucket).count().agg(max_excess_rows).first()[0] > SLICE_ROWS.read(
            df.sparkSession
        ):
            collapsed_df = df.groupBy(*df.drop(*sum_cols).columns).agg(
                F.count("*").alias("copies"),
                *(F.sum(name).alias(name) for name in sum_cols),
            )
            return CollapsedRows(materialise(collapsed_df), has_multiples=True)
    return CollapsedRows(df.withColumn("copies", F.lit(1)), has_multiples=False)
