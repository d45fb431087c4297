"""Regular time grids, for results that must include intervals with no events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.time import align_up, instant

_STEPS_PER_CHUNK = 1_440


def generate_time_grid(
    spark: SparkSession, start: int, end: int, step: int
) -> DataFrame:
    """Return a ``ts`` row for every multiple of ``step`` from ``start`` to ``end``, inclusive."""
    grid_df = spark.range(align_up(start, step), end + 1, step)
    return grid_df.select(instant(F.col("id")).alias("ts"))


def explode_spans(
    spans: DataFrame,
    columns: Sequence[str],
    start_col: Column | str,
    end_col: Column | str,
    step: int,
    output_col: str,
) -> DataFrame:
    """Repeat ``columns`` for every time step from ``start_col`` to ``end_col``, inclusive.

    Spans are split into chunks and repartitioned first, so no single task expands a long span.
    """
    start = F.unix_micros(start_col)
    end = F.unix_micros(end_col)
    chunk_start = F.col("_chunk")
    chunk_starts = F.when(
        start <= end, F.sequence(start, end, F.lit(step * _STEPS_PER_CHUNK))
    )
    chunk_end = F.least(chunk_start + step * (_STEPS_PER_CHUNK - 1), "_end")
    return (
        spans.select(
            *columns, end.alias("_end"), F.explode(chunk_starts).alias("_chunk")
        )
        .repartition(
            spans.sparkSession.sparkContext.defaultParallelism, *columns, "_chunk"
        )
        .select(
            *columns,
            F.explode(F.sequence(chunk_start, chunk_end, F.lit(step))).alias(
                output_col
            ),
        )
        .withColumn(output_col, instant(F.col(output_col)))
    )
