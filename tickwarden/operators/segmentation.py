"""Binary segmentation (Scott and Knott 1974): split a series at change points in its mean.

Segments too large for one task are split with distributed running sums, one recursion level at a
time. Once they are small enough, each is segmented locally within a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.numbers import truncated_div
from tickwarden.operators.lookup import lookup_join
from tickwarden.operators.running import with_running_totals
from tickwarden.operators.timeline import Timeline
from tickwarden.session import SEGMENT_TASK_ROWS
from tickwarden.sources.scratch import materialise, truncate_lineage

# Gains are compared to this many decimal places. Ties go to the earliest split point.
_GAIN_DECIMALS = 9


def find_segments(
    df: DataFrame, timeline: Timeline, column: str, min_rows: int, min_gain: float
) -> DataFrame:
    """Return one row per segment: keys, ``first`` and ``last`` position, ``rows`` and ``mean``.

    A segment is split at the point that most reduces its sum of squared deviations, provided the
    reduction exceeds ``min_gain`` and both sides keep at least ``min_rows`` rows.
    """
    keys = list(timeline.keys)
    max_task_rows = max(SEGMENT_TASK_ROWS.read(df.sparkSession), 2 * min_rows)
    points = materialise(
        df.select(
            *keys,
            timeline.position.alias("at"),
            F.col(column).cast("double").alias("x"),
        )
    )
    series_stats = points.groupBy(*keys).agg(
        F.count("*").alias("size"), F.avg("x").alias("centre")
    )
    large_series = materialise(series_stats.filter(F.col("size") > max_task_rows))
    large_count = large_series.count()
    if not large_count:
        return _segment_groups_locally(points, keys, keys, min_rows, min_gain)

    with_stats = lookup_join(
        points, large_series, keys, ("at",), "left", table_rows=large_count
    )
    position_timeline = Timeline(timeline.keys, ("at",), F.col("at"), timeline.width)
    split_points = _split_large_segments(
        with_stats.filter(F.col("size").isNotNull()),
        position_timeline,
        max_task_rows,
        min_rows,
        min_gain,
    )
    local_points = split_points.filter(F.col("size") <= max_task_rows).unionByName(
        with_stats.filter(F.col("size").isNull()).drop("centre"),
        allowMissingColumns=True,
    )
    unsplittable_segments = (
        split_points.filter(F.col("size") > max_task_rows)
        .groupBy(*keys, "stretch")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.count("*").alias("rows"),
            F.avg("x").alias("mean"),
        )
        .drop("stretch")
    )
    local_segments = _segment_groups_locally(
        local_points, keys, [*keys, "stretch"], min_rows, min_gain
    )
    return local_segments.unionByName(unsplittable_segments)


def _split_large_segments(
    points: DataFrame,
    timeline: Timeline,
    max_task_rows: int,
    min_rows: int,
    min_gain: float,
) -> DataFrame:
    """Split segments until each fits in one task or cannot be split further.

    Returns each point with its segment ID (``stretch``) and that segment's ``size``. A segment
    covers the range ``(lo, hi]``, where each bound is a ``mark`` struct holding a row number ``n``
    and the running ``sum`` at that row.
    """
    keys = list(timeline.keys)
    points = with_running_totals(
        points, timeline, {"n": F.lit(1), "sum": F.expr("x - centre")}
    )
    points = truncate_lineage(
        points.select(*keys, "at", "x", F.struct("n", "sum").alias("mark"))
    )

    def join_points(segments: DataFrame) -> DataFrame:
        blocks = F.sequence(
            *(truncated_div(F.col(bound), max_task_rows) for bound in ("lo.n", "hi.n"))
        )
        return (
            points.withColumn("block", truncated_div(F.col("mark.n"), max_task_rows))
            .join(segments.withColumn("block", F.explode(blocks)), [*keys, "block"])
            .filter("mark.n > lo.n AND mark.n <= hi.n")
        )

    size = F.expr("hi.n - lo.n")
    left_size = F.expr("mark.n - lo.n")
    cusum = F.expr("mark.sum - lo.sum") - F.expr("hi.sum - lo.sum") * left_size / size
    gain = F.rint(
        cusum * cusum * size / left_size / (size - left_size) * 10**_GAIN_DECIMALS
    )
    initial_bound = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("sum"))

    pending = points.groupBy(*keys).agg(
        initial_bound.alias("lo"), F.max("mark").alias("hi")
    )
    completed = []
    while not pending.isEmpty():
        best_splits = truncate_lineage(
            join_points(pending)
            .filter(left_size.between(min_rows, size - min_rows))
            .groupBy(*keys, "lo", "hi")
            .agg(F.min(F.struct((-gain).alias("loss"), "mark")).alias("cut"))
        )
        should_split = -F.col("cut.loss") > min_gain * 10**_GAIN_DECIMALS
        children = best_splits.filter(should_split).selectExpr(
            *keys, "stack(2, lo, cut.mark, cut.mark, hi) AS (lo, hi)"
        )
        completed += [
            best_splits.filter(~should_split).drop("cut"),
            children.filter(size <= max_task_rows),
        ]
        pending = children.filter(size > max_task_rows)
    return join_points(reduce(DataFrame.unionByName, completed)).select(
        *keys, "at", "x", F.col("lo.n").alias("stretch"), size.alias("size")
    )


def _segment_groups_locally(
    points: DataFrame,
    keys: list[str],
    group_cols: list[str],
    min_rows: int,
    min_gain: float,
) -> DataFrame:
    key_ddl = points.select(*keys).schema.toDDL()
    schema = f"{key_ddl}, first BIGINT, last BIGINT, rows BIGINT, mean DOUBLE"
    partitioned = points.repartition(
        points.sparkSession.sparkContext.defaultParallelism, *group_cols
    )
    return partitioned.groupBy(*group_cols).applyInArrow(
        _make_segmenter(keys, min_rows, min_gain), schema
    )


def _make_segmenter(
    keys: list[str], min_rows: int, min_gain: float
) -> Callable[[pa.Table], pa.Table]:
    """Build the UDF as a closure, which is pickled by value so executors don't need this package."""

    def find_best_split(values: np.ndarray) -> int | None:
        left_sizes = np.arange(min_rows, len(values) - min_rows + 1)
        if not len(left_sizes):
            return None
        cusum = np.cumsum(values - values.mean())[left_sizes - 1]
        gains = (
            cusum**2 * len(values) / left_sizes / (len(values) - left_sizes)
        ).round(_GAIN_DECIMALS)
        return left_sizes[gains.argmax()] if gains.max() > min_gain else None

    def segment_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        positions = table["at"].to_numpy()
        values = table["x"].to_numpy()
        pending, completed = [(0, len(values))], []
        while pending:
            start, end = pending.pop()
            split = find_best_split(values[start:end])
            if split is None:
                completed.append((start, end))
            else:
                pending += [(start + split, end), (start, start + split)]
        starts, ends = np.array(completed).T
        segment_stats = {
            "first": positions[starts],
            "last": positions[ends - 1],
            "rows": ends - starts,
            "mean": np.add.reduceat(values, starts) / (ends - starts),
        }
        return pa.table({key: table[key].take(starts) for key in keys} | segment_stats)

    return segment_group
