"""Window calculations over a bounded time range around each row.

These require one shuffle and, unlike a sliding window frame, their per-row cost does not grow
with the number of rows in the range.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwarden.functions.numbers import floor_to_multiple, zero_if_null
from tickwarden.operators.running import with_forward_fill
from tickwarden.operators.timeline import SLICE, Timeline

_POSITION = "_position"


def with_bounded_windows(
    df: DataFrame,
    timeline: Timeline,
    *steps: dict[str, Column],
    behind: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns, partitioned by ``timeline.groups``, with bounded lookback and lookahead.

    Rows near a slice boundary are replicated into the adjacent slice, so each row's partition
    covers at least ``behind`` before it and ``ahead`` after it. It may cover more, which must not
    affect the column values. Each of the ``steps`` may reference columns added by earlier steps.
    """
    slice_width = max(timeline.width, 2 * (behind + ahead))
    position = timeline.position
    target_slices = F.sequence(
        floor_to_multiple(position - ahead, slice_width),
        floor_to_multiple(position + behind, slice_width),
        F.lit(slice_width),
    )
    df = df.withColumn(_POSITION, position).withColumn(SLICE, F.explode(target_slices))
    for columns in steps:
        df = df.withColumns(columns)
    return df.filter(F.col(SLICE) == floor_to_multiple(position, slice_width)).drop(
        SLICE, _POSITION
    )


def neighbour(timeline: Timeline, value: Column, offset: int, reach: int) -> Column:
    """Return ``value`` from the row at ``offset``, or null if it is more than ``reach`` away in time.

    For use with ``with_bounded_windows``.
    """
    window = timeline.within_slice
    distance = F.abs(F.lead(timeline.position, offset).over(window) - timeline.position)
    return F.when(distance <= reach, F.lead(value, offset).over(window))


def with_lag(
    df: DataFrame, timeline: Timeline, name: str, value: Column, reach: int
) -> DataFrame:
    """Add the previous row's ``value``, or null if that row is more than ``reach`` older."""
    if timeline.is_crowded:
        # Replicating boundary rows needs slices at least ``reach`` wide, too wide for skewed data.
        row = F.struct(timeline.position.alias("position"), value.alias("value"))
        is_in_range = timeline.position - F.col(name)["position"] <= reach
        filled_df = with_forward_fill(df, timeline, name, row, include_own=False)
        return filled_df.withColumn(name, F.when(is_in_range, F.col(name)["value"]))
    previous_value = neighbour(timeline, value, -1, reach)
    return with_bounded_windows(
        df, timeline, {name: previous_value}, behind=max(reach, 0)
    )


def trailing_sum(timeline: Timeline, value: Column, span: int) -> Column:
    """Sum ``value`` over ``(time - span, time]``, for use with ``with_bounded_windows``.

    Computed as the difference of two running totals, so use integers to avoid rounding errors.
    """
    window = Window.partitionBy(*timeline.groups).orderBy(_POSITION)

    def running_total(frame_end: int) -> Column:
        return F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, frame_end)
        )

    return zero_if_null(running_total(0)) - zero_if_null(running_total(-span))


def with_trailing_partial_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: int,
    aggregates: Mapping[str, tuple[Callable[[Column], Column], str]],
    include_own_time: bool = True,
) -> DataFrame:
    """Add partial results of non-invertible aggregates over the ``span`` ending at each row's time.

    Time is split into buckets of length ``span``, so every trailing window is a suffix of one bucket
    plus a prefix of the next (van Herk 1992; Gil and Werman 1993). Both are running aggregates. They
    are added as the structs ``older`` and ``newer``, with one field per
    ``name: (function, column)`` entry, for the caller to combine.
    """
    position = F.unix_micros(time_col)
    is_original = F.col("_own")
    has_value = F.expr(
        " OR ".join(f"{column} IS NOT NULL" for _, column in aggregates.values())
    )
    is_original_flags = F.when(has_value, F.lit([True, False])).otherwise(F.lit([True]))
    bucketed_df = df.withColumn("_own", F.explode(is_original_flags)).withColumns(
        {
            "_cell": floor_to_multiple(position, span)
            + F.when(is_original, 0).otherwise(span),
            "_offset": F.pmod(position, F.lit(span)),
        }
    )
    bucket_window = Window.partitionBy("_cell", *keys)
    prefix_window = bucket_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0 if include_own_time else -1
    )
    suffix_window = bucket_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def build_partial_aggregates(condition: Column, window: WindowSpec) -> Column:
        return F.struct(
            *(
                agg_fn(F.when(condition, F.col(column))).over(window).alias(name)
                for name, (agg_fn, column) in aggregates.items()
            )
        )

    return (
        bucketed_df.withColumn(
            "older", build_partial_aggregates(~is_original, suffix_window)
        )
        .filter(is_original)
        .withColumn("newer", build_partial_aggregates(F.lit(True), prefix_window))
        .drop("_own", "_cell", "_offset")
    )
