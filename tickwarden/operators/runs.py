"""Gaps and islands: find maximal runs of consecutive rows per slice and merge them across slices."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwarden.functions.time import bucket_start, elapsed_micros
from tickwarden.operators.timeline import SLICE, Timeline

RunPredicate = Callable[[Column, Column], Column]
RunAggregates = Mapping[str, Callable[[str], Column]]


def gap_at_most(time_col: str, max_gap: int) -> RunPredicate:
    """Return a predicate that continues a run while consecutive rows are at most ``max_gap`` apart."""
    return (
        lambda previous, current: elapsed_micros(previous[time_col], current[time_col])
        <= max_gap
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], max_gap: int, totals: RunAggregates
) -> DataFrame:
    """Group rows into sessions by ``ts``, returning keys, ``first_ts``, ``last_ts`` and totals.

    A gap longer than ``max_gap`` starts a new session. No such gap fits inside a time bucket of that
    length, so rows are pre-aggregated by bucket and a key's sort cost is independent of its row count.
    """
    buckets = df.groupBy(bucket_start("ts", max_gap), *keys).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *(agg_fn(name).alias(name) for name, agg_fn in totals.items()),
    )
    sessions = collapse_runs(
        buckets,
        Timeline.of_series(buckets, keys, "first_ts"),
        lambda previous, current: elapsed_micros(
            previous["last_ts"], current["first_ts"]
        )
        <= max_gap,
        totals,
        compared=("last_ts",),
    )
    return sessions.select(*keys, "first.first_ts", "last.last_ts", *totals)


def collapse_runs(
    df: DataFrame,
    timeline: Timeline,
    is_same_run: RunPredicate,
    totals: RunAggregates,
    compared: Sequence[str] = (),
    keep: Column | None = None,
    count_copies: bool = True,
) -> DataFrame:
    """Return one row per run with its keys, its ``first`` and ``last`` row, and its ``totals``.

    ``first`` and ``last`` are structs of the order columns and the ``compared`` columns, as are the
    two arguments of ``is_same_run``, which tests whether a row extends the previous row's run.
    ``totals`` maps columns to aggregates that can be reapplied to partial results, such as ``sum``
    and ``max``. If ``count_copies`` is false, rows equal in all order columns contribute only once.
    ``keep`` filters the runs and is applied early, so most rejected runs skip the sort and shuffle.
    """
    previous_row = F.col("_before")
    current_row = F.col("first")
    next_row = F.col("_after")
    slice_window = timeline.within_slice
    row_struct = F.struct(*timeline.order, *compared).alias("first")
    annotated_df = (
        timeline.sliced(df)
        .select(*timeline.groups, *timeline.order, *totals, row_struct)
        .withColumns(
            {
                "_before": F.lag(current_row).over(slice_window),
                "_after": F.lead(current_row).over(slice_window),
            }
        )
        .withColumns(
            {"last": current_row, "_at_cut": previous_row.isNull() | next_row.isNull()}
        )
    )
    if not count_copies:
        is_duplicate = F.expr(
            " AND ".join(f"_before.{name} <=> {name}" for name in timeline.order)
        )
        annotated_df = annotated_df.withColumns(
            {name: F.when(~is_duplicate, F.col(name)) for name in totals}
        )
    if keep is None:
        keep = F.lit(True)
    else:
        may_merge = (
            F.col("_at_cut")
            | is_same_run(previous_row, current_row)
            | is_same_run(current_row, next_row)
        )
        annotated_df = annotated_df.filter(may_merge | keep)
    partial_runs = _merge_partial_runs(
        annotated_df,
        timeline.groups,
        slice_window,
        is_same_run(previous_row, current_row),
        {**totals, "_at_cut": F.max},
    )

    # Only a slice's first and last partial runs can cross its boundaries. They share one window
    # partition per key (null ``_lane``); all other runs are complete and stay partitioned by slice.
    merge_keys = ["_lane", *timeline.keys]
    merge_window = Window.partitionBy(*merge_keys).orderBy(SLICE, "first")
    candidate_runs = (
        partial_runs.filter(F.col("_at_cut") | keep)
        .withColumn("_lane", F.when(~F.col("_at_cut"), F.col(SLICE)))
        .withColumns(
            {
                "_before": F.lag("last").over(merge_window),
                "_after_cut": F.lag(SLICE).over(merge_window) != F.col(SLICE),
            }
        )
    )
    merged_runs = _merge_partial_runs(
        candidate_runs,
        merge_keys,
        merge_window,
        F.col("_after_cut") & is_same_run(previous_row, current_row),
        totals,
    )
    return merged_runs.filter(keep).drop("_lane")


def _merge_partial_runs(
    partial_runs: DataFrame,
    group_cols: Sequence[str],
    window: WindowSpec,
    extends_previous: Column,
    totals: RunAggregates,
) -> DataFrame:
    run_id = F.sum(F.when(extends_previous, 0).otherwise(1)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partial_runs.withColumn("_run", run_id)
        .groupBy(*group_cols, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(agg_fn(name).alias(name) for name, agg_fn in totals.items()),
        )
        .drop("_run")
    )
