"""Cumulative calculations over a key's full history: running totals, maxima and as-of lookups.

Each combines a window within a time slice with the aggregate of all earlier slices. That aggregate
is computed from one pre-aggregated row per slice, so no task processes a key's full history.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.numbers import RUNNING_TOTAL_TYPE, zero_if_null
from tickwarden.operators.timeline import SLICE, Timeline

_PRIOR_SLICES = "_earlier"


def with_running_totals(
    df: DataFrame, timeline: Timeline, values: dict[str, Column]
) -> DataFrame:
    """Add each value's cumulative sum, including the current row. Summing 1 gives row numbers."""
    df = df.withColumns(values)
    dtypes = dict(df.dtypes)

    def add_totals(name: str, local: Column, prior: Column) -> Column:
        if dtypes[name].startswith("decimal"):
            local = local.cast(RUNNING_TOTAL_TYPE)
            prior = prior.cast(RUNNING_TOTAL_TYPE)
        return zero_if_null(local) + zero_if_null(prior)

    return _with_cumulative_aggregates(
        df, timeline, list(values), F.sum, F.sum, add_totals, include_own=True
    )


def with_running_max(
    df: DataFrame,
    timeline: Timeline,
    name: str,
    value: Column,
    include_own: bool = True,
) -> DataFrame:
    """Add the running maximum of ``value``, which is null until the first non-null value."""
    return with_running_maxima(df, timeline, {name: value}, include_own)


def with_running_maxima(
    df: DataFrame,
    timeline: Timeline,
    values: dict[str, Column],
    include_own: bool = True,
) -> DataFrame:
    """Add the running maximum of several values in one pass. See ``with_running_max``."""
    return _with_cumulative_aggregates(
        df.withColumns(values),
        timeline,
        list(values),
        summarise=F.max,
        fold=F.max,
        merge=lambda _, local, prior: F.greatest(local, prior),
        include_own=include_own,
    )


def with_forward_fill(
    df: DataFrame,
    timeline: Timeline,
    name: str,
    value: Column,
    include_own: bool = True,
) -> DataFrame:
    """Add the latest non-null ``value``, with unbounded lookback. On a union, this is an as-of join."""
    sort_key = F.when(F.col(name).isNotNull(), F.struct(*timeline.order))
    return _with_cumulative_aggregates(
        df.withColumn(name, value),
        timeline,
        [name],
        summarise=lambda column: F.max_by(column, sort_key),
        fold=partial(F.last, ignorenulls=True),
        merge=lambda _, local, prior: F.coalesce(local, prior),
        include_own=include_own,
    )


def _with_cumulative_aggregates(
    df: DataFrame,
    timeline: Timeline,
    columns: list[str],
    summarise: Callable[[str], Column],
    fold: Callable[[str], Column],
    merge: Callable[[str, Column, Column], Column],
    include_own: bool,
) -> DataFrame:
    """Replace each of ``columns`` with its cumulative aggregate.

    ``summarise`` aggregates each slice, ``fold`` is the window function applied both within a slice
    and across the summaries of earlier slices, and ``merge`` combines those two results.
    """
    df = timeline.sliced(df)
    prior_slices_window = (
        Window.partitionBy(*timeline.keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggregates = F.struct(
        *(fold(name).over(prior_slices_window).alias(name) for name in columns)
    )
    prior_df = (
        df.groupBy(*timeline.groups)
        .agg(*(summarise(name).alias(name) for name in columns))
        .select(*timeline.groups, prior_aggregates.alias(_PRIOR_SLICES))
    )
    running_window = timeline.within_slice.rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    return (
        df.withColumns({name: fold(name).over(running_window) for name in columns})
        .join(prior_df, timeline.groups, "left")
        .withColumns(
            {
                name: merge(name, F.col(name), F.col(_PRIOR_SLICES)[name])
                for name in columns
            }
        )
        .drop(SLICE, _PRIOR_SLICES)
    )
