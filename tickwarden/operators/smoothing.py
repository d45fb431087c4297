"""Exponential smoothing of irregularly spaced time series over each key's full history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.arrays import scan_with_prior_state
from tickwarden.operators.timeline import SLICE, Timeline

# Cap the slice width so the decay factor across a slice cannot underflow a double.
_MAX_HALF_LIVES_PER_SLICE = 200

_SLICE_END_TYPE = "STRUCT<time: BIGINT, level: DOUBLE>"


def with_ewma(
    df: DataFrame, timeline: Timeline, output_col: str, input_col: str, half_life: int
) -> DataFrame:
    """Add the EWMA ``s = w * previous s + (1 - w) * x``, where ``w`` halves every ``half_life``.

    The difference ``s - x`` is the sum of all earlier changes in ``x``, each decayed by its age.
    Within a slice this is a running sum. Earlier slices contribute one more decaying term, based
    on the previous slice's final level. Those levels come from a scan over one summary row per
    slice.
    """
    timeline = replace(
        timeline, width=min(timeline.width, half_life * _MAX_HALF_LIVES_PER_SLICE)
    )
    window = timeline.within_slice
    running_window = timeline.up_to_own_row
    time, value = timeline.position, F.col(input_col)
    slice_end = F.col(SLICE) + timeline.width

    def decay(age: Column) -> Column:
        return F.pow(F.lit(0.5), age / half_life)

    def carry_over(state: Column, first_value: Column, position: Column) -> Column:
        return F.coalesce(
            (state["level"] - first_value) * decay(position - state["time"]), F.lit(0.0)
        )

    decayed_delta = (F.lag(value).over(window) - value) * decay(
        slice_end - F.lag(time).over(window)
    )
    local_ewma = (
        timeline.sliced(df)
        .withColumns(
            {"_step": decayed_delta, "_opening": F.first(value).over(running_window)}
        )
        .withColumn(
            "_gap", F.sum("_step").over(running_window) / decay(slice_end - time)
        )
        .withColumn(output_col, value + F.coalesce("_gap", F.lit(0.0)))
    )

    def update_state(state: Column, summary: Column) -> Column:
        level = summary["level"] + carry_over(
            state, summary["opening"], summary["time"]
        )
        return F.struct(summary["time"], level).cast(_SLICE_END_TYPE)

    summaries = local_ewma.groupBy(*timeline.groups).agg(
        F.max(time).alias("time"),
        F.max_by(output_col, time).alias("level"),
        F.max("_opening").alias("opening"),
    )
    sorted_summaries = F.sort_array(
        F.collect_list(F.struct(SLICE, "time", "level", "opening"))
    )
    prior_states = (
        summaries.groupBy(*timeline.keys)
        .agg(sorted_summaries.alias("_chain"))
        .select(
            *timeline.keys,
            F.inline(
                scan_with_prior_state(
                    F.col("_chain"), F.lit(None).cast(_SLICE_END_TYPE), update_state
                )
            ),
        )
        .select(f"item.{SLICE}", *timeline.keys, F.col("state").alias("_past"))
    )
    return (
        local_ewma.join(prior_states, timeline.groups, "left")
        .withColumn(
            output_col,
            F.col(output_col) + carry_over(F.col("_past"), F.col("_opening"), time),
        )
        .select(*df.columns, output_col)
    )
