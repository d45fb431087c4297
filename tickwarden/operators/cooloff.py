"""Per-key throttling: an event fires only once the cool-off since the last *firing* has elapsed.

Whether an event fires depends on all earlier firings, so neither ``lag`` nor a session window can
express it. It can still be computed exactly in parallel, because earlier history affects a time
slice in only one way: it determines which of the slice's leading events fires first.

1. For each slice, compute the last firing time that results from each candidate first firing.
2. Scan these small summaries in order per key to find the last firing before each slice.
3. Select the firings within each slice independently.

A key's events within a slice are collected into an array, so deduplicate by timestamp first if
many events can share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.arrays import count_less_than, scan_with_prior_state
from tickwarden.functions.numbers import truncated_div
from tickwarden.functions.time import instant
from tickwarden.operators.timeline import SLICE, Timeline
from tickwarden.sources.scratch import materialise

_NEVER_FIRED = -(2**62)


def apply_cooloff(
    events: DataFrame,
    timeline: Timeline,
    cooloff: Column | int,
    holds_since: Column | None = None,
    last_fired: DataFrame | None = None,
) -> DataFrame:
    """Return the events that fire. For equal key and timestamp, only the first in order can fire.

    ``cooloff`` may vary by key. If it also changes over time, ``holds_since`` must give the
    timeline position of its latest change. ``last_fired`` resumes from a previous run: it holds the
    key columns and the time column, with one firing time per key that precedes all of ``events``.
    """
    keys, (time_col, *tiebreakers) = list(timeline.keys), timeline.order
    other_cols = [
        name for name in events.columns if name not in (*keys, time_col, *tiebreakers)
    ]
    sliced_df = timeline.sliced(events)
    if holds_since is not None:
        sliced_df = sliced_df.withColumn(SLICE, F.greatest(SLICE, holds_since))
    event = F.struct(timeline.position.alias("_at"), *tiebreakers, *other_cols)
    # Avoid ``_events._at``: Catalyst treats it as cheap and would re-evaluate it at each search step.
    times = F.transform("_events", lambda event: event["_at"])
    # A previous run may have fired inside a slice, at any time up to the slice's first event.
    history_end = F.col(SLICE) if last_fired is None else F.col("_times")[0]
    slices = materialise(
        _collect_slice_events(sliced_df, timeline, event, cooloff)
        .withColumn("_times", times)
        .withColumn("_outcomes", _outcomes(timeline.width, history_end))
        .drop("_times")
    )

    summaries = slices.groupBy(*keys).agg(_chain().alias("_chain"))
    initial_firing = F.lit(_NEVER_FIRED)
    if last_fired is not None:
        seeds = last_fired.select(*keys, timeline.position.alias("_seed"))
        summaries = summaries.join(seeds, keys, "left")
        initial_firing = F.coalesce("_seed", initial_firing)
    prior_firings = summaries.select(
        *keys,
        F.inline(
            scan_with_prior_state(
                F.col("_chain"), _firing_state(initial_firing, 0), _advance_firing_state
            )
        ),
    ).select(*keys, f"item.{SLICE}", F.col("state.last").alias("_fired"))

    return (
        slices.join(prior_firings, timeline.groups, "left")
        .select(*keys, F.inline(_slice_firings()))
        .withColumn(time_col, instant(F.col("_at")))
        .select(*events.columns)
    )


def count_firings(
    events: DataFrame, timeline: Timeline, cooloff: Column | int
) -> DataFrame:
    """Count ``events`` and ``firings`` per key, using only the slice summaries."""
    final_state = F.aggregate(
        _chain(), _firing_state(F.lit(_NEVER_FIRED), 0), _advance_firing_state
    )
    return (
        _collect_slice_events(
            timeline.sliced(events), timeline, timeline.position, cooloff
        )
        .withColumnRenamed("_events", "_times")
        .withColumn("_outcomes", _outcomes(timeline.width, F.col(SLICE)))
        .groupBy(*timeline.keys)
        .agg(
            F.sum(F.size("_times")).alias("events"),
            final_state["firings"].alias("firings"),
        )
    )


def _collect_slice_events(
    sliced_df: DataFrame, timeline: Timeline, event: Column, cooloff: Column | int
) -> DataFrame:
    """Collect events into one sorted array per key and slice.

    The cool-off is clamped to at least 1, so each timestamp fires at most once.
    """
    return sliced_df.groupBy(*timeline.groups).agg(
        F.sort_array(F.collect_list(event)).alias("_events"),
        F.greatest(F.max(F.lit(cooloff).cast("long")), F.lit(1)).alias("_cooloff"),
    )


def _firing_state(last_firing: Column, num_firings: Column | int) -> Column:
    return F.struct(
        last_firing.alias("last"), F.lit(num_firings).cast("long").alias("firings")
    )


def _outcomes(slice_width: int, history_end: Column) -> Column:
    """Compute the slice's final state (``tally``) for each candidate first firing (``opens``)."""
    times = F.col("_times")
    cooloff = F.col("_cooloff")

    def advance_to_next_firing(tally: Column, _: Column) -> Column:
        cooloff_end = tally["last"] + cooloff
        next_state = _firing_state(
            F.get(times, count_less_than(times, cooloff_end)), tally["firings"] + 1
        )
        return F.when(cooloff_end <= F.element_at(times, -1), next_state).otherwise(
            tally
        )

    def compute_outcome(first_firing: Column) -> Column:
        max_steps = F.least(
            F.size(times), truncated_div(F.lit(slice_width), cooloff)
        ).cast("int")
        tally = F.aggregate(
            F.array_repeat(F.lit(0), max_steps),
            _firing_state(first_firing, 1),
            advance_to_next_firing,
        )
        return F.struct(first_firing.alias("opens"), tally.alias("tally"))

    max_suppressed_events = count_less_than(times, history_end + cooloff)
    return F.transform(F.slice(times, 1, max_suppressed_events + 1), compute_outcome)


def _chain() -> Column:
    return F.sort_array(F.collect_list(F.struct(SLICE, "_cooloff", "_outcomes")))


def _advance_firing_state(tally: Column, summary: Column) -> Column:
    """Update a key's firing state with one slice's summary."""
    cooloff_end = tally["last"] + summary["_cooloff"]
    eligible_outcomes = F.filter(
        summary["_outcomes"], lambda outcome: outcome["opens"] >= cooloff_end
    )
    slice_state = F.coalesce(
        F.get(eligible_outcomes, 0)["tally"], _firing_state(tally["last"], 0)
    )
    return _firing_state(slice_state["last"], tally["firings"] + slice_state["firings"])


def _slice_firings() -> Column:
    def append_if_eligible(firings: Column, event: Column) -> Column:
        last_firing = F.coalesce(F.try_element_at(firings, F.lit(-1))["_at"], "_fired")
        is_eligible = event["_at"] >= last_firing + F.col("_cooloff")
        return F.when(is_eligible, F.concat(firings, F.array(event))).otherwise(firings)

    return F.aggregate("_events", F.slice("_events", 1, 0), append_if_eligible)
