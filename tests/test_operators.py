"""Test the generic operators against brute-force references on skewed data with one hot key."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import from_records, records
from tickwarden.functions.arrays import scan_with_prior_state
from tickwarden.functions.time import SECOND, instant
from tickwarden.operators.components import connected_components
from tickwarden.operators.cooloff import apply_cooloff, count_firings
from tickwarden.operators.copies import collapse_duplicates
from tickwarden.operators.grid import generate_time_grid, explode_spans
from tickwarden.operators.lookup import salted_join
from tickwarden.operators.nearby import (
    neighbour,
    trailing_sum,
    with_bounded_windows,
    with_trailing_partial_aggregates,
)
from tickwarden.operators.running import (
    with_forward_fill,
    with_running_max,
    with_running_totals,
)
from tickwarden.operators.runs import collapse_runs
from tickwarden.operators.segmentation import find_segments
from tickwarden.operators.smoothing import with_ewma
from tickwarden.operators.timeline import Timeline
from tickwarden.session import SEGMENT_TASK_ROWS, SLICE_ROWS, temporary_settings


def _generate_series() -> dict[str, list[dict]]:
    """Generate time-ordered rows per key, including pre-epoch timestamps and null values."""
    rng = Random(5)
    times_by_key = {
        "hot": range(-150, 150),
        "sparse": sorted(rng.sample(range(-400, 400), 25)),
        "bursty": sorted(rng.sample([*range(40), *range(300, 350)], 60)),
        "lone": [7],
    }
    return {
        key: [
            {"key": key, "t": t, "x": rng.choice([None, 1, 1, 1, 2, 9, -4])}
            for t in times
        ]
        for key, times in times_by_key.items()
    }


SERIES = _generate_series()


@pytest.fixture(scope="module")
def rows(spark):
    all_rows = [row for series in SERIES.values() for row in series]
    return from_records(spark, all_rows).withColumn("ts", instant(F.col("t")))


@pytest.fixture(params=[1, 13, 10_000], ids="slices of {}".format)
def timeline(request, spark):
    return Timeline(("key",), ("ts",), F.unix_micros("ts"), request.param)


def collect_by_key_and_time(df) -> dict:
    return {(row["key"], row["t"]): row for row in records(df)}


def iter_row_histories():
    for series in SERIES.values():
        for index, row in enumerate(series):
            yield (row["key"], row["t"]), series[: index + 1]


def non_null_values(rows) -> list:
    return [row["x"] for row in rows if row["x"] is not None]


def test_running_aggregates_span_all_slices(rows, timeline):
    x = F.col("x")
    totals = collect_by_key_and_time(with_running_totals(rows, timeline, {"value": x}))
    maxima = collect_by_key_and_time(with_running_max(rows, timeline, "value", x))
    filled = collect_by_key_and_time(
        with_forward_fill(rows, timeline, "value", x, include_own=False)
    )
    for row_key, history in iter_row_histories():
        assert totals[row_key]["value"] == sum(non_null_values(history))
        assert maxima[row_key]["value"] == max(non_null_values(history), default=None)
        assert filled[row_key]["value"] == [None, *non_null_values(history[:-1])][-1]


def test_bounded_windows_cross_slice_boundaries(rows, timeline):
    columns = {
        "before": neighbour(timeline, F.col("t"), -1, reach=5),
        "after": neighbour(timeline, F.col("t"), 1, reach=3),
        "sum": trailing_sum(timeline, F.col("x"), span=5),
    }
    result = collect_by_key_and_time(
        with_bounded_windows(rows, timeline, columns, behind=5, ahead=3)
    )
    for (key, t), history in iter_row_histories():
        times = [row["t"] for row in SERIES[key]]
        assert result[key, t]["before"] == max(
            (u for u in times if t - 5 <= u < t), default=None
        )
        assert result[key, t]["after"] == min(
            (u for u in times if t < u <= t + 3), default=None
        )
        assert result[key, t]["sum"] == sum(
            non_null_values(row for row in history if row["t"] > t - 5)
        )


@pytest.mark.parametrize("include_own_time", [True, False])
def test_trailing_partial_aggregates_cover_window_exactly(rows, include_own_time):
    partials_df = with_trailing_partial_aggregates(
        rows, ("key",), "ts", 20, {"n": (F.count, "t")}, include_own_time
    )
    result = collect_by_key_and_time(partials_df)
    for (key, t), history in iter_row_histories():
        expected = sum(row["t"] >= t - 20 for row in history) - (not include_own_time)
        assert result[key, t]["older"]["n"] + result[key, t]["newer"]["n"] == expected


@pytest.mark.parametrize("shortest", [1, 3])
def test_runs_are_merged_across_slices(rows, timeline, shortest):
    runs_df = collapse_runs(
        rows.withColumn("n", F.lit(1)),
        timeline,
        lambda prev, curr: prev["x"].eqNullSafe(curr["x"]),
        totals={"n": F.sum, "t": F.min},
        compared=("x",),
        keep=F.col("n") >= shortest,
    )
    expected = [
        (key, run[0]["t"], len(run))
        for key, series in sorted(SERIES.items())
        for run in (list(group) for _, group in groupby(series, lambda row: row["x"]))
        if len(run) >= shortest
    ]
    assert [
        (run["key"], run["t"], run["n"]) for run in records(runs_df, "key", "t")
    ] == expected


def reference_firings(cooloff_at, initial_last_fired=()) -> set:
    last_fired = defaultdict(lambda: -(10**9), initial_last_fired)
    firings = set()
    for (key, t), _ in iter_row_histories():
        if t - last_fired[key] >= cooloff_at(t):
            last_fired[key] = t
            firings.add((key, t))
    return firings


@pytest.mark.parametrize("cooloff", [0, 4, 30])
def test_cooloff_matches_sequential_reference(rows, timeline, cooloff):
    expected = reference_firings(lambda _: cooloff)
    assert (
        set(collect_by_key_and_time(apply_cooloff(rows, timeline, cooloff))) == expected
    )
    count_rows = records(count_firings(rows, timeline, cooloff))
    firings_by_key = {row["key"]: row["firings"] for row in count_rows}
    assert firings_by_key == Counter(key for key, _ in expected)


def test_cooloff_supports_varying_duration_and_prior_state(spark, rows, timeline):
    t = F.col("t")
    cooloff = F.when(t < -20, 3).when(t < 31, 17).otherwise(3)
    changed_at = F.when(t >= 31, 31).when(t >= -20, -20)
    last_fired_df = from_records(spark, [{"key": "hot", "t": -151}]).withColumn(
        "ts", instant(t)
    )
    fired_df = apply_cooloff(
        rows, timeline, cooloff, changed_at, last_fired=last_fired_df
    )
    expected = reference_firings(lambda t: 17 if -20 <= t < 31 else 3, {"hot": -151})
    assert set(collect_by_key_and_time(fired_df)) == expected


def test_ewma_matches_recurrence(rows, timeline):
    non_null_df = rows.dropna().withColumn("x", F.col("x").cast("double"))
    result = collect_by_key_and_time(
        with_ewma(non_null_df, timeline, "level", "x", half_life=3)
    )
    for key, series in SERIES.items():
        ewma = prev_t = None
        for row in (row for row in series if row["x"] is not None):
            decay = 0 if ewma is None else 0.5 ** ((row["t"] - prev_t) / 3)
            ewma = decay * (ewma or 0) + (1 - decay) * row["x"]
            prev_t = row["t"]
            assert result[key, row["t"]]["level"] == pytest.approx(ewma, abs=1e-11)


def brute_force_segments(values, start=0) -> list[tuple[int, int]]:
    def cost(segment):
        return ((segment - segment.mean()) ** 2).sum()

    splits = range(5, len(values) - 4)
    gains = [
        round(cost(values) - cost(values[:split]) - cost(values[split:]), 9)
        for split in splits
    ]
    if not gains or max(gains) <= 4:
        return [(start, len(values))]
    split = splits[np.argmax(gains)]
    left = brute_force_segments(values[:split], start)
    return left + brute_force_segments(values[split:], start + split)


@pytest.mark.parametrize("task_rows", [45, 10_000])
def test_single_task_and_distributed_segmentation_match_brute_force(spark, task_rows):
    rng = np.random.default_rng(3)
    series = {
        "steps": np.repeat([0, 3, 1, 1.5, -2], 40) + rng.normal(0, 0.3, 200),
        "flat": np.full(120, 2.5),
        "tied": np.repeat([0.0, 0.7, 0.0], 30),
        "short": np.array([1.0, 9.0]),
    }
    points_df = from_records(
        spark,
        [
            {"key": key, "t": t, "x": x}
            for key in series
            for t, x in enumerate(series[key])
        ],
    )
    timeline = Timeline(("key",), ("t",), F.col("t"), 16)
    with temporary_settings(spark, {SEGMENT_TASK_ROWS.name: str(task_rows)}):
        segments = records(
            find_segments(points_df, timeline, "x", min_rows=5, min_gain=4), "first"
        )
    for key, values in series.items():
        key_segments = [segment for segment in segments if segment["key"] == key]
        assert [
            (segment["first"], segment["rows"]) for segment in key_segments
        ] == brute_force_segments(values)
        for segment in key_segments:
            assert segment["mean"] == pytest.approx(
                values[segment["first"] : segment["last"] + 1].mean()
            )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = range(150)
    star = range(200, 260)
    pair = (300, 301)
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:]), pair]
    nodes_by_component = defaultdict(set)
    edges_df = from_records(spark, [{"a": a, "b": b} for a, b in edges])
    for row in records(connected_components(edges_df)):
        nodes_by_component[row["component"]].add(row["node"])
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(star),
        set(pair),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    keys = ["hot", "hot", "lone"]
    lookup_df = from_records(
        spark, [{"key": key, "n": n} for n, key in enumerate(keys)]
    )
    joined_df = salted_join(rows, lookup_df, ("key",), ("t",), how, rows_per_salt=20)
    assert Counter(joined_df.collect()) == Counter(
        rows.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize(
    ("copies", "crowded", "folds"), [(0, False, False), (500, True, True)]
)
def test_duplicates_are_collapsed_and_restored_losslessly(
    spark, rows, copies, crowded, folds
):
    duplicates_df = rows.filter("key = 'lone'").withColumn(
        "n", F.explode(F.array_repeat(F.lit(0), copies))
    )
    input_df = rows.union(duplicates_df.drop("n"))
    with temporary_settings(spark, {SLICE_ROWS.name: "200"}):
        timeline = Timeline.of_ticks(input_df, ("key",), "ts")
        collapsed = collapse_duplicates(input_df, timeline)
        restored_df = collapsed.unfold(collapsed.rows).select(*rows.columns)
    assert (timeline.is_crowded, collapsed.has_multiples) == (crowded, folds)
    assert collapsed.rows.count() == rows.count()
    assert Counter(restored_df.collect()) == Counter(input_df.collect())


def test_slice_width_shrinks_for_hot_key(spark):
    ticks_df = spark.range(0, 600 * SECOND, SECOND // 10).select(
        F.lit("busy").alias("key"), instant(F.col("id")).alias("ts")
    )
    with temporary_settings(spark, {SLICE_ROWS.name: "100"}):
        timeline = Timeline.of_ticks(ticks_df, ("key",), "ts")
        assert not collapse_duplicates(ticks_df, timeline).has_multiples
    assert timeline.width == 10 * SECOND


@pytest.mark.parametrize("trouble", ["a counter that jumps", "a stuck clock"])
def test_slices_are_split_by_row_count(spark, trouble):
    df = spark.range(20_000).selectExpr(
        "'hot' AS key",
        "timestamp_micros(5) AS ts",
        "if(id < 19999, id, id << 40) AS seq",
        "id",
    )
    with temporary_settings(spark, {SLICE_ROWS.name: "500"}):
        if trouble == "a stuck clock":
            timeline = Timeline.of_ticks(df, ("key",), "ts", "seq")
        else:
            timeline = Timeline.of_counter(df, ("key",), "seq")
    slice_sizes_df = timeline.sliced(df).groupBy(*timeline.groups).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 1_000
    assert (
        with_running_totals(df, timeline, {"no": F.lit(1)})
        .filter("no != id + 1")
        .isEmpty()
    )


@pytest.mark.parametrize("length", [1, 2, 10, 20_000])
def test_scan_pairs_each_element_with_prior_state(spark, length):
    scanned = scan_with_prior_state(
        F.sequence(F.lit(1), "id"), F.lit(0).cast("long"), F.try_add
    )
    (states,) = spark.range(length, length + 1).select(scanned["state"]).first()
    assert states == [n * (n + 1) // 2 for n in range(length)]


def test_time_grids_include_both_endpoints(spark):
    spans_df = from_records(
        spark, [{"key": 1, "a": -4, "b": 6000}, {"key": 2, "a": 3, "b": 2}]
    )
    exploded_df = explode_spans(
        spans_df, ("key",), instant(F.col("a")), instant(F.col("b")), 2, "ts"
    )
    assert sorted(exploded_df.select(F.unix_micros("ts")).collect()) == [
        (t,) for t in range(-4, 6001, 2)
    ]
    grid_df = generate_time_grid(spark, -7, 10, 5)
    assert grid_df.select(F.unix_micros("ts")).collect() == [(-5,), (0,), (5,), (10,)]
