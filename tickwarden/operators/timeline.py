"""Per-key row ordering, partitioned into slices that can be processed in parallel.

A window partitioned only by market is skewed: one task gets the busiest market's full history.
The ordered operators partition by market *and slice* instead, and share only per-slice summaries
or a few boundary rows between slices. Slice width never affects results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwarden.functions.arrays import count_less_than
from tickwarden.functions.numbers import floor_to_multiple
from tickwarden.functions.time import SECOND
from tickwarden.operators.lookup import lookup_join
from tickwarden.session import SERIES_SLICE_SECONDS, SLICE_ROWS, TICK_SLICE_SECONDS
from tickwarden.sources.scratch import materialise

SLICE = "_slice"

_MIN_SLICE_WIDTH = SECOND // 10
_UNBOUNDED_WIDTH = 2**62

# Split points are sampled at random, so oversample them to keep the largest slice small.
# They are embedded in the plan as a literal, so their number is capped; past it, slices grow evenly.
_CUTS_PER_SLICE = 4
_MAX_CUTS = 50_000


@dataclass(frozen=True, eq=False)
class Timeline:
    """A specification for partitioning rows by ``keys`` and slice, and sorting them by ``order``.

    ``position`` is the first order column as an integer, and ``width`` is the slice length in the
    same units. ``is_crowded`` is true if the width was reduced to handle dense data. When that is
    not enough, ``cuts`` holds a sorted array of extra split points, each the inclusive upper bound
    of a slice. Keys must not be null.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    position: Column
    width: int
    is_crowded: bool = False
    cuts: Column | None = None

    @classmethod
    def of_ticks(
        cls, df: DataFrame, keys: Sequence[str], time_col: str, *tiebreakers: str
    ) -> Timeline:
        """Build a timeline for quotes, trades or frames, measuring their rate as it is unbounded."""
        spark = df.sparkSession
        width = TICK_SLICE_SECONDS.read(spark) * SECOND
        base = cls(
            tuple(keys), (time_col, *tiebreakers), F.unix_micros(time_col), width
        )
        slice_sizes = base.sliced(df).groupBy(*base.groups).count()
        split_factor = math.ceil(
            (slice_sizes.agg(F.max("count")).first()[0] or 1) / SLICE_ROWS.read(spark)
        )
        if split_factor == 1:
            return base

        # A burst or a stuck clock can leave even a narrow slice oversized.
        narrowed = replace(
            base, width=max(width // split_factor, _MIN_SLICE_WIDTH), is_crowded=True
        )
        sliced = narrowed.sliced(df)
        slice_sizes = sliced.groupBy(*narrowed.groups).count()
        oversized = materialise(
            slice_sizes.filter(F.col("count") > 2 * SLICE_ROWS.read(spark))
        )
        slice_count, row_count = oversized.agg(F.count("*"), F.sum("count")).first()
        if not slice_count:
            return narrowed
        skewed_rows = lookup_join(
            sliced, oversized, narrowed.groups, narrowed.order, "left_semi", slice_count
        )
        return narrowed._cut_among(skewed_rows, row_count)

    @classmethod
    def of_series(
        cls, df: DataFrame, keys: Sequence[str], time_col: str, *tiebreakers: str
    ) -> Timeline:
        """Build a timeline for features, alerts or other series with about one row per minute."""
        width = SERIES_SLICE_SECONDS.read(df.sparkSession) * SECOND
        return cls(
            tuple(keys), (time_col, *tiebreakers), F.unix_micros(time_col), width
        )

    @classmethod
    def of_counter(
        cls, df: DataFrame, keys: Sequence[str], counter_col: str
    ) -> Timeline:
        """Build a timeline for an arrival counter.

        The counter has no natural scale and may have gaps, so it is sliced by row count.
        """
        base = cls(tuple(keys), (counter_col,), F.col(counter_col), _UNBOUNDED_WIDTH)
        row_count = df.count()
        slice_rows = SLICE_ROWS.read(df.sparkSession)
        return base._cut_among(df, row_count) if row_count > slice_rows else base

    @property
    def groups(self) -> list[str]:
        return [SLICE, *self.keys]

    @property
    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    @property
    def up_to_own_row(self) -> WindowSpec:
        return self.within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column. Without ``cuts``, the ID is the slice's start position."""
        slice_id = floor_to_multiple(self.position, self.width)
        if self.cuts is not None:
            slice_id += count_less_than(self.cuts, self._place())
        return df.withColumn(SLICE, slice_id)

    def _place(self) -> Column:
        return F.struct(self.position.alias("position"), *self.order[1:])

    def _cut_among(self, df: DataFrame, row_count: int) -> Timeline:
        """Add split points by hash-sampling the full sort key of ``df``."""
        stride = max(
            SLICE_ROWS.read(df.sparkSession) // _CUTS_PER_SLICE,
            row_count // _MAX_CUTS + 1,
        )
        sort_keys = df.select(self._place().alias("place"))
        sampled = sort_keys.filter(F.pmod(F.xxhash64("place"), F.lit(stride)) == 0)
        cuts = sampled.agg(F.sort_array(F.collect_set("place")).alias("cuts"))
        cuts_json = cuts.select(F.to_json("cuts")).first()[0]
        if cuts_json == "[]":
            return self
        return replace(
            self, cuts=F.from_json(F.lit(cuts_json), cuts.schema["cuts"].dataType)
        )
