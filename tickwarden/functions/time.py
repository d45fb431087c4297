"""Time arithmetic on epoch microseconds, independent of the session's time zone.

Throughout the library, a duration is an ``int`` of microseconds (``5 * MINUTE``), and a timestamp
passed as an argument is an ``int`` of microseconds since the epoch (see ``epoch_micros``).
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.numbers import floor_to_multiple, truncated_div

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class TimeSpan(NamedTuple):
    """The inclusive time range ``[first, last]``, in epoch microseconds."""

    first: int
    last: int

    @property
    def is_empty(self) -> bool:
        return self.last < self.first


def time_span(df: DataFrame, time_col: str) -> TimeSpan:
    """Return the min and max of ``time_col``, or an empty span if ``df`` has no rows."""
    first, last = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return TimeSpan(0, -1) if first is None else TimeSpan(first, last)


def time_spans(df: DataFrame, time_col: str) -> list[TimeSpan]:
    """Return sorted spans covering every ``time_col`` value, skipping days with no data."""
    micros = F.unix_micros(time_col)
    daily_bounds = df.groupBy(floor_to_multiple(micros, DAY)).agg(
        F.min(micros), F.max(micros)
    )
    spans: list[TimeSpan] = []
    for day, first, last in sorted(daily_bounds.collect()):
        is_consecutive = spans and spans[-1].last >= day - DAY
        spans.append(TimeSpan(spans.pop().first if is_consecutive else first, last))
    return spans


def now_micros() -> int:
    return epoch_micros(datetime.now(UTC))


def epoch_micros(moment: datetime | str) -> int:
    """Convert a datetime or ISO 8601 string to epoch microseconds. Naive values are read as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    return (moment - _EPOCH) // timedelta(microseconds=1)


def align_down(moment: int, step: int) -> int:
    return moment - moment % step


def align_up(moment: int, step: int) -> int:
    return moment + -moment % step


def instant(micros: Column | int) -> Column:
    """Convert epoch microseconds to a timestamp column."""
    return F.timestamp_micros(F.lit(micros))


def bucket_start(time_col: Column | str, width: int) -> Column:
    """Return the start of the clock-aligned UTC bucket containing ``time_col``."""
    return instant(floor_to_multiple(F.unix_micros(time_col), width))


def ceil_to_boundary(time_col: Column | str, width: int) -> Column:
    """Return the first bucket boundary at or after ``time_col``."""
    return instant(floor_to_multiple(F.unix_micros(time_col) + (width - 1), width))


def is_on_boundary(time_col: Column | str, width: int) -> Column:
    return F.unix_micros(time_col) % width == 0


def utc_date(time_col: Column | str) -> Column:
    days = truncated_div(floor_to_multiple(F.unix_micros(time_col), DAY), DAY)
    return F.date_from_unix_date(days.cast("int"))


def add_micros(time_col: Column | str, delta: Column | int) -> Column:
    return instant(F.unix_micros(time_col) + delta)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def truncated_millis(duration: Column) -> Column:
    return truncated_div(duration, MILLISECOND)


def rounded_millis(duration: Column) -> Column:
    """Convert a duration to whole milliseconds, rounding half up."""
    return truncated_millis(floor_to_multiple(duration + MILLISECOND // 2, MILLISECOND))
