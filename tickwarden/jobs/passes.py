"""Helpers for resuming a job that runs at fixed intervals and logs each completed pass."""

from __future__ import annotations

from tickwarden.functions.time import TimeSpan, align_down, align_up, time_span
from tickwarden.operators.grid import generate_time_grid
from tickwarden.sources.tables import Table


def get_pending_pass_span(pass_log: Table, span: TimeSpan, interval: int) -> TimeSpan:
    """Return the range from the first to the last unlogged multiple of ``interval`` in ``span``."""
    if pass_log.is_empty():
        return TimeSpan(align_up(span.first, interval), align_down(span.last, interval))
    completed = pass_log.read(span.first, span.last + 1)
    return time_span(
        generate_time_grid(pass_log.spark, *span, interval).join(
            completed, "ts", "left_anti"
        ),
        "ts",
    )
