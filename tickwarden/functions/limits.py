"""Comparison operators for alert rules, and the standard metric limits used in reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwarden.functions.numbers import percent_change
from tickwarden.functions.time import MILLISECOND

# Maps each rule operator to a predicate on a metric's value, its previous value and a threshold.
COMPARISONS: dict[str, Callable[[Column, Column, Column], Column]] = {
    ">": lambda value, previous, threshold: value > threshold,
    ">=": lambda value, previous, threshold: value >= threshold,
    "<": lambda value, previous, threshold: value < threshold,
    "<=": lambda value, previous, threshold: value <= threshold,
    "abs>": lambda value, previous, threshold: F.abs(value) > threshold,
    "pct_change>": lambda value, previous, threshold: percent_change(value, previous)
    > threshold,
}


@dataclass(frozen=True)
class MetricLimit:
    """A fixed threshold on one metric of a feature row."""

    metric: str
    op: str
    threshold: float

    def breached(self) -> Column:
        condition = COMPARISONS[self.op](
            F.col(self.metric), F.lit(None), F.lit(self.threshold)
        )
        return condition.eqNullSafe(True)


STALE_AFTER_MS = 5_000
STALE_AFTER = STALE_AFTER_MS * MILLISECOND

# These five limits match the thresholds in the standard rule file.
WIDE_SPREAD_LIMIT = MetricLimit("spread_bps", ">", 25)
THIN_BID_LIMIT = MetricLimit("depth_10bps_bid", "<", 5)
THIN_ASK_LIMIT = MetricLimit("depth_10bps_ask", "<", 5)
IMBALANCE_LIMIT = MetricLimit("imbalance", "abs>", 0.7)
STALENESS_LIMIT = MetricLimit("freshness_ms", ">", STALE_AFTER_MS)

LIQUIDITY_LIMITS = (WIDE_SPREAD_LIMIT, THIN_BID_LIMIT, THIN_ASK_LIMIT)
STANDARD_LIMITS = (*LIQUIDITY_LIMITS, IMBALANCE_LIMIT, STALENESS_LIMIT)


def breaches_any(limits: tuple[MetricLimit, ...]) -> Column:
    return reduce(or_, (limit.breached() for limit in limits))


def is_critical() -> Column:
    """Check for critical severity, ignoring case because severity is free text."""
    return F.lower("severity") == "critical"
