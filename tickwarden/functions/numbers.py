"""Arithmetic helpers. Downstream results depend on their exact rounding and null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "DECIMAL(28,10)"
TOTAL_TYPE = "DECIMAL(38,10)"

# One digit less precision than TOTAL_TYPE, so adding or subtracting two values keeps a scale of 10.
RUNNING_TOTAL_TYPE = "DECIMAL(37,10)"

_SHORT_DECIMAL_SCALE = 1e10
_DIVISION_ERROR = 1e-15


def truncated_div(value: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Return ``scale * numerator / denominator`` as a double; null for a null or zero denominator.

    Floating-point division can put 0.07 / 0.1 one ULP above 0.7, triggering a rule with threshold
    0.7. The result is therefore rounded to 10 decimals if the difference is within rounding error.
    """
    quotient = (
        F.try_divide(numerator.cast("double"), denominator.cast("double")) * scale
    )
    rounded = F.rint(quotient * _SHORT_DECIMAL_SCALE) / _SHORT_DECIMAL_SCALE
    within_tolerance = F.abs(quotient - rounded) <= F.abs(quotient) * _DIVISION_ERROR
    return F.when(within_tolerance, rounded).otherwise(quotient)


def percent_change(value: Column, previous: Column) -> Column:
    """Return the absolute percent change from ``previous``; null if it is null or zero."""
    return F.abs(F.try_divide(value - previous, previous)) * 100


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
