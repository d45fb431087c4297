"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Uses an aggregate rather than a ranking window, so hot keys are partially aggregated before
    the shuffle and the same plan works on a streaming DataFrame.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(F.struct(*order_by, *other_cols)).alias("_newest")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_newest.*")
