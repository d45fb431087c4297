"""Joins from a large DataFrame to a smaller lookup table that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.session import BROADCAST_ROWS
from tickwarden.sources.scratch import materialise

_ROWS_PER_SALT = 1_000_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, with a broadcast join if it is small, else a salted join.

    The lookup table is materialised and counted unless ``table_rows`` gives an upper bound on its
    size. ``spread_by`` lists the columns of ``df`` hashed for the salt; they must vary within a key.
    """
    if table_rows is None:
        lookup_df = materialise(lookup_df)
        table_rows = lookup_df.count()
    if table_rows <= BROADCAST_ROWS.read(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left or semi join, salting each hot key of ``df`` across several tasks.

    Keys are counted first, and only the lookup rows for hot keys are replicated. The hot key list
    is broadcast, so it is capped to the most frequent keys; all others are joined without salting.
    """
    on = list(on)
    hot_keys = materialise(
        df.groupBy(*on)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), *on)
        .limit(BROADCAST_ROWS.default)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = (
        df.join(F.broadcast(hot_keys), on, "left")
        .withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
        .drop("_salts")
    )
    replicated_df = (
        lookup_df.join(F.broadcast(hot_keys), on, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_salts")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
