"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(F.col("doc_id"), F.xxhash64(sanitized_text()).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body's lambdas use it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def evaluate_once(*columns: Column) -> Column:
    """Project named columns so that downstream filters and explodes do not re-evaluate them."""
    return F.inline(F.array(F.struct(*columns)))
