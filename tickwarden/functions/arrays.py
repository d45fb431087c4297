"""Binary search and prefix scans over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_less_than(items: Column, bound: Column) -> Column:
    """Count the items less than ``bound`` in a sorted, non-empty array using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.try_element_at(items, candidate) < bound, candidate).otherwise(
            count
        )

    highest_bit = F.ceil(F.log2(F.size(items))).cast("int")
    return F.aggregate(
        F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step
    )


def scan_with_prior_state(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of a non-empty array as ``(item, state)`` pairs.

    Appending to an array copies it, so the scan runs in two levels over about ``sqrt(n)`` blocks.
    """
    block_size = F.ceil(F.sqrt(F.size(items))).cast("int")
    block_starts = F.sequence(F.lit(1), F.size(items), block_size)
    blocks = F.transform(block_starts, lambda start: F.slice(items, start, block_size))
    block_states = _scan(
        blocks, initial, lambda state, block: F.aggregate(block, state, step)
    )
    return F.flatten(
        F.transform(
            block_states, lambda block: _scan(block["item"], block["state"], step)
        )
    )


def _scan(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    states = F.aggregate(
        items,
        F.array(initial),
        lambda acc, item: F.concat(acc, F.array(step(F.element_at(acc, -1), item))),
    )
    return F.zip_with(
        items,
        F.slice(states, 1, F.size(items)),
        lambda item, state: F.struct(item.alias("item"), state.alias("state")),
    )
