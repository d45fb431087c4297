"""Document fingerprints from closed syncmers (Edgar 2021), in built-in functions only.

A k-mer is ``k`` consecutive symbols. It is a closed syncmer if its first or last s-mer hashes no
higher than any other inside it. That depends on the k-mer alone, so a passage has the same anchors
wherever it stands, and among any ``k - s`` consecutive k-mers there is one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.columns import let, sanitized_text

# An anchor is a long: the k-mer's hash in the high 32 bits, and its offset in the low 31.
_HASH_MASK = -1 << 32
_SIDE_BIT = 1 << 31
_OFFSET_MASK = _SIDE_BIT - 1


@dataclass(frozen=True)
class SyncmerScheme:
    """A regular expression for one symbol, and the lengths of k-mers and s-mers in symbols."""

    symbol: str
    k: int
    s: int

    def __post_init__(self) -> None:
        if not 0 < self.s <= self.k:
            raise ValueError(
                "An s-mer must have at least one symbol, and no more than a k-mer"
            )


# Words outlast rewrapping, and are far fewer than characters. From Thai onwards, where the
# scripts without spaces lie, each character counts as a word.
WORD_SCHEME = SyncmerScheme(r"[!-\u0DFF]+|[^\x00-\x20]", k=8, s=2)
CHARACTER_SCHEME = SyncmerScheme(r"(?s).", k=21, s=5)


def with_fingerprints(
    docs: DataFrame, scheme: SyncmerScheme = WORD_SCHEME
) -> DataFrame:
    """Add ``anchors``, the ``fingerprint`` of the text. Nothing is shuffled."""
    return docs.withColumn("anchors", fingerprint(sanitized_text(), scheme))


def fingerprint(text: Column, scheme: SyncmerScheme = WORD_SCHEME) -> Column:
    """The sorted anchors of a text: each distinct closed syncmer, where it first occurs.

    A text too short to have a syncmer is its own only anchor; null counts as empty.
    """
    width = scheme.k - scheme.s + 1

    def syncmers(smers: Column) -> Column:
        def is_closed(offset: Column) -> Column:
            edge = F.least(smers[offset], smers[offset + (width - 1)])
            return edge == F.array_min(F.slice(smers, offset + 1, width))

        def anchor(offset: Column) -> Column:
            return (
                F.xxhash64(F.slice(smers, offset + 1, width)).bitwiseAND(_HASH_MASK)
                + offset
            )

        offsets = F.filter(F.sequence(F.lit(0), F.size(smers) - width), is_closed)
        return F.sort_array(F.transform(offsets, anchor))

    def anchors(symbols: Column) -> Column:
        count = F.size(symbols) - scheme.s + 1
        smers = F.slice(symbols, 1, count)
        for start in range(min(2, scheme.s), scheme.s + 1):
            smers = F.zip_with(
                smers, F.slice(symbols, start, count), lambda a, b: F.xxhash64(a, b)
            )
        whole = F.array(F.xxhash64(symbols).bitwiseAND(_HASH_MASK))
        return let(
            F.when(F.size(symbols) >= scheme.k, let(smers, syncmers)),
            lambda found: F.when(
                F.size(found) > 0, _deduplicate_by_hash(found)
            ).otherwise(whole),
        )

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(scheme.symbol), 0),
        anchors,
    )


def format_fingerprint(anchors: Column) -> Column:
    """A fingerprint as a string: its anchors in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(anchors, lambda anchor: F.hex(anchor)), " ")


def matching_anchors(first: Column, second: Column) -> Column:
    """Where two fingerprints agree: each anchor's ``offset`` in the first, and its ``shift``.

    The anchors of a shared passage all have the same shift. An anchor that has moved by a distance
    which no other shares is taken for chance and left out. The result is sorted by shift.
    """

    def shared(merged: Column) -> Column:
        def match(place: Column) -> Column:
            here, there = (
                merged[at].bitwiseAND(_OFFSET_MASK) for at in (place - 1, place)
            )
            return F.struct((there - here).alias("shift"), here.alias("offset"))

        places = F.sequence(F.lit(1), F.size(merged) - 1)
        twins = F.filter(
            places, lambda place: _has_same_hash(merged[place - 1], merged[place])
        )
        return F.sort_array(F.transform(twins, match))

    def aligned(matches: Column) -> Column:
        def has_company(match: Column, place: Column) -> Column:
            before, after = (F.get(matches, place + step)["shift"] for step in (-1, 1))
            return (
                (match["shift"] == 0)
                | (match["shift"] == before)
                | (match["shift"] == after)
            )

        return F.filter(matches, has_company)

    both = F.concat(
        first, F.transform(second, lambda anchor: anchor.bitwiseOR(_SIDE_BIT))
    )
    return let(let(F.sort_array(both), shared), aligned)


def likeness(first: Column, second: Column) -> Column:
    """The matching anchors' share of all anchors of two fingerprints (Jaccard), from 0 to 1."""
    return let(
        F.size(matching_anchors(first, second)),
        lambda matches: matches / (F.size(first) + F.size(second) - matches),
    )


def _has_same_hash(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(second).bitwiseAND(_HASH_MASK) == 0


def _deduplicate_by_hash(anchors: Column) -> Column:
    return F.filter(
        anchors,
        lambda anchor, place: (place == 0)
        | ~_has_same_hash(anchor, F.get(anchors, place - 1)),
    )
