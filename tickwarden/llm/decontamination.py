"""Benchmark decontamination: find word n-grams from benchmark items in training documents.

The n-grams are hashed and broadcast. Each task hashes every sliding window of its documents, looks
up the hashes, and verifies each hit against the item's actual words. The corpus is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.arrays import (
    find_sorted,
    list_array,
    concat_ranges,
    offsets_to_row_indices,
)
from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.texts import (
    LOWERCASE_WORD_PATTERN,
    MIXED_CASE_WORD_PATTERN,
    TokenizedTexts,
    with_text_columns,
)
from tickwarden.sources.scratch import truncate_lineage

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
MAX_BROADCAST_BYTES = 8 << 20

_ROLL = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids``, ``n_hit`` and ``contaminated`` columns.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window_words``
    consecutive words of an item, or the entire item if it is shorter; items without words have no
    windows. ``hit_words`` holds the zero-based indices of the document words covered by a matching
    window. ``item_ids`` holds the distinct ids of the matched items as sorted strings; items with a
    null id produce hits but are not listed. A document is contaminated if it has hits and they
    cover at least ``percent`` percent of its words.

    A benchmark with more than ``broadcast_bytes`` of text is processed in chunks, with one corpus
    scan per chunk.
    """
    annotated_df = docs.withColumns(
        {
            "hit_words": F.array().cast("array<int>"),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for chunk_index, items in enumerate(_chunk_benchmark(benchmark, broadcast_bytes)):
        index_broadcast = docs.sparkSession.sparkContext.broadcast(
            _build_window_index(items, window_words)
        )
        annotated_df = with_text_columns(
            truncate_lineage(annotated_df) if chunk_index else annotated_df,
            partial(_scan, index_broadcast),
            "n_words long, hit_words array<int>, item_ids array<string>",
            F.col("hit_words"),
            F.col("item_ids"),
        )
    hit_count = F.size("hit_words").cast("long")
    is_contaminated = (hit_count > 0) & (100 * hit_count >= percent * F.col("n_words"))
    return annotated_df.withColumns(
        {"n_hit": hit_count, "contaminated": is_contaminated}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    annotated_df = find_contamination(packed_df, benchmark, **options)
    return annotated_df.filter("NOT contaminated").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove each span of matched words from ``text``. Null and unmatched texts are unchanged.

    Also adds the ``find_contamination`` columns, which describe the original text.
    """
    annotated_df = find_contamination(docs, benchmark, **options)
    return with_text_columns(
        annotated_df,
        _remove_hit_words_batch,
        "text string",
        F.col("hit_words"),
        F.isnull("text"),
    )


def _chunk_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Split the distinct items into chunks that each fit in ``max_bytes`` or hold a single item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    num_chunks = 1
    while True:
        chunk_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks))
        too_large = (F.sum(F.octet_length("text") + 1) > max_bytes) & (F.count("*") > 1)
        if (
            items.groupBy(chunk_id)
            .agg(too_large.alias("too_large"))
            .filter("too_large")
            .isEmpty()
        ):
            return (items.filter(chunk_id == i).toArrow() for i in range(num_chunks))
        num_chunks *= 2


def _window_hashes(
    words: TokenizedTexts, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length with the rolling hash of the window starting at each word."""
    word_hashes = words.hashes()
    rolling_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        rolling_hashes = rolling_hashes[:-1] * _ROLL + word_hashes[length - 1 :]
        if length in lengths:
            yield length, rolling_hashes


def _build_window_index(items: pa.Table, window_words: int) -> dict:
    """Index the items' windows in hash order, with a bitmap prefilter that rejects most misses."""
    words = TokenizedTexts.of(items["text"].combine_chunks(), LOWERCASE_WORD_PATTERN)
    item_indices = offsets_to_row_indices(words.bounds)
    window_lengths = np.minimum(np.diff(words.bounds), window_words)[item_indices]
    starts = np.flatnonzero(
        np.arange(len(words)) + window_lengths <= words.bounds[item_indices + 1]
    )
    lengths = np.unique(window_lengths).tolist()
    hashes = np.zeros(len(starts), np.uint64)
    for length, rolling_hashes in _window_hashes(words, lengths):
        has_length = window_lengths[starts] == length
        hashes[has_length] = rolling_hashes[starts[has_length]]
    sort_order = np.argsort(hashes)
    hashes = hashes[sort_order]
    starts = starts[sort_order]
    bitmap = np.zeros(8 << len(hashes).bit_length(), bool)
    bitmap[hashes.view(np.int64) & (len(bitmap) - 1)] = True
    return {
        "lengths": lengths,
        "bitmap": bitmap,
        "hashes": hashes,
        "text": words.data,
        "places": np.column_stack(
            [
                words.offsets[starts],
                words.offsets[starts + window_lengths[starts]] - 1,
                item_indices[starts],
            ]
        ).astype(np.int32),
        "item_ids": items["item_id"].to_pylist(),
    }


def _find_matching_items(
    window_index: dict, phrase: bytes, first_entry: int
) -> set[str | None]:
    """Return the ids of items with this window, comparing text to rule out hash collisions."""
    hashes = window_index["hashes"]
    text = window_index["text"]
    spans = window_index["places"][
        first_entry : np.searchsorted(hashes, hashes[first_entry], side="right")
    ]
    return {
        window_index["item_ids"][item]
        for start, end, item in spans
        if text[start:end] == phrase
    }


def _scan(
    broadcast: Broadcast, texts: pa.Array, hit_before: pa.Array, items_before: pa.Array
):
    window_index = broadcast.value
    words = TokenizedTexts.of(texts, LOWERCASE_WORD_PATTERN)
    bitmap = window_index["bitmap"]
    row_indices = offsets_to_row_indices(words.bounds)
    item_ids = [set(ids) for ids in items_before.to_pylist()]
    is_hit = np.zeros(len(words), bool)
    row_offsets = np.repeat(words.bounds[:-1], hit_before.value_lengths().to_numpy())
    is_hit[row_offsets + hit_before.flatten().to_numpy()] = True

    for length, hashes in _window_hashes(words, window_index["lengths"]):
        starts = np.flatnonzero(bitmap[hashes.view(np.int64) & (len(bitmap) - 1)])
        entries = find_sorted(window_index["hashes"], hashes[starts])
        is_candidate = (entries >= 0) & (
            row_indices[starts] == row_indices[starts + length - 1]
        )
        starts, entries = starts[is_candidate], entries[is_candidate]
        phrases = words.phrases(starts, starts + length)
        items_by_phrase = {
            phrase: _find_matching_items(window_index, phrase, entry)
            for phrase, entry in dict(zip(phrases, entries)).items()
        }
        for row, phrase in zip(row_indices[starts].tolist(), phrases):
            item_ids[row] |= items_by_phrase[phrase]
        starts = starts[
            np.array([bool(items_by_phrase[phrase]) for phrase in phrases], bool)
        ]
        is_hit[concat_ranges(starts, np.full(len(starts), length))] = True

    hit_positions = np.flatnonzero(is_hit)
    word_indices = (hit_positions - words.bounds[row_indices[hit_positions]]).astype(
        np.int32
    )
    return (
        np.diff(words.bounds),
        list_array(np.searchsorted(hit_positions, words.bounds), word_indices),
        [sorted(ids - {None}) for ids in item_ids],
    )


def _remove_hit_words_batch(texts: pa.Array, hit_words: pa.Array, is_null: pa.Array):
    rows = zip(texts.to_pylist(), hit_words.to_pylist(), is_null.to_pylist())
    return (
        [
            None if text_is_null else _remove_hit_words(text, set(hits))
            for text, hits, text_is_null in rows
        ],
    )


def _remove_hit_words(text: str, hit_indices: set[int]) -> str:
    segments, segment_start = [], 0
    for word_index, match in enumerate(
        re.finditer(MIXED_CASE_WORD_PATTERN, text) if hit_indices else ()
    ):
        if word_index in hit_indices:
            if word_index - 1 not in hit_indices:
                segments.append(text[segment_start : match.start()])
            segment_start = match.end()
    return "".join(segments) + text[segment_start:]
