"""Exact token counts for every prefix of a text, under a SentencePiece BPE model.

Truncating a text changes how its last characters merge, so the tokens of a prefix cannot be derived
from those of the full text. However, a sequence of pieces is a valid BPE encoding if and only if
every adjacent pair encodes as itself. Of the pieces that end at a position, exactly one is
therefore compatible with the last piece of the preceding prefix, and
``count[end] = count[end - len(piece)] + 1``.

The counts are stored as a column, so any token budget can be applied without re-encoding.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.arrays import (
    binary_array,
    factorise,
    flatten_bytes,
    list_array,
    concat_ranges,
    offsets_to_row_indices,
)
from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.texts import to_code_points, with_text_columns

_SPACE_MARK = "▁"

# Counting is vectorised across segments up to this length; the few longer ones finish in a loop.
_MAX_VECTORIZED_CHARS = 256
_MAX_CACHED_PAIRS = 1_000_000


def with_prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``prefix_counts``, whose entry ``i`` is the token count of the first ``i`` code points.

    It has one more entry than the text has code points, so an empty or null text gives ``[0]``.
    BOS and EOS tokens are not counted, and their literal strings are treated as ordinary text. The
    model is loaded on the driver. It must be BPE with byte fallback and no text normalisation.
    """
    counter = _PrefixCounter(_load_piece_scores(model_path))
    return with_text_columns(docs, counter.count_texts, "prefix_counts array<int>")


def token_count(prefix_counts: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_counts, -1).cast("long")


def longest_prefix_length(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix that fits in ``budget`` tokens.

    The counts are not monotonic: a longer prefix may take fewer tokens.
    """
    within_budget = F.transform(prefix_counts, lambda num_tokens: num_tokens <= budget)
    position_from_end = F.when(token_count(prefix_counts) <= budget, 1).otherwise(
        F.nullif(F.array_position(F.reverse(within_budget), True), F.lit(0))
    )
    return F.coalesce(F.size(prefix_counts) - position_from_end, F.lit(0))


def truncate_to_token_budget(docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate ``text`` and ``prefix_counts`` to fit ``budget`` tokens, without re-encoding."""
    length = longest_prefix_length(F.col("prefix_counts"), budget).cast("int")
    return docs.withColumns(
        {
            "text": F.when(
                F.isnotnull("text"), F.substring(sanitized_text(), 1, length)
            ),
            "prefix_counts": F.slice("prefix_counts", 1, length + 1),
        }
    )


def _load_piece_scores(model_path: str) -> dict[str, float]:
    """Validate the model and return the merge priority of each non-special piece."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    probe = " Unbelievably  ﬁne counterexamples "
    escaped_probe = f" {probe}".replace(" ", _SPACE_MARK)
    expected_count = sum(
        1 if part in scores else len(part.encode())
        for part in _bpe_encode(escaped_probe, scores)
    )
    if (
        model.normalize(probe) != escaped_probe
        or not model.is_byte(model.piece_to_id("<0x00>"))
        or len(model.encode(probe)) != expected_count
    ):
        raise ValueError(
            f"{model_path} is not BPE with byte fallback and no normalisation"
        )
    return scores


def _bpe_encode(text: str, scores: Mapping[str, float]) -> list[str]:
    """Encode with naive BPE, repeatedly merging the highest-scoring pair (leftmost on ties).

    Intended only for short strings, such as two concatenated pieces.
    """
    parts = list(text)
    while True:
        best_score, best_index = -np.inf, -1
        for i in range(len(parts) - 1):
            score = scores.get(parts[i] + parts[i + 1], best_score)
            if score > best_score:
                best_score, best_index = score, i
        if best_index < 0:
            return parts
        parts[best_index : best_index + 2] = [parts[best_index] + parts[best_index + 1]]


class _PrefixCounter:
    """Counts prefix tokens by dynamic programming over a trie of the vocabulary.

    Node 0 represents the start of a segment, and nodes 1 to 4 an out-of-vocabulary character that
    falls back to that many bytes. Single characters come next, then multi-character prefixes.
    """

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(2, len(piece) + 1)}
        )
        mergeable_chars = sorted(
            {character for prefix in prefixes for character in prefix}
        )
        standalone_chars = sorted(
            {piece for piece in scores if len(piece) == 1}.difference(mergeable_chars)
        )
        self.spelling = [""] * 5 + mergeable_chars + standalone_chars + prefixes
        node_ids = {text: node_id for node_id, text in enumerate(self.spelling)}
        self.symbols = len(self.spelling) - len(prefixes)

        self.symbol_of = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], np.arange(sys.maxunicode + 1), side="right"
        ).astype(np.min_scalar_type(self.symbols))
        self.symbol_of[list(map(ord, mergeable_chars + standalone_chars))] = np.arange(
            5, self.symbols
        )
        self.symbol_of[ord(" ")] = self.symbol_of[ord(_SPACE_MARK)]
        self.branches = pd.Index(
            [node_ids[text[:-1]] << 32 | node_ids[text[-1]] for text in prefixes]
        )
        self.is_piece = np.array([text in scores for text in self.spelling])
        self.tokens = np.where(
            self.is_piece, 1, [len(text.encode()) for text in self.spelling]
        )
        self.tokens[:5] = range(5)

        # The last row and column are shared by all characters that never merge.
        self.joins = np.zeros((len(mergeable_chars) + 6,) * 2, bool)
        for text in prefixes:
            self.joins[node_ids[text[-2]], node_ids[text[-1]]] = True
        self.known_pairs: dict[int, bool] = {}

    def count_texts(self, texts: pa.Array):
        """Return the prefix token counts of each text.

        Texts are split at positions that no piece can span. Each distinct segment is counted once.
        """
        code_points, text_offsets = to_code_points(
            pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        symbols = self.symbol_of[code_points]
        merge_ids = np.minimum(symbols, len(self.joins) - 1)
        boundaries = np.ones(len(symbols) + 1, bool)
        boundaries[1:-1] = ~self.joins[merge_ids[:-1], merge_ids[1:]]
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)

        segment_ids, distinct_segments = factorise(binary_array(symbols, boundaries))
        data, distinct_offsets = flatten_bytes(distinct_segments)
        distinct_offsets //= symbols.itemsize
        counts = self._count_segments(
            np.frombuffer(data, symbols.dtype), distinct_offsets
        )
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[distinct_offsets[:-1]] = counts[distinct_offsets[:-1]]

        deltas = deltas[
            concat_ranges(distinct_offsets[segment_ids], np.diff(boundaries))
        ]
        deltas[text_offsets[1:-1]] -= np.add.reduceat(
            deltas, text_offsets[:-1], dtype=np.int32
        )[:-1]
        totals = np.cumsum(deltas, dtype=np.int32)
        # The model does not prepend its leading space to an empty text.
        totals[text_offsets[:-1]] = 0
        return (list_array(text_offsets, totals),)

    def _count_segments(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each character, the token count from the start of its segment through it."""
        segment_ids = offsets_to_row_indices(offsets)
        positions = np.arange(len(symbols))
        depth = positions - offsets[segment_ids]
        starts, ends, pieces = self._occurrences(
            symbols, offsets[segment_ids + 1] - positions
        )
        order = np.argsort(
            depth[ends].astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        # The extra last entry of both tables is a sentinel for the initial state of a segment.
        prev_ends = np.where(depth[starts] > 0, starts - 1, -1)
        last_piece = np.zeros(len(symbols) + 1, int)
        counts = np.zeros(len(symbols) + 1, np.int32)

        depth_offsets = np.searchsorted(
            depth[ends], range(min(depth.max(), _MAX_VECTORIZED_CHARS) + 2)
        )
        for low, high in pairwise(depth_offsets):
            pair_ids, distinct_pairs = pd.factorize(
                last_piece[prev_ends[low:high]] << 32 | pieces[low:high]
            )
            is_compatible = np.fromiter(
                map(self._fits, distinct_pairs.tolist()), bool, len(distinct_pairs)
            )
            selected = low + np.flatnonzero(is_compatible[pair_ids])
            last_piece[ends[selected]] = pieces[selected]
            counts[ends[selected]] = (
                counts[prev_ends[selected]] + self.tokens[pieces[selected]]
            )
        remainder = slice(depth_offsets[-1], None)
        for prev_end, end, candidate in zip(
            prev_ends[remainder], ends[remainder], pieces[remainder]
        ):
            if not last_piece[end] and self._fits(
                int(last_piece[prev_end] << 32 | candidate)
            ):
                last_piece[end], counts[end] = (
                    candidate,
                    counts[prev_end] + self.tokens[candidate],
                )
        return counts[:-1]

    def _occurrences(
        self, symbols: np.ndarray, remaining_chars: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, inclusive end and trie node of every piece found within a segment."""
        starts = np.arange(len(symbols))
        nodes = symbols.astype(int)
        matches = [(starts, starts, nodes)]
        for length in count(1):
            can_extend = remaining_chars[starts] > length
            starts = starts[can_extend]
            branch_ids = self.branches.get_indexer(
                nodes[can_extend] << 32 | symbols[starts + length]
            )
            starts = starts[branch_ids >= 0]
            nodes = branch_ids[branch_ids >= 0] + self.symbols
            if len(starts) == 0:
                return [np.concatenate(column) for column in zip(*matches)]
            is_piece = self.is_piece[nodes]
            matches.append(
                (starts[is_piece], starts[is_piece] + length, nodes[is_piece])
            )

    def _fits(self, pair_key: int) -> bool:
        """Return whether the concatenation of two pieces encodes back to the same pieces."""
        is_compatible = self.known_pairs.get(pair_key)
        if is_compatible is None:
            if len(self.known_pairs) >= _MAX_CACHED_PAIRS:
                self.known_pairs.clear()
            pieces = self.spelling[pair_key >> 32], self.spelling[pair_key & 0xFFFFFFFF]
            is_compatible = _bpe_encode("".join(pieces), self.scores) == [
                text for text in pieces if text
            ]
            self.known_pairs[pair_key] = is_compatible
        return is_compatible
