"""Byte-level BPE encoding and decoding, with merges applied by Spark higher-order functions.

Texts are pre-tokenized into words, which are deduplicated before encoding. The most frequent words
in the corpus are encoded once and their token ids broadcast; every other word is encoded once per
document that contains it. Only word counts are shuffled, never tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from math import inf
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    factorise,
    flatten_bytes,
    list_array,
    release_memory,
    offsets_to_row_indices,
)
from tickwarden.llm.columns import let, sanitized_text
from tickwarden.llm.texts import (
    build_char_class_table,
    iter_chunk_slices,
    with_text_columns,
)
from tickwarden.sources.scratch import truncate_lineage

# Matches the words that are encoded independently. ``_pretokenize`` is the vectorized equivalent.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHAR_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_WHITESPACE_CLASS = 1

MAX_BROADCAST_WORDS = 1_000_000
_MAX_BROADCAST_WORD_LENGTH = 64
_DECODE_BATCH_SIZE = 256

# For words with more parts than this, all occurrences of a pair are merged in a single step.
_SHORT_WORD_MAX_PARTS = 48

# Spreads pairs of small ids, which are looked up most often, across all rank map buckets.
_BUCKET_HASH_MULTIPLIER = 257

# A pair is packed into a long, with its rank in the high 32 bits and its position in the low 32,
# so the minimum is the next pair to merge.
_POSITION_BITS = 32

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64-encoded token and its rank per line. The rank is the token id."""
    with open(path, "rb") as lines:
        entries = [line.split() for line in lines]
    ranks = {base64.b64decode(entry[0]): int(entry[1]) for entry in entries if entry}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not rank every single byte")
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError(f"The ranks of {path} do not count up from 0")
    return ranks


def encode(
    docs: DataFrame, ranks: Ranks, broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Add a ``token_ids`` column, which is an empty array for empty or null text.

    Special tokens are encoded as ordinary text. ``broadcast_words`` caps the size of the broadcast
    lookup table of frequent words and does not affect the result.
    """
    classes = build_char_class_table(*_CHAR_CLASS_PATTERNS)
    rank_map = _build_rank_map(docs.sparkSession, ranks)
    encode_word = partial(_encode_word, ranks)
    frequent_words = _find_frequent_words(docs, classes, broadcast_words).withColumn(
        "ids", rank_map
    )
    known = _broadcast_words(
        frequent_words.withColumn(
            "ids", let(F.col("ids"), partial(encode_word, F.col("word")))
        )
    )
    partial_df = with_text_columns(
        docs,
        partial(_encode_known_words, classes, known),
        "token_ids struct<runs: array<array<int>>, gaps: array<int>, words: array<binary>>",
    )
    partial_ids = F.col("token_ids")
    temp_col_name = f"rank_map_{uuid4().hex}"

    def encode_rare_words(bound_rank_map: Column) -> Column:
        return F.transform(
            partial_ids["words"], lambda word: encode_word(word, bound_rank_map)
        )

    def fill_gaps(rare_word_ids: Column) -> Column:
        def append_gap_ids(run: Column, gap: Column) -> Column:
            return F.when(gap.isNull(), run).otherwise(
                F.concat(run, rare_word_ids[gap])
            )

        return F.flatten(
            F.zip_with(partial_ids["runs"], partial_ids["gaps"], append_gap_ids)
        )

    ids = let(let(F.col(temp_col_name), encode_rare_words), fill_gaps)
    return (
        partial_df.withColumn(temp_col_name, rank_map)
        .withColumn("token_ids", ids)
        .drop(temp_col_name)
    )


def decode(token_ids: Column, ranks: Ranks) -> Column:
    """Decode token ids to bytes. Return null if the array is null or any id is null or unknown."""
    token_bytes = pa.array([*sorted(ranks, key=ranks.get), None], pa.binary())

    def decode_batch(rows: pa.Array) -> pa.Array:
        ids = (
            rows.flatten()
            .fill_null(-1)
            .to_numpy()
            .view(np.uint32)
            .clip(max=len(token_bytes) - 1)
        )
        offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(list_array(offsets, token_bytes.take(ids)), b"")
        return pc.if_else(rows.is_valid(), joined, None)

    def decode_in_batches(rows: pa.Array) -> pa.Array:
        starts = range(0, len(rows), _DECODE_BATCH_SIZE)
        texts = pa.concat_arrays(
            [decode_batch(rows.slice(start, _DECODE_BATCH_SIZE)) for start in starts]
        )
        release_memory()
        return texts

    return F.arrow_udf(decode_in_batches, "binary")(token_ids.cast("array<int>"))


def _build_rank_map(spark: SparkSession, ranks: Ranks) -> Column:
    """Return the merge table as a scalar subquery. Bind it to a column before using it in a lambda.

    Spark replaces a scalar subquery with a literal at execution time. A literal embedded directly
    in the plan would be printed in every plan description and serialized to tasks object by object.
    """
    table = pa.array(
        [_build_merge_table(ranks)], pa.list_(pa.map_(pa.int32(), pa.int64()))
    )
    return spark.createDataFrame(pa.table({"rank_map": table})).scalar()


def _broadcast_words(encoded_df: DataFrame) -> Broadcast:
    words, ids = (
        column.combine_chunks() for column in encoded_df.select("word", "ids").toArrow()
    )
    known = encoded_df.sparkSession.sparkContext.broadcast(
        (words.cast(pa.large_binary()), ids)
    )
    del words, ids
    release_memory()
    return known


def _bucket_mask(ranks: Ranks) -> int:
    return (1 << len(ranks).bit_length()) - 1


def _build_merge_table(ranks: Ranks) -> list[dict[int, int] | None]:
    """Build the rank lookup for mergeable id pairs, keyed by bucket and left id.

    The bucket and left id together determine the right id. Spark map lookups are linear scans, so
    the table is split into many small maps. A token can only be formed from the last two parts left
    when merging its own bytes, so no other split of it is stored.
    """
    table: list[dict[int, int]] = [{} for _ in range(_bucket_mask(ranks) + 1)]
    for token, rank in ranks.items():
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            if (min_rank := min(pair_ranks)) > rank:
                raise ValueError(
                    f"{token!r} cannot be merged from tokens that rank before it"
                )
            pos = pair_ranks.index(min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        for left, right in pairwise(ranks[part] for part in parts):
            table[(left * _BUCKET_HASH_MULTIPLIER ^ right) % len(table)][left] = (
                rank << _POSITION_BITS
            )
    return [bucket or None for bucket in table]


def _encode_word(ranks: Ranks, word: Column, rank_map: Column) -> Column:
    """Encode a binary word as token ids by applying BPE merges to its bytes.

    Each step merges the leftmost pair with the lowest rank, until no mergeable pair remains.
    """

    def with_best_pair(ids: Column) -> Column:
        def pack_pair(left: Column, pos: Column) -> Column:
            bucket = (left * _BUCKET_HASH_MULTIPLIER).bitwiseXOR(F.get(ids, pos + 1))
            return rank_map[bucket.bitwiseAND(_bucket_mask(ranks))][left].bitwiseOR(pos)

        return F.struct(
            ids.alias("ids"), F.array_min(F.transform(ids, pack_pair)).alias("best")
        )

    def merge_best_pair(state: Column, _: Column) -> Column:
        ids, best_pair = state["ids"], state["best"]
        token = F.shiftright(best_pair, _POSITION_BITS).cast("int")
        pos = best_pair.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        merged_once = F.concat(
            F.slice(ids, 1, pos),
            F.array(token),
            F.slice(ids, pos + 3, _SHORT_WORD_MAX_PARTS),
        )
        merged = F.when(F.size(ids) <= _SHORT_WORD_MAX_PARTS, merged_once).otherwise(
            _merge_all_occurrences(ids, pos, token)
        )
        return F.when(best_pair.isNull(), state).otherwise(let(merged, with_best_pair))

    byte_to_id = F.lit(
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    )
    single_bytes = F.split(F.decode(word, "ISO-8859-1"), "")
    return let(
        F.transform(single_bytes, lambda byte: byte_to_id[F.ascii(byte)]),
        lambda ids: F.aggregate(
            ids, with_best_pair(ids), merge_best_pair, lambda state: state["ids"]
        ),
    )


def _merge_all_occurrences(ids: Column, pair_pos: Column, token: Column) -> Column:
    """Merge every occurrence of the pair at ``pair_pos``, so long runs of one byte take few steps.

    This is equivalent to merging them one at a time, since a merge only creates pairs that rank
    after the merged pair.
    """

    def mark_pair_start(left: Column, pos: Column) -> Column:
        return F.when(
            (left == ids[pair_pos]) & (F.get(ids, pos + 1) == ids[pair_pos + 1]), "L"
        )

    start_markers = F.array_join(F.transform(ids, mark_pair_start), "", ".")
    # When occurrences overlap, every second one starts on the right part of the previous one.
    markers = F.replace(
        F.replace(start_markers, F.lit("LL"), F.lit("LR")), F.lit("L."), F.lit("LR")
    )

    def apply_marker(current_id: Column, marker: Column) -> Column:
        return F.when(marker == ".", current_id).when(marker == "L", token)

    return F.filter(F.zip_with(ids, F.split(markers, ""), apply_marker), F.isnotnull)


def _pretokenize(classes: np.ndarray, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ``SPLIT_PATTERN`` matches as binary words, and each text's offset into them."""
    raw, text_offsets = flatten_bytes(texts)
    data = np.frombuffer(raw, np.uint8)
    byte_classes = _classify_bytes(classes, raw)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of a whitespace run. A plain space is prefixed to the next word.
    is_whitespace = byte_classes == _WHITESPACE_CLASS
    is_run_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_prefix_space = is_run_end & (data[:-1] == ord(" "))
    is_word_start[:-2] |= is_prefix_space
    is_word_start[1:-1] &= ~is_prefix_space
    other_whitespace_pos = np.flatnonzero(is_run_end & ~is_prefix_space)
    while (is_continuation_byte := data[other_whitespace_pos] & 0xC0 == 0x80).any():
        other_whitespace_pos -= is_continuation_byte
    is_word_start[other_whitespace_pos] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    remaining_bytes = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, side="right")]
        - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[data[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    word_offsets = np.flatnonzero(is_word_start)
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, text_offsets)


def _classify_bytes(classes: np.ndarray, raw: bytes) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of the character it belongs to."""
    data = np.frombuffer(raw, np.uint8)
    byte_classes = np.frombuffer(
        bytearray(raw).translate(classes[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    byte_classes[non_ascii] = classes[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return byte_classes


def _find_frequent_words(
    docs: DataFrame, classes: np.ndarray, max_words: int
) -> DataFrame:
    """Return the short words above a frequency cutoff chosen to keep at most ``max_words``."""

    def count_batch(texts: pa.Array) -> pa.Table:
        chunk_counts = [
            _pretokenize(classes, texts[rows])[0].value_counts()
            for rows in iter_chunk_slices(texts)
        ]
        word_indices, words = factorise(
            pa.concat_arrays([chunk.field("values") for chunk in chunk_counts])
        )
        word_counts = np.bincount(
            word_indices,
            np.concatenate([chunk.field("counts") for chunk in chunk_counts]),
        )
        return pa.table(
            {"word": words.cast(pa.binary()), "uses": word_counts.astype(np.int64)}
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_batch(batch["text"]).to_batches()
        release_memory()

    frequent_words = truncate_lineage(
        docs.select(sanitized_text().alias("text"))
        .mapInArrow(count_words, "word binary, uses long")
        .filter(F.length("word") <= _MAX_BROADCAST_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    frequency_bin = F.floor(8 * F.log2("uses"))
    cumulative_words = 0
    for cutoff_bin, num_words in sorted(
        frequent_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words > max_words:
            frequent_words = frequent_words.filter(frequency_bin > cutoff_bin)
            break
    return frequent_words.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "word"
    )


def _encode_known_words(classes: np.ndarray, known: Broadcast, texts: pa.Array):
    """Encode the words found in the broadcast lookup table, leaving gaps for the rest.

    Each text gets ``runs`` (the token ids between gaps), ``words`` (its distinct unmatched words)
    and ``gaps`` (the index into ``words`` for each gap).
    """
    known_words, known_ids = known.value
    words, text_offsets = _pretokenize(classes, texts)
    word_indices, vocabulary = factorise(words)
    # Build the hash table on the small batch vocabulary and probe it with the many known words.
    known_indices = np.full(len(vocabulary) + 1, -1)
    known_indices[pc.index_in(known_words, vocabulary).fill_null(-1)] = np.arange(
        len(known_words)
    )
    ids = known_ids.take(pa.array(known_indices, mask=known_indices < 0)).take(
        word_indices
    )
    gaps = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
    gap_offsets = np.searchsorted(gaps, text_offsets)
    gap_rows = offsets_to_row_indices(text_offsets)[gaps]

    rare_keys, rare_indices = np.unique(
        gap_rows.astype(np.int64) << 32 | word_indices[gaps], return_inverse=True
    )
    rare_offsets = np.searchsorted(rare_keys >> 32, np.arange(len(text_offsets)))
    runs = list_array(
        ids.offsets.to_numpy()[np.sort(np.append(text_offsets, gaps))], ids.values
    )
    fields = {
        "runs": list_array(gap_offsets + np.arange(len(text_offsets)), runs),
        "gaps": list_array(
            gap_offsets, (rare_indices - rare_offsets[gap_rows]).astype(np.int32)
        ),
        "words": list_array(rare_offsets, vocabulary.take(rare_keys & 0xFFFFFFFF)),
    }
    return (pa.StructArray.from_arrays(fields.values(), names=list(fields)),)
