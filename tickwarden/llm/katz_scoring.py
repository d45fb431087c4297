"""Score texts under a Katz model that is too large to fit on a single machine.

Texts are tokenised into blocks. Each block looks up its distinct n-grams in the model's shards, then
evaluates the back-off recursion for each of its tokens. Only the lookup requests and responses are
shuffled, because both the model and the blocks are stored in bucketed tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.arrays import find_sorted, list_array, sorted_distinct
from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.katz import BLOCK_BYTES, SHARD_BYTES, KatzModel, KatzSummary
from tickwarden.llm.ngrams import (
    pack,
    pack_deltas,
    tokenise,
    unpack,
    unpack_all,
    unpack_deltas,
)
from tickwarden.llm.tables import write_bucketed_table, shuffle_partitions
from tickwarden.llm.texts import iter_chunk_slices

# Additive smoothing for the unigram baseline, applied to every token plus one unknown token.
_BASELINE_SMOOTHING = 0.1


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    block_bytes: int = BLOCK_BYTES,
    bytes_per_lookup: int = 4 * SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the text, including the end token, so an empty or null text
    has one token. ``base_score`` is the same measure under an additively smoothed unigram baseline,
    and ``n_known`` counts the tokens seen in training. Other columns are dropped.

    If the text volume per model shard exceeds ``bytes_per_lookup``, the shards are replicated to
    spread the lookups across several tasks. Neither size parameter affects the result.
    """
    summary = model.summary
    id_type = docs.select("doc_id").dtypes[0][1]
    blocks = docs.select("doc_id", sanitized_text().alias("text")).mapInArrow(
        partial(_tokenise_blocks, block_bytes),
        f"block long, size long, doc_ids array<{id_type}>, "
        "tokens binary, vocabulary binary, bounds binary",
    )
    blocks = write_bucketed_table(
        blocks, "block", shuffle_partitions(docs.sparkSession)
    )
    requests = blocks.select("block", "tokens", "vocabulary").mapInArrow(
        partial(_build_lookup_requests, summary),
        "shard int, block long, order int, keys binary",
    )

    ngrams = model.ngrams.drop("order")
    group_keys = ["shard"]
    total_bytes = blocks.agg(F.sum("size")).first()[0] or 0
    num_replicas = -(-total_bytes // (bytes_per_lookup * summary.sharding.shards))
    if num_replicas > 1:
        ngrams = ngrams.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        requests = requests.withColumn(
            "copy", F.pmod(F.hash("block"), F.lit(num_replicas))
        )
        group_keys.append("copy")
    responses = (
        requests.groupBy(*group_keys)
        .cogroup(ngrams.groupBy(*group_keys))
        .applyInArrow(
            _lookup_ngrams,
            "shard int, block long, order int, counts binary, backoffs binary",
        )
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(
            lambda block, block_responses: _score_block(
                summary, block, block_responses
            ),
            f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double",
        )
    )


def _tokenise_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], block_bytes):
            doc_ids = batch.column(0)[row_slice]
            texts = batch["text"][row_slice]
            tokens, vocabulary, bounds = tokenise(texts)
            block_id += 1
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "size": [texts.nbytes],
                    "doc_ids": list_array(np.array([0, len(doc_ids)]), doc_ids),
                    "tokens": [pack(tokens.astype(np.int64))],
                    "vocabulary": [pack(vocabulary)],
                    "bounds": [pack(bounds)],
                }
            )


def _keys_by_order(
    summary: KatzSummary, tokens: bytes, vocabulary: bytes
) -> Iterator[np.ndarray]:
    """Yield the key of the n-gram ending at each token of a block, for each order starting at 1.

    An n-gram that extends into the previous text was never counted, and its context has a back-off
    weight of 1.
    """
    keys = unpack(vocabulary, np.uint64)[unpack(tokens)]
    yield keys
    for _ in summary.discounts[1:]:
        keys = summary.sharding.extend(keys)
        yield keys


def _build_lookup_requests(
    summary: KatzSummary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, tokens, vocabulary in zip(*batch.columns):
            keys_by_order = _keys_by_order(summary, tokens.as_py(), vocabulary.as_py())
            for order, keys in enumerate(map(sorted_distinct, keys_by_order), 1):
                shards, key_slices = zip(*summary.sharding.split(keys))
                yield pa.record_batch(
                    {
                        "shard": pa.array(shards, pa.int32()),
                        "block": pa.repeat(block_id, len(shards)),
                        "order": np.full(len(shards), order, np.int32),
                        "keys": [
                            pack_deltas(keys[key_slice]) for key_slice in key_slices
                        ],
                    }
                )


def _lookup_ngrams(questions: pa.Table, ngrams: pa.Table) -> pa.Table:
    """Return the count and back-off weight of each requested key, or 0 and 1 for unseen keys."""
    keys = ngrams["key"].to_numpy().view(np.uint64)
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    indices = [
        find_sorted(keys, unpack_deltas(packed))
        for packed in questions["keys"].to_pylist()
    ]
    responses = questions.select(["shard", "block", "order"])
    for output_col, source_col, default in (
        ("counts", "count", 0),
        ("backoffs", "backoff", 1.0),
    ):
        values = np.append(ngrams[source_col].to_numpy()[sort_order], default)
        responses = responses.append_column(
            output_col, pa.array([pack(values[idx]) for idx in indices], pa.binary())
        )
    return responses


def _score_block(
    summary: KatzSummary, block: pa.Table, responses: pa.Table
) -> pa.Table:
    bounds, responses = unpack(block["bounds"][0].as_py()), responses.sort_by("shard")

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, bounds[:-1])

    def iter_ngram_stats() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per-token n-gram counts, discounted counts and back-off weights for each order."""
        tokens = block["tokens"][0].as_py()
        vocabulary = block["vocabulary"][0].as_py()
        for order, keys in enumerate(_keys_by_order(summary, tokens, vocabulary), 1):
            order_responses = responses.filter(pc.equal(responses["order"], order))
            inverse = np.unique(keys, return_inverse=True)[1]
            counts = unpack_all(order_responses["counts"])[inverse]
            discounted = counts - np.take(
                summary.discounts[order - 1], counts, mode="clip"
            )
            yield counts, discounted, unpack_all(
                order_responses["backoffs"], np.float64
            )[inverse]

    stats_by_order = iter_ngram_stats()
    counts, discounted, backoffs = next(stats_by_order)
    smoothed_total = summary.tokens + _BASELINE_SMOOTHING * (
        summary.distinct_tokens + 1
    )
    result = {
        "doc_id": pc.list_flatten(block["doc_ids"]),
        "n_tokens": np.diff(bounds),
        "n_known": sum_per_text((counts > 0).astype(np.int64)),
        "base_score": sum_per_text(
            np.log10((counts + _BASELINE_SMOOTHING) / smoothed_total)
        ),
    }
    probability = np.where(
        counts > 0, discounted / max(summary.tokens, 1), summary.unknown_probability
    )
    for next_counts, discounted, next_backoffs in stats_by_order:
        # A token's context is the lower-order n-gram ending at the previous token.
        probability *= np.roll(backoffs, 1)
        np.divide(
            discounted, np.roll(counts, 1), out=probability, where=next_counts > 0
        )
        counts, backoffs = next_counts, next_backoffs
    return pa.table(result | {"score": sum_per_text(np.log10(probability))})
