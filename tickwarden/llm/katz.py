"""An n-gram language model with Good-Turing discounts and back-off (Katz 1987).

    P(w | h) = discounted count(h w) / count(h)     if ``h w`` was seen,
               backoff(h) * P(w | shorter h)        otherwise,

where ``backoff(h)`` normalises the probabilities given ``h`` to sum to one. Unknown words share the
probability mass discounted from the unigrams. No n-grams are pruned.

The model is a table bucketed by shard, and is never collected or shuffled. Texts are processed in
blocks, and each block sends each shard one packed message of deduplicated n-grams. This limits
skew: a frequent word or phrase adds at most one entry per block to its shard.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.arrays import factorise, offsets_to_row_indices, find_run_starts
from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.ngrams import (
    MAX_SHARDS,
    Sharding,
    pack,
    tokenise,
    unpack,
    unpack_all,
)
from tickwarden.llm.tables import write_bucketed_table, shuffle_partitions
from tickwarden.llm.texts import iter_chunk_slices
from tickwarden.session import temporary_settings
from tickwarden.sources.folders import Folder, WorkFolder
from tickwarden.sources.scratch import get_shared_dir

DEFAULT_ORDER = 2
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20
_SHARDS_PER_BUCKET = 4

# Good-Turing discounting applies to counts up to this value. Higher counts are considered reliable
# and get only a small fixed discount, so every context reserves some probability for unseen words.
_MAX_DISCOUNTED_COUNT = 5
_MIN_RELIABLE_DISCOUNT = 0.1
# Used when the n-grams are too few or too repetitive for a valid Good-Turing estimate.
_FALLBACK_DISCOUNT = 0.5

# A suffix is a hot key if its count exceeds a quarter of the average tokens per shard, so there
# are at most four hot keys per shard.
_HOT_KEYS_PER_SHARD = 4

_COUNT_COLUMNS = ("shard", "order", "key", "count")
_SUMMARY_FILE = "_summary.json"

# Each training step materialises a table, after which its shuffle files can be deleted.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class KatzSummary:
    """Lightweight model metadata that is sent to every task."""

    sharding: Sharding
    discounts: list[
        list[float]
    ]  # Per order, indexed by count; the last entry covers higher counts.
    tokens: int
    distinct_tokens: int
    unknown_probability: float


@dataclass(frozen=True)
class KatzModel:
    ngrams: (
        DataFrame  # Columns: ``shard``, ``order``, ``key``, ``count`` and ``backoff``.
    )
    summary: KatzSummary


def fit_katz(
    docs: DataFrame, order: int = DEFAULT_ORDER, shard_bytes: int = SHARD_BYTES
) -> KatzModel:
    """Fit a model on all n-grams of ``docs`` up to ``order``, with a shard per ``shard_bytes`` of text.

    Words are split on ASCII whitespace, lowercased (A-Z only) and identified by 64-bit hashes. A
    null or empty text yields a single end-of-text token, and duplicate rows are each counted. An
    empty input produces a model in which every token is unknown, with probability 1.
    """
    if order < 1:
        raise ValueError("The order must be 1 or more")
    spark = docs.sparkSession
    texts = docs.select(sanitized_text().alias("text"))
    corpus_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 1
    )
    sharding = Sharding(
        min(max(corpus_bytes // shard_bytes, shuffle_partitions(spark)), MAX_SHARDS)
    )
    num_buckets = _bucket_count(spark, sharding)
    work_dir = WorkFolder(Folder(spark, get_shared_dir(spark)), "ngrams")

    def materialise(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(work_dir.child(name).path, compression="zstd")
        return spark.read.schema(df.schema).parquet(work_dir.child(name).path)

    try:
        with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
            counts, count_of_counts = [], []
            for n in range(1, order + 1):
                if counts:
                    sharding = _with_hot_suffixes(
                        sharding, counts[-1], count_of_counts[0]
                    )
                counts.append(
                    materialise(
                        _count_ngrams(texts, n, sharding, num_buckets), f"counts-{n}"
                    )
                )
                # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct counts.
                count_of_counts.append(
                    dict(counts[-1].groupBy("count").agg(F.count("*")).collect())
                )
            summary = _summary(sharding, count_of_counts)

            counts[0] = counts[0].withColumn("suffix_count", F.lit(summary.tokens))
            tables = [
                materialise(
                    _with_backoff_weights(counts[n - 1], counts[n], n, summary),
                    f"backoffs-{n}",
                )
                for n in range(1, order)
            ]
            tables.append(
                counts[-1].select(*_COUNT_COLUMNS, F.lit(1.0).alias("backoff"))
            )
            ngrams = write_bucketed_table(
                reduce(DataFrame.unionByName, tables), "shard", num_buckets
            )
    finally:
        work_dir.remove()
    return KatzModel(ngrams, summary)


def save_katz(model: KatzModel, folder: str) -> None:
    """Save a model to a new folder. An unsaved model is lost when the Spark application ends."""
    model.ngrams.write.parquet(folder, compression="zstd")
    summary_json = json.dumps(asdict(model.summary), default=np.ndarray.tolist)
    Folder(model.ngrams.sparkSession, folder).mark(_SUMMARY_FILE, summary_json.encode())


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    fields = json.loads(Folder(spark, folder).child(_SUMMARY_FILE).read_bytes())
    num_shards, hot_keys, hot_counts = fields.pop("sharding").values()
    sharding = Sharding(
        num_shards, np.array(hot_keys, np.uint64), np.array(hot_counts, np.int64)
    )
    num_buckets = _bucket_count(spark, sharding)
    ngrams = spark.read.parquet(folder).repartition(num_buckets, "shard")
    return KatzModel(
        write_bucketed_table(ngrams, "shard", num_buckets),
        KatzSummary(sharding, **fields),
    )


def good_turing_discounts(count_of_counts: Mapping[int, int]) -> list[float]:
    """Return the Katz discount for each low count, given the number of n-grams with each count."""
    singletons = count_of_counts.get(1, 0)
    min_reliable_count = _MAX_DISCOUNTED_COUNT + 1
    cutoff_correction = (
        min_reliable_count * count_of_counts.get(min_reliable_count, 0) / singletons
        if singletons
        else 1.0
    )
    discounts = [0.0]
    for count in range(1, min_reliable_count):
        discount = 0.0
        if cutoff_correction < 1 and count_of_counts.get(count):
            adjusted_count = (
                (count + 1) * count_of_counts.get(count + 1, 0) / count_of_counts[count]
            )
            discount = (count - adjusted_count) / (1 - cutoff_correction)
        discounts.append(discount if 0 < discount < count else _FALLBACK_DISCOUNT)
    return [*discounts, _MIN_RELIABLE_DISCOUNT]


def _bucket_count(spark: SparkSession, sharding: Sharding) -> int:
    return max(sharding.shards // _SHARDS_PER_BUCKET, shuffle_partitions(spark))


def _total_ngram_count(count_of_counts: Mapping[int, int]) -> int:
    return sum(count * num_ngrams for count, num_ngrams in count_of_counts.items())


def _summary(sharding: Sharding, count_of_counts: list[dict[int, int]]) -> KatzSummary:
    discounts = [good_turing_discounts(histogram) for histogram in count_of_counts]
    unigram_histogram = count_of_counts[0]
    total_discount = sum(
        discounts[0][min(count, _MAX_DISCOUNTED_COUNT + 1)] * n
        for count, n in unigram_histogram.items()
    )
    unknown_probability = (
        total_discount / _total_ngram_count(unigram_histogram)
        if unigram_histogram
        else 1.0
    )
    return KatzSummary(
        sharding,
        discounts,
        _total_ngram_count(unigram_histogram),
        sum(unigram_histogram.values()),
        unknown_probability,
    )


def _with_hot_suffixes(
    sharding: Sharding, counts: DataFrame, unigram_histogram: Mapping[int, int]
) -> Sharding:
    threshold = _total_ngram_count(unigram_histogram) / (
        _HOT_KEYS_PER_SHARD * sharding.shards
    )
    hot_suffixes = (
        counts.filter(F.col("count") > threshold).select("key", "count").toArrow()
    )
    return sharding.with_hot(
        hot_suffixes["key"].to_numpy().view(np.uint64), hot_suffixes["count"].to_numpy()
    )


def _count_ngrams(
    texts: DataFrame, order: int, sharding: Sharding, num_buckets: int
) -> DataFrame:
    """Return every n-gram of the given order with its context, count and suffix count."""
    message_schema = "shard int, contexts binary, suffixes binary, suffix_places binary, counts binary"
    return (
        texts.mapInArrow(partial(_count_blocks, order, sharding), message_schema)
        .repartition(num_buckets, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda messages: _count_shard(order, sharding, messages),
            "shard int, key long, context long, count long, suffix_count long",
        )
        .withColumn("order", F.lit(order))
    )


def _count_blocks(
    order: int, sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], BLOCK_BYTES):
            keys, contexts, suffixes, counts = _count_block_ngrams(
                order, sharding, batch["text"][rows]
            )
            messages = []
            for shard, shard_rows in sharding.split(keys):
                suffix_indices, distinct_suffixes = factorise(
                    pa.array(suffixes[shard_rows])
                )
                messages.append(
                    {
                        "shard": np.int32(shard),
                        "contexts": pack(contexts[shard_rows]),
                        "suffixes": pack(distinct_suffixes.to_numpy()),
                        "suffix_places": pack(np.diff(suffix_indices, prepend=0)),
                        "counts": pack(counts[shard_rows]),
                    }
                )
            if messages:
                yield pa.RecordBatch.from_pylist(messages)


def _count_block_ngrams(
    order: int, sharding: Sharding, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the key, context, suffix and count of each distinct n-gram, sorted by key.

    A unigram has no context and is its own suffix.
    """
    tokens, vocabulary, text_offsets = tokenise(texts)
    if order == 1:
        sort_order = np.argsort(vocabulary)
        keys = vocabulary[sort_order]
        return keys, np.zeros_like(keys), keys, np.bincount(tokens)[sort_order]
    lower_order_keys = vocabulary[tokens]
    for _ in range(order - 2):
        lower_order_keys = sharding.extend(lower_order_keys)
    # Exclude n-grams that would begin before the boundary token preceding their text.
    ends = np.flatnonzero(
        np.arange(len(tokens)) - text_offsets[offsets_to_row_indices(text_offsets)]
        >= order - 2
    )
    keys = sharding.extend(lower_order_keys)
    ends = ends[np.argsort(keys[ends])]
    run_starts = find_run_starts(keys[ends])
    unique_ends = ends[run_starts]
    return (
        keys[unique_ends],
        lower_order_keys[unique_ends - 1],
        lower_order_keys[unique_ends],
        np.diff(run_starts, append=len(ends)),
    )


def _count_shard(order: int, sharding: Sharding, messages: pa.Table) -> pa.Table:
    contexts = unpack_all(messages["contexts"], np.uint64)
    packed_suffixes = zip(
        messages["suffixes"].to_pylist(), messages["suffix_places"].to_pylist()
    )
    suffixes = np.concatenate(
        [
            unpack(dictionary, np.uint64)[np.cumsum(unpack(index_deltas))]
            for dictionary, index_deltas in packed_suffixes
        ]
    )
    keys = suffixes if order == 1 else sharding.key(contexts, suffixes)
    sort_order = np.argsort(keys)
    run_starts = find_run_starts(keys[sort_order])
    counts = np.add.reduceat(unpack_all(messages["counts"])[sort_order], run_starts)
    unique_rows = sort_order[run_starts]

    suffix_indices, distinct_suffixes = factorise(pa.array(suffixes[unique_rows]))
    local_suffix_counts = np.bincount(suffix_indices, counts).astype(np.int64)
    suffix_counts = np.maximum(
        local_suffix_counts, sharding.hot_count(distinct_suffixes.to_numpy())
    )
    return pa.table(
        {
            "shard": pa.repeat(messages["shard"][0], len(unique_rows)),
            "key": keys[unique_rows].view(np.int64),
            "context": contexts[unique_rows].view(np.int64),
            "count": counts,
            "suffix_count": suffix_counts[suffix_indices],
        }
    )


def _with_backoff_weights(
    contexts: DataFrame,
    higher_order_ngrams: DataFrame,
    order: int,
    summary: KatzSummary,
) -> DataFrame:
    """Add each n-gram's back-off weight as a context of the next order; 1 if it has no continuation."""

    def get_discount(count: Column, discounts: list[float]) -> Column:
        return F.lit(discounts)[F.least(count, F.lit(len(discounts) - 1)).cast("int")]

    count = F.col("count")
    suffix_count = F.col("suffix_count")
    context_discounts, higher_order_discounts = summary.discounts[order - 1 : order + 1]
    continuation_totals = higher_order_ngrams.groupBy(
        F.col("context").alias("key")
    ).agg(
        F.sum(get_discount(count, higher_order_discounts)).alias("freed"),
        F.sum(suffix_count - get_discount(suffix_count, context_discounts)).alias(
            "covered"
        ),
    )
    # Divide the context's leftover probability mass by the mass that the lower-order context
    # assigns to the same unseen words.
    backoff = (F.col("freed") / count) / (1 - F.col("covered") / suffix_count)
    return (
        contexts.join(continuation_totals.hint("shuffle_hash"), "key", "left")
        .select(*_COUNT_COLUMNS, F.coalesce(backoff, F.lit(1.0)).alias("backoff"))
        .repartition("shard")
    )
