"""Toxicity scores from a linear classifier over character n-grams.

Each feature is scaled by its naive Bayes log-count ratio before the fit (Wang and Manning 2012).
The features of a text are the 3- to 6-grams of its distinct lower-cased words, padded with a space
at either end, plus the whole words, hashed into a fixed number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.arrays import (
    lengths_to_offsets,
    list_array,
    hash_pairs,
    concat_ranges,
    offsets_to_row_indices,
    sorted_distinct,
)
from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.logistic import fit_logistic, sigmoid
from tickwarden.llm.tables import sample_by_hash
from tickwarden.llm.texts import (
    LOWERCASE_WORD_PATTERN,
    TokenizedTexts,
    iter_chunk_slices,
    to_code_points,
    with_text_columns,
)
from tickwarden.operators.lookup import lookup_join
from tickwarden.sources.scratch import truncate_lineage

THRESHOLD = 0.3

_SHORTEST, _LONGEST = 3, 6
_NUM_BUCKETS = 1 << 22

# Keep chunks small: their n-grams use many times more memory than the text.
_CHUNK_BYTES = 1 << 20

# An n-gram is selected as a feature if its G statistic is significant (p < 0.00001) and it is at
# least e times as frequent in one class as in the other, after smoothing by two occurrences.
_MIN_EVIDENCE = 20.0
_MIN_LOG_RATIO = 1.0
_SMOOTHING = 2.0

# Length normalisation: feature values are divided by sqrt(distinct word count + this offset).
_LENGTH_OFFSET = 10


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray  # Hash buckets of the n-grams selected as features.
    ratios: np.ndarray  # Log-count ratio of each feature.
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 30_000,
    max_features: int = 50_000,
    penalty: float = 0.01,
) -> ToxicityModel:
    """Train on the ``docs`` that have a 0 or 1 label in ``labels`` (``doc_id``, ``toxic``).

    The ratios are computed over all labelled texts, and the ``max_features`` n-grams with the
    highest G statistic are kept. Their weights are fitted on at most ``sample_rows`` of the texts.

    Null ids and null labels are ignored, and a document with conflicting labels counts as toxic.
    With a single class every score is close to that class, and with no labels it is close to 0.
    """
    labels_by_doc = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    labelled_df = lookup_join(
        docs.select("doc_id", sanitized_text().alias("text")),
        labels_by_doc.agg(F.max("toxic").alias("toxic")),
        on=["doc_id"],
        spread_by=["text"],
    )
    buckets, ratios = _compute_log_count_ratios(labelled_df, max_features)
    features_df = with_text_columns(
        sample_by_hash(labelled_df, sample_rows, by="doc_id"),
        partial(_build_sparse_features, buckets),
        "columns array<int>, values array<float>",
        chunk_bytes=_CHUNK_BYTES,
    )
    sample = (
        features_df.select("doc_id", "toxic", "columns", "values")
        .toArrow()
        .sort_by("doc_id")
    )
    columns = pc.list_flatten(sample["columns"]).to_numpy()
    weights, intercept = fit_logistic(
        rows=offsets_to_row_indices(
            lengths_to_offsets(pc.list_value_length(sample["columns"]).to_numpy())
        ),
        columns=columns,
        values=pc.list_flatten(sample["values"]).to_numpy() * ratios[columns],
        # Add the empty text as an extra non-toxic example.
        labels=np.append(sample["toxic"].to_numpy(), 0),
        width=len(buckets),
        penalty=penalty,
    )
    return ToxicityModel(buckets, ratios, weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. It depends only on the text."""
    predict_fn = partial(_predict_scores, model)
    return with_text_columns(docs, predict_fn, "score double", chunk_bytes=_CHUNK_BYTES)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(nested_df, model)
        .filter(F.col("score") < threshold)
        .select("row.*")
    )


class _BagOfWords:
    """Text-to-word and word-to-n-gram mappings, so that each distinct word is processed once."""

    def __init__(self, texts: pa.Array):
        tokenized = TokenizedTexts.of(pc.utf8_lower(texts), LOWERCASE_WORD_PATTERN)
        word_ids, vocabulary = tokenized.distinct()
        self.words = len(vocabulary)
        text_word_keys = sorted_distinct(
            offsets_to_row_indices(tokenized.bounds).astype(np.int64) << 32 | word_ids
        )
        self.text = text_word_keys >> 32
        self.word = text_word_keys & 0xFFFFFFFF
        self.scale = (
            np.bincount(self.text, minlength=len(texts)) + _LENGTH_OFFSET
        ) ** -0.5
        padded_words = pc.binary_join_element_wise(
            "", vocabulary.cast(pa.string()), " "
        )
        self.gram_word, self.gram_bucket = _hash_ngrams(*to_code_points(padded_words))


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram and every whole word."""
    word_ids = offsets_to_row_indices(offsets)
    starts = np.arange(len(code_points))
    remaining_chars = offsets[word_ids + 1] - starts
    ngram_word_ids = [word_ids[offsets[:-1]]]
    hashes = [np.add.reduceat(hash_pairs(remaining_chars, code_points), offsets[:-1])]
    rolling_hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, _LONGEST + 1):
        within_word = remaining_chars[starts] >= length
        starts = starts[within_word]
        rolling_hashes = hash_pairs(
            rolling_hashes[within_word], code_points[starts + length - 1]
        )
        if length >= _SHORTEST:
            ngram_word_ids.append(word_ids[starts])
            hashes.append(rolling_hashes)
    return np.concatenate(ngram_word_ids), np.concatenate(hashes).view(np.int64) & (
        _NUM_BUCKETS - 1
    )


def _count_ngrams_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.zeros((2, _NUM_BUCKETS), np.uint32)
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            bags = _BagOfWords(batch["text"][chunk_slice])
            labels = batch["toxic"][chunk_slice].to_numpy()[bags.text]
            for label in (0, 1):
                doc_frequencies = np.bincount(
                    bags.word[labels == label], minlength=bags.words
                )
                ngram_counts = doc_frequencies.astype(counts.dtype)[bags.gram_word]
                np.add.at(counts[label], bags.gram_bucket, ngram_counts)
        nonempty_buckets = np.flatnonzero(counts.any(axis=0))
        clean_counts, toxic_counts = counts[:, nonempty_buckets].astype(np.int64)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "clean": clean_counts, "toxic": toxic_counts}
        )


def _compute_log_count_ratios(
    labelled_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    classes = ("clean", "toxic")
    sum_exprs = [F.sum(name).alias(name) for name in classes]
    partial_counts = labelled_df.mapInArrow(
        _count_ngrams_by_class, "bucket long, clean long, toxic long"
    )
    counts = truncate_lineage(partial_counts.groupBy("bucket").agg(*sum_exprs))
    totals = counts.agg(*sum_exprs).first()
    if not all(totals):
        return np.zeros(0, np.int64), np.zeros(0)

    log_rate, g_statistic = {}, F.lit(0.0)
    for name in classes:
        count = F.col(name)
        class_fraction = totals[name] / sum(totals)
        log_rate[name] = F.log(count / class_fraction + _SMOOTHING)
        expected = (F.col("clean") + F.col("toxic")) * class_fraction
        g_statistic += F.when(count > 0, 2 * count * F.log(count / expected)).otherwise(
            0.0
        )
    log_ratio = log_rate["toxic"] - log_rate["clean"]
    features = (
        counts.filter(
            (g_statistic >= _MIN_EVIDENCE) & (F.abs(log_ratio) >= _MIN_LOG_RATIO)
        )
        .orderBy(g_statistic.desc(), "bucket")
        .limit(max_features)
        .select("bucket", log_ratio.alias("ratio"))
        .toArrow()
    )
    return features["bucket"].to_numpy(), features["ratio"].to_numpy()


def _map_words_to_features(
    bags: _BagOfWords, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and feature column of each n-gram selected as a feature."""
    bucket_to_column = np.full(_NUM_BUCKETS, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    columns = bucket_to_column[bags.gram_bucket]
    return bags.gram_word[columns >= 0], columns[columns >= 0]


def _build_sparse_features(buckets: np.ndarray, texts: pa.Array):
    bags = _BagOfWords(texts)
    word_ids, columns = _map_words_to_features(bags, buckets)
    features_per_word = np.bincount(word_ids, minlength=bags.words)
    entries = concat_ranges(
        lengths_to_offsets(features_per_word)[bags.word], features_per_word[bags.word]
    )
    entries = (
        np.repeat(bags.text, features_per_word[bags.word]) << 32
        | columns[np.argsort(word_ids)][entries]
    )
    entries, counts = np.unique(entries, return_counts=True)
    row_offsets = np.searchsorted(entries >> 32, np.arange(len(texts) + 1))
    values = (counts * bags.scale[entries >> 32]).astype(np.float32)
    return list_array(row_offsets, entries.astype(np.int32)), list_array(
        row_offsets, values
    )


def _predict_scores(model: ToxicityModel, texts: pa.Array):
    bags = _BagOfWords(texts)
    word_ids, columns = _map_words_to_features(bags, model.buckets)
    word_scores = np.bincount(
        word_ids, (model.weights * model.ratios)[columns], bags.words
    )
    margins = np.bincount(bags.text, word_scores[bags.word], len(texts)) * bags.scale
    return (sigmoid(margins + model.intercept),)
