"""Named queries for the corpus operators, each taking a Spark session and a table directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Each query runs its operator over a whole table and summarises the output as one row per document.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm import byte_bpe, pii, toxicity
from tickwarden.llm.archives import archive_pages, list_archived_pages
from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.decontamination import find_contamination
from tickwarden.llm.katz import fit_katz
from tickwarden.llm.katz_scoring import score_texts
from tickwarden.llm.licenses import scan_licenses
from tickwarden.llm.simhash import near_duplicate_groups
from tickwarden.llm.tables import read_table, get_tokenizer_path
from tickwarden.llm.token_counts import (
    longest_prefix_length,
    token_count,
    with_prefix_counts,
)
from tickwarden.session import temporary_settings
from tickwarden.sources.scratch import create_scratch_dir, truncate_lineage

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _hash_token_ids(rows: pa.Array) -> pa.Array:
    id_arrays = (ids.values.to_numpy().astype("<u4") for ids in rows)
    return pa.array(
        [hashlib.sha256(id_array).hexdigest() for id_array in id_arrays], pa.string()
    )


def toxicity_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training labels, excluding the 25% held out to evaluate the classifier."""
    return read_table(spark, sf_dir, "labels").filter(~_is_in_fold(2, 4))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license name positions, matched labels and highest similarity."""
    matches = F.col("matches")
    name_matches = F.filter(matches, lambda match: match["is_name"])

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["first_word"]).alias("first_word"),
        F.array_max(name_matches["first_word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
    )


def token_budgets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, context overflow flag and number of code points that fit."""
    docs = read_table(spark, sf_dir, "documents")
    docs = docs.select(
        "doc_id", "text", F.octet_length(sanitized_text()).cast("long").alias("n_bytes")
    )
    prefix_counts = F.col("prefix_counts")
    return with_prefix_counts(docs, get_tokenizer_path(PIECE_MODEL_FILE)).select(
        "doc_id",
        "n_bytes",
        token_count(prefix_counts).alias("n_tokens"),
        (token_count(prefix_counts) > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_length(prefix_counts, CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and hash of each document's pattern matches, along with all its PII spans."""
    docs = read_table(spark, sf_dir, "documents")
    spans = F.col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return pii.find_pii(docs, pii.bootstrap_tagger(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(docs, toxicity_training_labels(spark, sf_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_in_fold(2, 4).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, hashing the ids (little-endian uint32) and decoded bytes."""
    ranks = byte_bpe.read_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    token_ids = F.col("token_ids")
    digests = byte_bpe.encode(read_table(spark, sf_dir, "documents"), ranks).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")(token_ids).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(token_ids, ranks), 256).alias("decoded_sha256"),
    )
    # Encoding and decoding in one task uses two Python workers, so reduce the Arrow batch size.
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
    ):
        return truncate_lineage(digests)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model fitted on a 90% training split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_in_fold(0, 10)
    model = fit_katz(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matched item ids."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files in the cluster's shared directory, then read back and list them."""
    archive_dir = create_scratch_dir(spark, "archives")
    archive_pages(read_table(spark, sf_dir, "pages"), archive_dir)
    return list_archived_pages(spark, archive_dir)
