"""Near-duplicate detection using SimHash (Charikar 2002).

Documents are deduplicated by fingerprint before the similarity search, so a group of exact
duplicates of any size costs no more to search than a single document.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.arrays import lengths_to_offsets, concat_ranges
from tickwarden.llm.columns import document_key
from tickwarden.llm.hamming import CODE_BITS, find_hamming_edges
from tickwarden.llm.texts import (
    WHITESPACE_TOKEN_PATTERN,
    TokenizedTexts,
    with_text_columns,
)
from tickwarden.operators.components import connected_components
from tickwarden.operators.lookup import lookup_join
from tickwarden.sources.scratch import truncate_lineage

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_SEED = 42
_CHUNK_BYTES = 256 << 10


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash``, a long whose bits are those set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace with A-Z lower-cased, and repeated shingles count each time.
    A text shorter than ``shingle_words`` forms a single shingle, and a text with no words gives 0.
    """
    compute = partial(_compute_simhashes, shingle_words)
    return with_text_columns(docs, compute, "simhash long", chunk_bytes=_CHUNK_BYTES)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``simhash`` and ``component_id`` for each row, dropping other columns.

    Fingerprints are connected if they differ in at most ``distance`` bits, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Texts without words are grouped like any
    others. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, distance)
    return groups.select(
        "document.doc_id", "simhash", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest ``doc_id``.

    Ties are broken by a hash of the text. If that also ties, one of the rows is kept arbitrarily.
    """
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, distance)
        .filter("document = leader")
        .select("document")
    )
    return (
        docs.select(document_key().alias("document"), F.struct("*").alias("row"))
        .dropDuplicates(["document"])
        .join(canonical_keys.distinct().hint("shuffle_hash"), "document", "left_semi")
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``simhash`` and its group's canonical key (``leader``)."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    hashed_docs = truncate_lineage(with_simhash(keyed_docs, shingle_words).drop("text"))
    min_document_key = F.min_by(
        "document", F.struct(F.isnull("document.doc_id"), "document")
    )
    fingerprints = truncate_lineage(
        hashed_docs.groupBy(F.col("simhash").alias("code")).agg(
            min_document_key.alias("document"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        truncate_lineage(find_hamming_edges(fingerprints, distance))
    )
    members = truncate_lineage(
        fingerprints.join(
            components.hint("shuffle_hash"), F.col("code") == F.col("node"), "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "code AS simhash", "document", "coalesce(component, code) AS component"
        )
    )
    num_members = members.count()
    canonical_keys = members.groupBy("component").agg(min_document_key.alias("leader"))
    assignments = lookup_join(
        members,
        canonical_keys,
        ["component"],
        spread_by=["simhash"],
        table_rows=num_members,
    )
    return lookup_join(
        hashed_docs,
        assignments.select("simhash", "leader"),
        ["simhash"],
        spread_by=["document"],
        how="left",
        table_rows=num_members,
    ).withColumn("leader", F.coalesce("leader", "document"))


def _compute_simhashes(shingle_words: int, texts: pa.Array):
    words = TokenizedTexts.of(texts, WHITESPACE_TOKEN_PATTERN)
    word_counts = np.diff(words.bounds)
    nonempty_rows = np.flatnonzero(word_counts)
    shingle_sizes = np.minimum(word_counts[nonempty_rows], shingle_words)
    shingle_counts = word_counts[nonempty_rows] - shingle_sizes + 1
    starts = concat_ranges(words.bounds[nonempty_rows], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(shingle_sizes, shingle_counts))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    hashes = np.fromiter(hashes, np.uint64, len(shingles)).view(np.int64)

    fingerprints = np.zeros(len(texts), np.int64)
    offsets = lengths_to_offsets(shingle_counts)[:-1]
    for bit in range(CODE_BITS):
        majority = 2 * np.add.reduceat(hashes >> bit & 1, offsets) > shingle_counts
        fingerprints[nonempty_rows] |= majority.astype(np.int64) << bit
    return (fingerprints,)
