"""License detection using n-gram matching and diagonal voting.

Every word n-gram of a document is hashed and joined to its positions in the templates. Each hit votes
for a *diagonal*: its document position minus its template position. An exact copy of a template
puts all its votes on one diagonal, while insertions and deletions shift them to nearby diagonals.
Windows of diagonals with enough votes are verified by aligning their words with the template.

Only the hits are shuffled, never the full texts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.llm.columns import evaluate_once, document_key, sanitized_text
from tickwarden.llm.license_templates import TEMPLATES, LicenseTemplate
from tickwarden.llm.texts import LOWERCASE_WORD_PATTERN, MIXED_CASE_WORD_PATTERN
from tickwarden.operators.lookup import lookup_join

MIN_SIMILARITY = 0.8

# Each template uses the largest size for which its allowed edits always leave an n-gram intact.
_NGRAM_SIZES = (4, 2, 1)

# Notices starting within this many words of each other are competing matches for the same passage.
_PASSAGE_TOLERANCE_WORDS = 3

_MATCH_FIELDS = ("first_word", "last_word", "label", "is_name", "similarity")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``matches`` for each row, dropping other columns.

    ``matches`` is sorted by position. Each match has ``first_word`` and ``last_word`` (zero-based),
    ``label``, ``is_name`` and ``similarity`` (1 - word edit distance / template length). Every exact
    occurrence of a name is included. A notice must meet the ``similarity`` threshold and is dropped
    if a better match starts at about the same word; ties are all kept.
    A null or empty text has no words and no matches. Duplicate rows each get their own result.
    """
    template_words = [
        re.findall(LOWERCASE_WORD_PATTERN, item.text.encode().lower().decode())
        for item in templates
    ]
    if not (template_words and all(template_words) and 0 < similarity <= 1):
        raise ValueError(
            "Give templates that have words, and a similarity above 0 and at most 1"
        )
    edit_limits = [
        (
            0
            if item.is_name
            else min(int(len(words) * (1 - similarity) + 1e-9), len(words) - 1)
        )
        for item, words in zip(templates, template_words)
    ]
    spans = _verify_candidates(
        _select_candidates(_count_votes(docs, template_words, edit_limits)),
        template_words,
    ).withColumns(
        {
            "label": F.lit([item.label for item in templates])[F.col("template")],
            "is_name": F.lit([item.is_name for item in templates])[F.col("template")],
        }
    )
    passage_window = (
        Window.partitionBy("document", "is_name")
        .orderBy("first_word")
        .rangeBetween(-_PASSAGE_TOLERANCE_WORDS, _PASSAGE_TOLERANCE_WORDS)
    )
    matches = (
        spans.withColumn("closest", F.max("similarity").over(passage_window))
        .filter("similarity = closest")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(F.struct(*_MATCH_FIELDS))).alias("matches"))
    )
    n_words = F.regexp_count(sanitized_text(), F.lit(MIXED_CASE_WORD_PATTERN)).cast(
        "long"
    )
    return (
        docs.select(document_key().alias("document"), n_words.alias("n_words"))
        .join(matches.hint("shuffle_hash"), "document", "left")
        .select(
            "document.doc_id",
            "n_words",
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def _min_required_votes(length: int, max_edits: int, ngram_size: int) -> int:
    """Return a lower bound on the intact template n-grams, given that each edit affects at most n."""
    return length - ngram_size + 1 - ngram_size * max_edits


def _build_template_ngrams(
    spark: SparkSession,
    template_words: list[list[str]],
    edit_limits: list[int],
    ngram_sizes: list[int],
) -> DataFrame:
    rows = [
        (
            template_id,
            len(words),
            max_edits,
            _min_required_votes(len(words), max_edits, n),
            i,
            words[i : i + n],
        )
        for template_id, (words, max_edits, n) in enumerate(
            zip(template_words, edit_limits, ngram_sizes)
        )
        for i in range(len(words) - n + 1)
    ]
    column_names = ("template", "length", "slack", "least_votes", "offset", "gram")
    table = pa.table(dict(zip(column_names, map(list, zip(*rows)))))
    int_columns = [F.col(name).cast("int") for name in column_names[:-1]]
    ngram_hash = F.xxhash64(F.size("gram"), "gram")
    return spark.createDataFrame(table).select(*int_columns, ngram_hash.alias("hash"))


def _count_votes(
    docs: DataFrame, template_words: list[list[str]], edit_limits: list[int]
) -> DataFrame:
    """Return the vote count and candidate passage for each document, template and diagonal."""
    ngram_sizes = [
        next(
            n for n in _NGRAM_SIZES if _min_required_votes(len(words), max_edits, n) > 0
        )
        for words, max_edits in zip(template_words, edit_limits)
    ]
    lowercase_text = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercase_text, F.lit(LOWERCASE_WORD_PATTERN), 0)
    position = F.col("position")

    def hash_ngram(n: int) -> Column:
        return F.xxhash64(
            F.lit(n), *(F.get("words", position + offset) for offset in range(n))
        )

    doc_ngrams = (
        docs.select(
            evaluate_once(document_key().alias("document"), words.alias("words"))
        )
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.size("words"))))
        .withColumn(
            "hash", F.explode(F.array(*map(hash_ngram, sorted(set(ngram_sizes)))))
        )
    )
    hits = lookup_join(
        doc_ngrams,
        _build_template_ngrams(
            docs.sparkSession, template_words, edit_limits, ngram_sizes
        ),
        on=["hash"],
        spread_by=["document", "position"],
        table_rows=sum(map(len, template_words)),
    )
    diagonal = position - F.col("offset")
    max_edits = F.col("slack")
    start = F.greatest(diagonal - 2 * max_edits, F.lit(0))
    passage = F.slice(
        "words", start + 1, diagonal + F.col("length") + 2 * max_edits - start
    )
    return (
        hits.withColumns({"diagonal": diagonal, "start": start, "passage": passage})
        .groupBy(
            "document",
            "template",
            "length",
            "slack",
            "least_votes",
            "diagonal",
            "start",
            "passage",
        )
        .agg(F.count("*").alias("votes"))
    )


def _select_candidates(votes: DataFrame) -> DataFrame:
    """Keep the top-voted diagonal in each window whose total votes meet the template's threshold.

    Duplicate rows inflate a document's votes, which only adds candidates to be verified.
    """
    # Scale the sort key by each template's edit limit so that one range frame fits all templates.
    diagonal_window = (
        Window.partitionBy("document", "template")
        .orderBy(F.col("diagonal") / (F.col("slack") + 0.5))
        .rangeBetween(-1, 1)
    )
    rank_key = F.struct("votes", (-F.col("diagonal")).alias("earliness"))
    return votes.withColumns(
        {
            "support": F.sum("votes").over(diagonal_window),
            "is_peak": rank_key == F.max(rank_key).over(diagonal_window),
        }
    ).filter("is_peak AND support >= least_votes")


def _verify_candidates(
    candidates: DataFrame, template_words: list[list[str]]
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def align_passages(template_ids: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = zip(template_ids.to_pylist(), passages.to_pylist())
        alignments = [
            _find_closest_span(template_words[template_id], passage)
            for template_id, passage in pairs
        ]
        return pa.array(alignments, pa.list_(pa.int32()))

    edit_distance, span_start, span_stop = (F.col("alignment")[i] for i in range(3))
    return (
        candidates.select(
            "*", evaluate_once(align_passages("template", "passage").alias("alignment"))
        )
        .filter(edit_distance <= F.col("slack"))
        .select(
            "document",
            "template",
            (F.col("start") + span_start).cast("long").alias("first_word"),
            (F.col("start") + span_stop - 1).cast("long").alias("last_word"),
            (1 - edit_distance / F.col("length")).alias("similarity"),
        )
    )


def _find_closest_span(template: list[str], passage: list[str]) -> tuple[int, int, int]:
    """Return the edit distance, start and stop of the best match in ``passage`` (Sellers' algorithm)."""
    if passage == template:
        return 0, 0, len(passage)
    words = np.array(passage, object)
    positions = np.arange(len(passage) + 1)
    # Each DP cell encodes its edit distance times ``edit_cost``, plus its alignment's start position.
    edit_cost = len(positions)
    row = positions
    for word in template:
        next_row = row + edit_cost
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + edit_cost * (words != word))
        row = (
            np.minimum.accumulate(next_row - edit_cost * positions)
            + edit_cost * positions
        )
    stop = int(row.argmin())
    return *divmod(int(row[stop]), edit_cost), stop
