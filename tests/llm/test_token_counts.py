from __future__ import annotations

from random import Random

import pytest
import sentencepiece

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    make_text_df,
    to_sorted_tuples,
)
from tickwarden.llm.queries import CONTEXT_TOKENS, PIECE_MODEL_FILE, token_budgets
from tickwarden.llm.tables import get_tokenizer_path
from tickwarden.llm.token_counts import truncate_to_token_budget, with_prefix_counts


@pytest.fixture(scope="module")
def count():
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL_FILE)
    )
    return lambda text: len(model.encode(text or ""))


def test_token_counts_match_sentencepiece(spark, corpus, corpus_dir, count):
    expected = [
        (doc_id, len((text or "").encode()), count(text), count(text) > CONTEXT_TOKENS)
        for doc_id, text in corpus
    ]
    actual_df = token_budgets(spark, corpus_dir).drop("chars_within_limit")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected)


def test_prefix_counts_match_encoding_each_prefix_separately(spark, count):
    rng = Random(0)
    fragments = [*"aeinst  =-\r\n;é語🙂▁", "the", "ing", "    "]
    cases = [(text or "")[:200] for _, text in EDGE_CASE_ROWS] + [
        "ab" * 200,
        " " * 300,
        "=" * 300,
    ]
    cases += ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    counts_df = with_prefix_counts(
        make_text_df(spark, cases), get_tokenizer_path(PIECE_MODEL_FILE)
    )
    expected = [[count(text[:end]) for end in range(len(text) + 1)] for text in cases]
    assert collect_column_by_id(counts_df, "prefix_counts") == expected


@pytest.mark.parametrize("budget", [-1, 1, 4])
def test_truncation_keeps_longest_prefix_within_budget(spark, count, budget):
    cases = ["international understanding of unbelievable things", "🙂語 é", "a", ""]
    counts_df = with_prefix_counts(
        make_text_df(spark, [*cases, None]), get_tokenizer_path(PIECE_MODEL_FILE)
    )
    prefixes_per_text = ([text[:end] for end in range(len(text) + 1)] for text in cases)
    expected = [
        max((p for p in prefixes if count(p) <= budget), default="")
        for prefixes in prefixes_per_text
    ]
    assert collect_column_by_id(
        truncate_to_token_budget(counts_df, budget), "text"
    ) == [*expected, None]
