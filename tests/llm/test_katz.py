from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    generate_text,
    split_on_whitespace,
    make_text_df,
    to_sorted_tuples,
)
from tickwarden.llm.katz import fit_katz, good_turing_discounts, load_katz, save_katz
from tickwarden.llm.katz_scoring import score_texts
from tickwarden.llm.queries import language_model_scores

# These sentinel tokens contain a space, so they cannot collide with real words.
MARK, UNKNOWN = "end mark", "unknown word"


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    """Return the longest n-gram of at most ``order`` tokens ending at each token."""
    tokens = (MARK, *split_on_whitespace(text), MARK)
    return [tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)]


def fit_reference_katz(train_texts: list[str | None], order: int):
    """Fit a reference Katz backoff model directly from the definition.

    Return the n-gram counts and a function giving the conditional probability of an n-gram's last
    word.
    """
    longest_ngrams = (
        ngram for text in train_texts for ngram in extract_ngrams(text, order)
    )
    counts = Counter(
        ngram[start:] for ngram in longest_ngrams for start in range(len(ngram))
    )
    ngrams_by_context = defaultdict(list)
    for ngram in counts:
        ngrams_by_context[ngram[:-1]].append(ngram)
    context_totals = {
        context: sum(map(counts.get, ngrams))
        for context, ngrams in ngrams_by_context.items()
    }
    discounts = {
        n: good_turing_discounts(
            Counter(count for ngram, count in counts.items() if len(ngram) == n)
        )
        for n in range(1, order + 1)
    }

    @cache
    def backoff_weight(context: tuple) -> float:
        observed = ngrams_by_context[context]
        leftover_mass = 1 - sum(map(probability, observed))
        return (
            leftover_mass / (1 - sum(probability(ngram[1:]) for ngram in observed))
            if context
            else leftover_mass
        )

    def probability(ngram: tuple) -> float:
        if count := counts[ngram]:
            return (count - discounts[len(ngram)][min(count, 6)]) / context_totals[
                ngram[:-1]
            ]
        return backoff_weight(ngram[:-1]) * (probability(ngram[1:]) if ngram[1:] else 1)

    return counts, probability


def test_scores_match_reference_model(spark, corpus, corpus_dir):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0

    counts, probability = fit_reference_katz(
        [text for doc_id, text in corpus if not is_held_out(doc_id)], 2
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total, expected = sum(unigram_counts), []
    for doc_id, text in corpus:
        token_counts = [counts[ngram] for ngram in extract_ngrams(text, 1)]
        baseline = sum(
            log10((count + 0.1) / (total + 0.1 * (len(unigram_counts) + 1)))
            for count in token_counts
        )
        score = sum(log10(probability(ngram)) for ngram in extract_ngrams(text, 2))
        num_in_vocab = np.count_nonzero(token_counts)
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                int(num_in_vocab),
                total,
                baseline,
                score,
            )
        )
    actual = to_sorted_tuples(language_model_scores(spark, corpus_dir))
    for row, expected_row in zip(actual, to_sorted_tuples(expected), strict=True):
        assert row[:5] == expected_row[:5] and row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0


def test_reloaded_trigram_model_matches_reference_across_blocks_and_replicated_shards(
    spark, tmp_path
):
    train_texts = [generate_text(seed, 80) + " the end" * 9 for seed in range(40)] + [
        "",
        None,
        "one",
    ]
    eval_texts = (
        train_texts[::3]
        + [generate_text(99, 300)]
        + [text for _, text in EDGE_CASE_ROWS[:8]]
    )
    _, probability = fit_reference_katz(train_texts, 3)
    model = fit_katz(
        make_text_df(spark, train_texts).repartition(3), order=3, shard_bytes=1_000
    )
    save_katz(model, str(tmp_path / "model"))
    model = load_katz(spark, str(tmp_path / "model"))
    scores_df = score_texts(
        make_text_df(spark, eval_texts), model, block_bytes=1_500, bytes_per_lookup=200
    )
    expected = [
        sum(log10(probability(ngram)) for ngram in extract_ngrams(text, 3))
        for text in eval_texts
    ]
    assert collect_column_by_id(scores_df, "score") == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "context", [(), (MARK,), ("the",), ("the", "end"), (UNKNOWN, "ba")]
)
def test_reference_probabilities_sum_to_one(context):
    counts, probability = fit_reference_katz(
        [generate_text(seed, 80) + " the end" * 9 for seed in range(40)], 3
    )
    vocabulary = [ngram for ngram in counts if len(ngram) == 1] + [(UNKNOWN,)]
    assert sum(probability(context + word) for word in vocabulary) == pytest.approx(
        1, abs=1e-12
    )


def test_discounts_match_katz_formula():
    frequencies = {1: 1_000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 42}
    correction = 6 * 42 / 1_000
    discount_ratios = {
        1: (0.6 - correction) / (1 - correction),
        2: (1.5 / 2 - correction) / (1 - correction),
    }
    discounts = good_turing_discounts(frequencies)
    assert [1 - discounts[1], 2 - discounts[2]] == pytest.approx(
        [discount_ratios[1], 2 * discount_ratios[2]]
    )
    for degenerate_frequencies in ({}, {1: 5}, {2: 9}, {1: 1, 2: 50, 6: 99}):
        discounts = good_turing_discounts(degenerate_frequencies)
        assert all(0 < discounts[count] < count for count in range(1, len(discounts)))


def test_empty_model_treats_all_tokens_as_unknown(spark):
    scores_df = score_texts(
        make_text_df(spark, ["some words"]), fit_katz(make_text_df(spark, []))
    )
    assert to_sorted_tuples(scores_df) == [(0, 3, 0, 0.0, 0.0)]
