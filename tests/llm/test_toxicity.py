from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_column_by_id,
    generate_text,
    make_text_df,
    to_sorted_tuples,
)
from tickwarden.llm.logistic import fit_logistic, sigmoid
from tickwarden.llm.queries import toxicity_scores, toxicity_training_labels
from tickwarden.llm.tables import sample_by_hash, read_table
from tickwarden.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    held_out = (
        toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    training_ids = {
        row.doc_id for row in toxicity_training_labels(spark, sample_dir).collect()
    }
    assert training_ids.isdisjoint(row.doc_id for row in held_out)
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.03


def test_edge_case_rows_and_labels_are_scored_on_text_only(spark, corpus, corpus_dir):
    scores = toxicity_scores(spark, corpus_dir).collect()
    assert to_sorted_tuples(row[:1] for row in scores) == to_sorted_tuples(
        row[:1] for row in corpus
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1


def test_detects_unseen_variants_of_toxic_word(spark):
    # "Zorblug" is an insult made up for this test.
    training_texts = [
        generate_text(seed, 40) + " zorblug" * (seed % 5 == 0) for seed in range(300)
    ]
    labels_df = spark.range(300).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    model = fit_toxicity(
        make_text_df(spark, training_texts), labels_df, sample_rows=150
    )
    cases = [
        generate_text(1_000, 40) + " ZORBLUGS!",
        "you megazorblug",
        generate_text(1_000, 4_000),
        "",
        None,
    ]
    scores = collect_column_by_id(
        score_toxicity(make_text_df(spark, cases), model), "score"
    )
    assert [score >= THRESHOLD for score in scores] == [True, True, False, False, False]


def test_sample_size_is_bounded_under_key_skew(spark):
    skewed_df = spark.range(900).selectExpr("if(id < 300, NULL, id % 50) AS doc_id")
    assert 24 <= sample_by_hash(skewed_df, 30, by="doc_id").count() <= 30
    assert sample_by_hash(skewed_df, 900, by="doc_id").count() == 900


def test_logistic_fit_converges():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 5))
    labels = (rng.random(200) < sigmoid(matrix[:, 0] * 2 - 1)).astype(int)
    row_indices, col_indices = np.nonzero(matrix)
    weights, intercept = fit_logistic(
        row_indices, col_indices, matrix.ravel(), labels, 5, penalty=1.0
    )
    gradient = matrix.T @ (sigmoid(matrix @ weights + intercept) - labels) + weights
    assert gradient == pytest.approx(0, abs=0.1)
