from __future__ import annotations

from collections.abc import Iterator

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_text,
    write_corpus,
)
from tests.side_by_side import side_by_side
from tickwarden.llm import queries

QUERIES = [
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.simhash_groups,
    queries.byte_bpe_round_trip,
    queries.warc_round_trip,
    queries.license_scan,
    queries.token_budgets,
    queries.personal_data,
    queries.toxicity_scores,
    queries.benchmark_contamination,
]


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    # The toxic word and the email address are synthetic test data.
    labelled_rows = [
        (n, generate_text(n, 40) + " zorblug" * (n % 5 == 0)) for n in range(100, 400)
    ]
    dirty_rows = [
        (500, generate_text(500, 40) + " zorblug"),
        (501, generate_text(101, 40).replace(" ", "\n")),
        (502, generate_text(502, 60) + " " + generate_text(7, 20)),
        (503, "write to someone@example.org today"),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in labelled_rows]
    data_dir = write_corpus(
        tmp_path,
        [*labelled_rows, *dirty_rows, *EDGE_CASE_ROWS],
        [(1, generate_text(7, 20))],
        labels,
    )

    rows = corpus_pipeline.run(spark, data_dir).collect()
    duplicates = [
        (2, ""),
        (3, " \t\r\n "),
        (None, None),
        (2**63 - 1, generate_text(9, 60)),
    ]
    expected = {row for row in labelled_rows if row[0] % 5} | set(
        EDGE_CASE_ROWS
    ).difference(duplicates)
    expected.add((503, "write to [EMAIL] today"))
    assert (
        len(rows) == len(expected)
        and {(row.doc_id, row.text) for row in rows} == expected
    )
    for row in rows:
        assert row.round_trip and row.n_tokens == len(row.token_ids)
        assert row.n_chars == (row.text and len(row.text))
        assert {row[name] for name in CONFLICTING_COLUMNS if name != "token_ids"} == {
            "extra"
        }


@pytest.fixture(scope="module")
def from_nothing(request, spark, tmp_path_factory) -> Iterator[dict]:
    data_dir = write_corpus(tmp_path_factory.mktemp("no_documents"), [])
    with side_by_side(
        request, "query", lambda query: query(spark, data_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(from_nothing, query):
    assert from_nothing[query].result() == []
