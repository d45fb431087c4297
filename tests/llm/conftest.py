from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, Rows, generate_text, write_corpus


def _read_stored_rows(data_dir: str, table_name: str, *columns: str) -> Rows:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(table[column].to_pylist() for column in columns)))


@pytest.fixture(scope="session")
def corpus(sample_dir: str) -> Rows:
    """Return the edge-case rows plus sample documents, with IDs offset to avoid collisions."""
    sample_rows = _read_stored_rows(sample_dir, "documents", "doc_id", "text")[:300]
    return [*EDGE_CASE_ROWS, *((doc_id + 100, text) for doc_id, text in sample_rows)]


@pytest.fixture(scope="session")
def items(sample_dir: str) -> Rows:
    edge_cases = [
        (100, "Two words"),
        (100, "two words"),
        (9, generate_text(9, 60)),
        (None, "one"),
        (7, None),
    ]
    return [
        *_read_stored_rows(sample_dir, "benchmark", "item_id", "text"),
        *edge_cases,
        (8, "?!"),
    ]


@pytest.fixture(scope="session")
def corpus_dir(
    tmp_path_factory: pytest.TempPathFactory, corpus: Rows, items: Rows
) -> str:
    labels = [(4, 1), (4, 0), (5, None), (None, 1), (9, 0), (9, 0), (1, 0), (99, 1)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), corpus, items, labels)
