"""Small test corpora and helpers. All text is synthetic, including the malformed samples."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = Sequence[tuple[int | None, str | None]]

_SYLLABLES = "ba ke ri so tu an el or ing the é ñu".split()

# Column names that the operators create, used to test for collisions with input columns.
CONFLICTING_COLUMNS = (
    "score row document simhash spans token_ids hit_words item_ids n_words contaminated toxic "
    "words position hash anchors prefix_counts matches block payload content key count"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(
        word.capitalize() + "." if rng.random() < 0.1 else word for word in words
    )


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "One"),
    (5, "Two WORDS"),
    (
        6,
        "ÉCOLE école İstanbul \u212aelvin ǅ straße ſ \u00a0nbsp\u2028line\x1cfile\x85next",
    ),
    (7, "日本語のテキスト。🙂🙂 𝔘𝔫𝔦 e\u0301 \x00nul\x7f \ufffd \U0010ffff"),
    (
        8,
        "it's we'll they'RE 'd ''s  two  spaces \n\n next <s> </s> <|endoftext|> ▁mark   ",
    ),
    (9, generate_text(9, 60)),
    (9, generate_text(9, 60)),
    (9, generate_text(10, 40)),
    (None, generate_text(11, 30)),
    (None, None),
    (-(2**63), generate_text(12, 25)),
    (2**63 - 1, generate_text(9, 60)),
    (13, generate_text(13, 30_000)),
    (14, "a" * 20_001 + " " * 1_003 + "12" * 700 + "ab" * 900),
]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def make_document_table(rows: Rows, id_column: str = "doc_id") -> pa.Table:
    ids = pa.array([row[0] for row in rows], pa.int64())
    return pa.table(
        {id_column: ids, "text": pa.array([row[1] for row in rows], pa.string())}
    )


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in (*CONFLICTING_COLUMNS, "dotted.name"):
        if name not in table.column_names:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
    return table


def write_corpus(
    output_dir: Path, rows: Rows, benchmark: Rows = (), labels: Sequence[tuple] = ()
) -> str:
    """Write the four input tables, each with extra conflicting columns, and return the directory.

    The ``pages`` table reuses the document text as its HTML.
    """
    docs = make_document_table(rows)
    lengths = pa.array(
        [None if text is None else len(text) for _, text in rows], pa.int64()
    )
    urls = [
        f"http://example.org/{doc_id}\r\nX: y" if doc_id else None for doc_id, _ in rows
    ]
    label_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    tables = {
        "documents": docs.append_column("n_chars", lengths),
        "benchmark": make_document_table(benchmark, "item_id"),
        "labels": pa.table([[row[i] for row in labels] for i in (0, 1)], label_schema),
        "pages": docs.rename_columns(["page_id", "html"]).append_column(
            "url", pa.array(urls, pa.string())
        ),
    }
    for name, table in tables.items():
        pq.write_table(with_conflicting_columns(table), output_dir / f"{name}.parquet")
    return str(output_dir)


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted deterministically for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
