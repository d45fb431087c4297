from __future__ import annotations

import re
import struct
from collections.abc import Iterable
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    documents,
    generate_text,
    make_text_df,
    to_sorted_tuples,
)
from tickwarden.llm.syncmers import (
    CHARACTER_SCHEME,
    WORD_SCHEME,
    SyncmerScheme,
    fingerprint,
    likeness,
    matching_anchors,
    with_fingerprints,
)


def chained_hash(parts: Iterable[str | int]) -> int:
    """Reproduce Spark's multi-column ``xxhash64``, where each value's hash seeds the next."""
    seed = 42
    for part in parts:
        data = part.encode() if isinstance(part, str) else struct.pack("<q", part)
        seed = xxhash.xxh64_intdigest(data, seed)
    return (seed ^ 2**63) - 2**63


def reference_fingerprint(text: str | None, scheme: SyncmerScheme) -> list[int]:
    symbols = re.findall(scheme.symbol, text or "")
    first_offsets = {}
    smers = [
        reduce(lambda *pair: chained_hash(pair), symbols[start : start + scheme.s])
        for start in range(len(symbols) - scheme.s + 1)
    ]
    for offset in range(len(symbols) - scheme.k + 1):
        window = smers[offset : offset + scheme.k - scheme.s + 1]
        if min(window) in (window[0], window[-1]):
            first_offsets.setdefault(chained_hash(window) >> 32, offset)
    anchors = first_offsets or {chained_hash(symbols) >> 32: 0}
    return sorted(value << 32 | offset for value, offset in anchors.items())


@pytest.mark.parametrize("scheme", [WORD_SCHEME, CHARACTER_SCHEME])
def test_anchors_match_reference_closed_syncmers(spark, scheme):
    rows = [
        *EDGE_CASE_ROWS,
        *((length, generate_text(length, 40)[:length]) for length in range(90)),
    ]
    fingerprints_df = with_fingerprints(documents(spark, rows), scheme).select(
        "doc_id", "anchors"
    )
    expected = [(doc_id, reference_fingerprint(text, scheme)) for doc_id, text in rows]
    assert to_sorted_tuples(fingerprints_df) == to_sorted_tuples(expected)


def test_matches_shifted_passage_at_correct_offset(spark):
    passage = generate_text(1, 400)
    prefix = generate_text(2, 400)
    docs_df = with_fingerprints(
        make_text_df(spark, [passage, f"{prefix}\n{passage}", prefix, "", None])
    )
    fingerprint_cols = fingerprint(F.lit(passage)), F.col("anchors")
    compared_df = docs_df.withColumns(
        {
            "likeness": likeness(*fingerprint_cols),
            "shifts": F.array_distinct(matching_anchors(*fingerprint_cols)["shift"]),
        }
    )
    assert collect_column_by_id(compared_df, "shifts") == [[0], [400], [], [], []]
    assert collect_column_by_id(compared_df, "likeness") == [
        1,
        pytest.approx(0.5, abs=0.05),
        0,
        0,
        0,
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, corpus_dir, capsys):
    with_fingerprints(spark.read.parquet(f"{corpus_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
