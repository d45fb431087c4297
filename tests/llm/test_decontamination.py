from __future__ import annotations

from collections import defaultdict

import numpy as np

from tests.llm.corpus import (
    Rows,
    collect_column_by_id,
    split_alphanumeric_words,
    generate_text,
    sha256,
    make_text_df,
    to_sorted_tuples,
)
from tickwarden.llm import decontamination
from tickwarden.llm.queries import benchmark_contamination


def benchmark(spark, texts: list[str]):
    return make_text_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(rows: Rows, items: Rows):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in rows:
        words = split_alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), len(
            matched_ids
        ), digest, is_contaminated


def test_contamination_matches_brute_force(spark, corpus, items, corpus_dir):
    expected = to_sorted_tuples(brute_force_contamination(corpus, items))
    assert to_sorted_tuples(benchmark_contamination(spark, corpus_dir)) == expected
    assert {row[-1] for row in expected if row[2]} == {True, False}


def test_drops_at_five_percent_overlap_and_ngrams_do_not_span_documents(spark):
    texts = [
        "zip zap " + generate_text(1, 38),
        "zip zap " + generate_text(1, 39),
        "ends in zip",
        "zap opens",
    ]
    clean_df = decontamination.drop_contaminated(
        make_text_df(spark, texts), benchmark(spark, ["Zip, zap!"])
    )
    assert collect_column_by_id(clean_df, "text") == texts[1:]


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    # Force collisions: with a zero multiplier, the rolling hash depends only on the last word.
    monkeypatch.setattr(decontamination, "_ROLL", np.uint64(0))
    docs_df = make_text_df(spark, ["x end", "b end"])
    benchmark_df = benchmark(spark, ["a end", "b end"])
    assert collect_column_by_id(
        decontamination.find_contamination(docs_df, benchmark_df), "item_ids"
    ) == [[], ["1"]]


def test_removes_spans_when_benchmark_is_split_across_broadcasts(spark):
    docs_df = make_text_df(
        spark, ["Keep É. Red, GREEN blue! keep; gold", "clean  text", None]
    )
    benchmark_df = benchmark(spark, ["red green", "green blue", "gold"])
    clean_df = decontamination.remove_contaminated_spans(
        docs_df, benchmark_df, broadcast_bytes=20
    )
    assert to_sorted_tuples(clean_df.select("doc_id", "text", "n_hit", "item_ids")) == [
        (0, "Keep É. ! keep; ", 4, ["0", "1", "2"]),
        (1, "clean  text", 0, []),
        (2, None, 0, []),
    ]
