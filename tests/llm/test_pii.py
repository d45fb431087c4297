"""All names, addresses, numbers and credentials in this file are synthetic test data."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_column_by_id,
    generate_text,
    sha256,
    make_text_df,
    to_sorted_tuples,
)
from tickwarden.llm import pii
from tickwarden.llm.queries import personal_data
from tickwarden.llm.skip_chain import propagate_beliefs
from tickwarden.llm.tables import read_table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = re.sub(r"\D", "", matched_text)
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) << i % 2) for i, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return pii.bootstrap_tagger(read_table(spark, sample_dir, "documents"))


def tag_entities(tagger, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end]) for kind, start, end in tagger.tag(pa.array([text]))[0]
    ]


def test_query_preserves_all_regex_matches(spark, corpus, corpus_dir):
    expected = []
    for doc_id, text in corpus:
        spans = sorted(find_reference_spans(text or ""), key=lambda span: span[1])
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (doc_id, *counts, sha256(",".join("%s:%d:%d" % span for span in spans)))
        )
    actual = personal_data(spark, corpus_dir).collect()
    assert to_sorted_tuples(row[:6] for row in actual) == to_sorted_tuples(expected)
    for row in actual:
        regex_spans = [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_PATTERNS
        ]
        assert sha256(",".join(regex_spans)) == row.base_sha256


def test_linear_time_patterns_match_reference_patterns():
    rng = Random(0)
    fragments = [*"a@@..._ -+(0", "1.2", "255", "256", "0007", "4111111111111111"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        assert list(pii.find_pattern_spans(text)) == find_reference_spans(text)
    assert not list(
        pii.find_pattern_spans("a" * 10**6 + " @ " + "9" * 10**6 + ".1.1.1")
    )


@pytest.mark.parametrize(
    ("cue", "entity", "again", "kind"),
    [
        ("Dear ", "Orla Quenwick", "QUENWICK", "name"),
        ("Dr. ", "Quenwick", "Quenwick", "name"),
        ("password: ", "x9Fq27hLm0Zr", "x9Fq27hLm0Zr", "secret"),
        ("SSN ", "000-12-3456", "000-12-3456", "account"),
        ("phone: ", "202 555 0143", "202 555 0143", "local_phone"),
    ],
)
def test_single_context_cue_propagates_label_to_distant_mentions(
    tagger, cue, entity, again, kind
):
    mentions = "".join(
        f" {generate_text(seed, 60).lower()} {again}" for seed in range(30)
    )
    assert (
        tag_entities(tagger, f"so {cue}{entity}{mentions}")
        == [(kind, entity)] + [(kind, again)] * 30
    )
    assert tag_entities(tagger, f"so {entity}{mentions}") == []


def test_tagger_detects_corpus_secrets_without_false_positives(tagger, corpus):
    entities = [span for _, text in corpus for span in tag_entities(tagger, text or "")]
    secrets = [
        secret
        for _, text in corpus
        for secret in re.findall(r'(?i)token = "(\w+)"', text or "")
    ]
    assert secrets and entities == [("secret", secret) for secret in secrets]


def test_redaction_masks_pii_and_preserves_other_text(spark, tagger):
    clean_texts = ["Nothing  here.", "", None]
    texts = [
        "é🙂 a@b.org, +1 10.0.0.1 555 1 Mr. Quenwick",
        "10.0.0.1 4111111111111111",
        *clean_texts,
    ]
    expected = ["é🙂 [EMAIL], [PHONE] Mr. [NAME]", "[IP] [CARD]", *clean_texts]
    assert (
        collect_column_by_id(pii.redact_pii(make_text_df(spark, texts), tagger), "text")
        == expected
    )


def test_tagger_learns_entity_type_from_labelled_rows(spark):
    rows = [(f"ward W{n:03} has room R{n:03}", [("ward", 5, 9)]) for n in range(60)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = pii.fit_tagger(spark.createDataFrame([*rows, (None, None)], schema))
    assert tag_entities(tagger, "room X900 in ward Z777") == [("ward", "Z777")]


@pytest.mark.parametrize(
    ("edges", "tolerance"), [(3, 1e-9), (4, 0.03)], ids=["tree", "loop"]
)
def test_belief_propagation_matches_exact_marginals(edges, tolerance):
    scores = np.random.default_rng(0).normal(size=(3, 4))
    endpoints = np.array([[0, 1, 2, 3], [1, 2, 3, 0]])[:, :edges]
    couplings = np.full(edges, 0.9)
    unnormalized = np.zeros_like(scores)
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise_score = couplings @ (labels[endpoints[0]] == labels[endpoints[1]])
        unnormalized[labels, range(4)] += np.exp(
            scores[labels, range(4)].sum() + pairwise_score
        )
    marginals, _ = propagate_beliefs(scores, endpoints, couplings, sweeps=40)
    assert marginals == pytest.approx(
        unnormalized / unnormalized.sum(axis=0), abs=tolerance
    )
