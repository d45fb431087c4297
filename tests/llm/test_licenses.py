from __future__ import annotations

import pytest

from tests.llm.corpus import (
    collect_column_by_id,
    split_alphanumeric_words,
    generate_text,
    make_text_df,
    to_sorted_tuples,
    write_corpus,
)
from tickwarden.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from tickwarden.llm.licenses import scan_licenses
from tickwarden.llm.queries import license_scan


def get_notice_words(label: str) -> list[str]:
    return split_alphanumeric_words(
        next(template.text for template in NOTICE_TEMPLATES if template.label == label)
    )


def brute_force_name_matches(doc_id: int | None, text: str | None) -> tuple:
    words = split_alphanumeric_words(text)
    phrases = {
        template.label: split_alphanumeric_words(template.text)
        for template in NAME_TEMPLATES
    }
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase)] == phrase
    ]
    first_start, last_start = (
        (matches[0][0], matches[-1][0]) if matches else (None, None)
    )
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), first_start, last_start, labels


def test_license_names_and_positions_match_brute_force(spark, corpus, tmp_path):
    rows = [
        *corpus,
        *[(20, "CC BY cc-by, CC\nby; MIT_license")] * 2,
        (20, "gnu general public, gnu general public license apache licensed cc"),
        (None, "the Apache License"),
        (21, "mit licensé " + "mit license " * 2_000),
    ]
    actual = license_scan(spark, write_corpus(tmp_path, rows)).collect()
    expected = (brute_force_name_matches(*row) for row in rows)
    assert to_sorted_tuples(row[:6] for row in actual) == to_sorted_tuples(expected)
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0.8 <= row.score <= 1) if row.labels else row.score == 0


def test_notice_matching_tolerates_edits_and_rejects_partial_matches(spark):
    bsd_words = get_notice_words("bsd")
    padding = split_alphanumeric_words(generate_text(1, 10))
    cases = [
        padding + bsd_words + padding,
        padding
        + bsd_words[:6]
        + ["and", "other"]
        + bsd_words[6:14]
        + bsd_words[15:]
        + padding,
        padding + bsd_words[:9] + padding,
        bsd_words[11:] + bsd_words[:11],
        bsd_words + bsd_words,
        get_notice_words("lgpl"),
    ]
    matches_per_doc = collect_column_by_id(
        scan_licenses(make_text_df(spark, map(" ".join, cases))), "matches"
    )
    spans = [
        [(m["label"], m["first_word"], m["last_word"]) for m in matches]
        for matches in matches_per_doc
    ]
    last_index = len(bsd_words) - 1
    assert spans == [
        [("bsd", 10, 10 + last_index)],
        [("bsd", 10, 11 + last_index)],
        [],
        [],
        [("bsd", 0, last_index), ("bsd", last_index + 1, 2 * last_index + 1)],
        [("lgpl", 0, len(cases[-1]) - 1)],
    ]
    assert matches_per_doc[1][0]["similarity"] == pytest.approx(1 - 3 / len(bsd_words))


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="have words"):
        scan_licenses(make_text_df(spark, []), [LicenseTemplate("none", "?!")])
