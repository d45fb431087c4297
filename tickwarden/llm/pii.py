"""PII detection and redaction using regular expressions and a context-aware skip-chain tagger.

The patterns match e-mail and IP addresses, card numbers and international phone numbers. The tagger
adds names, secrets, account numbers and local phone numbers, along with their other mentions in the
same document. Documents are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.pii_examples import inject_synthetic_entities
from tickwarden.llm.skip_chain import SkipChainModel, Span
from tickwarden.llm.tables import sample_by_hash
from tickwarden.llm.texts import with_text_columns

# A match only counts if its capture group matched. The first two patterns also consume runs that
# fail to match, since retrying from each character would take quadratic time and still fail.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+((?:\.[0-9]+){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
PATTERN_KINDS = tuple(_PATTERNS)

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"
_EXCERPT_CHARACTERS = 300


def fit_tagger(labelled: DataFrame, sample_rows: int = 2_000) -> SkipChainModel:
    """Train a tagger on at most ``sample_rows`` rows of ``text`` and ``spans``.

    Spans use the ``find_pii`` schema and may be of any kind. Null ``spans`` means no entities.
    """
    rows = sample_by_hash(
        labelled.select(sanitized_text().alias("text"), "spans"), sample_rows, "text"
    )
    rows = sorted(rows.collect(), key=lambda row: row.text)
    spans = [
        [(span.kind, span.start, span.end) for span in row.spans or ()] for row in rows
    ]
    return SkipChainModel.fit([row.text for row in rows], spans)


def bootstrap_tagger(
    docs: DataFrame, sample_rows: int = 1_200, seed: int = 0
) -> SkipChainModel:
    """Train a tagger without labels by injecting synthetic entities into ``sample_rows`` excerpts.

    Excerpts are reused if ``docs`` is too small. If it is empty, only the injected text is used.
    """
    text = sanitized_text()
    start = F.pmod(
        F.xxhash64(text), F.greatest(F.length(text) - _EXCERPT_CHARACTERS, F.lit(1))
    )
    excerpt = F.substring(text, start.cast("int") + 1, _EXCERPT_CHARACTERS)
    rows = sample_by_hash(docs, sample_rows, by="doc_id").select(excerpt).collect()
    excerpts = sorted(row[0] for row in rows) or [""]
    rng = Random(seed)
    examples = [
        inject_synthetic_entities(text, rng)
        for text in islice(cycle(excerpts), sample_rows)
    ]
    return SkipChainModel.fit(*zip(*examples))


def find_pii(docs: DataFrame, tagger: SkipChainModel) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start`` and exclusive ``end`` of each entity, in code points.

    Spans are sorted by start, then in ``PATTERN_KINDS`` order. Spans from different patterns may
    overlap, but tagger spans never overlap any other span. A null or empty text has no spans.
    """
    return with_text_columns(
        docs, lambda texts: (_find_all_spans(tagger, texts),), _SPANS_SCHEMA
    )


def redact_pii(docs: DataFrame, tagger: SkipChainModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Masking one number can expose
    an adjacent one, so masking repeats until no pattern matches. Null texts and texts without spans
    are left unchanged.
    """
    return with_text_columns(
        docs, partial(_redact_batch, tagger), "text string", F.isnull("text")
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost non-overlapping matches, skipping those that fail validation."""
    for kind, pattern in _PATTERNS.items():
        if kind == "email" and "@" not in text:
            continue
        for match in pattern.finditer(text):
            if match.lastindex and _is_valid_match(kind, match[0]):
                yield kind, *match.span()


def _is_valid_match(kind: str, matched_text: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in matched_text.split(".")]
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = [int(character) for character in matched_text if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _find_all_spans(tagger: SkipChainModel, texts: pa.Array) -> list[list[Span]]:
    spans = tagger.tag(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        text = texts[row].as_py()
        pattern_spans, covered = list(find_pattern_spans(text)), bytearray(len(text))
        for _, start, end in pattern_spans:
            covered[start:end] = b"\x01" * (end - start)
        tagger_spans = [
            span for span in spans[row] if not any(covered[span[1] : span[2]])
        ]
        spans[row] = sorted(pattern_spans + tagger_spans, key=lambda span: span[1])
    return spans


def _redact_batch(tagger: SkipChainModel, texts: pa.Array, is_null: pa.Array):
    rows = zip(texts.to_pylist(), _find_all_spans(tagger, texts), is_null.to_pylist())
    return (
        [
            None if text_is_null else _mask_spans(text, spans)
            for text, spans, text_is_null in rows
        ],
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    while spans:
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        text = "".join(parts) + text[cursor:]
        spans = list(find_pattern_spans(text))
    return text
