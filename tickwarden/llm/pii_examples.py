"""Synthetic training data for running the PII tagger on unlabelled corpora.

Synthetic entities are injected into excerpts of the corpus itself. Each appears once after a cue and
may be repeated without one. Decoys (hard negatives) have the same format but no entity cue, so the
tagger must learn the cues and propagate them along skip edges instead of flagging unusual tokens.
"""

from __future__ import annotations

import string
from random import Random

from tickwarden.llm.skip_chain import Span

# Cue words that precede each kind of entity, in English, German, French and Spanish.
_ENTITY_CUES = {
    "name": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Dear",
        "my name is",
        "signed by",
        "Author:",
        "Patient:",
        "Herr",
        "Frau",
        "Monsieur",
        "Madame",
        "Señor",
        "Señora",
    ),
    "secret": (
        "token",
        "password",
        "secret",
        "api_key",
        "access_key",
        "Passwort",
        "mot de passe",
        "contraseña",
    ),
    "account": (
        "account number",
        "IBAN",
        "SSN",
        "passport",
        "customer id",
        "Kontonummer",
        "compte",
        "DNI",
    ),
    "local_phone": (
        "phone",
        "tel",
        "mobile",
        "fax",
        "call",
        "Telefon",
        "téléphone",
        "teléfono",
    ),
}
_DECOY_CUES = (
    "",
    "",
    "",
    "in ",
    "the ",
    "see ",
    "order ",
    "version = ",
    "commit: ",
    "Note: ",
)

# Separators allowed between a cue and its entity.
_SEPARATORS = {
    "name": (" ",),
    "secret": (' = "', '="', " = ", "=", ": ", '": "'),
    "account": (" ", ": "),
    "local_phone": (" ", ": "),
}

# Number formats, where 9 is any digit and A is any uppercase letter.
_ENTITY_FORMATS = {
    "account": (
        "99999999",
        "9999999999",
        "999-99-9999",
        "A99999999",
        "AA99999999999999999999",
    ),
    "local_phone": (
        "999-999-9999",
        "999 999 9999",
        "9999 999999",
        "9999999999",
        "99 99 99 99 99",
    ),
}
_PLACEHOLDER_ALPHABETS = {"9": string.digits, "A": string.ascii_uppercase}

_ENTITIES, _DECOYS, _MOST_REPEATS = 2, 2, 2


def inject_synthetic_entities(excerpt: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert entities and decoys between the excerpt's words; return the text and entity spans."""
    parts: list[tuple[str, str, str | None]] = [
        ("", word, None) for word in excerpt.split(" ")
    ]
    for is_entity in [True] * _ENTITIES + [False] * _DECOYS:
        kind = rng.choices(
            list(_ENTITY_CUES), [len(cues) for cues in _ENTITY_CUES.values()]
        )[0]
        value = _generate_entity(kind, rng)
        cue = rng.choice(_ENTITY_CUES[kind]) + rng.choice(_SEPARATORS[kind])
        mentions = [(cue if is_entity else rng.choice(_DECOY_CUES), value)]
        for _ in range(rng.randint(0, _MOST_REPEATS)):
            variants = [value, *value.split(), value.split()[-1].upper()]
            mentions.append(("", rng.choice(variants) if kind == "name" else value))
        for prefix, mention in mentions:
            position = rng.randint(0, len(parts))
            parts.insert(position, (prefix, mention, kind if is_entity else None))

    text, spans = "", []
    for prefix, mention, kind in parts:
        text += prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(mention)))
        text += mention + ('" ' if prefix.endswith('"') else " ")
    return text, spans


def _generate_entity(kind: str, rng: Random) -> str:
    if kind == "name":
        return " ".join(_generate_name(rng) for _ in range(rng.choice((1, 2, 2, 2))))
    if kind == "secret":
        alphabet = string.digits * 2 + rng.choice(("abcdef", string.ascii_letters))
        return "".join(rng.choices(alphabet, k=rng.choice((8, 12, 16, 24, 40))))
    entity_format = rng.choice(_ENTITY_FORMATS[kind])
    return "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in entity_format
    )


def _generate_name(rng: Random) -> str:
    alphabets = ("bcdfghjklmnprstvwz", "aeiou")
    length = rng.randint(3, 11)
    return "".join(rng.choice(alphabets[i % 2]) for i in range(length)).capitalize()
