"""Vectorised work on texts inside a task: bounded chunks, words and code points."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickwarden.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    factorise,
    flatten_bytes,
    release_memory,
)
from tickwarden.llm.columns import sanitized_text

CHUNK_BYTES = 2 << 20

# The two kinds of word, as they are matched once A-Z are lower-cased: runs of anything but ASCII
# white space, and runs of ASCII letters, digits and non-ASCII characters.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
LOWERCASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIXED_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SPACE = ord(" ")


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Runs of whole texts of at most ``chunk_bytes``; a longer text is a run of its own."""
    bounds = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(bounds, bounds[start] + chunk_bytes, side="right")) - 1
        )
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop
    release_memory()


def with_text_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    columns: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``columns`` (in DDL) that ``compute(texts, *inputs)`` returns, chunk by chunk.

    Only the text and the further inputs travel to Python, and nothing is shuffled.
    """
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_type(schema))

    def by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_chunk_slices(batch.field(0), chunk_bytes):
                results = zip(compute(*batch[rows].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    computed = F.arrow_udf(by_chunk, schema)(F.struct(sanitized_text(), *inputs))
    carrier = schema.names[0]
    # Filters cannot be pushed through a generator, which would run the function a second time.
    docs = docs.withColumn(carrier, F.explode(F.array(computed)))
    return docs.withColumns({name: F.col(carrier)[name] for name in schema.names})


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts laid end to end, and their bounds."""
    points = np.frombuffer(
        flatten_bytes(texts)[0].decode().encode("utf-32-le"), np.uint32
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def build_char_class_table(*patterns: str) -> np.ndarray:
    """For every code point, the number from 1 of the last pattern that matches it, else 0."""
    every = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    classes = np.zeros(len(every), np.uint8)
    for number, pattern in enumerate(patterns, 1):
        for run in regex.finditer(f"{pattern}+", every):
            classes[run.start() : run.end()] = number
    return classes


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, with A-Z lower-cased."""

    data: bytes  # Every word, followed by one space.
    offsets: np.ndarray  # The bounds of the words in ``data``.
    bounds: np.ndarray  # The bounds of the texts, counted in words.

    @classmethod
    def of(cls, texts: pa.Array, word: str) -> TokenizedTexts:
        """Split ``texts``; ``word`` is ``SPACED_WORD`` or ``PLAIN_WORD``."""
        inside = set(b"".join(re.findall(word.encode(), bytes(range(256)))))
        table = bytes(
            byte if byte in inside else _SPACE for byte in bytes(range(256)).lower()
        )
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        raw, text_bounds = flatten_bytes(
            pc.binary_join_element_wise(texts, empty, space)
        )
        spaced = np.frombuffer(raw.translate(table), np.uint8)
        kept = spaced != _SPACE
        ends = np.flatnonzero(kept[:-1] > kept[1:]) + 1
        kept[ends] = True
        data = spaced[kept]
        offsets = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        return cls(data.tobytes(), offsets, np.searchsorted(ends, text_bounds))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """The words from each start up to its stop, joined by spaces."""
        data = self.data
        spans = zip(self.offsets[starts].tolist(), (self.offsets[stops] - 1).tolist())
        return [data[start:stop] for start, stop in spans]

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's index among the distinct words, and those, each with its closing space."""
        return factorise(binary_array(np.frombuffer(self.data, np.uint8), self.offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        indices, vocabulary = self.distinct()
        hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(vocabulary))[indices]
