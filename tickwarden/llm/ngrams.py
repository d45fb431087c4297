"""Hashing, sharding and shuffle serialisation for word n-grams.

An n-gram's *context* is all its words but the last, and its *suffix* is all but the first. A text's
tokens are its words followed by an end token, which also serves as the context of the first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import zstandard

from tickwarden.llm.arrays import factorise, find_sorted, hash_pairs, find_run_starts
from tickwarden.llm.texts import WHITESPACE_TOKEN_PATTERN, TokenizedTexts

# The high bits of a key determine its shard.
_ROUTING_BITS = 20
_NGRAM_HASH_MASK = np.uint64((1 << 64 - _ROUTING_BITS) - 1)
MAX_SHARDS = 1 << _ROUTING_BITS

_END_TOKEN_KEY = np.uint64(0)


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's vocabulary index, the vocabulary's 64-bit keys, and the text offsets."""
    words = TokenizedTexts.of(texts, WHITESPACE_TOKEN_PATTERN)
    tokens, vocabulary = factorise(
        pa.array(np.insert(words.hashes(), words.bounds[1:], _END_TOKEN_KEY))
    )
    return tokens, vocabulary.to_numpy(), words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class Sharding:
    """Key scheme that co-locates each n-gram with its suffix, so both are counted in the same shard.

    A *hot* suffix would cause skew, so its n-grams are spread across shards and its count stored here.
    """

    shards: int
    hot_keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    hot_counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def with_hot(self, keys: np.ndarray, counts: np.ndarray) -> Sharding:
        keys = np.append(self.hot_keys, keys)
        counts = np.append(self.hot_counts, counts)
        sort_order = np.argsort(keys)
        return replace(self, hot_keys=keys[sort_order], hot_counts=counts[sort_order])

    def hot_count(self, keys: np.ndarray) -> np.ndarray:
        """Return the stored count for each hot key, and 0 for all other keys."""
        return np.append(self.hot_counts, 0)[find_sorted(self.hot_keys, keys)]

    def key(self, contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        hashes = hash_pairs(hash_pairs(contexts, 1), suffixes)
        return np.where(
            self.hot_count(suffixes) > 0,
            hashes,
            suffixes & ~_NGRAM_HASH_MASK | hashes & _NGRAM_HASH_MASK,
        )

    def extend(self, keys: np.ndarray) -> np.ndarray:
        """Extend the n-gram ending at each token by one token to the left and return the new keys."""
        return self.key(np.roll(keys, 1), keys)

    def split(self, sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Partition ascending keys by shard, yielding each shard id and its slice of the keys."""
        shard_ids = (sorted_keys >> 64 - _ROUTING_BITS).view(
            np.int64
        ) * self.shards >> _ROUTING_BITS
        starts = find_run_starts(shard_ids).tolist()
        for start, stop in zip(starts, [*starts[1:], len(shard_ids)]):
            yield int(shard_ids[start]), slice(start, stop)


def pack(values: np.ndarray) -> bytes:
    """Compress 8-byte values, grouped by byte plane so that unused bytes take almost no space."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return planes.T.copy().view(dtype).ravel()


def pack_deltas(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_deltas(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64))


def unpack_all(packed: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    return np.concatenate([unpack(value, dtype) for value in packed.to_pylist()])
