from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    generate_text,
    split_on_whitespace,
    to_sorted_tuples,
)
from tickwarden.llm import hamming
from tickwarden.llm.queries import simhash_groups
from tickwarden.llm.simhash import drop_near_duplicates


def simhash(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << int(bit) for bit in np.flatnonzero(2 * bits.sum(axis=0) > len(hashes))
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def groups(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def test_simhash_groups_match_brute_force(spark, corpus, corpus_dir):
    doc_codes = [(doc_id, simhash(text)) for doc_id, text in corpus]
    codes = {code for _, code in doc_codes}
    components = groups(
        codes, (pair for pair in combinations(codes, 2) if hamming_distance(*pair) <= 2)
    )

    def get_min_doc_id(code: int) -> int | None:
        ids = (
            doc_id
            for doc_id, other in doc_codes
            if other in components[code] and doc_id is not None
        )
        return min(ids, default=None)

    expected = [
        (doc_id, f"{code:016x}", get_min_doc_id(code)) for doc_id, code in doc_codes
    ]
    assert to_sorted_tuples(simhash_groups(spark, corpus_dir)) == to_sorted_tuples(
        expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 5_000)
    unrelated_text = generate_text(2, 50)
    variants = (text + generate_text(seed, 30) for seed in range(99))
    near_duplicate = next(
        variant
        for variant in variants
        if hamming_distance(simhash(variant), simhash(text)) == 2
    )
    rows = [
        (7, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, text),
        (None, unrelated_text),
        (None, unrelated_text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (5, None), (6, " ")])
    )
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        [(3, near_duplicate), (None, unrelated_text), (5, None)]
    )


@pytest.mark.parametrize(("reach", "bucket_codes"), [(2, 10_000), (2, 6), (3, 6)])
def test_hamming_edges_match_brute_force_connected_components(
    spark, reach, bucket_codes
):
    rng, codes = Random(reach), set()
    for cluster_size in (400, 40, *[4] * 60):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.choice((1, 2, 2, 3, 5)))
            codes.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    codes_df = spark.createDataFrame(pa.table({"code": sorted(codes)}))
    edges = set(
        to_sorted_tuples(hamming.find_hamming_edges(codes_df, reach, bucket_codes))
    )
    expected_edges = {
        pair
        for pair in combinations(sorted(codes), 2)
        if hamming_distance(*pair) <= reach
    }
    assert {tuple(sorted(edge)) for edge in edges} <= expected_edges
    assert groups(codes, edges) == groups(codes, expected_edges)
    assert edges == expected_edges or bucket_codes < len(codes)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 4, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 3), repeat=3)
        if sum(allocation) == 2 - 3 + 1
    ]
    for code_index, thresholds in enumerate(
        hamming.allocate_thresholds(costs).T.tolist()
    ):
        total_costs = {
            allocation: costs[range(3), np.add(allocation, 1), code_index].sum()
            for allocation in valid_allocations
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    parity = np.arange(64) % 2
    partitions = hamming.group_correlated_bits(
        np.where(parity[:, None] == parity, -0.9, 0.1), 2
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]
