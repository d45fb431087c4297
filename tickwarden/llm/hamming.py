"""Hamming-distance similarity join on 64-bit codes, using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, with the thresholds
summing to ``distance - m + 1``. Any two codes within ``distance`` are then within the threshold of
at least one partition (Qin et al. 2018). Each code selects the thresholds that minimise its
expected candidate count, probes the buckets within those thresholds, and verifies the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.llm.tables import sum_batch_arrays
from tickwarden.sources.scratch import truncate_lineage

CODE_BITS = 64
MAX_BUCKET_CODES = 256

# Candidate counts are estimated from exact histograms over chunks of at most this many bits.
_HISTOGRAM_BITS = 11


@dataclass(frozen=True)
class BitPartition:
    bits: list[int]
    # One array per bit chunk: the fraction of all codes at each distance from each chunk value.
    shares: list[np.ndarray]

    @property
    def mask(self) -> int:
        return _bits_to_mask(self.bits)


def find_hamming_edges(
    codes: DataFrame, distance: int, bucket_codes: int = MAX_BUCKET_CODES
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct longs in ``code``, each within ``distance`` bits.

    Any two codes within ``distance`` end up in the same connected component, though not always with
    a direct edge. No probe is compared with more than ``bucket_codes`` codes: codes that belong to
    or probe a larger (hot) bucket are connected through midpoints instead, at a cost linear in the
    number of such codes.
    """
    total, correlations = _bit_correlations(codes)
    bit_groups = group_correlated_bits(
        correlations, _choose_partition_count(total, distance)
    )
    partitions = _build_bit_partitions(codes, bit_groups, distance)

    masked_codes = [
        F.col("code").bitwiseAND(partition.mask) for partition in partitions
    ]
    index = codes.select(
        "code", F.posexplode(F.array(*masked_codes)).alias("part", "bucket")
    )
    probes = codes.select("code").mapInArrow(
        partial(_generate_probes, partitions, total, distance),
        "code long, part int, bucket long",
    )
    join_keys = ["part", "bucket"]
    hot_buckets = truncate_lineage(
        index.groupBy(*join_keys).count().filter(F.col("count") > bucket_codes)
    )
    small_bucket_index = index.join(
        hot_buckets, join_keys, "left_anti"
    ).withColumnRenamed("code", "a")
    verified_edges = (
        probes.withColumnRenamed("code", "b")
        .join(small_bucket_index.hint("shuffle_hash"), join_keys)
        .filter(f"a < b AND bit_count(a ^ b) <= {distance}")
        .select("a", "b")
    )
    if hot_buckets.isEmpty():
        return verified_edges.distinct()
    hot_bucket_codes = (
        index.unionByName(probes)
        .join(hot_buckets, join_keys, "left_semi")
        .select("code")
        .distinct()
    )
    return verified_edges.unionByName(
        _find_midpoint_edges(hot_bucket_codes, distance)
    ).distinct()


def group_correlated_bits(correlations: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated unassigned bit."""
    abs_correlations = np.abs(correlations)
    unassigned = list(range(CODE_BITS))
    groups = []
    for size in _even_split(CODE_BITS, num_groups):
        group: list[int] = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(
                        abs_correlations[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return minimum-cost thresholds ``[part, code]``, given ``costs[part, threshold + 1, code]``.

    Uses dynamic programming to distribute ``distance + 1`` units, where a partition's threshold is
    its units minus 1. ``min_costs[units]`` is the minimum cost of allocating that many units to the
    partitions processed so far.
    """
    num_parts, num_choices, num_codes = costs.shape
    min_costs, backpointers = costs[0], []
    for part in range(1, num_parts):
        candidate_costs = np.full((num_choices, num_choices, num_codes), np.inf)
        for units in range(num_choices):
            candidate_costs[units, units:] = (
                costs[part, units] + min_costs[: num_choices - units]
            )
        min_costs = candidate_costs.min(axis=0)
        backpointers.append(candidate_costs.argmin(axis=0))
    allocations = []
    remaining = np.full(num_codes, num_choices - 1)
    for best_units in reversed(backpointers):
        allocations.append(best_units[remaining, np.arange(num_codes)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _even_split(total: int, num_parts: int) -> list[int]:
    return [(total + part) // num_parts for part in range(num_parts)]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, num_flips) for num_flips in range(radius + 1))


def _bits_to_mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == CODE_BITS - 1 else 1 << bit for bit in bits)


def _flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return every XOR mask that flips at most ``radius`` of the given bits."""
    subsets = (
        subset
        for num_flips in range(radius + 1)
        for subset in combinations(bits, num_flips)
    )
    return np.array([_bits_to_mask(subset) for subset in subsets], np.int64)


def _choose_partition_count(total: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Narrower partitions need fewer probes, but their buckets fill faster as the code count grows.
    """

    def estimate_cost(num_parts: int) -> float:
        widths_and_units = zip(
            _even_split(CODE_BITS, num_parts), _even_split(distance + 1, num_parts)
        )
        return sum(
            _hamming_ball_size(width, units - 1) * (1 + total / 2**width)
            for width, units in widths_and_units
        )

    return min(range(1, distance + 2), key=estimate_cost)


def _split_bit_chunks(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))


def _extract_chunk_values(codes: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return (codes[:, None] >> chunk & 1) @ (1 << np.arange(len(chunk)))


def _bit_correlations(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of codes and the correlation matrix of their bits."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = np.ones((len(batch), CODE_BITS + 1))
        bits[:, :CODE_BITS] = (
            batch["code"].to_numpy()[:, None] >> np.arange(CODE_BITS) & 1
        )
        return (bits.T @ bits).astype(np.int64).ravel()

    counts = sum_batch_arrays(
        codes.select("code"), (CODE_BITS + 1) ** 2, count_cooccurrences
    )
    total = int(counts[-1])
    joint_probs = counts.reshape(CODE_BITS + 1, -1)[:CODE_BITS, :CODE_BITS] / max(
        total, 1
    )
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return total, covariances / np.outer(std_devs, std_devs)


def _build_bit_partitions(
    codes: DataFrame, bit_groups: list[list[int]], distance: int
) -> list[BitPartition]:
    chunks = [chunk for bits in bit_groups for chunk in _split_bit_chunks(bits)]
    num_bins = 1 << _HISTOGRAM_BITS

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        chunk_values = (
            _extract_chunk_values(batch["code"].to_numpy(), chunk) for chunk in chunks
        )
        return np.concatenate(
            [np.bincount(values, minlength=num_bins) for values in chunk_values]
        )

    def compute_distance_probs(histogram: np.ndarray) -> np.ndarray:
        distance_counts = np.zeros((distance + 1, num_bins))
        for flip_mask in _flip_masks(range(_HISTOGRAM_BITS), distance).tolist():
            distance_counts[flip_mask.bit_count()] += histogram[
                np.arange(num_bins) ^ flip_mask
            ]
        return distance_counts / max(histogram.sum(), 1)

    counts = sum_batch_arrays(
        codes.select("code"), len(chunks) * num_bins, compute_histograms
    )
    histograms = iter(counts.reshape(len(chunks), num_bins))
    return [
        BitPartition(
            bits,
            [compute_distance_probs(next(histograms)) for _ in _split_bit_chunks(bits)],
        )
        for bits in bit_groups
    ]


def _estimate_costs(
    partition: BitPartition, codes: np.ndarray, total: int, distance: int
) -> np.ndarray:
    """Return the probe count plus expected candidate count for each threshold, starting at -1.

    Bit chunks are assumed to be independent.
    """
    distance_probs = np.zeros((distance + 1, len(codes)))
    distance_probs[0] = 1
    for chunk, shares in zip(_split_bit_chunks(partition.bits), partition.shares):
        chunk_probs = shares[:, _extract_chunk_values(codes, chunk)]
        distance_probs = np.array(
            [
                (distance_probs[: radius + 1] * chunk_probs[radius::-1]).sum(axis=0)
                for radius in range(distance + 1)
            ]
        )
    probe_counts = np.array(
        [
            [_hamming_ball_size(len(partition.bits), radius)]
            for radius in range(distance + 1)
        ]
    )
    return np.vstack(
        [np.zeros(len(codes)), probe_counts + total * distance_probs.cumsum(axis=0)]
    )


def _generate_probes(
    partitions: list[BitPartition],
    total: int,
    distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["code"].to_numpy()
        costs = np.array(
            [
                _estimate_costs(partition, codes, total, distance)
                for partition in partitions
            ]
        )
        for part, thresholds in enumerate(allocate_thresholds(costs)):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                probe_codes = codes[thresholds == threshold]
                flip_masks = _flip_masks(partitions[part].bits, threshold)
                buckets = (
                    (probe_codes & partitions[part].mask)[:, None] ^ flip_masks
                ).ravel()
                yield pa.record_batch(
                    {
                        "code": probe_codes.repeat(len(flip_masks)),
                        "part": np.full(len(buckets), part, np.int32),
                        "bucket": buckets,
                    }
                )


def _find_midpoint_edges(codes: DataFrame, distance: int) -> DataFrame:
    """Return edges connecting all codes within ``distance``, without pairwise comparison.

    Any two such codes have a midpoint within ``distance // 2`` of one (an inner code) and within
    the remaining distance of the other. Every code that close to a midpoint is within ``distance``
    of the midpoint's smallest inner code and gets an edge to it. The Hamming ball size bounds the
    number of codes per midpoint.
    """
    flip_masks_csv = ",".join(
        map(str, _flip_masks(range(CODE_BITS), distance - distance // 2))
    )
    inner_code = F.when(F.bit_count("flip") <= distance // 2, F.col("code"))
    midpoint_window = Window.partitionBy(F.col("code").bitwiseXOR(F.col("flip")))
    return (
        codes.withColumn(
            "flip", F.explode(F.split(F.lit(flip_masks_csv), ",").cast("array<long>"))
        )
        .select(
            F.min(inner_code).over(midpoint_window).alias("a"), F.col("code").alias("b")
        )
        .filter("a != b")
    )
