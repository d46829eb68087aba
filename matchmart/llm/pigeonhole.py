"""Hamming-distance similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, where -1 skips the partition. If the
thresholds sum to d - m + 1, two fingerprints within Hamming distance d are within the threshold in at least one
partition (Qin et al., "GPH: similarity search in Hamming space", 2018). Thresholds can therefore be chosen per
fingerprint to minimise its candidate count. The estimates only affect performance: every match is always found.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import (
    bounded_slices,
    segment_ids,
    concat_ranges,
    rebatch_by_key,
)
from matchmart.operators.components import spanning_edges
from matchmart.operators.skew import assign_comparison_tiles

FINGERPRINT_BITS = 64
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 100
# Maximum sub-partition width. Counts are exact within each sub-partition; sub-partitions are assumed independent.
HISTOGRAM_BITS = 13
# A task compares about TILE_ROWS probes with TILE_ROWS bucket members, holding about PAIRS_PER_BATCH pairs at once.
TILE_ROWS = 2048
PAIRS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class BitPartition:
    bits: np.ndarray
    # Per sub-partition: its bits and a [distance, value] table of the fraction of fingerprints at that exact distance.
    histograms: list[tuple[np.ndarray, np.ndarray]]

    def shares_within(self, prints: np.ndarray) -> np.ndarray:
        """Estimate the fraction of all fingerprints that would be candidates, indexed by [threshold, fingerprint]."""
        (bits, histogram), *remaining = self.histograms
        pmf = histogram[:, extract_bits(prints, bits)]
        for bits, histogram in remaining:
            next_pmf = histogram[:, extract_bits(prints, bits)]
            pmf = np.array(
                [
                    (pmf[: total + 1] * next_pmf[total::-1]).sum(axis=0)
                    for total in range(len(pmf))
                ]
            )
        return pmf.cumsum(axis=0)


def find_hamming_edges(
    prints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance`.

    `prints` must have one row per distinct `fingerprint`, with its `node`, and is scanned several times. Each task
    reduces its verified pairs to a spanning forest, so a dense cluster produces roughly one edge per member.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    count = prints.count()
    partitions = plan_partitions(prints, count, max_distance)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _build_bucket_entries(batch, partitions, count, max_distance)

    entries = prints.mapInArrow(
        generate_entries, "bucket long, is_probe boolean, fingerprint long, node long"
    )
    tiles = assign_comparison_tiles(
        entries, ["bucket"], "is_probe", "fingerprint", tile_rows
    )
    cells = tiles.select(
        F.xxhash64("bucket", "tile").alias("cell"), "is_probe", "fingerprint", "node"
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            yield from _verify_candidates(batch, max_distance)

    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(verify_batches, "a long, b long")
    )


def plan_partitions(
    prints: DataFrame, count: int, max_distance: int
) -> list[BitPartition]:
    """Partition the bits and build a histogram for each sub-partition, using all `count` fingerprints for both."""
    cooccurrence = _aggregate_counts(
        prints, _count_bit_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(count, 1)
    groups = group_correlated_bits(cooccurrence, partition_count(count, max_distance))
    group_splits = [
        np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS)) for bits in groups
    ]
    subpartitions = [bits for splits in group_splits for bits in splits]
    size = 1 << HISTOGRAM_BITS

    def count_values(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(extract_bits(values, bits), minlength=size)
                for bits in subpartitions
            ]
        )

    freqs = iter(
        _aggregate_counts(prints, count_values, len(subpartitions) * size).reshape(
            -1, size
        )
        / max(count, 1)
    )
    return [
        BitPartition(
            group,
            [
                (bits, _distance_distribution(next(freqs), len(bits), max_distance))
                for bits in splits
            ],
        )
        for group, splits in zip(groups, group_splits, strict=True)
    ]


def partition_count(count: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for `count` random fingerprints. Larger inputs favour wider partitions."""

    def estimate_cost(parts: int) -> float:
        width = FINGERPRINT_BITS // parts
        num_probes = sum(
            _hamming_ball_size(width, (max_distance + 1 + part) // parts - 1)
            for part in range(parts)
        )
        return num_probes * (PROBE_COST + count / 2 ** (FINGERPRINT_BITS / parts))

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, parts: int) -> list[np.ndarray]:
    """Greedily fill equal-width partitions, adding the unassigned bit most correlated with the current members.

    `cooccurrence[i, j]` is the fraction of fingerprints with both bits i and j set. Grouping correlated bits
    concentrates skew in a few partitions, which a fingerprint can skip if it would hit hot buckets there.
    Constant bits count as correlated with each other.
    """
    bit_freqs = np.diag(cooccurrence)
    correlation = np.abs(
        1 - 2 * (bit_freqs[:, None] + bit_freqs[None, :] - 2 * cooccurrence)
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in map(len, np.array_split(unassigned, parts)):
        group: list[int] = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost valid thresholds by dynamic programming, indexed by [partition, fingerprint].

    `costs[p, t, f]` is the cost of searching partition p with threshold t for fingerprint f, where t ranges from 0
    to the maximum distance d. Threshold t uses t + 1 units from a budget of d + 1, which must be fully allocated.
    A partition with no units is skipped at no cost.
    """
    parts, budget, count = costs.shape
    cost_by_units = np.concatenate([np.zeros((parts, 1, count)), costs], axis=1)
    min_costs, choices = cost_by_units[0], []
    for part in range(1, parts):
        options = [
            cost_by_units[part, : units + 1] + min_costs[units::-1]
            for units in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(count, budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(count)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def extract_bits(prints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return sum(
        ((prints >> int(bit)) & 1) << position for position, bit in enumerate(bits)
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _count_bit_cooccurrences(prints: np.ndarray) -> np.ndarray:
    bits = ((prints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _aggregate_counts(
    prints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply `count_fn` to each batch of fingerprints and sum the resulting count vectors of length `size`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    totals = (
        prints.mapInArrow(count_partition, "place long, count long")
        .groupBy("place")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size)


def _distance_distribution(
    freqs: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Convert value frequencies to the fraction at each exact Hamming distance from each value, one bit at a time."""
    values = np.arange(1 << width)
    distribution = np.zeros((max_distance + 1, len(values)))
    distribution[0] = freqs[values]
    for bit in range(width):
        distribution[1:] += distribution[:-1, values ^ (1 << bit)]
    return distribution.astype(np.float32)


def _build_bucket_entries(
    batch: pa.RecordBatch,
    partitions: Sequence[BitPartition],
    count: int,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint as a member of one bucket per partition and a probe of all buckets within threshold."""
    prints = batch["fingerprint"].to_numpy()
    nodes = batch["node"].to_numpy()
    probe_counts = np.array(
        [
            [
                [_hamming_ball_size(len(p.bits), radius)]
                for radius in range(max_distance + 1)
            ]
            for p in partitions
        ]
    )
    candidate_counts = np.array([p.shares_within(prints) for p in partitions]) * count
    thresholds = allocate_thresholds(candidate_counts + PROBE_COST * probe_counts)

    def build_batch(
        part: int, values: np.ndarray, rows: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        buckets = values * FINGERPRINT_BITS + part
        flags = np.full(len(rows), is_probe)
        return pa.record_batch(
            {
                "bucket": buckets,
                "is_probe": flags,
                "fingerprint": prints[rows],
                "node": nodes[rows],
            }
        )

    for part, partition in enumerate(partitions):
        values, bit_masks = extract_bits(prints, partition.bits), 1 << np.arange(
            len(partition.bits)
        )
        yield build_batch(part, values, np.arange(len(prints)), is_probe=False)
        for distance in range(thresholds[part].max(initial=-1) + 1):
            masks = np.array(
                [sum(combination) for combination in combinations(bit_masks, distance)],
                np.int64,
            )
            probe_rows = np.flatnonzero(thresholds[part] >= distance)
            for chunk in bounded_slices(
                np.full(len(probe_rows), len(masks)), PAIRS_PER_BATCH
            ):
                rows = probe_rows[chunk]
                yield build_batch(
                    part,
                    (values[rows, None] ^ masks).ravel(),
                    rows.repeat(len(masks)),
                    is_probe=True,
                )


def _verify_candidates(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the members of its cell and yield spanning edges. `batch` must be sorted by cell."""
    cells, prints, nodes = (
        batch[name].to_numpy() for name in ("cell", "fingerprint", "node")
    )
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    probes = np.flatnonzero(is_probe)
    members = np.flatnonzero(~is_probe)
    starts = np.searchsorted(cells[members], cells[probes], "left")
    sizes = np.searchsorted(cells[members], cells[probes], "right") - starts
    for chunk in bounded_slices(sizes, PAIRS_PER_BATCH):
        a = probes[chunk][segment_ids(sizes[chunk])]
        b = members[concat_ranges(starts[chunk], sizes[chunk])]
        is_match = (
            np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= max_distance
        )
        yield pa.record_batch(spanning_edges(nodes, a[is_match], b[is_match]))
