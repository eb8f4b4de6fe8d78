"""Exact Hamming-distance self-join of 64-bit fingerprints using the generalised pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds sum to
max_distance - m + 1. Two fingerprints within max_distance are then within the threshold in at least one partition
(Qin et al., 2018). Thresholds are chosen per fingerprint to minimize the estimated candidate count: a partition in
which its value is a hot key is skipped in exchange for a larger search radius in another.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.llm.components import EDGE_SCHEMA, build_star_edges, union_components
from patronlens.llm.tasks import sum_batch_arrays, rebatch_by_key
from patronlens.operators.joins import lookup_join, measure_bytes

FINGERPRINT_BITS = 64
BUCKET_ROWS = 512
# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 8
_HISTOGRAM_BITS = 11
_ENTRY_BATCH_SIZE = 200_000


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges that give the same connected components as linking all `nodes` within `max_distance` bits.

    `nodes` must have distinct fingerprints in its `node` column and should be materialized. Buckets with more than
    `max_bucket_rows` entries are split repeatedly by applying the pigeonhole principle to the bits that still vary
    within them. Splitting does not lose any matches.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    partitions = partition_correlated_bits(_bit_correlations(nodes), max_distance + 1)
    entries_df = _build_bucket_entries(
        nodes, CandidateEstimator.fit(nodes, partitions), max_distance
    )
    small_bucket_dfs = []
    while True:
        entries_df = materialize(entries_df)
        skewed_df = materialize(
            _plan_skewed_buckets(entries_df, max_distance, max_bucket_rows)
        )
        size_bytes = measure_bytes(skewed_df)
        if not size_bytes:
            return _verify_candidates(
                reduce(DataFrame.unionByName, small_bucket_dfs, entries_df),
                max_distance,
            )
        joined_df = lookup_join(entries_df, skewed_df, ["bucket"], "left", size_bytes)
        small_bucket_dfs.append(joined_df.filter(F.isnull("masks")).drop("masks"))
        exploded_df = joined_df.select("*", F.explode("masks").alias("mask"))
        sub_bucket = F.xxhash64(
            "bucket", "mask", F.col("node").bitwiseAND(F.col("mask"))
        )
        entries_df = exploded_df.select(
            sub_bucket.alias("bucket"), "node", "stored", "probes"
        )


def partition_correlated_bits(
    correlations: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Split the bits into `num_partitions` evenly sized sets, greedily adding the bit most correlated with each set.

    Grouping correlated bits keeps the other partitions selective, so threshold allocation can favour those.
    """
    abs_correlations = np.abs(correlations)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for split in np.array_split(unassigned, num_partitions):
        bits = []
        while len(bits) < len(split):
            bits.append(
                unassigned.pop(
                    int(
                        abs_correlations[np.ix_(unassigned, bits or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(bits)
    return partitions


class CandidateEstimator:
    """Estimates candidate counts from exact histograms of short runs of a partition's bits, assumed independent."""

    def __init__(self, partitions: list[list[int]]):
        self.partitions = partitions
        self._runs = [
            (partition_idx, bits[start : start + _HISTOGRAM_BITS])
            for partition_idx, bits in enumerate(partitions)
            for start in range(0, len(bits), _HISTOGRAM_BITS)
        ]
        self._histograms = np.zeros((len(self._runs), 2**_HISTOGRAM_BITS))

    @classmethod
    def fit(cls, nodes: DataFrame, partitions: list[list[int]]) -> "CandidateEstimator":
        estimator = cls(partitions)
        estimator._histograms = sum_batch_arrays(
            nodes, estimator._count, estimator._histograms.shape
        )
        return estimator

    def within(self, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate the candidate count within distance d of `fingerprints[i]`, indexed by [partition, d, i]."""
        total = self._histograms[0].sum()
        distances = range(max_distance + 1)
        counts = np.zeros((len(self.partitions), len(distances), len(fingerprints)))
        counts[:, 0] = total
        for (partition_idx, bits), histogram in zip(
            self._runs, self._histograms / max(total, 1)
        ):
            bins, values = np.arange(len(histogram), dtype=np.uint64)[
                :, None
            ], _extract_bits(fingerprints, bits)
            probs = [
                histogram[bins ^ _bit_flip_masks(range(len(bits)), d)].sum(axis=1)[
                    values
                ]
                for d in distances
            ]
            counts[partition_idx] = [
                sum(counts[partition_idx, d - e] * probs[e] for e in range(d + 1))
                for d in distances
            ]
        return counts.cumsum(axis=1)

    def _count(self, batch: pa.RecordBatch) -> np.ndarray:
        fingerprints = _unsigned_fingerprints(batch)
        return np.array(
            [
                np.bincount(
                    _extract_bits(fingerprints, bits), minlength=2**_HISTOGRAM_BITS
                )
                for _, bits in self._runs
            ]
        )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by [partition, query], given costs[partition, threshold, query].

    A threshold t uses t + 1 units of a budget of max_distance + 1, and a threshold of -1 has zero cost. Dynamic
    programming over the partitions tracks the minimum cost for each number of units used.
    """
    num_partitions, budget, num_queries = costs.shape
    costs = np.concatenate([np.zeros((num_partitions, 1, num_queries)), costs], axis=1)
    min_costs = np.full((budget + 1, num_queries), np.inf)
    choices = []
    min_costs[0] = 0
    for partition_costs in costs:
        option_costs = np.full((budget + 1, budget + 1, num_queries), np.inf)
        for units_used in range(budget + 1):
            option_costs[units_used, units_used:] = (
                min_costs[: budget + 1 - units_used] + partition_costs[units_used]
            )
        min_costs = option_costs.min(axis=0)
        choices.append(option_costs.argmin(axis=0))
    thresholds = np.empty((num_partitions, num_queries), int)
    remaining = np.full(num_queries, budget)
    for partition_idx in reversed(range(num_partitions)):
        units_used = choices[partition_idx][remaining, np.arange(num_queries)]
        thresholds[partition_idx], remaining = units_used - 1, remaining - units_used
    return thresholds


def _bit_correlations(nodes: DataFrame) -> np.ndarray:
    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = np.ones((len(batch), FINGERPRINT_BITS + 1))
        bits[:, :FINGERPRINT_BITS] = (
            _unsigned_fingerprints(batch)[:, None]
            >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)
            & 1
        )
        return bits.T @ bits

    counts = sum_batch_arrays(
        nodes, count_cooccurrences, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    )
    probs = counts[:FINGERPRINT_BITS] / max(
        counts[FINGERPRINT_BITS, FINGERPRINT_BITS], 1
    )
    covariances = probs[:, :FINGERPRINT_BITS] - np.outer(
        probs[:, FINGERPRINT_BITS], probs[:, FINGERPRINT_BITS]
    )
    std_devs = np.sqrt(covariances.diagonal().clip(1e-12))
    return covariances / np.outer(std_devs, std_devs)


def _build_bucket_entries(
    nodes: DataFrame, estimator: CandidateEstimator, max_distance: int
) -> DataFrame:
    """Index each fingerprint in one bucket per partition (`stored`) and probe those within its thresholds (`probes`)."""
    partitions = estimator.partitions
    distances = range(max_distance + 1)
    probe_costs = PROBE_COST * np.cumsum(
        [[comb(len(bits), d) for d in distances] for bits in partitions], axis=1
    )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fingerprints in map(_unsigned_fingerprints, batches):
            thresholds = allocate_thresholds(
                estimator.within(fingerprints, max_distance) + probe_costs[:, :, None]
            )
            for partition_idx, bits in enumerate(partitions):
                for distance in range(thresholds[partition_idx].max(initial=0) + 1):
                    is_probe = thresholds[partition_idx] >= distance
                    flip_masks = _bit_flip_masks(bits, distance)
                    row_idx = np.flatnonzero(is_probe | (distance == 0)).repeat(
                        len(flip_masks)
                    )
                    signatures = (
                        fingerprints[row_idx] ^ np.resize(flip_masks, len(row_idx))
                    ) & _bit_flip_masks(bits, len(bits))
                    yield pa.record_batch(
                        {
                            "partition": np.full(len(row_idx), partition_idx),
                            "value": signatures.view(np.int64),
                            "node": fingerprints[row_idx].view(np.int64),
                            "stored": np.full(len(row_idx), distance == 0),
                            "probes": is_probe[row_idx],
                        }
                    )

    entries_df = nodes.mapInArrow(
        generate_signatures,
        "partition long, value long, node long, stored boolean, probes boolean",
    )
    return entries_df.select(
        F.xxhash64("partition", "value").alias("bucket"), "node", "stored", "probes"
    )


def _plan_skewed_buckets(
    entries: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return (bucket, masks) with the bit masks used to split each skewed bucket.

    Any two members within `max_distance` are equal under at least one mask. A bucket with no candidate pairs gets
    an empty array.
    """
    bucket_stats_df = entries.groupBy("bucket").agg(
        F.count("*").alias("rows"),
        F.bit_or("node").bitwiseXOR(F.bit_and("node")).alias("varying"),
        (F.bool_or("stored") & F.bool_or("probes")).alias("has_pairs"),
    )
    single_bits = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit))"
    )
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def build_mask(mask_idx: Column) -> Column:
        mask_bits = F.filter(
            varying_bits, lambda _, i: i % (max_distance + 1) == mask_idx
        )
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = F.when(
        F.col("has_pairs"),
        F.transform(F.sequence(F.lit(0), F.lit(max_distance)), build_mask),
    )
    skewed_df = bucket_stats_df.filter(
        (F.col("rows") > max_bucket_rows) & (F.bit_count("varying") > max_distance)
    )
    return skewed_df.select("bucket", masks.otherwise(F.array()).alias("masks"))


def _verify_candidates(entries: DataFrame, max_distance: int) -> DataFrame:
    """Compare each bucket's probes with its stored entries. Tasks emit only a spanning forest of the matches."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "bucket", _ENTRY_BATCH_SIZE):
            buckets, is_stored, is_probe = (
                table[name].to_numpy() for name in ("bucket", "stored", "probes")
            )
            fingerprints = _unsigned_fingerprints(table)
            bucket_ends = np.searchsorted(buckets, buckets, "right")
            labels = np.arange(len(table))
            left = np.arange(len(table))
            right = left + 1
            while (in_bucket := right < bucket_ends[left]).any():
                left, right = left[in_bucket], right[in_bucket]
                is_candidate = (
                    is_probe[left] & is_stored[right]
                    | is_stored[left] & is_probe[right]
                )
                is_match = is_candidate & (
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= max_distance
                )
                union_components(labels, left[is_match], right[is_match])
                right += 1
            yield build_star_edges(
                fingerprints.view(np.int64), fingerprints.view(np.int64)[labels]
            )

    return (
        entries.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(verify_batches, EDGE_SCHEMA)
    )


def _unsigned_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["node"].to_numpy().view(np.uint64)


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into an integer."""
    return sum((fingerprints >> bit & 1) << i for i, bit in enumerate(bits)).astype(
        np.int64
    )


def _bit_flip_masks(bits: Sequence[int], num_flips: int) -> np.ndarray:
    """Return one mask for each combination of `num_flips` positions from `bits`."""
    return np.array(
        [
            sum(1 << bit for bit in flipped_bits)
            for flipped_bits in combinations(bits, num_flips)
        ],
        np.uint64,
    )
