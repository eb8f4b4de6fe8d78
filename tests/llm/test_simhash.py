"""Tests that SimHash fingerprints match the reference and the pigeonhole join misses no near-duplicates."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from patronlens.llm import pigeonhole, queries
from patronlens.llm.components import connected_components
from patronlens.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import make_df, read_rows, collect_tuples


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def all_pairs_components(fingerprints: np.ndarray, max_distance: int) -> list[int]:
    unsigned = fingerprints.view(np.uint64)
    return reference_components(
        len(fingerprints),
        np.argwhere(
            np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
        ).tolist(),
    )


def test_allocates_lowest_cost_valid_thresholds():
    costs = np.random.default_rng(0).exponential(size=(3, 4, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for query, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        expected = min(
            valid_allocations,
            key=lambda allocation: sum(
                costs[partition, t, query]
                for partition, t in enumerate(allocation)
                if t >= 0
            ),
        )
        assert tuple(thresholds) == expected


def test_correlated_bits_share_a_partition():
    correlations = np.eye(64)
    correlated_bits = list(range(0, 63, 3))
    correlations[np.ix_(correlated_bits, correlated_bits)] = -0.9
    partitions = pigeonhole.partition_correlated_bits(correlations, 3)
    assert sorted(sum(partitions, [])) == list(range(64)) and set(
        correlated_bits
    ) <= set(partitions[0])


def test_threshold_allocation_skips_skewed_bit_partition(spark):
    fingerprints = np.random.default_rng(0).integers(2**42, size=3000) << 21
    partitions = [list(range(21)), list(range(21, 42)), list(range(42, 64))]
    estimator = pigeonhole.CandidateEstimator.fit(
        make_df(spark, "node long", zip(fingerprints.tolist())), partitions
    )
    candidate_counts = estimator.within(fingerprints.view(np.uint64), 2)
    assert (
        np.allclose(candidate_counts[0], 3000)
        and (pigeonhole.allocate_thresholds(candidate_counts)[0] == -1).all()
    )


@pytest.mark.parametrize(
    "max_distance, bucket_rows", [(0, 512), (2, 512), (2, 24), (3, 100)]
)
def test_join_matches_brute_force_even_with_split_buckets(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)

    def flip_random_bits(fingerprint: int, bits: range, num_flips: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(bits, num_flips))

    values = [rng.getrandbits(64) for _ in range(300)] + [
        rng.getrandbits(24) for _ in range(600)
    ]
    values += [
        flip_random_bits(values[0], range(0, 64, 3), rng.randint(1, 7))
        for _ in range(700)
    ]
    values += [
        flip_random_bits(value, range(64), rng.randint(1, 4)) for value in values[:900]
    ]
    fingerprints = np.unique(np.array(values, np.uint64).view(np.int64))
    edges_df = pigeonhole.link_similar_fingerprints(
        make_df(spark, "node long", zip(fingerprints.tolist())),
        max_distance,
        bucket_rows,
    )
    roots = fingerprints[all_pairs_components(fingerprints, max_distance)]
    assert collect_tuples(connected_components(edges_df)) == [
        pair for pair in zip(fingerprints, roots) if pair[0] != pair[1]
    ]


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 70_000), "same same same " * 30_000]
    groups = collect_tuples(
        find_near_duplicate_groups(documents(spark, enumerate(texts)))
    )
    assert [fingerprint % 2**64 for _, fingerprint, _ in groups] == [
        reference_simhash(text) for text in texts
    ]
    assert [component for *_, component in groups] == [0, 0, 0, *range(3, len(texts))]


def test_deduplication_keeps_one_row_per_group(spark, no_broadcast):
    long_text = generate_text(1, 20_000)
    short_text = generate_text(2, 50)
    rows = [(5, long_text), (9, long_text + " and more"), (None, long_text.upper())]
    rows += [(1, short_text), (1, short_text), (1, "same key"), (None, "lone")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "lone"),
        *sorted([(1, short_text), (1, "same key")]),
        (5, long_text),
    ]
    assert (
        preserves_conflicting_columns(deduplicated_df)
        and deduplicated_df.columns == documents(spark, []).columns
    )
    groups = collect_tuples(
        find_near_duplicate_groups(documents(spark, rows)), "doc_id", "component_id"
    )
    assert groups == [(None, None), (None, 5), (1, 1), (1, 1), (1, 1), (5, 5), (9, 5)]


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )


def test_groups_match_reference_on_sample_documents(spark, tiny_dir):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")
        )
    )
    fingerprints = [reference_simhash(text) for text in texts]
    roots = all_pairs_components(np.array(fingerprints, np.uint64), 2)
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[root])
        for doc_id, fingerprint, root in zip(doc_ids, fingerprints, roots)
    ]
    assert collect_tuples(queries.simhash_groups(spark, tiny_dir)) == expected and len(
        set(roots)
    ) < len(doc_ids)
