"""Tests that the pruned, tiled similarity join finds the same pairs as a brute-force comparison."""

import math

import numpy as np
import pytest

from patronlens.llm import queries
from patronlens.llm.embedding_dedup import Panel, find_near_duplicate_vectors
from patronlens.llm.queries_sql import EMBEDDING_DUPLICATES_SQL
from patronlens.llm.vectors import l2_normalize_rows
from tests.llm.corpus import reference_components, embeddings
from tests.support import assert_same_rows, run_sql, collect_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def make_vectors_with_duplicates(dimension: int) -> np.ndarray:
    """Generate random vectors, a near-duplicate cluster, exact and scaled copies, and a chain with dissimilar ends."""
    rng = np.random.default_rng(dimension)
    base = rng.normal(size=(200, dimension))
    angles = np.arange(0, 3, 0.25)[:, None]
    chain = np.pad(
        np.hstack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, dimension - 2))
    )
    cluster = base[0] + rng.normal(0, 0.2, (150, dimension))
    return rng.permutation(
        np.vstack([base, cluster, base[[1] * 40], base[:9] * 7, chain])
    )


@pytest.mark.parametrize("dimension, threshold", [(4, 0.99), (32, 0.95), (32, 0.5)])
def test_degrees_and_components_match_brute_force_across_tiles(
    spark, no_broadcast, dimension, threshold
):
    vectors = make_vectors_with_duplicates(dimension)
    adjacency = l2_normalize_rows(vectors) @ l2_normalize_rows(vectors).T >= threshold
    roots = reference_components(len(vectors), np.argwhere(adjacency).tolist())
    result = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())), threshold, block_rows=50
    )
    assert collect_tuples(result) == [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in enumerate(roots)
    ]


def test_cosines_near_threshold_use_double_precision():
    cosines = np.array([1, 0.95 + 1e-12, 0.95 - 1e-12])
    unit_vectors = np.pad(
        np.column_stack([cosines, np.sqrt(1 - cosines**2)]), ((0, 0), (3, 3))
    )
    assert Panel(unit_vectors[:1], np.eye(8)).links(
        Panel(unit_vectors[1:], np.eye(8)), 0.95
    )[1].tolist() == [0]


def test_handles_edge_case_vectors_and_keys(spark):
    singletons = [*INVALID_VECTORS, *INVALID_VECTORS, [3.0, None, 4.0], [3.0, 4.0, 0.0]]
    duplicates = [
        (50, [3.0, 4.0]),
        (50, [3.0, 4.0]),
        (51, [3e200, 4e200]),
        (52, [3e-200, 4e-200]),
        (None, [6.0, 8.0]),
    ]
    signed_zeros = [(60, [0.0, -1.0]), (61, [-0.0, -1.0])]
    result = find_near_duplicate_vectors(
        embeddings(spark, [*enumerate(singletons), *duplicates, *signed_zeros])
    )
    assert collect_tuples(result) == [
        (None, 4, 50, False),
        *((n, 0, n, True) for n in range(len(singletons))),
        (50, 4, 50, True),
        (50, 4, 50, True),
        (51, 4, 50, False),
        (52, 4, 50, False),
        (60, 1, 60, True),
        (61, 1, 60, False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_valid_vectors(spark, rows):
    assert collect_tuples(find_near_duplicate_vectors(embeddings(spark, rows))) == [
        (key, 0, key, True) for key, _ in rows
    ]


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    vectors = [*make_vectors_with_duplicates(32).tolist(), *INVALID_VECTORS]
    embeddings(spark, enumerate(vectors)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    for data_dir in (sample_dir, str(tmp_path)):
        assert_same_rows(
            queries.embedding_duplicates(spark, data_dir),
            run_sql(data_dir, EMBEDDING_DUPLICATES_SQL),
        )
