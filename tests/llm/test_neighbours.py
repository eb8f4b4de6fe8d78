"""Tests that the graph index reaches 90% recall against brute-force search and returns exact scores."""

import math

import numpy as np
import pytest

from patronlens.llm import neighbours, queries
from patronlens.llm.neighbour_graph import GraphSettings, robust_prune
from tests.llm.corpus import embeddings
from tests.support import read_rows, collect_tuples


def brute_force_neighbours(vectors: np.ndarray, k: int) -> set[tuple[int, int]]:
    """Return the top-k (query, neighbour) pairs by inner product, using every 20th vector as a query."""
    pairs = set()
    for query_id in range(0, len(vectors), 20):
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        pairs.update(
            (query_id, int(vec_id)) for vec_id in ranked_ids[ranked_ids != query_id][:k]
        )
    return pairs


@pytest.mark.parametrize("relaxation, kept", [(1.0, [1, 3]), (1.2, [1, 3, 4])])
def test_pruning_keeps_diverse_edges_and_relaxation_adds_long_edges(relaxation, kept):
    points = np.float32([[0, 0], [1, 0], [2, 0], [0, -3], [20, 0], [0, 0]])
    edges = robust_prune(
        points,
        np.array([0]),
        np.array([[4, 3, 5, 2, 1]]),
        GraphSettings(4, relaxation=relaxation),
    )
    assert [node for node in edges[0] if node != 5] == kept


@pytest.mark.parametrize("spread_of_lengths", [0, 0.5])
def test_recall_across_shards_with_duplicate_clusters(spark, spread_of_lengths):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(
        0, spread_of_lengths, (3000, 1)
    )
    vectors[1000:2000] = vectors[0] + rng.normal(0, 0.05, (1000, 24))
    vectors[2000:2200] = vectors[1]
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = neighbours.build_index(df, shard_rows=1000)
    query_df = df.filter("vec_id % 20 = 0")
    exact_df = neighbours.find_exact_neighbours(index, query_df)
    assert (
        index.shards == 3
        and sum(len(node["keys"]) for node in index.nodes.collect()) == 3000
    )
    assert set(
        collect_tuples(exact_df, "query_id", "vec_id")
    ) == brute_force_neighbours(vectors, 20)
    assert (
        neighbours.measure_recall(
            neighbours.find_nearest_neighbours(index, query_df), exact_df
        )
        >= 0.9
    )


def test_result_is_independent_of_tile_size(spark):
    # Integer coordinates produce many ties, and shards smaller than the beam width are searched exhaustively.
    vectors = np.random.default_rng(5).integers(1, 5, (1200, 6)).astype(float)
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = neighbours.build_index(df, shard_rows=30)
    query_df = df.filter("vec_id % 20 = 0")
    large_tile_rows, small_tile_rows = (
        collect_tuples(
            neighbours.find_nearest_neighbours(index, query_df, tile_bytes=size)
        )
        for size in (10**8, 8_000)
    )
    assert large_tile_rows == small_tile_rows and {
        (query_id, vec_id) for query_id, _, vec_id, _ in large_tile_rows
    } == brute_force_neighbours(vectors, 20)


def test_plan_minimizes_tiles_given_memory_limit_and_task_count():
    assert neighbours.plan_tiles(
        shards=1000, index_bytes=5000, query_bytes=300, tile_bytes=100, tasks=8
    ) == (50, 3)
    assert neighbours.plan_tiles(
        shards=1000, index_bytes=50, query_bytes=0, tile_bytes=100, tasks=8
    ) == (8, 1)
    assert neighbours.plan_tiles(
        shards=2, index_bytes=5000, query_bytes=10, tile_bytes=100, tasks=8
    ) == (2, 1)


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (1, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [0.0, 0.0]),
        (7, [9.0, None]),
        (8, [math.nan, 1.0]),
        (9, [9.0]),
        (None, [9.0, 9.0]),
    ]
    df = embeddings(spark, valid_rows + invalid_rows)
    result = neighbours.find_nearest_neighbours(
        neighbours.build_index(df), df.filter("vec_id NOT BETWEEN 1 AND 4")
    )
    assert collect_tuples(result) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_input_without_candidates_returns_no_rows(spark, rows):
    df = embeddings(spark, rows)
    assert (
        neighbours.find_nearest_neighbours(neighbours.build_index(df), df).count() == 0
    )


def test_recall_ordering_and_scores_on_sample_embeddings(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    actual = collect_tuples(queries.embedding_neighbours(spark, sample_dir))
    expected = brute_force_neighbours(vectors, 20)
    assert len(actual) == len(expected)
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-14)
        for query_id, _, vec_id, score in actual
    )
