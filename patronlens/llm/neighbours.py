"""Approximate nearest neighbour search by inner product, using one Vamana graph per shard."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.execution import materialize, get_parallelism
from patronlens.llm.neighbour_graph import GraphSettings, build_graph, search_graph
from patronlens.llm.tasks import expand_runs, lengths_to_offsets
from patronlens.llm.vectors import (
    filter_comparable_vectors,
    lists_to_matrix,
    filter_valid_vectors,
)

# Per-task memory budget for index data. Queries and their running top-k hits get a second budget of the same size.
TILE_BYTES = 32 * 1024 * 1024
_QUERY_BATCH_SIZE = 4096
_SCORE_BATCH_SIZE = 500_000
_HIT_DTYPE = np.dtype(
    [("query_id", np.int64), ("key", np.int64), ("score", np.float64)]
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index.

    `nodes` is a plain DataFrame that can be saved, with columns shard, node, keys, vector, neighbours and is_entry.
    Identical vectors within a shard share one node, whose `keys` are sorted in ascending order.
    """

    nodes: DataFrame
    shards: int
    dimension: int


def build_index(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 8192,
    settings: GraphSettings = GraphSettings(),
) -> GraphIndex:
    """Build an index, hash-partitioning rows into shards of about `shard_rows` to spread duplicate vectors evenly.

    Keys must be integers, and rows are deduplicated. A row is skipped if its key is null, or if its vector is null,
    empty or zero, has a null or non-finite element, or does not have the most common dimension. Other columns are
    ignored.
    """
    vectors, dimension, num_vectors = filter_comparable_vectors(embeddings, key, vector)
    shards = max(1, math.ceil(num_vectors / shard_rows))

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        unique_vectors, first_idx, row_to_node = np.unique(
            lists_to_matrix(rows["vector"]),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        edges, entry_points = build_graph(unique_vectors, settings)
        keys = rows["key"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        node_ids = np.arange(len(unique_vectors))
        return pa.table(
            {
                "shard": rows["shard"].take(first_idx),
                "node": node_ids,
                "keys": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(row_to_node)), keys
                ),
                "vector": rows["vector"].take(first_idx),
                "neighbours": list(edges),
                "is_entry": np.isin(node_ids, entry_points),
            }
        )

    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = f"shard long, node long, keys array<long>, vector {vector_type}, neighbours array<int>, is_entry boolean"
    sharded_df = _clean_keyed_vectors(vectors).withColumn(
        "shard", F.pmod(F.xxhash64("key", "vector"), F.lit(shards))
    )
    partitioned_df = sharded_df.repartition(
        max(get_parallelism(embeddings.sparkSession), shards), "shard"
    )
    return GraphIndex(
        materialize(partitioned_df.groupBy("shard").applyInArrow(build_shard, schema)),
        shards,
        dimension,
    )


def find_nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 20,
    beam: int = 128,
    key: str = "vec_id",
    vector: str = "embedding",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Beam-search every shard and return each query's top `k` neighbours as query_id, rank, `key` and score.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller key.
    The row with the query's own key is excluded. Queries are deduplicated, and those that would be invalid for
    indexing return no neighbours. A wider `beam` improves recall, which can be checked with `measure_recall`.
    A larger `tile_bytes` trades task memory for less shuffling and does not change the result.
    """

    def get_candidates(
        nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        edges = lists_to_matrix(nodes["neighbours"], np.int32)
        entry_points = np.flatnonzero(nodes["is_entry"])
        return search_graph(
            vectors, edges, entry_points, query_vectors, max(beam, k + 1)
        )

    neighbours_df = _search_index(
        index, filter_valid_vectors(queries, key, vector), k, get_candidates, tile_bytes
    )
    return neighbours_df.withColumnRenamed("key", key)


def find_exact_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the exact top `k` neighbours by brute force, as ground truth for `find_nearest_neighbours`."""

    def get_candidates(
        _: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(vectors)), (len(query_vectors), len(vectors))
        )

    return _search_index(
        index, filter_valid_vectors(queries, key, vector), k, get_candidates
    ).withColumnRenamed("key", key)


def measure_recall(
    approx_df: DataFrame, exact_df: DataFrame, key: str = "vec_id"
) -> float | None:
    """Return the fraction of neighbours in `exact_df` that appear in `approx_df`, or None if `exact_df` is empty."""
    hits_df = exact_df.join(
        approx_df.select("query_id", key, F.lit(1).alias("hit")),
        ["query_id", key],
        "left",
    )
    return hits_df.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]


def _clean_keyed_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.withColumn("key", F.col("key").cast("long"))
        .dropna(subset="key")
        .distinct()
    )


def plan_tiles(
    shards: int, index_bytes: int, query_bytes: int, tile_bytes: int, tasks: int
) -> tuple[int, int]:
    """Return the number of shard groups and the number of query blocks.

    The index is shuffled once per block and the queries once per group, so both counts are as small as possible
    while fitting in memory and giving each task a tile.
    """
    num_blocks = max(1, math.ceil(query_bytes / tile_bytes))
    return (
        min(
            shards,
            max(math.ceil(index_bytes / tile_bytes), math.ceil(tasks / num_blocks)),
        ),
        num_blocks,
    )


def _search_index(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    get_candidates: Callable[..., np.ndarray],
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Search every (shard group, query block) tile and merge the hits into the top `k` per query."""
    queries = materialize(
        _clean_keyed_vectors(queries.filter(F.size("vector") == index.dimension))
    )
    node_bytes = 8 * (F.size("vector") + F.size("keys")) + 4 * F.size("neighbours")
    index_bytes = index.nodes.agg(F.sum(node_bytes)).first()[0] or 0
    query_bytes = queries.count() * (8 * index.dimension + k * _HIT_DTYPE.itemsize)
    num_tasks = get_parallelism(queries.sparkSession)
    num_groups, num_blocks = plan_tiles(
        index.shards, index_bytes, query_bytes, tile_bytes, num_tasks
    )

    def search_tile(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        shards = [
            nodes.filter(pc.field("shard") == shard).sort_by("node")
            for shard in nodes["shard"].unique()
        ]
        batches = (
            query_block.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(query_block), _QUERY_BATCH_SIZE)
        )
        hits = np.concatenate(
            [
                np.empty(0, _HIT_DTYPE),
                *(
                    _search_shards(shards, batch, k, get_candidates)
                    for batch in batches
                ),
            ]
        )
        return pa.table({name: hits[name] for name in _HIT_DTYPE.names})

    def explode_range(count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    tiled_nodes = index.nodes.withColumns(
        {"group": F.col("shard") % num_groups, "block": explode_range(num_blocks)}
    )
    tiled_queries = queries.withColumns(
        {
            "group": explode_range(num_groups),
            "block": F.pmod(F.xxhash64("key", "vector"), F.lit(num_blocks)),
        }
    )
    num_partitions = max(num_tasks, num_groups, num_blocks)
    tiled_nodes, tiled_queries = (
        df.repartition(num_partitions, "group", "block").groupBy("group", "block")
        for df in (tiled_nodes, tiled_queries)
    )
    hits_df = tiled_nodes.cogroup(tiled_queries).applyInArrow(
        search_tile, "query_id long, key long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    )
    return hits_df.select("query_id", rank.alias("rank"), "key", "score").filter(
        F.col("rank") <= k
    )


def _search_shards(
    shards: list[pa.Table],
    queries: pa.Table,
    k: int,
    get_candidates: Callable[..., np.ndarray],
) -> np.ndarray:
    """Return each query's top `k` hits among the nodes that `get_candidates` selects across `shards`."""
    query_vectors = lists_to_matrix(queries["vector"])
    query_keys = queries["key"].to_numpy()
    top_hits = np.empty(0, _HIT_DTYPE)
    for nodes in shards:
        vectors = lists_to_matrix(nodes["vector"])
        # Only the first k keys sharing a vector can reach the top k; keep one extra in case of a self-match.
        keys = pc.list_slice(nodes["keys"], 0, k + 1).combine_chunks()
        candidates = get_candidates(nodes, vectors, query_vectors)
        batches = np.array_split(
            np.arange(len(queries)), math.ceil(candidates.size / _SCORE_BATCH_SIZE)
        )
        shard_hits = (
            _top_k_hits(
                _score_candidates(
                    vectors,
                    keys,
                    query_vectors[batch],
                    query_keys[batch],
                    candidates[batch],
                ),
                k,
            )
            for batch in batches
        )
        top_hits = _top_k_hits(np.concatenate([top_hits, *shard_hits]), k)
    return top_hits


def _score_candidates(
    vectors: np.ndarray,
    keys: pa.ListArray,
    query_vectors: np.ndarray,
    query_keys: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Score each query's padded `candidates` and return one hit per key of each node, excluding self-matches."""
    query_idx, slot = np.nonzero(candidates < len(vectors))
    node_idx = candidates[query_idx, slot]
    # Sum one dimension at a time so identical vectors get exactly the same score in every shard.
    scores = sum(
        node_dim[node_idx] * query_dim[query_idx]
        for node_dim, query_dim in zip(vectors.T, query_vectors.T)
    )
    candidate_keys = keys.take(node_idx)
    pair_idx = candidate_keys.value_parent_indices().to_numpy()
    hits = np.empty(len(pair_idx), _HIT_DTYPE)
    hits["query_id"], hits["key"], hits["score"] = (
        query_keys[query_idx[pair_idx]],
        candidate_keys.flatten(),
        scores[pair_idx],
    )
    return hits[hits["key"] != hits["query_id"]]


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` highest-scoring hits for each query, breaking ties by the smaller key."""
    order = np.lexsort((hits["key"], -hits["score"], hits["query_id"]))
    _, rank = expand_runs(np.unique(hits["query_id"], return_counts=True)[1])
    return hits[order[rank < k]]
