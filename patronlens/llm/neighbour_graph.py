"""Build and search the Vamana graph of a single shard (Subramanya et al., 2019).

Search and pruning are vectorized over batches of nodes, so each step is a few array operations. The last row of
every array belongs to a padding node used to fill out variable-length lists.
"""

from dataclasses import dataclass

import numpy as np

from patronlens.llm.tasks import expand_runs
from patronlens.llm.vectors import l2_normalize_rows

_NODE_BATCH_SIZE = 256
_ENTRY_POINTS = 16
# A node is in a near-duplicate cluster if at least this many neighbours lie within this fraction of its norm.
_CROWD_NEIGHBOURS, _CROWD_RADIUS = 4, 0.35


@dataclass(frozen=True)
class GraphSettings:
    """Vamana graph construction parameters.

    degree: the maximum out-degree of a node.
    beam: the beam width of the greedy search for a node's candidate neighbours.
    relaxation: Vamana's alpha; an edge is pruned if a selected neighbour is this many times closer to its target.
    """

    degree: int = 32
    beam: int = 40
    relaxation: float = 1.2


def build_graph(
    vectors: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded adjacency lists for distinct `vectors`, and entry points from which every node is reachable.

    Nodes are inserted in batches that double in size up to a cap. Each node is used as a query against the current
    graph, the visited nodes are pruned to a diverse set of neighbours, and reverse edges are added from them.
    """
    num_nodes = len(vectors)
    points = _append_padding_vector(_invert_norms(vectors))
    half_sq_norms = (points**2).sum(axis=1) / 2
    insert_order = np.random.default_rng(0).permutation(num_nodes)
    # Reserve extra slots for reverse edges so most nodes don't need pruning after every batch.
    edges = np.full((num_nodes + 1, settings.degree * 3 // 2), num_nodes, np.int32)

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        edges[nodes] = num_nodes
        for chunk in _batch_slices(len(nodes)):
            edges[nodes[chunk], : settings.degree] = robust_prune(
                points, nodes[chunk], candidates[chunk], settings
            )

    def add_reverse_edges(batch: np.ndarray) -> None:
        rows, slots = np.nonzero(edges[batch] < num_nodes)
        edge_targets = edges[batch[rows], slots]
        targets, incoming_counts = np.unique(edge_targets, return_counts=True)
        target_idx, slot_offsets = expand_runs(incoming_counts)
        degrees = (edges[targets] < num_nodes).sum(axis=1)
        extended_edges = np.pad(
            edges[targets],
            ((0, 0), (0, incoming_counts.max())),
            constant_values=num_nodes,
        )
        extended_edges[target_idx, degrees[target_idx] + slot_offsets] = batch[
            rows[np.argsort(edge_targets, kind="stable")]
        ]
        edges[targets] = extended_edges[:, : edges.shape[1]]
        overflows = degrees + incoming_counts > edges.shape[1]
        prune(targets[overflows], extended_edges[overflows])

    num_inserted = 1
    while num_inserted < num_nodes:
        batch = insert_order[
            num_inserted : num_inserted + min(num_inserted, _NODE_BATCH_SIZE)
        ]
        entry_points = insert_order[: min(num_inserted, _ENTRY_POINTS)]
        prune(
            batch,
            beam_search(
                points, half_sq_norms, edges, entry_points, points[batch], settings.beam
            )[1],
        )
        add_reverse_edges(batch)
        num_inserted += len(batch)
    over_degree_nodes = np.flatnonzero(
        (edges < num_nodes).sum(axis=1) > settings.degree
    )
    prune(over_degree_nodes, edges[over_degree_nodes])
    edges = edges[:num_nodes, : settings.degree]
    return edges, _find_entry_points(edges, insert_order[:_ENTRY_POINTS])


def search_graph(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return, for each query, a padded list of the nodes found with the largest inner products.

    A cluster of near-duplicates can fill the beam and block the search from reaching nodes beyond it. If the graph
    has such clusters, it is searched a second time with the edges into them removed.
    """
    points = _append_padding_vector(vectors / np.abs(vectors).max())
    unit_queries = l2_normalize_rows(queries).astype(np.float32)
    pad_id = len(vectors)
    offsets = np.zeros(len(points), np.float32)
    radii = _CROWD_RADIUS * np.linalg.norm(points[:pad_id], axis=1)
    near_duplicate_counts = sum(
        np.linalg.norm(points[column] - points[:pad_id], axis=1) < radii
        for column in edges.T
    )
    enters_cluster = np.append(near_duplicate_counts >= _CROWD_NEIGHBOURS, False)[edges]
    graphs = (
        [edges, np.where(enters_cluster, pad_id, edges)]
        if enters_cluster.any()
        else [edges]
    )
    candidates = np.sort(
        np.block(
            [
                [
                    beam_search(
                        points,
                        offsets,
                        graph,
                        entry_points,
                        unit_queries[chunk],
                        beam_width,
                    )[0]
                    for graph in graphs
                ]
                for chunk in _batch_slices(len(queries))
            ]
        )
    )
    return np.where(np.diff(candidates, prepend=-1) > 0, candidates, pad_id)


def beam_search(
    points: np.ndarray,
    offsets: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's `width` lowest-cost nodes and all nodes it expanded. Node p costs offsets[p] - query . p.

    Each step expands the lowest-cost unexpanded node in each query's beam, until none remain.
    """
    pad_id = len(points) - 1
    pad_key = _encode_beam_keys(np.float32([np.inf]), np.array([pad_id]))[0] | 1
    seen = np.zeros((len(queries), len(points)), bool)
    seen[:, entry_points] = seen[:, pad_id] = True
    entry_keys = _encode_beam_keys(
        offsets[entry_points] - queries @ points[entry_points].T, entry_points
    )
    beam = np.sort(np.hstack([entry_keys, np.full((len(queries), width), pad_key)]))[
        :, :width
    ]
    expanded_nodes = []
    while len(active_rows := np.flatnonzero((beam & 1).min(axis=1) == 0)):
        beam_slots = (beam[active_rows] & 1).argmin(axis=1)
        beam[active_rows, beam_slots] |= 1
        expanded_nodes.append(np.full(len(queries), pad_id))
        expanded_nodes[-1][active_rows] = _decode_node_ids(
            beam[active_rows, beam_slots]
        )
        neighbours = edges[expanded_nodes[-1][active_rows]]
        row, slot = np.nonzero(~seen[active_rows[:, None], neighbours])
        query_idx = active_rows[row]
        node_idx = neighbours[row, slot]
        seen[query_idx, node_idx] = True
        costs = offsets[node_idx] - np.einsum(
            "ij,ij->i", points.take(node_idx, axis=0), queries.take(query_idx, axis=0)
        )
        neighbour_keys = np.full(neighbours.shape, pad_key)
        neighbour_keys[row, slot] = _encode_beam_keys(costs, node_idx)
        beam[active_rows] = np.sort(np.hstack([beam[active_rows], neighbour_keys]))[
            :, :width
        ]
    return _decode_node_ids(beam), np.column_stack(expanded_nodes)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's out-neighbours from its padded `candidates` and return them as padded adjacency lists.

    Each step selects the nearest candidate that is closer to the node than to any selected neighbour. When none is
    left, the relaxation factor applies to the remaining slots. This order preserves the long-range edges that lead
    out of near-duplicate clusters.
    """
    pad_id = len(points) - 1
    rows = np.arange(len(nodes))
    candidates = candidates[:, (candidates < pad_id).any(axis=0)]
    deltas = points[candidates] - points[nodes, None]
    gram = deltas @ deltas.transpose(0, 2, 1)
    sq_dists = gram.diagonal(axis1=1, axis2=2).copy()
    # Squared distance from each candidate to its nearest selected neighbour; -1 for padding or once selected.
    min_sq_dists = np.where(candidates < pad_id, np.inf, -1).astype(np.float32)
    ranks = sq_dists.argsort(axis=1).argsort(axis=1).astype(np.int32)
    defer_penalty = np.int32(ranks.shape[1])
    prune_penalty = np.int32(2 * ranks.shape[1])
    selected = np.full((len(nodes), settings.degree), pad_id)
    for slot in range(settings.degree):
        costs = (
            ranks
            + defer_penalty * (min_sq_dists <= sq_dists)
            + prune_penalty * (settings.relaxation**2 * min_sq_dists <= sq_dists)
        )
        best = costs.argmin(axis=1)
        selected[:, slot] = np.where(
            costs[rows, best] < prune_penalty, candidates[rows, best], pad_id
        )
        np.minimum(
            min_sq_dists,
            sq_dists + sq_dists[rows, best, None] - 2 * gram[rows, best],
            out=min_sq_dists,
        )
        min_sq_dists[rows, best] = -1
    return selected


def _invert_norms(vectors: np.ndarray) -> np.ndarray:
    """Invert each vector's norm, as in Zhou et al. (2019). A set of unit vectors is left unchanged.

    High-norm vectors, which dominate inner-product results, move towards the origin and become the graph's hubs.
    """
    norms = np.linalg.norm(vectors / np.abs(vectors).max(), axis=1, keepdims=True)
    return l2_normalize_rows(vectors) / (norms / norms.max()).clip(1e-9)


def _append_padding_vector(vectors: np.ndarray) -> np.ndarray:
    return np.pad(vectors, ((0, 1), (0, 0))).astype(np.float32)


def _find_entry_points(edges: np.ndarray, seed_nodes: np.ndarray) -> np.ndarray:
    """Return `seed_nodes` plus one entry point for each part of the graph that pruning made unreachable."""
    visited = np.arange(len(edges) + 1) == len(edges)
    entry_points = []
    frontier = seed_nodes
    while len(frontier):
        entry_points.extend(frontier)
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[~visited[neighbours]]
        frontier = np.flatnonzero(~visited)[:1]
    return np.array(entry_points)


def _encode_beam_keys(costs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack (cost, node) pairs into order-preserving integers. The lowest bit is reserved for the expanded flag."""
    bits = costs.view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return (keys & 0xFFFFFFFF) >> 1


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _NODE_BATCH_SIZE)
        for start in range(0, count, _NODE_BATCH_SIZE)
    ]
