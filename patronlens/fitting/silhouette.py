"""Approximate the mean Euclidean silhouette score (Rousseeuw, 1987) in time linear in the number of customers.

The exact score requires all pairwise distances. MLlib's evaluator avoids that by using squared distances, which
gives a different metric. This module sketches each cluster and computes distances between cells, corrected for
within-cell variance. No customers are sampled out, and the grid is refined until the remaining variance
cannot change the result by more than the tolerance.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.fitting.sketch import GridSketch, apply_to_sketches
from patronlens.models import FEATURES
from patronlens.operators.joins import lookup_join

TOLERANCE = 0.01
FIRST_CELLS_PER_CLUSTER = 512

_SCHEMA = "clusters int, customers long, silhouette double, error double"
_CELLS_AT_ONCE = 128
# Only variance orthogonal to the line between two cells (two of three axes) increases their mean distance.
_SIDEWAYS_SHARE = 2 / 3
# Ratio of the mean to the root mean square distance between two random points in a cube.
_MEAN_OVER_RMS = 0.936


def mean_silhouette(
    assigned_df: DataFrame, by: Sequence[str] = (), tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the cluster count, customer count and silhouette per group, from rows with features and a `cluster`.

    Groups whose estimated error exceeds `tolerance` are sketched again with twice as many cells. The silhouette is
    null for fewer than two clusters, and empty groups produce no output row.
    """
    features = list(map(F.col, FEATURES))
    max_cells = FIRST_CELLS_PER_CLUSTER
    result_dfs = []
    while True:
        scores_df = materialize(
            apply_to_sketches(
                assigned_df,
                by,
                F.col("cluster"),
                features,
                max_cells,
                _compute_silhouette,
                _SCHEMA,
            )
        )
        needs_refinement = (F.col("error") > tolerance) & (
            F.col("customers") > max_cells
        )
        result_dfs.append(scores_df.filter(~needs_refinement))
        if scores_df.filter(needs_refinement).coalesce(1).isEmpty():
            return reduce(DataFrame.union, result_dfs).drop("error")
        if by:
            assigned_df = lookup_join(
                assigned_df, scores_df.filter(needs_refinement).select(*by), by, "semi"
            )
        max_cells *= 2


def _compute_silhouette(sketches: dict[int, GridSketch]) -> list[dict]:
    """Compute the silhouette score and estimate its error from the worst-case errors in the distances."""
    clusters = list(sketches.values())
    sizes = np.array([sketch.weights.sum() for sketch in clusters])
    result = {
        "clusters": len(clusters),
        "customers": int(sizes.sum()),
        "silhouette": None,
        "error": 0.0,
    }
    if len(clusters) < 2:
        return [result]

    # distance_sums[i][:, c, j]: total distance, and its error, from a customer in cell c of cluster i to cluster j.
    distance_sums = [
        np.zeros((2, len(sketch.weights), len(clusters))) for sketch in clusters
    ]
    for i, left in enumerate(clusters):
        for j, right in enumerate(clusters[: i + 1]):
            for start in range(0, len(left.weights), _CELLS_AT_ONCE):
                chunk = slice(start, start + _CELLS_AT_ONCE)
                distances = _estimate_mean_distances(left, chunk, right)
                distance_sums[i][:, chunk, j] = distances @ right.weights
                if j < i:
                    distance_sums[j][:, :, i] += left.weights[chunk] @ distances

    def compute_score(error_sign: int) -> float:
        total = 0.0
        for i, (distances, errors) in enumerate(distance_sums):
            if sizes[i] > 1:
                intra_dist = (distances[:, i] - error_sign * errors[:, i]) / (
                    sizes[i] - 1
                )
                inter_dist = np.delete(
                    (distances + error_sign * errors) / sizes, i, axis=1
                ).min(axis=1)
                total += clusters[i].weights @ (
                    (inter_dist - intra_dist)
                    / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300)
                )
        return float(total / sizes.sum())

    return [
        result
        | {
            "silhouette": compute_score(0),
            "error": (compute_score(1) - compute_score(-1)) / 2,
        }
    ]


def _estimate_mean_distances(
    left: GridSketch, chunk: slice, right: GridSketch
) -> np.ndarray:
    """Estimate mean distances between distinct customers, with errors, for a chunk of `left` cells and all of `right`.

    The true mean lies between the centroid distance and the root mean square distance, which can be computed
    exactly from the scatter. The error estimate is about half the gap between these bounds.
    """
    left_means = left.means[chunk] - left.means[0]
    right_means = right.means - left.means[0]
    variance = (left.scatter / left.weights)[
        chunk, None
    ] + right.scatter / right.weights
    sq_distances = -2 * left_means @ right_means.T + _SIDEWAYS_SHARE * variance
    sq_distances += (left_means**2).sum(axis=1)[:, None]
    sq_distances += (right_means**2).sum(axis=1)
    if left is right:
        within_cell = (
            _MEAN_OVER_RMS**2 * 2 * left.scatter / np.maximum(left.weights - 1, 1)
        )
        np.fill_diagonal(sq_distances[:, chunk], within_cell[chunk])
    distances = np.sqrt(np.abs(sq_distances))
    return np.stack([distances, variance / np.maximum(4 * distances, 1e-300)])
