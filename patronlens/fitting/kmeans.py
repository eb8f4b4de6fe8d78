"""Euclidean K-Means on the scaled RFM features, for multiple values of k and multiple groups at once.

MLlib fits one k from one initialization for one population per call. Choosing k takes sixty such fits, plus sixty
more per shop, each with its own passes over all customers.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize, create_local_df
from patronlens.fitting.iteration import (
    CANDIDATE_SCHEMA,
    IterativeAlgorithm,
    fit_iteratively,
)
from patronlens.fitting.sketch import GridSketch, apply_to_sketches
from patronlens.functions.distances import nearest_centroid_index, squared_distances
from patronlens.models import FEATURES, Centroids

SEED = 42
STARTS = 10
MOST_STEPS = 300
SKETCH_CELLS = 4096

# Convergence threshold for the sum of squared centroid shifts.
MOVE_TOLERANCE = 1e-4
# A new fit also continues while an update would reduce inertia by this fraction, so that tight clusters converge too.
GAIN_TOLERANCE = 2e-5
# Fraction of the last shift added when centroids keep moving in the same direction, which saves most of the passes.
MOMENTUM = 0.9

# `centroids` holds the flattened coordinates; `sizes`, `inertias` and `means` describe each cluster's customers.
_STATE = (
    "k int, centroids array<double>, sizes array<long>, inertias array<double>, "
    f"means array<double>, steps int, settled boolean, {CANDIDATE_SCHEMA}"
)


def fit_kmeans(
    points: DataFrame,
    k_values: Sequence[int],
    by: Sequence[str] = (),
    seed: int = SEED,
    n_init: int = STARTS,
    customers_per_split: int = 0,
) -> DataFrame:
    """Return the best of `n_init` clusterings for each group and k: k, centroids, sizes, inertias and steps.

    Initializations are deduplicated and fitted on all customers, and the fit with the lowest total inertia is kept.
    Clusters are numbered by descending spend. A k is omitted if the group has fewer than k distinct points, or fewer
    than `customers_per_split` customers for each cluster beyond the first.
    """

    def build_initial_states(sketches: dict[int, GridSketch]) -> list[dict]:
        sketch = sketches[0]
        feasible_ks = [
            k
            for k in k_values
            if k <= len(sketch.means)
            and (k - 1) * customers_per_split <= sketch.weights.sum()
        ]
        return [
            _init_state(centroids, candidate)
            for k in feasible_ks
            for candidate, centroids in enumerate(
                _init_distinct_centroids(sketch, k, n_init, seed)
            )
        ]

    states = apply_to_sketches(
        points,
        by,
        F.lit(0),
        list(map(F.col, FEATURES)),
        SKETCH_CELLS,
        build_initial_states,
        _STATE,
    )
    return fit_iteratively(
        points, states, _build_lloyd_algorithm(max(k_values), _update_fit_state), by
    ).drop("means", "settled", "candidate", "loss", "done")


def refit_kmeans(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Warm-start K-Means on `points` from saved centroids. Return one row per cluster, preserving cluster ids."""
    cluster_ids = sorted(centroids)
    states = create_local_df(
        points.sparkSession,
        [_init_state(np.array([centroids[n] for n in cluster_ids]))],
        _STATE,
    )
    fits = fit_iteratively(
        materialize(points.select(*FEATURES)),
        states,
        _build_lloyd_algorithm(len(cluster_ids), _update_refit_state),
    )
    clusters = explode_clusters(fits, also=["steps"])
    return clusters.withColumn(
        "cluster", F.get(F.lit(cluster_ids), "cluster")
    ).withColumnRenamed("steps", "rounds")


def explode_clusters(fits: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Explode each fit into one row per cluster with its centroid, customer count, inertia and the `also` columns."""
    clusters = fits.select("*", F.posexplode("sizes").alias("cluster", "customers"))
    cluster = F.col("cluster")
    centroid_cols = [
        F.get("centroids", cluster * 3 + axis).alias(name)
        for axis, name in enumerate(FEATURES)
    ]
    return clusters.select(
        cluster,
        *centroid_cols,
        "customers",
        F.get("inertias", cluster).alias("inertia"),
        *also,
    )


def _init_state(centroids: np.ndarray, candidate: int = 0) -> dict:
    defaults = {"steps": 0, "settled": False, "done": False}
    return defaults | {
        "k": len(centroids),
        "candidate": candidate,
        "centroids": centroids.ravel().tolist(),
    }


def _build_lloyd_algorithm(
    most: int, update_fn: Callable[[dict, list[dict]], dict]
) -> IterativeAlgorithm:
    """Build Lloyd's algorithm: each step assigns every customer to the nearest centroid of every pending model."""
    distances = squared_distances("centroids", most).alias("distances")
    cluster = nearest_centroid_index(F.col("distances")).alias("cluster")
    agg_exprs = [
        F.count("*").alias("size"),
        F.sum(F.array_min("distances")).alias("inertia"),
        F.array(*map(F.sum, FEATURES)).alias("sums"),
    ]

    def aggregate_clusters(joined_df: DataFrame, keys: list[str]) -> DataFrame:
        return joined_df.select("*", distances).groupBy(*keys, cluster).agg(*agg_exprs)

    return IterativeAlgorithm("k", ("centroids",), aggregate_clusters, update_fn)


def _compute_cluster_stats(
    state: dict, clusters: list[dict]
) -> tuple[dict, list[float], np.ndarray]:
    """Return the state with updated sizes, inertias and loss, the cluster means, and the squared centroid shifts."""
    centroids = np.reshape(state["centroids"], (-1, 3))
    means = centroids.copy()
    sizes = [0] * state["k"]
    inertias = [0.0] * state["k"]
    for row in clusters:
        cluster = row["cluster"]
        sizes[cluster], inertias[cluster] = row["size"], row["inertia"]
        means[cluster] = np.divide(row["sums"], row["size"])
    # Round to single precision so that summation order does not break ties between equally good candidates.
    loss = [float(sizes.count(0)), float(np.float32(sum(inertias)))]
    updated_state = state | {"sizes": sizes, "inertias": inertias, "loss": loss}
    return updated_state, means.ravel().tolist(), ((means - centroids) ** 2).sum(axis=1)


def _update_fit_state(before: dict, clusters: list[dict]) -> dict:
    """Update the centroids with momentum. On convergence, skip the update so that the computed stats stay valid."""
    state, means, squared_shifts = _compute_cluster_stats(before, clusters)
    used_momentum = before["means"] not in (None, before["centroids"])
    if used_momentum and state["loss"] > before["loss"]:
        return before | {"centroids": before["means"], "means": None}
    gain = squared_shifts @ state["sizes"]
    converged = squared_shifts.sum() <= MOVE_TOLERANCE and gain <= GAIN_TOLERANCE * sum(
        state["inertias"]
    )
    if converged or squared_shifts.sum() < 1e-20 or state["steps"] >= MOST_STEPS:
        return state | {"done": True}
    velocity = np.subtract(means, before["means"] or means)
    same_direction = (np.subtract(means, before["centroids"]) * velocity) @ np.repeat(
        state["sizes"], 3
    ) > 0
    next_centroids = means + MOMENTUM * same_direction * velocity
    return state | {
        "centroids": next_centroids.tolist(),
        "means": means,
        "steps": state["steps"] + 1,
    }


def _update_refit_state(state: dict, clusters: list[dict]) -> dict:
    """Apply centroid updates up to and including the first one within tolerance, then recompute the stats once."""
    state, means, squared_shifts = _compute_cluster_stats(state, clusters)
    if state["settled"]:
        return state | {"done": True}
    steps = state["steps"] + 1
    is_last_update = bool(squared_shifts.sum() <= MOVE_TOLERANCE or steps >= MOST_STEPS)
    return state | {"centroids": means, "steps": steps, "settled": is_last_update}


def _init_distinct_centroids(
    sketch: GridSketch, k: int, n_init: int, seed: int
) -> list[np.ndarray]:
    """Return distinct initial centroid sets, pre-converged on the sketch to save most passes over the customers."""
    centroids = _init_kmeans_plus_plus(
        sketch, k, n_init, np.random.default_rng([seed, k])
    )
    cell_totals = np.vstack([sketch.means.T * sketch.weights, sketch.weights])
    active_idx = np.arange(n_init)
    for _ in range(MOST_STEPS):
        previous = centroids[active_idx]
        distances = _squared_distances(previous, sketch.means)
        sums = (distances == distances.min(axis=1, keepdims=True)).astype(
            float
        ) @ cell_totals.T
        updated = np.divide(
            sums[..., :3], sums[..., 3:], out=previous.copy(), where=sums[..., 3:] > 0
        )
        centroids[active_idx] = updated
        active_idx = active_idx[np.abs(updated - previous).max(axis=(1, 2)) > 1e-12]
        if not len(active_idx):
            break
    sorted_by_spend = [
        init[np.lexsort((init[:, 0], -init[:, 1], -init[:, 2]))] for init in centroids
    ]
    return list({init.round(12).tobytes(): init for init in sorted_by_spend}.values())


def _init_kmeans_plus_plus(
    sketch: GridSketch, k: int, n_init: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007): each seed is the best of a few D^2-weighted samples."""

    def sample_points(weights: np.ndarray, num_samples: int) -> np.ndarray:
        cum_weights = weights.cumsum(axis=1)
        thresholds = rng.random((n_init, num_samples, 1)) * cum_weights[:, None, -1:]
        return sketch.means[(cum_weights[:, None, :-1] <= thresholds).sum(axis=2)]

    seeds = sample_points(np.tile(sketch.weights, (n_init, 1)), 1)
    min_distances = _squared_distances(seeds, sketch.means)[:, 0]
    for _ in range(k - 1):
        trials = sample_points(min_distances * sketch.weights, 2 + int(math.log(k)))
        trial_distances = np.minimum(
            min_distances[:, None], _squared_distances(trials, sketch.means)
        )
        best_idx = np.arange(n_init), (trial_distances @ sketch.weights).argmin(axis=1)
        seeds = np.concatenate([seeds, trials[best_idx][:, None]], axis=1)
        min_distances = trial_distances[best_idx]
    return seeds


def _squared_distances(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, indexed by initialization, centroid and point."""
    squared = (
        -2 * centroids @ points.T
        + (centroids**2).sum(axis=2, keepdims=True)
        + (points**2).sum(axis=1)
    )
    return np.maximum(squared, 0, out=squared)
