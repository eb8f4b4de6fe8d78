"""Select the number of segments by fitting each candidate k and keeping the one with the best silhouette score."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.errors import TooFewCustomersError
from patronlens.execution import materialize
from patronlens.fitting.iteration import join_models
from patronlens.fitting.kmeans import SEED, fit_kmeans
from patronlens.fitting.silhouette import mean_silhouette
from patronlens.models import FEATURES, Models, Scaler
from patronlens.operators.segments import (
    CUSTOMERS_PER_SPLIT,
    compute_scaler_stats,
    with_nearest_row_centroid,
    with_scaled_features,
)

log = logging.getLogger(__name__)

# Training tries 2 to 7 clusters; the study tries up to 8.
TRAINING_KS = range(2, 8)
STUDY_KS = range(2, 9)


class Segmentation(NamedTuple):
    """A fitted scaler and centroids, their silhouette score, and the `sweep_clusters` results used to select k."""

    models: Models
    silhouette: float
    sweep: DataFrame


def sweep_clusters(
    points_df: DataFrame,
    k_values: Sequence[int] = STUDY_KS,
    by: Sequence[str] = (),
    seed: int = SEED,
    customers_per_split: int = 0,
) -> DataFrame:
    """Return inertia (for the elbow curve), silhouette, is_best and centroids for each group and k.

    The best k has the highest silhouette score, with ties broken by the smallest k.
    """
    points_df = materialize(points_df.select(*by, *FEATURES))
    fits_df = fit_kmeans(
        points_df, k_values, by, seed, customers_per_split=customers_per_split
    )
    assigned_df = with_nearest_row_centroid(
        join_models(points_df, fits_df.select(*by, "k", "centroids"), by), max(k_values)
    )
    scored_df = fits_df.join(mean_silhouette(assigned_df, [*by, "k"]), [*by, "k"])
    has_empty_cluster = F.col("clusters") < F.col("k")
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(has_empty_cluster, F.desc("silhouette"), "k")
    )
    return scored_df.select(
        *by,
        "k",
        F.aggregate("inertias", F.lit(0.0), lambda acc, x: acc + x).alias("inertia"),
        "silhouette",
        (rank == 1).alias("is_best"),
        F.transform(
            "sizes", lambda _, cluster: F.slice("centroids", cluster * 3 + 1, 3)
        ).alias("centroids"),
    )


def fit_segmentation(
    rfm_df: DataFrame, k_values: Sequence[int] | None = None, seed: int = SEED
) -> Segmentation:
    """Fit the scaler and k-means model to materialized RFM measures.

    The candidates default to `TRAINING_KS`, limited by the customer count. Pass `k_values` to override this.
    """
    scaler_stats = compute_scaler_stats(rfm_df).first()
    if k_values is None and scaler_stats.customers < CUSTOMERS_PER_SPLIT:
        raise TooFewCustomersError(
            f"Segmentation needs at least {CUSTOMERS_PER_SPLIT} customers, but there are {scaler_stats.customers}."
        )
    scaler = Scaler(tuple(scaler_stats.mean), tuple(scaler_stats.scale))
    points_df = with_scaled_features(rfm_df, scaler)
    customers_per_split = CUSTOMERS_PER_SPLIT if k_values is None else 0
    sweep_df = materialize(
        sweep_clusters(
            points_df,
            k_values or TRAINING_KS,
            seed=seed,
            customers_per_split=customers_per_split,
        )
    )
    best = sweep_df.filter("is_best").first()
    if best is None:
        raise TooFewCustomersError(
            "Too few customers differ in their RFM measures to form clusters."
        )
    log.info(
        "Chose %d clusters, with a mean silhouette of %.4f.", best.k, best.silhouette
    )
    centroids = {
        cluster: tuple(centroid) for cluster, centroid in enumerate(best.centroids)
    }
    return Segmentation(
        Models(scaler=scaler, kmeans=centroids), best.silhouette, sweep_df
    )
