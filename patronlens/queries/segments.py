"""RFM, clustering and customer segmentation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.errors import TooFewCustomersError
from patronlens.execution import make_run_path
from patronlens.fitting import kmeans
from patronlens.fitting.segmentation import STUDY_KS, sweep_clusters
from patronlens.fitting.silhouette import mean_silhouette
from patronlens.models import FEATURES
from patronlens.operators import customers, profiling, segments
from patronlens.queries.inputs import lines, load_saved_segment_models
from patronlens.sources.model_store import ModelStore
from patronlens.sources.schemas import REQUIRED_COLUMNS


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, order count and total spend for each customer."""
    return customers.customer_rfm(lines(spark, data_dir))


def rfm_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM measures with their first recorded market segment and region."""
    return customers.rfm_with_attributes(
        lines(
            spark, data_dir, "row_id", *REQUIRED_COLUMNS, *customers.ATTRIBUTE_COLUMNS
        )
    )


def describe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every model input."""
    return profiling.describe_customers(
        customers.customer_measures(lines(spark, data_dir))
    )


def rfm_scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the scaler, and return the standardised features used to cluster customers."""
    rfm = customer_rfm(spark, data_dir)
    scaler = segments.fit_scaler(rfm)
    ModelStore(spark, output_dir or make_run_path(spark, "scaler")).save_scaler(scaler)
    return segments.with_scaled_features(rfm, scaler).select("customer_id", *FEATURES)


def _fit_and_scale_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = customer_rfm(spark, data_dir)
    return segments.with_scaled_features(rfm, segments.fit_scaler(rfm))


def _assign_saved_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    models = load_saved_segment_models(spark, data_dir)
    return segments.assign_clusters(customer_rfm(spark, data_dir), models)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cluster using the saved scaler and centroids."""
    return _assign_saved_clusters(spark, data_dir).select(
        "customer_id", "cluster", "distance"
    )


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile, ranks and segment label of each saved cluster."""
    return segments.label_clusters(
        segments.cluster_profiles(_assign_saved_clusters(spark, data_dir))
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, customer share and mean RFM measures of each segment."""
    return segments.segment_summary(
        segments.with_segment(_assign_saved_clusters(spark, data_dir))
    )


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of the saved clusters on the current customers."""
    return mean_silhouette(_assign_saved_clusters(spark, data_dir)).agg(
        F.coalesce(F.max("clusters"), F.lit(0)).alias("k"),
        F.coalesce(F.max("customers"), F.lit(0)).alias("customers"),
        F.max("silhouette").alias("silhouette"),
    )


def fit_kmeans(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = kmeans.SEED
) -> DataFrame:
    """Fit `k` customer clusters, keeping the best of ten initialisations."""
    fits = kmeans.fit_kmeans(_fit_and_scale_rfm(spark, data_dir), [k], seed=seed)
    if fits.isEmpty():
        raise TooFewCustomersError(
            f"{k} clusters need at least {k} customers with different RFM measures."
        )
    return kmeans.explode_clusters(fits)


def refit_saved_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the saved centroids, so that cluster IDs stay comparable between runs."""
    models = load_saved_segment_models(spark, data_dir)
    points = segments.with_scaled_features(customer_rfm(spark, data_dir), models.scaler)
    return kmeans.refit_kmeans(points, models.kmeans)


def kmeans_k_sweep(
    spark: SparkSession, data_dir: str, seed: int = kmeans.SEED
) -> DataFrame:
    """Compute inertia and silhouette score for k from 2 to 8, and identify the best k."""
    points = _fit_and_scale_rfm(spark, data_dir)
    min_points = max(STUDY_KS) + 1
    if not segments.has_distinct_points(points, min_points):
        raise TooFewCustomersError(
            f"The sweep needs at least {min_points} customers with different RFM measures."
        )
    return sweep_clusters(points, STUDY_KS, seed=seed)
