"""Train a separate set of models for each customer group, such as a shop or an uploaded file, in one run.

No group is collected into a single task: all groups share the same few passes over the customer data. A group that
is too small or fails to fit has no model. The models are stored in two tables with one row per group:

    segment_models   the scaler's mean and scale, k, the centroids and their silhouette score
    lifetime_models  the status, plus the coefficients, penalizer and objective of bgnbd and gamma_gamma
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently, materialize, write_table
from patronlens.fitting.kmeans import SEED
from patronlens.fitting.lifetime import fit_per_group, build_fallback_requests
from patronlens.fitting.segmentation import STUDY_KS, TRAINING_KS, sweep_clusters
from patronlens.models import LIFETIME_MODELS, PurchaseModel, Scaler, SpendModel
from patronlens.operators import segments
from patronlens.operators.customers import PURCHASE_SUMMARY_COLUMNS, repeat_customers
from patronlens.operators.forecasts import frequency_monetary_gate, with_forecasts
from patronlens.operators.joins import lookup_join


class GroupModels(NamedTuple):
    """The saved segment_models and lifetime_models tables."""

    segments: DataFrame
    lifetime: DataFrame


def train_groups(
    customers: DataFrame, by: Sequence[str], models_dir: str, seed: int = SEED
) -> GroupModels:
    """Fit and save all models for each eligible group in the `customer_measures` output."""
    return GroupModels(
        *run_concurrently(
            customers.sparkSession,
            lambda: train_group_segments(customers, by, models_dir, seed),
            lambda: train_group_lifetime_value(customers, by, models_dir),
        )
    )


def score_groups(
    customers: DataFrame,
    models: GroupModels,
    by: Sequence[str],
    most: int = max(STUDY_KS),
) -> DataFrame:
    """Add per-group segments and forecasts. As in any customer master, forecasts require both lifetime-value models."""
    complete_models = models.lifetime.dropna(subset=list(LIFETIME_MODELS))
    return with_group_forecasts(
        with_group_segments(customers, models.segments, by, most=most),
        complete_models,
        by,
    )


def sweep_groups(
    rfm: DataFrame,
    by: Sequence[str],
    ks: Sequence[int],
    seed: int = SEED,
    customers_per_split: int = 0,
) -> DataFrame:
    """Run `sweep_clusters` on features scaled per group, and join each group's scaler mean and scale to the result."""
    scalers = materialize(segments.compute_scaler_stats(rfm, by))
    scaled_df = _with_group_scaled_features(rfm, scalers, by, "inner")
    return scalers.join(
        sweep_clusters(scaled_df, ks, by, seed, customers_per_split), list(by)
    )


def train_group_segments(
    rfm: DataFrame, by: Sequence[str], models_dir: str, seed: int = SEED
) -> DataFrame:
    """Fit a segmentation model for each eligible group; save and return segment_models."""
    sweep = sweep_groups(rfm, by, TRAINING_KS, seed, segments.CUSTOMERS_PER_SPLIT)
    return write_table(
        sweep.filter("is_best").drop("is_best"), models_dir, "segment_models"
    )


def with_group_segments(
    rfm: DataFrame,
    segment_models: DataFrame,
    by: Sequence[str],
    decimals: int | None = None,
    most: int = max(STUDY_KS),
) -> DataFrame:
    """Add k, cluster and rfm_segment using models with up to `most` clusters; groups without a model get nulls."""
    models = segment_models.select(
        *by, "mean", "scale", "k", F.flatten("centroids").alias("centroids")
    )
    clustered_df = segments.with_nearest_row_centroid(
        _with_group_scaled_features(rfm, models, by, "left"), most
    )
    profiles = segments.cluster_profiles(
        clustered_df.filter(F.isnotnull("k")), by, decimals
    )
    labels = materialize(
        segments.label_clusters(profiles, by).select(*by, "cluster", "rfm_segment")
    )
    labelled_df = lookup_join(clustered_df, labels, [*by, "cluster"], "left")
    return labelled_df.select(*rfm.columns, "k", "cluster", "rfm_segment")


def train_group_lifetime_value(
    summary: DataFrame, by: Sequence[str], models_dir: str
) -> DataFrame:
    """Fit lifetime-value models for each group with enough customers in a purchase summary.

    The spend model is fitted only if the frequency-monetary correlation check passes. Saves and returns
    lifetime_models. The status is no_repeat_customers, gate_failed, fitted, or not_converged if every penalizer failed.
    """
    eligible_groups = (
        summary.groupBy(*by)
        .count()
        .filter(F.col("count") >= segments.CUSTOMERS_PER_SPLIT)
    )
    correlation_checks = materialize(
        eligible_groups.join(frequency_monetary_gate(summary, by), list(by), "left")
    )
    training_df = lookup_join(
        repeat_customers(summary).select(*by, *PURCHASE_SUMMARY_COLUMNS),
        correlation_checks.select(*by, "passed"),
        by,
    )
    fits = fit_per_group(
        training_df,
        build_fallback_requests(*LIFETIME_MODELS),
        by,
        allows_spend=F.col("passed"),
    )
    purchase_fit = F.col("bgnbd")
    spend_fit = F.when(purchase_fit["objective"].isNotNull(), F.col("gamma_gamma"))
    status = (
        F.when(F.isnull("repeat_customers"), "no_repeat_customers")
        .when(~F.col("passed"), "gate_failed")
        .when(spend_fit["objective"].isNull(), "not_converged")
        .otherwise("fitted")
    )
    pivoted_fits = pivot_model_fits(
        fits, by, F.struct("objective", "penalizer", "coefficients")
    )
    lifetime_models = correlation_checks.join(pivoted_fits, list(by), "left").select(
        *by,
        F.coalesce("repeat_customers", F.lit(0)).alias("repeat_customers"),
        status.alias("status"),
        *_fit_columns("bgnbd", purchase_fit),
        *_fit_columns("gamma_gamma", spend_fit),
    )
    return write_table(lifetime_models, models_dir, "lifetime_models")


def pivot_model_fits(fits: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Pivot the `fit_per_group` output to one row per group, with one column per model holding its `value`."""
    model_aggs = [
        F.max(F.when(F.col("model") == name, value)).alias(name)
        for name in LIFETIME_MODELS
    ]
    return fits.groupBy(*by).agg(*model_aggs)


def with_group_forecasts(
    summary: DataFrame, lifetime_models: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add forecasts using each group's coefficients; forecasts that depend on a missing model are null."""
    joined_df = lookup_join(
        summary, lifetime_models.select(*by, *LIFETIME_MODELS), by, "left"
    )
    purchase_model = PurchaseModel(*_unpack_array("bgnbd", 4))
    spend_model = SpendModel(*_unpack_array("gamma_gamma", 3))
    return with_forecasts(joined_df, purchase_model, spend_model).drop(*LIFETIME_MODELS)


def _unpack_array(column_name: str, length: int) -> tuple[Column, ...]:
    return tuple(F.col(column_name)[index] for index in range(length))


def _with_group_scaled_features(
    rfm: DataFrame, scalers: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    scaler = Scaler(_unpack_array("mean", 3), _unpack_array("scale", 3))
    return segments.with_scaled_features(lookup_join(rfm, scalers, by, how), scaler)


def _fit_columns(model_name: str, fit: Column) -> list[Column]:
    metadata_columns = [
        fit[name].alias(f"{model_name}_{name}") for name in ("penalizer", "objective")
    ]
    return [fit["coefficients"].alias(model_name), *metadata_columns]
