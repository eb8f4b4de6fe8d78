"""Training: fit the segmentation, purchase and spend models on customer data and save them as one run."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently, materialize, create_local_df
from patronlens.fitting.kmeans import SEED
from patronlens.fitting.lifetime import fit_models, build_fallback_requests
from patronlens.fitting.segmentation import fit_segmentation
from patronlens.models import LIFETIME_MODELS, SEGMENT_MODELS, Models
from patronlens.operators.customers import repeat_customers
from patronlens.operators.forecasts import (
    CORRELATION_LIMIT,
    LTV_QUANTILES,
    frequency_monetary_gate,
    with_forecasts,
)
from patronlens.operators.order_statistics import exact_quantiles
from patronlens.operators.segments import segment_customers
from patronlens.sources.model_store import ModelStore
from patronlens.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

STAGES = ("ltv", "segments")


class TrainingRun(NamedTuple):
    """A saved run. `metadata` holds best_k, customers_ltv, avg_ltv, median_ltv and top10_ltv."""

    run_id: int
    trained_at: datetime
    models: Models
    metadata: dict

    def tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Return this run's training_runs and model_params rows without reading them from storage."""
        params = [{"run_id": self.run_id, **row} for row in self.models.to_rows()]
        return (
            create_local_df(
                spark, [self._asdict() | self.metadata], SCHEMAS["training_runs"]
            ),
            create_local_df(spark, params, SCHEMAS["model_params"]),
        )


def train(customers: DataFrame, store: ModelStore, seed: int = SEED) -> TrainingRun:
    """Fit all four models on the `customer_measures` output and save them with the run's metadata."""

    def fit_and_summarize_ltv() -> tuple[Models, dict]:
        models = _fit_lifetime_value(customers, CORRELATION_LIMIT)
        return models, _compute_ltv_metrics(customers, models)

    segment_models, (ltv_models, ltv_metrics) = run_concurrently(
        store.spark,
        lambda: fit_segmentation(customers, seed=seed).models,
        fit_and_summarize_ltv,
    )
    models = replace(
        ltv_models, scaler=segment_models.scaler, kmeans=segment_models.kmeans
    )
    metadata = {"best_k": len(models.kmeans), **ltv_metrics}
    now = datetime.now(UTC).replace(tzinfo=None)
    run_id = store.save(models, {"trained_at": now, **metadata})
    log.info("Saved run %d in %s: %s", run_id, store.folder, metadata)
    return TrainingRun(run_id, now, models, metadata)


def train_stage(stage: str, customers: DataFrame, store: ModelStore) -> None:
    """Retrain one of the `STAGES` on the `customer_measures` output, preserving the other stage's saved models."""
    {"ltv": train_lifetime_value, "segments": train_segments}[stage](customers, store)


def train_segments(
    rfm: DataFrame, store: ModelStore, ks: Sequence[int] | None = None, seed: int = SEED
) -> DataFrame:
    """Retrain and save only the scaler and k-means models; return the customers with cluster and rfm_segment."""
    models = fit_segmentation(rfm, ks, seed).models

    def segment_and_log_sizes() -> DataFrame:
        segmented_df = segment_customers(rfm, models)
        log.info(
            "Segment sizes: %s",
            dict(sorted(segmented_df.groupBy("rfm_segment").count().collect())),
        )
        return segmented_df

    return run_concurrently(
        store.spark,
        segment_and_log_sizes,
        lambda: store.save_stage(models, SEGMENT_MODELS),
    )[0]


def train_lifetime_value(
    summary: DataFrame, store: ModelStore, correlation_limit: float = CORRELATION_LIMIT
) -> DataFrame:
    """Retrain and save only the purchase and spend models; return the repeat customers with their forecasts."""
    models = _fit_lifetime_value(summary, correlation_limit)
    store.save_stage(models, tuple(LIFETIME_MODELS))
    return with_forecasts(repeat_customers(summary), models.bgnbd, models.gamma_gamma)


def _fit_lifetime_value(summary: DataFrame, correlation_limit: float) -> Models:
    """Fit the purchase model and, if the frequency-monetary correlation check passes, the spend model.

    Returns no models if the purchase model fails to fit, since the spend model is unusable without it.
    """
    correlation_check = frequency_monetary_gate(
        summary, limit=correlation_limit
    ).first()
    if not correlation_check.passed:
        log.warning(
            "Skipping the spend model: the correlation of frequency and spend is %s.",
            correlation_check.correlation,
        )
    fits = fit_models(
        summary,
        build_fallback_requests(
            "bgnbd", *(["gamma_gamma"] if correlation_check.passed else [])
        ),
    )
    if fits[0] is None:
        log.warning(
            "Skipping lifetime value: no purchase model fits %d repeat customers.",
            correlation_check.repeat_customers,
        )
        return Models()
    return Models(**{fit.model: fit.coefficients for fit in fits if fit})


def _compute_ltv_metrics(summary: DataFrame, models: Models) -> dict:
    """Return the repeat customer count and the mean, median and top-decile threshold of their LTV, rounded to cents."""
    scored_df = with_forecasts(
        repeat_customers(summary),
        models.gamma_gamma and models.bgnbd,
        models.gamma_gamma,
        (),
    )
    ltv_df = materialize(scored_df.select("ltv_12m"))
    quantile_names = ("median_ltv", "top10_ltv")
    (count, mean), quantiles = run_concurrently(
        summary.sparkSession,
        ltv_df.agg(F.count("*"), F.avg("ltv_12m")).first,
        lambda: exact_quantiles(
            ltv_df, ["ltv_12m"], [LTV_QUANTILES[name] for name in quantile_names]
        )["ltv_12m"],
    )
    metrics = dict(zip(("avg_ltv", *quantile_names), (mean, *quantiles)))
    return {"customers_ltv": count} | {
        name: value and round(value, 2) for name, value in metrics.items()
    }
