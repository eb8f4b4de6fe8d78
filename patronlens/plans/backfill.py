"""Backfill of customer score history: a point-in-time customer master for each past training run."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import create_local_df, write_table
from patronlens.models import SEGMENT_MODELS, Models
from patronlens.operators.customers import (
    summary_from_totals,
    compute_totals_before_cutoffs,
)
from patronlens.operators.forecasts import MASTER_COLUMNS
from patronlens.operators.joins import lookup_join
from patronlens.plans.groups import GroupModels, score_groups
from patronlens.sources.model_store import ModelStore

log = logging.getLogger(__name__)

RUN_KEYS = ("run_id",)
_RUN_SCHEMA = (
    "run_id long, cutoff date, mean array<double>, scale array<double>, k int, numbers array<int>, "
    "centroids array<array<double>>, bgnbd array<double>, gamma_gamma array<double>"
)


def backfill_customer_master(
    lines: DataFrame, store: ModelStore, output_dir: str
) -> DataFrame:
    """Replace and return the table customer_master_history, with run_id and run_date before the master's columns.

    A run scores the clean `lines` dated before the day of its training with its own models; all runs share one scan.
    Runs without a scaler or centroids are reported and skipped.
    """
    valid_runs = []
    for run_id, run_date, models in store.all_runs():
        if set(SEGMENT_MODELS) & set(models.missing):
            log.warning(
                "Skipping run %d, which lacks %s.", run_id, ", ".join(models.missing)
            )
        else:
            valid_runs.append(
                {"run_id": run_id, "cutoff": run_date, **_flatten_models(models)}
            )
    runs = create_local_df(store.spark, valid_runs, _RUN_SCHEMA)
    cutoffs = F.lit(sorted({run["cutoff"].isoformat() for run in valid_runs})).cast(
        "array<date>"
    )
    measures = summary_from_totals(
        compute_totals_before_cutoffs(lines, cutoffs), ["cutoff"]
    )
    customers = lookup_join(
        measures, runs.select("cutoff", "run_id", "numbers"), ["cutoff"]
    )
    scored = score_groups(
        customers,
        GroupModels(runs, runs),
        RUN_KEYS,
        most=max((run["k"] for run in valid_runs), default=1),
    )
    history = scored.withColumns(
        {"run_date": F.col("cutoff"), "cluster": F.get("numbers", "cluster")}
    )
    return write_table(
        history.select(*RUN_KEYS, "run_date", *MASTER_COLUMNS),
        output_dir,
        "customer_master_history",
    )


def _flatten_models(models: Models) -> dict:
    cluster_ids = sorted(models.kmeans)
    kmeans_params = {
        "k": len(cluster_ids),
        "numbers": cluster_ids,
        "centroids": [models.kmeans[cluster_id] for cluster_id in cluster_ids],
    }
    return (
        models.scaler._asdict()
        | kmeans_params
        | {"bgnbd": models.bgnbd, "gamma_gamma": models.gamma_gamma}
    )
