"""Release checks for training runs. Failed checks are reported as results and never raise."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.models import ALL_MODELS, REQUIRED_MODELS

CHECK_COLUMNS = ("ltv_in_range", "revenue_positive", "min_customers", "bgnbd_exists")


class ValidationThresholds(NamedTuple):
    """Exclusive bounds on mean lifetime value, and the minimum customer count."""

    lowest_ltv: float = 100
    highest_ltv: float = 50_000
    fewest_customers: int = 10


def build_data_checks(
    thresholds: ValidationThresholds = ValidationThresholds(),
) -> dict[str, Column]:
    """Build the checks that depend only on the KPI columns."""
    return {
        "revenue_positive": F.col("total_revenue") > 0,
        "min_customers": F.col("unique_customers") >= thresholds.fewest_customers,
    }


def _with_param_counts(runs: DataFrame, params: DataFrame) -> DataFrame:
    """Add a column per model with the number of parameters the run saved for it."""
    counts = params.groupBy("run_id").agg(
        *(F.count_if(F.col("model") == name).alias(name) for name in ALL_MODELS)
    )
    return runs.join(counts, "run_id", "left").fillna(0, list(ALL_MODELS))


def build_model_inventory(runs: DataFrame, params: DataFrame) -> DataFrame:
    """Return one row per run and model, with its `required` and `present` flags and parameter count."""
    models = _with_param_counts(runs, params).unpivot(
        "run_id", list(ALL_MODELS), "model", "param_count"
    )
    return models.select(
        "run_id",
        "model",
        F.col("model").isin(*REQUIRED_MODELS).alias("required"),
        (F.col("param_count") > 0).alias("present"),
        "param_count",
    )


def validate_runs(
    runs: DataFrame,
    params: DataFrame,
    stats: DataFrame,
    thresholds: ValidationThresholds = ValidationThresholds(),
) -> DataFrame:
    """Add parameter counts, the single-row KPI `stats`, check results and all_checks_passed to each run.

    If a run's avg_ltv is null or 0, ltv_in_range is null and does not affect all_checks_passed.
    """
    runs_with_stats = _with_param_counts(runs, params).withColumn(
        "stats", stats.select(F.struct("*")).scalar()
    )
    return with_checks(runs_with_stats.select("*", "stats.*").drop("stats"), thresholds)


def with_checks(
    runs: DataFrame, thresholds: ValidationThresholds = ValidationThresholds()
) -> DataFrame:
    """Add the check columns to runs that already have KPIs, avg_ltv and parameter counts."""
    ltv = F.nullif("avg_ltv", F.lit(0.0))
    checked = runs.withColumns(
        {
            "ltv_in_range": (ltv > thresholds.lowest_ltv)
            & (ltv < thresholds.highest_ltv),
            **build_data_checks(thresholds),
            "bgnbd_exists": F.col("bgnbd") > 0,
        }
    )
    return checked.withColumn("all_checks_passed", F.least(*CHECK_COLUMNS))


def sanity_checks(
    runs: DataFrame,
    params: DataFrame,
    stats: DataFrame,
    thresholds: ValidationThresholds = ValidationThresholds(),
) -> DataFrame:
    """Return one row per run and applicable check."""
    checked = validate_runs(runs, params, stats, thresholds)
    results = checked.unpivot(
        "run_id", [*CHECK_COLUMNS, "all_checks_passed"], "check_name", "passed"
    )
    return results.filter(F.isnotnull("passed"))
