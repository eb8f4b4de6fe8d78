"""Evaluation: validate a training run against the order data and write the model report."""

import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patronlens.errors import MissingModelError
from patronlens.execution import create_local_df
from patronlens.models import ALL_MODELS, REQUIRED_MODELS
from patronlens.operators.cleaning import filter_valid_lines
from patronlens.operators.sales import compute_kpi_stats
from patronlens.operators.validation import (
    CHECK_COLUMNS,
    ValidationThresholds,
    validate_runs,
)
from patronlens.sources.folders import HadoopFolder
from patronlens.sources.model_store import ModelStore
from patronlens.sources.schemas import with_missing_dimensions

log = logging.getLogger(__name__)

REPORT_FILE = "model_report.json"

_KPI_COLUMNS = ("total_revenue", "unique_customers", "total_orders", "avg_order_value")
_TOP_SELLER_COLUMNS = ("top_category", "top_region")
# Maps training_runs columns to report field names.
_RUN_METRIC_NAMES = {
    "customers_ltv": "customers_modelled",
    "avg_ltv": "avg_ltv_12m",
    "median_ltv": "median_ltv_12m",
    "top10_ltv": "top10_ltv_12m",
}
_REPORT_FIELD_NAMES = {**_RUN_METRIC_NAMES, "best_k": "optimal_k"}


def evaluate(
    raw_df: DataFrame,
    store: ModelStore,
    output_dir: str,
    thresholds: ValidationThresholds = ValidationThresholds(),
) -> DataFrame:
    """Validate the latest run, overwrite the JSON report and return its content as one flat row.

    Order lines are not deduplicated, so the report describes the data as it was delivered.
    """
    runs = store.runs()
    if runs.isEmpty():
        raise MissingModelError(
            f"There is no training metadata in {store.folder}; run the training first."
        )
    stats = compute_kpi_stats(with_missing_dimensions(filter_valid_lines(raw_df)))
    return write_report(
        stats,
        runs.orderBy(F.desc("run_id")).limit(1),
        store.params(),
        output_dir,
        thresholds,
    )


def write_report(
    stats: DataFrame,
    run: DataFrame,
    params: DataFrame,
    output_dir: str,
    thresholds: ValidationThresholds = ValidationThresholds(),
) -> DataFrame:
    """Validate the given run, overwrite the JSON report and return its content as one flat row.

    `stats` is the output of `compute_kpi_stats`, `run` is one row of training_runs, and `params` must include that
    run's model_params rows.
    """
    spark = stats.sparkSession
    validation_df = validate_runs(run, params, stats, thresholds)
    validation_df = validation_df.withColumnsRenamed(_REPORT_FIELD_NAMES)
    (result,) = validation_df.collect()

    report = json.dumps(
        _build_nested_report(result), indent=2, default=lambda dt: dt.isoformat()
    )
    HadoopFolder(spark, output_dir).write_text(REPORT_FILE, report + "\n")
    for check in CHECK_COLUMNS:
        if result[check] is False:
            log.warning("Run %d failed the check %s.", result.run_id, check)
    log.info(
        "Wrote the report on run %d; all checks passed: %s.",
        result.run_id,
        result.all_checks_passed,
    )
    return create_local_df(spark, [result.asDict()], validation_df.schema).select(
        "run_id",
        *_KPI_COLUMNS,
        "start_date",
        "end_date",
        *_TOP_SELLER_COLUMNS,
        *_RUN_METRIC_NAMES.values(),
        "optimal_k",
        *CHECK_COLUMNS,
        "all_checks_passed",
    )


def write_group_reports(
    validation_df: DataFrame, by: Sequence[str], output_dir: str
) -> None:
    """Overwrite model_report with one JSON report per row of `with_checks` output, partitioned by the group keys."""

    def to_column(value: object) -> Column:
        if isinstance(value, dict):
            return F.struct(
                *(to_column(field).alias(name) for name, field in value.items())
            )
        return F.lit(value.isoformat() if isinstance(value, datetime) else value)

    renamed_df = validation_df.withColumnsRenamed(_REPORT_FIELD_NAMES)
    reports = renamed_df.select(
        *by, to_column(_build_nested_report(renamed_df)).alias("report")
    ).select(*by, "report.*")
    reports.write.mode("overwrite").partitionBy(*by).json(
        f"{output_dir}/model_report", ignoreNullFields=False
    )


def _build_nested_report(result: Row | DataFrame) -> dict:
    """Build the nested report that dashboards read from a Row's values or a DataFrame's columns."""

    def select_fields(*names: str) -> dict:
        return {name: result[name] for name in names}

    date_range = {"start": result.start_date, "end": result.end_date}
    return {
        "generated_at": datetime.now(UTC).replace(tzinfo=None),
        **select_fields("trained_at", "run_id"),
        "eda": {
            **select_fields(*_KPI_COLUMNS),
            "date_range": date_range,
            **select_fields(*_TOP_SELLER_COLUMNS),
        },
        "ltv": select_fields(*_RUN_METRIC_NAMES.values()),
        "rfm": select_fields("optimal_k"),
        "model_artifacts": {
            name: {
                "exists": result[name] > 0,
                "required": name in REQUIRED_MODELS,
                "parameters": result[name],
            }
            for name in ALL_MODELS
        },
        "sanity_checks": select_fields(*CHECK_COLUMNS),
        **select_fields("all_checks_passed"),
    }
