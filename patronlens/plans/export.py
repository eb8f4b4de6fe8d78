"""Export: write the four CSV tables that dashboards read.

Each writer overwrites its table, including any partial output, and returns the table read back from storage.
"""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently
from patronlens.functions.money import money_sum
from patronlens.models import Models
from patronlens.operators import cohorts, sales
from patronlens.operators.forecasts import (
    FORECAST_COLUMNS,
    MASTER_COLUMNS,
    score_customers,
)
from patronlens.plans.load import loaded
from patronlens.sources.csv_files import write_csv
from patronlens.sources.model_store import ModelStore

log = logging.getLogger(__name__)

OUTPUT_TABLES = ("customer_master", "sales_master", "kpi_summary", "cohort_retention")


def load_scoring_models(store: ModelStore) -> Models:
    """Load the latest saved models. Warn about missing models, and raise if a segmentation model is missing."""
    models = store.load()
    if models.missing:
        log.warning(
            "The latest run in %s lacks %s.", store.folder, ", ".join(models.missing)
        )
    return models.require("scaler", "kmeans")


def write_customer_master(
    customers: DataFrame, models: Models, output_dir: str
) -> DataFrame:
    """Score and write the `customer_measures` output; forecast columns require both lifetime-value models."""
    master_df = score_customers(customers, models).select(*MASTER_COLUMNS)
    output_df = master_df if models.can_value else master_df.drop(*FORECAST_COLUMNS)
    return write_csv(output_df, output_dir, "customer_master")


def with_all_master_columns(master_df: DataFrame) -> DataFrame:
    """Add any forecast columns missing from an exported customer master as nulls."""
    missing_columns = [
        name for name in FORECAST_COLUMNS if name not in master_df.columns
    ]
    return master_df.select(
        "*", *(F.lit(None).cast("double").alias(name) for name in missing_columns)
    )


def write_sales_master(master_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the `sales_master` output, sorted chronologically within each file."""
    return write_csv(
        master_df.sortWithinPartitions(*sales.MASTER_KEYS), output_dir, "sales_master"
    )


def write_kpi_summary(kpis: DataFrame, output_dir: str) -> DataFrame:
    """Write the `kpi_summary` output."""
    return write_csv(kpis, output_dir, "kpi_summary")


def write_cohort_retention(counts: DataFrame, output_dir: str) -> DataFrame:
    """Pivot `cohort_counts` to percentages, with a row per cohort and a column per index, and write one small file."""
    matrix = cohorts.pivot_cohort_matrix(counts, cohorts.retention_pct(2))
    return write_csv(
        matrix.coalesce(1).sortWithinPartitions("cohort_month"),
        output_dir,
        "cohort_retention",
    )


def export_outputs(
    raw_df: DataFrame, store: ModelStore, output_dir: str
) -> dict[str, DataFrame]:
    """Clean `raw_df` once and overwrite all four tables using the saved models, without retraining."""
    models = load_scoring_models(store)
    with loaded(raw_df) as (lines, customers, _):
        tables = run_concurrently(
            store.spark,
            lambda: write_customer_master(customers, models, output_dir),
            lambda: write_sales_master(sales.sales_master(lines), output_dir),
            lambda: write_kpi_summary(sales.kpi_summary(lines), output_dir),
            lambda: write_cohort_retention(cohorts.cohort_counts(lines), output_dir),
        )
    return dict(zip(OUTPUT_TABLES, tables))


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and control total of each exported table for reconciliation."""
    sum_columns = {
        "customer_master": ["monetary"],
        "sales_master": ["total_sales"],
        "kpi_summary": ["value"],
    }

    def summarize_table(name: str, table: DataFrame) -> DataFrame:
        value_exprs = [
            f"`{column}`" for column in sum_columns.get(name, table.columns[1:])
        ] or ["double(NULL)"]
        return table.selectExpr(
            f"posexplode(array({', '.join(value_exprs)})) AS (position, cell)"
        ).agg(
            F.lit(name).alias("output_name"),
            F.count_if(F.col("position") == 0).alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
            money_sum("cell").alias("control_total"),
        )

    return reduce(
        DataFrame.union,
        (summarize_table(name, table) for name, table in tables.items()),
    )
