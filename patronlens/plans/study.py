"""Exploratory analysis: data profiling, sales, segments, forecasts and retention, with a table for each chart."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import run_concurrently, materialize, staged
from patronlens.fitting.kmeans import SEED
from patronlens.fitting.lifetime import (
    coefficient_summary,
    fit_models,
    build_fallback_requests,
)
from patronlens.fitting.segmentation import STUDY_KS, fit_segmentation
from patronlens.operators import (
    cohorts,
    customers,
    forecasts,
    insights,
    profiling,
    sales,
    segments,
)
from patronlens.operators.cleaning import clean_lines, clean_lines_with_row_id
from patronlens.sources.csv_files import write_csv
from patronlens.sources.schemas import (
    DIMENSIONS,
    REQUIRED_COLUMNS,
    present,
    with_missing_dimensions,
)

CUSTOMER_COLUMNS = (
    "customer_id",
    *customers.RFM_COLUMNS,
    *customers.ATTRIBUTE_COLUMNS,
    "cluster",
    "rfm_segment",
    "prob_alive",
    "pred_purchases_365d",
    "exp_order_value",
    "ltv_12m",
)

# The study labels clusters using the same rounded profiles that it reports.
PROFILE_DECIMALS = 2

TableBuilders = Mapping[str, Callable[[], DataFrame]]


def run_study(
    raw_df: DataFrame, output_dir: str, seed: int = SEED
) -> dict[str, DataFrame]:
    """Fit new models, write the study tables as CSV under `output_dir`, and return them by name.

    All tables share one cleaning pass and one set of models. Unlike training, the study tries up to eight clusters
    and reports the frequency-monetary correlation without enforcing a limit. Without a row_id column, storage order
    determines which row was recorded first.
    """
    columns = (*REQUIRED_COLUMNS, *present(raw_df, DIMENSIONS))
    cleaned_df = (
        clean_lines(raw_df, ("row_id", *columns))
        if "row_id" in raw_df.columns
        else clean_lines_with_row_id(raw_df, columns)
    )
    with staged(with_missing_dimensions(cleaned_df)) as lines:
        model_tables, descriptive_tables = run_concurrently(
            raw_df.sparkSession,
            lambda: write_tables(
                raw_df.sparkSession, _model_table_builders(lines, seed), output_dir
            ),
            lambda: write_tables(
                raw_df.sparkSession,
                _descriptive_table_builders(raw_df, lines),
                output_dir,
            ),
        )
    return descriptive_tables | model_tables


def write_tables(
    spark: SparkSession,
    builders: TableBuilders,
    output_dir: str,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build and write the tables concurrently as CSV, and return the written tables by name."""

    def build_and_write(name: str) -> DataFrame:
        return write_csv(builders[name](), output_dir, name, by)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(build_and_write, name) for name in builders)
            ),
        )
    )


def _descriptive_table_builders(raw_df: DataFrame, lines: DataFrame) -> TableBuilders:
    # The sales charts use only additive measures, so they share one small monthly aggregate.
    monthly_sales, cohort_counts = run_concurrently(
        raw_df.sparkSession,
        lambda: materialize(sales.aggregate_monthly_sales(lines)),
        lambda: materialize(cohorts.cohort_counts(lines)),
    )
    return {
        "null_counts": partial(profiling.null_counts, raw_df),
        "duplicate_count": partial(profiling.duplicate_count, raw_df),
        "overview": partial(profiling.dataset_overview, raw_df, lines),
        "sales_by_month": partial(sales.sales_by_month, monthly_sales),
        "yearly_sales": partial(sales.yearly_sales_growth, monthly_sales),
        "monthly_sales_trend": partial(sales.monthly_sales_trend, monthly_sales),
        "sales_breakdown": partial(sales.sales_breakdown, monthly_sales),
        "seasonality": partial(sales.seasonality_matrix, monthly_sales),
        "cohort_first_year": partial(cohorts.first_year_matrix, cohort_counts),
        "retention_curve": partial(cohorts.retention_curve, cohort_counts),
    }


def _model_table_builders(lines: DataFrame, seed: int) -> TableBuilders:
    spark = lines.sparkSession
    measures = customers.customer_measures(lines)
    segmentation, fits = run_concurrently(
        spark,
        lambda: fit_segmentation(measures, STUDY_KS, seed),
        lambda: fit_models(measures, build_fallback_requests("bgnbd", "gamma_gamma")),
    )
    purchase_model, spend_model = (fit and fit.coefficients for fit in fits)

    segmented_df = segments.with_segment(
        segments.assign_clusters(measures, segmentation.models), PROFILE_DECIMALS
    )
    scored_df = materialize(
        forecasts.with_forecasts(segmented_df, purchase_model, spend_model)
    )
    attributes = lines.groupBy("customer_id").agg(
        *map(customers.first_recorded, customers.ATTRIBUTE_COLUMNS)
    )
    return {
        "customers": lambda: scored_df.join(attributes, "customer_id").select(
            *CUSTOMER_COLUMNS
        ),
        "customer_measures": partial(profiling.describe_customers, scored_df),
        "forecast_summary": partial(forecasts.forecast_summary, scored_df),
        "forecast_histograms": partial(forecasts.forecast_histograms, scored_df),
        "cluster_sweep": lambda: segmentation.sweep,
        "cluster_profiles": lambda: segments.label_clusters(
            segments.cluster_profiles(scored_df, decimals=PROFILE_DECIMALS)
        ),
        "segment_summary": partial(segments.segment_summary, scored_df),
        "correlation": partial(forecasts.frequency_monetary_gate, scored_df),
        "coefficients": partial(coefficient_summary, spark, fits),
        "ltv_by_segment": partial(insights.ltv_by_segment, scored_df),
        "frequency_recency_grid": partial(
            forecasts.frequency_recency_grid, scored_df, purchase_model
        ),
    }
