"""Exploratory analysis of each uploaded file independently, with all files processed in one run."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently, materialize, staged
from patronlens.fitting.kmeans import SEED
from patronlens.fitting.lifetime import (
    coefficients_per_group,
    fit_per_group,
    build_fallback_requests,
)
from patronlens.fitting.segmentation import STUDY_KS
from patronlens.models import LIFETIME_MODELS
from patronlens.operators import (
    cohorts,
    customers,
    forecasts,
    insights,
    sales,
    segments,
    uploads,
)
from patronlens.operators.cleaning import is_valid
from patronlens.operators.joins import lookup_join
from patronlens.plans import groups
from patronlens.plans.study import (
    CUSTOMER_COLUMNS,
    PROFILE_DECIMALS,
    TableBuilders,
    write_tables,
)
from patronlens.sources.uploads import parse_upload_records

FILE_KEYS = ("file_id",)


def study_files(
    files: DataFrame, output_dir: str, seed: int = SEED
) -> dict[str, DataFrame]:
    """Write the study tables as CSV under `output_dir`, each with a file_id column, and return them by name.

    A file needs only the four required columns; it is omitted from breakdowns by any column it lacks. Model outputs
    are null for files with too little data to fit, and the `files` table records why a file was skipped entirely.
    """
    spark = files.sparkSession
    records = parse_upload_records(files)
    with staged(uploads.deduplicate_records(records)) as deduplicated_df:
        model_tables, descriptive_tables = run_concurrently(
            spark,
            lambda: write_tables(
                spark,
                _model_table_builders(deduplicated_df.filter(is_valid()), seed),
                output_dir,
            ),
            lambda: write_tables(
                spark, _descriptive_table_builders(records, deduplicated_df), output_dir
            ),
        )
    return descriptive_tables | model_tables


def _descriptive_table_builders(
    records: DataFrame, deduplicated_df: DataFrame
) -> TableBuilders:
    lines = deduplicated_df.filter(is_valid())
    monthly_sales, cohort_counts = run_concurrently(
        records.sparkSession,
        lambda: materialize(sales.aggregate_monthly_sales(lines, FILE_KEYS)),
        lambda: materialize(cohorts.cohort_counts(lines, FILE_KEYS)),
    )
    year_aggs = {"year": F.array_sort(F.collect_list("year")).alias("years")}
    return {
        "files": partial(uploads.validate_uploads, deduplicated_df),
        "null_counts": partial(uploads.upload_null_counts, records),
        "duplicate_count": partial(uploads.upload_duplicate_counts, records),
        "overview": partial(
            sales.headline_figures,
            lines.withColumn("year", F.year("order_date")),
            FILE_KEYS,
            year_aggs,
        ),
        "sales_by_month": partial(sales.sales_by_month, monthly_sales, by=FILE_KEYS),
        "yearly_sales": partial(sales.yearly_sales_growth, monthly_sales, by=FILE_KEYS),
        "monthly_sales_trend": partial(
            sales.monthly_sales_trend, monthly_sales, by=FILE_KEYS
        ),
        "sales_breakdown": partial(sales.sales_breakdown, monthly_sales, by=FILE_KEYS),
        "seasonality": partial(sales.seasonality_matrix, monthly_sales, by=FILE_KEYS),
        "cohort_first_year": partial(
            cohorts.first_year_matrix, cohort_counts, by=FILE_KEYS
        ),
        "retention_curve": partial(
            cohorts.retention_curve, cohort_counts, by=FILE_KEYS
        ),
    }


def _model_table_builders(lines: DataFrame, seed: int) -> TableBuilders:
    measures = materialize(customers.customer_measures(lines, FILE_KEYS))

    def sweep_eligible_files() -> DataFrame:
        point_counts = measures.groupBy(*FILE_KEYS).agg(
            F.count_distinct(*customers.RFM_COLUMNS).alias("points")
        )
        eligible_files = materialize(
            point_counts.filter(F.col("points") > max(STUDY_KS)).select(*FILE_KEYS)
        )
        return materialize(
            groups.sweep_groups(
                lookup_join(measures, eligible_files, FILE_KEYS, "semi"),
                FILE_KEYS,
                STUDY_KS,
                seed,
            )
        )

    sweep, fits = run_concurrently(
        lines.sparkSession,
        sweep_eligible_files,
        lambda: fit_per_group(
            measures, build_fallback_requests(*LIFETIME_MODELS), FILE_KEYS
        ),
    )
    segmented_df = groups.with_group_segments(
        measures, sweep.filter("is_best"), FILE_KEYS, PROFILE_DECIMALS
    )
    coefficients = materialize(
        groups.pivot_model_fits(fits, FILE_KEYS, F.col("coefficients"))
    )
    scored_df = materialize(
        groups.with_group_forecasts(segmented_df, coefficients, FILE_KEYS)
    )
    labelled_df = scored_df.dropna(subset="rfm_segment")
    customer_keys = [*FILE_KEYS, "customer_id"]
    attribute_aggs = [
        customers.first_recorded(name, "position")
        for name in customers.ATTRIBUTE_COLUMNS
    ]
    attributes = lines.groupBy(customer_keys).agg(*attribute_aggs)
    return {
        "customers": lambda: scored_df.join(attributes, customer_keys).select(
            *FILE_KEYS, *CUSTOMER_COLUMNS
        ),
        "cluster_sweep": lambda: sweep.drop("mean", "scale"),
        "segment_summary": partial(segments.segment_summary, labelled_df, FILE_KEYS),
        "correlation": partial(forecasts.frequency_monetary_gate, scored_df, FILE_KEYS),
        "coefficients": partial(coefficients_per_group, fits, FILE_KEYS),
        "forecast_summary": partial(forecasts.forecast_summary, scored_df, FILE_KEYS),
        "ltv_by_segment": partial(insights.ltv_by_segment, labelled_df, FILE_KEYS),
    }
