"""Training, evaluation, export and analysis jobs that return the data they write."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import (
    bounded_tasks,
    materialize,
    make_run_path,
    create_local_df,
)
from patronlens.operators import customers, validation
from patronlens.operators.cleaning import clean_lines, filter_valid_lines
from patronlens.operators.forecasts import FORECAST_COLUMNS
from patronlens.operators.sales import compute_kpi_stats, kpi_summary, sales_master
from patronlens.plans import export, train
from patronlens.plans.backfill import backfill_customer_master
from patronlens.plans.evaluate import evaluate
from patronlens.plans.file_study import study_files
from patronlens.plans.load import loaded
from patronlens.plans.refresh import read_refresh_log, refresh
from patronlens.plans.study import run_study
from patronlens.queries.cohorts import cohort_counts
from patronlens.queries.inputs import lines, read_raw_lines, load_saved_segment_models
from patronlens.queries.lifetime import purchase_summary
from patronlens.sources.model_store import ModelStore
from patronlens.sources.schemas import reporting_columns, with_missing_dimensions
from patronlens.sources.tables import read_table


def _create_model_store(spark: SparkSession, output_dir: str | None) -> ModelStore:
    return ModelStore(spark, output_dir or make_run_path(spark, "models"))


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate all models, overwrite all five outputs and return the customer master."""
    run_dir = output_dir or make_run_path(spark, "refresh")
    result = refresh(
        read_raw_lines(spark, data_dir), ModelStore(spark, f"{run_dir}/models"), run_dir
    )
    return export.with_all_master_columns(result.tables["customer_master"])


def refresh_run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh and return its log entry, which records what was loaded, dropped and trained."""
    run_dir = output_dir or make_run_path(spark, "refresh")
    full_refresh(spark, data_dir, run_dir)
    latest_run_df = (
        read_refresh_log(spark, run_dir).orderBy(F.desc("started_at")).limit(1)
    )
    return latest_run_df.drop(
        "started_at", "seconds", "error", "run_id", "dropped_overlong"
    )


def train_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save all four models; return their parameters and the run metadata."""
    with loaded(read_raw_lines(spark, data_dir)) as loaded_data:
        run = train.train(loaded_data.customers, _create_model_store(spark, output_dir))
    metadata = [
        {"model": "metadata", "param": name, "idx": 0, "value": value}
        for name, value in run.metadata.items()
    ]
    return create_local_df(
        spark,
        run.models.to_rows() + metadata,
        "model string, param string, idx int, value double",
    )


def train_rfm_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select, fit and save the RFM segmentation model; return each customer's labeled segment."""
    return train.train_segments(
        customers.customer_rfm(lines(spark, data_dir)),
        _create_model_store(spark, output_dir),
    )


def train_ltv_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the BG/NBD and Gamma-Gamma models; return each repeat customer's forecasts."""
    scored_df = train.train_lifetime_value(
        purchase_summary(spark, data_dir), _create_model_store(spark, output_dir)
    )
    return scored_df.drop("exp_order_value")


def retrain_by_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the saved LTV models, then the segmentation models; return the customer master after each stage."""
    run_dir = output_dir or make_run_path(spark, "stages")
    store = ModelStore(spark, f"{run_dir}/models")
    store.save(load_saved_segment_models(spark, data_dir))
    measures_df = customers.customer_measures(lines(spark, data_dir))

    def retrain_stage(stage: str) -> DataFrame:
        train.train_stage(stage, measures_df, store)
        exported_df = export.write_customer_master(
            measures_df, export.load_scoring_models(store), run_dir
        )
        master_df = export.with_all_master_columns(exported_df).withColumn(
            "stage", F.lit(stage)
        )
        # Materialize the result before the next stage overwrites the file.
        return materialize(
            master_df.select(
                "stage", "customer_id", "cluster", "rfm_segment", *FORECAST_COLUMNS
            )
        )

    return reduce(DataFrame.union, map(retrain_stage, train.STAGES))


def evaluate_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the latest training run against the order data and write the model report."""
    run_dir = output_dir or make_run_path(spark, "report")
    return evaluate(
        read_raw_lines(spark, data_dir), ModelStore(spark, data_dir), run_dir
    )


def model_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which required and optional models each training run saved."""
    store = ModelStore(spark, data_dir)
    return validation.build_model_inventory(store.runs(), store.params())


def sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release checks for each saved training run against the current order data."""
    store = ModelStore(spark, data_dir)
    stats = compute_kpi_stats(
        filter_valid_lines(read_raw_lines(spark, data_dir)), leaders=()
    )
    return validation.sanity_checks(store.runs(), store.params(), stats)


def export_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the four CSV tables using the saved models; return control totals from the written files."""
    run_dir = output_dir or make_run_path(spark, "export")
    return export.compute_control_totals(
        export.export_outputs(
            read_raw_lines(spark, data_dir), ModelStore(spark, data_dir), run_dir
        )
    )


def export_customer_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every customer with the saved models and write their measures, segment and forecasts."""
    models = export.load_scoring_models(ModelStore(spark, data_dir))
    raw_df = read_raw_lines(spark, data_dir)
    with bounded_tasks(raw_df) as num_partitions:
        measures_df = customers.customer_measures(
            clean_lines(raw_df, pieces=num_partitions)
        )
    exported_df = export.write_customer_master(
        measures_df, models, output_dir or make_run_path(spark, "export")
    )
    return export.with_all_master_columns(exported_df)


def customer_master_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the customer master as of each training run, using that run's models and the orders dated before it."""
    run_dir = output_dir or make_run_path(spark, "backfill")
    raw_df = read_raw_lines(spark, data_dir)
    with bounded_tasks(raw_df) as num_partitions:
        return backfill_customer_master(
            clean_lines(raw_df, pieces=num_partitions),
            ModelStore(spark, data_dir),
            run_dir,
        )


def export_sales_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sales, orders, customers and profit by category, region and market segment."""
    raw_df = read_raw_lines(spark, data_dir)
    with bounded_tasks(raw_df) as num_partitions:
        master_df = sales_master(
            with_missing_dimensions(
                clean_lines(raw_df, reporting_columns(raw_df), num_partitions)
            )
        )
        return export.write_sales_master(
            master_df, output_dir or make_run_path(spark, "export")
        )


def export_kpi_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write total revenue, customer count, order count and average order value."""
    raw_df = read_raw_lines(spark, data_dir)
    with bounded_tasks(raw_df) as num_partitions:
        kpis_df = kpi_summary(clean_lines(raw_df, pieces=num_partitions))
        return export.write_kpi_summary(
            kpis_df, output_dir or make_run_path(spark, "export")
        )


def export_cohort_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly cohort retention matrix in wide format; return it unpivoted, including null cells."""
    run_dir = output_dir or make_run_path(spark, "export")
    matrix_df = export.write_cohort_retention(cohort_counts(spark, data_dir), run_dir)
    map_entries = ", ".join(f"{index}, `{index}`" for index in matrix_df.columns[1:])
    retention_by_index = F.expr(f"map({map_entries})").cast("map<int,double>")
    return matrix_df.select(
        "cohort_month",
        F.explode(retention_by_index).alias("cohort_index", "retention_pct"),
    )


def customer_analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full customer analysis, write each chart's source table and return the customer table."""
    return run_study(
        read_raw_lines(spark, data_dir), output_dir or make_run_path(spark, "study")
    )["customers"]


def study_uploaded_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the customer analysis separately on each valid uploaded file; return the combined customer table."""
    files_df = read_table(spark, data_dir, "upload_files")
    return study_files(files_df, output_dir or make_run_path(spark, "study"))[
        "customers"
    ]
