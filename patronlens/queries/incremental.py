"""Streaming and merge jobs that process all available input and then stop.

Rerunning a job with the same `output_dir` resumes from the state persisted there.
"""

from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import make_run_path
from patronlens.queries.inputs import read_raw_lines
from patronlens.sources.model_store import ModelStore
from patronlens.sources.tables import read_stream, read_table, table_path
from patronlens.streaming import customers
from patronlens.streaming.cohorts import CohortCounts
from patronlens.streaming.corrections import CorrectedHistory, CorrectedSalesMaster
from patronlens.streaming.lines import CleanLinesJob
from patronlens.streaming.retraining import RetrainingJob
from patronlens.streaming.sales import ApproxKpisJob, MonthCloseJob, SalesMasterJob
from patronlens.streaming.uploads import SourceRetrainingJob, UploadRefreshJob


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str = "order_feed"
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)


def refresh_on_upload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute a source's KPIs whenever it uploads a newer valid file."""
    job = UploadRefreshJob(spark, output_dir or make_run_path(spark, "uploads"))
    return job.catch_up(_read_table_stream(spark, data_dir, "upload_files")).select(
        "source_id",
        "file_id",
        "clean_lines",
        "total_revenue",
        "unique_customers",
        "total_orders",
        "avg_order_value",
    )


def retrain_on_replaced_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain, evaluate and export whenever a source uploads a newer valid file; return one row per source."""
    run_dir = output_dir or make_run_path(spark, "sources")
    job = SourceRetrainingJob(spark, run_dir, f"{run_dir}/outputs")
    return job.catch_up(_read_table_stream(spark, data_dir, "upload_files")).drop(
        "uploaded_at", "outputs"
    )


def retrain_on_new_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain and overwrite all outputs when new order lines arrive; return a summary of the latest run."""
    run_dir = output_dir or make_run_path(spark, "retraining")
    store = ModelStore(spark, f"{run_dir}/models")
    job = RetrainingJob(
        spark, run_dir, read_raw_lines(spark, data_dir), store, f"{run_dir}/outputs"
    )
    return job.catch_up(_read_table_stream(spark, data_dir))


def upsert_line_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrected order lines into the stored history."""
    history = CorrectedHistory(spark, output_dir or make_run_path(spark, "history"))
    history.load(read_raw_lines(spark, data_dir))
    history.upsert(read_table(spark, data_dir, "line_corrections"))
    return history.rows().select(
        "row_id",
        "order_id",
        "order_date",
        "customer_id",
        "market_segment",
        "region",
        "category",
        "sales",
        "correction_id",
    )


def merge_sales_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge line corrections into the stored sales master and return it with each group's previous sales."""
    master = CorrectedSalesMaster(
        spark,
        output_dir or make_run_path(spark, "master"),
        read_raw_lines(spark, data_dir),
    )
    return master.merge(read_table(spark, data_dir, "line_corrections"))


def merge_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored customer RFM table with each month's new order lines."""
    feed_df = read_table(spark, data_dir, "order_feed")
    return customers.merge_customer_rfm(
        read_raw_lines(spark, data_dir),
        feed_df,
        output_dir or make_run_path(spark, "rfm"),
    )


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming order lines and append each new line exactly once."""
    job = CleanLinesJob(
        spark,
        output_dir or make_run_path(spark, "lines"),
        read_raw_lines(spark, data_dir),
    )
    return job.catch_up(_read_table_stream(spark, data_dir)).select(
        "row_id", "order_id", "customer_id", "order_date", "sales"
    )


def stream_sales_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate the order feed into a sales master, including late-arriving lines."""
    return SalesMasterJob(spark, output_dir or make_run_path(spark, "master")).catch_up(
        _read_table_stream(spark, data_dir)
    )


def stream_month_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each month's on-time and late-arriving sales relative to its refresh cutoff."""
    return MonthCloseJob(spark, output_dir or make_run_path(spark, "close")).catch_up(
        _read_table_stream(spark, data_dir)
    )


def stream_approx_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly revenue and approximate customer and order counts, using bounded state per month."""
    return ApproxKpisJob(spark, output_dir or make_run_path(spark, "kpis")).catch_up(
        _read_table_stream(spark, data_dir)
    )


def stream_customer_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each customer's segment and forecasts up to date between training runs."""
    run_dir = output_dir or make_run_path(spark, "scores")
    job = customers.CustomerScoringJob(
        spark, run_dir, read_raw_lines(spark, data_dir), ModelStore(spark, data_dir)
    )
    return job.catch_up(_read_table_stream(spark, data_dir))


def stream_cohort_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update cohort counts, reassigning customers whose first purchase arrives late."""
    job = CohortCounts(
        spark,
        output_dir or make_run_path(spark, "cohorts"),
        read_raw_lines(spark, data_dir),
    )
    return job.catch_up(_read_table_stream(spark, data_dir))
