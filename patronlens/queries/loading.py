"""Ingestion, cleaning and profiling queries for order lines."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import make_run_path
from patronlens.operators import cleaning, profiling, uploads
from patronlens.plans import load
from patronlens.queries.inputs import lines, read_raw_lines
from patronlens.sources.tables import read_table
from patronlens.sources.uploads import parse_upload_records


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the uploaded CSV files into one table of raw order lines, regardless of column order."""
    files = read_table(spark, data_dir, "upload_files")
    return load.ingest_uploads(
        files, output_dir or make_run_path(spark, "ingest")
    ).select(
        "file_id",
        "order_id",
        "order_date",
        "customer_id",
        "market_segment",
        "region",
        "category",
        "product_name",
        "sales",
        "profit",
        "order_note",
    )


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded file is valid for a refresh and how many of its records would be loaded."""
    records = uploads.deduplicate_records(
        parse_upload_records(read_table(spark, data_dir, "upload_files"))
    )
    return uploads.validate_uploads(records).drop("uploaded_at")


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the typed, validated and deduplicated order lines used by every analysis."""
    return load.load_transactions(
        read_raw_lines(spark, data_dir), output_dir or make_run_path(spark, "clean")
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every row that cleaning drops, with the reason, so that raw and clean counts reconcile."""
    quarantined = load.quarantine_lines(
        read_raw_lines(spark, data_dir), output_dir or make_run_path(spark, "clean")
    )
    return quarantined.select("row_id", "order_id", "customer_id", "reason")


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable date strings that would fail a strict load, so they can be fixed at the source."""
    return cleaning.find_unparseable_dates(read_raw_lines(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw order lines."""
    return profiling.null_counts(read_raw_lines(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicates in the raw order lines."""
    return profiling.duplicate_count(read_raw_lines(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the order history: size, date range, customers, orders, sales and years."""
    raw = read_raw_lines(spark, data_dir)
    return profiling.dataset_overview(raw, cleaning.clean_lines(raw))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clean line with its year, month and weekday."""
    return cleaning.with_calendar(
        lines(spark, data_dir, "row_id", "customer_id", "order_date", "sales")
    )


def preview_lines(spark: SparkSession, data_dir: str, rows: int = 8) -> DataFrame:
    """Return the first clean lines in file order with their calendar columns, to spot-check a load."""
    return profiling.preview_lines(read_raw_lines(spark, data_dir), rows).drop(
        "month_short", "year_month"
    )
