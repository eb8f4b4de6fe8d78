"""Cohort and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import cohorts
from patronlens.operators.cleaning import clean_lines, filter_valid_lines
from patronlens.queries.inputs import read_raw_lines


def line_cohort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean line with its customer's first purchase, cohort and months since that purchase."""
    raw_df = read_raw_lines(spark, data_dir)
    lines = clean_lines(raw_df, ["row_id", "customer_id", "order_date"])
    return cohorts.with_cohort_index(lines, filter_valid_lines(raw_df))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers by cohort and months since first purchase."""
    return cohorts.cohort_counts(filter_valid_lines(read_raw_lines(spark, data_dir)))


def cohort_first_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's retention over its first thirteen months."""
    return cohorts.first_year_matrix(cohort_counts(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean retention across all cohorts by months since first purchase."""
    return cohorts.retention_curve(cohort_counts(spark, data_dir)).drop(
        "active_customers"
    )


def retention_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the retention curve as first-month, steady-state and long-tenure retention."""
    return cohorts.summarize_retention_bands(retention_curve(spark, data_dir))


def cohort_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's best month, true one-time buyers and first-month retention."""
    return cohorts.build_cohort_scorecard(
        filter_valid_lines(read_raw_lines(spark, data_dir))
    )
