"""Segment, cohort and top-customer analyses based on the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators import customers, forecasts, insights, segments
from patronlens.operators.cleaning import clean_lines, filter_valid_lines
from patronlens.queries.inputs import (
    lines,
    read_raw_lines,
    load_saved_models,
    load_saved_segment_models,
    scored_customers,
)
from patronlens.sources.model_store import ModelStore


def ltv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted LTV, probability alive and predicted purchases by RFM segment."""
    return insights.ltv_by_segment(scored_customers(spark, data_dir))


def cac_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer acquisition cost (CAC) caps per segment as 20% to 25% of average predicted LTV."""
    return insights.compute_cac_caps(scored_customers(spark, data_dir))


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th LTV percentiles, overall and per segment, in a single pass."""
    return forecasts.approx_ltv_quantiles(scored_customers(spark, data_dir))


def top_ltv_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top decile of customers by predicted LTV for retention targeting."""
    return insights.get_top_ltv_customers(scored_customers(spark, data_dir))


def ltv_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's revenue to date, predicted LTV and expected number of active customers."""
    measures_df = customers.customer_measures(lines(spark, data_dir))
    return insights.ltv_by_cohort(
        forecasts.with_published_forecasts(
            measures_df, load_saved_models(spark, data_dir)
        )
    )


def early_repeat_lift(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compute the LTV lift of customers who repurchase within `days` days relative to other repeat customers."""
    purchases_df = lines(spark, data_dir, "customer_id", "order_date", "sales")
    return insights.compute_early_repeat_lift(
        purchases_df, load_saved_models(spark, data_dir), days
    )


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a retention curve for each RFM segment."""
    models = load_saved_segment_models(spark, data_dir)
    raw_df = read_raw_lines(spark, data_dir)
    segmented_df = segments.segment_customers(
        customers.customer_rfm(clean_lines(raw_df)), models
    )
    return insights.retention_by_segment(filter_valid_lines(raw_df), segmented_df)


def segment_migration(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Summarize customer transitions between segments over the last `days` days."""
    return insights.compute_segment_migration(
        lines(spark, data_dir), load_saved_segment_models(spark, data_dir), days
    )


def model_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest and previous models on the same customers; return no rows if there is no previous run."""
    new_models = load_saved_segment_models(spark, data_dir)
    old_models = ModelStore(spark, data_dir).load_previous()
    lines_df = lines(spark, data_dir).filter(F.lit(old_models is not None))
    return insights.compute_model_version_drift(
        customers.customer_measures(lines_df), old_models or new_models, new_models
    )


def rfm_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 42
) -> DataFrame:
    """Return a customer sample, stratified by segment, for the RFM and forecast scatter plots."""
    models = load_saved_segment_models(spark, data_dir)
    segmented_df = segments.segment_customers(
        customers.customer_measures(lines(spark, data_dir)), models
    )
    sample_df = forecasts.with_published_forecasts(
        segments.sample_per_segment(segmented_df, size, seed), models
    )
    return sample_df.select(
        "customer_id",
        "rfm_segment",
        *customers.RFM_COLUMNS,
        "pred_purchases_365d",
        "weight"
    )
