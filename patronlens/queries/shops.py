"""Per-shop queries that analyse many independent shops in one run."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import make_run_path
from patronlens.operators import cohorts, customers, shops
from patronlens.plans import groups
from patronlens.plans import shops as shop_jobs
from patronlens.sources.tables import read_table


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_transactions")


def shop_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM measures within each shop from timestamped point-of-sale transactions."""
    return shops.shop_rfm(_read_transactions(spark, data_dir))


def shop_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's KPIs and whether its data is suitable for fitting the models."""
    return shops.shop_health_checks(_read_transactions(spark, data_dir))


def shop_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention by first-purchase cohort within each shop."""
    counts = cohorts.cohort_counts(
        shops.clean_shop_transactions(_read_transactions(spark, data_dir)),
        shops.SHOP_KEYS,
    )
    return counts.withColumn("retention_pct", cohorts.retention_pct(2))


def shop_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and apply a separate segmentation model for each shop."""
    rfm = shop_rfm(spark, data_dir)
    models = groups.train_group_segments(
        rfm, shops.SHOP_KEYS, output_dir or make_run_path(spark, "shops")
    )
    return groups.with_group_segments(rfm, models, shops.SHOP_KEYS).drop(
        *customers.RFM_COLUMNS
    )


def shop_ltv_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save separate purchase and spend models for each shop, and report its mean forecasts."""
    summary = customers.compute_purchase_summary(
        shops.clean_shop_transactions(_read_transactions(spark, data_dir)),
        shops.SHOP_KEYS,
    )
    models = groups.train_group_lifetime_value(
        summary, shops.SHOP_KEYS, output_dir or make_run_path(spark, "shops")
    )
    return shop_jobs.build_shop_ltv_report(summary, models)


def shop_customer_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all models for each shop, and write each customer's measures, segment and forecasts."""
    output_path = output_dir or make_run_path(spark, "shops")
    return shop_jobs.refresh_shops(
        _read_transactions(spark, data_dir), output_path, output_path
    )
