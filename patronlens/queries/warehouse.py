"""Queries that read directly from a warehouse star schema."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import make_run_path
from patronlens.operators import customers, warehouse
from patronlens.plans.train import train_lifetime_value
from patronlens.sources.model_store import ModelStore
from patronlens.sources.tables import read_table


def _read_fact_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "lineitem"), read_table(
        spark, data_dir, "orders"
    )


def warehouse_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM measures from the warehouse's order and line item tables."""
    return customers.customer_rfm(
        warehouse.build_warehouse_orders(*_read_fact_tables(spark, data_dir))
    )


def warehouse_sales_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly sales master from the star schema, with line counts instead of profit."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in warehouse.DimensionTables._fields
    }
    return warehouse.warehouse_sales_master(
        *_read_fact_tables(spark, data_dir), warehouse.DimensionTables(**tables)
    )


def warehouse_ltv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the lifetime-value models on the warehouse's orders, and score each repeat customer."""
    summary = customers.compute_purchase_summary(
        warehouse.build_warehouse_orders(*_read_fact_tables(spark, data_dir))
    )
    scored = train_lifetime_value(
        summary, ModelStore(spark, output_dir or make_run_path(spark, "models"))
    )
    return scored.select(
        "customer_id",
        *customers.PURCHASE_SUMMARY_COLUMNS,
        "prob_alive",
        "pred_purchases_365d",
        "ltv_12m"
    )
