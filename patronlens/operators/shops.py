"""Point-of-sale data from many independent shops, each processed as a separate dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.operators.cleaning import is_valid
from patronlens.operators.customers import (
    customer_rfm,
    aggregate_purchase_days,
    with_repeat_purchase_metrics,
)
from patronlens.operators.forecasts import frequency_monetary_gate
from patronlens.operators.sales import headline_figures
from patronlens.operators.segments import CUSTOMERS_PER_SPLIT
from patronlens.operators.validation import ValidationThresholds, build_data_checks

SHOP_KEYS = ("shop_id",)


def clean_shop_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions, add order_date, and keep rows with a shop, customer, timestamp and positive sales."""
    return _deduplicate_and_cast(transactions).filter(
        is_valid() & F.isnotnull("shop_id")
    )


def _deduplicate_and_cast(transactions: DataFrame) -> DataFrame:
    cast_columns = {
        "order_date": F.col("order_ts").cast("date"),
        "sales": F.col("sales").cast("double"),
    }
    return transactions.distinct().withColumns(cast_columns)


def shop_rfm(transactions: DataFrame) -> DataFrame:
    """Compute RFM measures per shop and customer, with recency in 24-hour periods before that shop's last sale."""
    return customer_rfm(clean_shop_transactions(transactions), by=SHOP_KEYS)


def shop_health_checks(
    transactions: DataFrame, thresholds: ValidationThresholds = ValidationThresholds()
) -> DataFrame:
    """Return each shop's KPIs and whether its data passes validation and is suitable for model fitting."""
    deduplicated = materialize(_deduplicate_and_cast(transactions))
    lines = deduplicated.filter(is_valid())
    correlation_checks = frequency_monetary_gate(
        with_repeat_purchase_metrics(aggregate_purchase_days(lines, SHOP_KEYS)),
        SHOP_KEYS,
    )
    shops = (
        deduplicated.select(*SHOP_KEYS)
        .distinct()
        .join(headline_figures(lines, SHOP_KEYS), "shop_id", "left")
        .join(correlation_checks, "shop_id", "left")
        .fillna(
            0, ["total_revenue", "unique_customers", "total_orders", "repeat_customers"]
        )
        .fillna(False, ["passed"])
    )
    correlation = F.col("correlation")
    return shops.select(
        "shop_id",
        "total_revenue",
        "unique_customers",
        "total_orders",
        "avg_order_value",
        "repeat_customers",
        F.when(F.abs(correlation) <= 1e-9, 0.0)
        .otherwise(correlation)
        .alias("correlation"),
        F.least(*build_data_checks(thresholds).values()).alias("checks_passed"),
        (F.col("unique_customers") >= CUSTOMERS_PER_SPLIT).alias("can_segment"),
        F.col("passed").alias("can_fit_spend"),
    )
