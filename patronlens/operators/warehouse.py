"""Order lines from a warehouse star schema in the TPC-H layout.

Lines are pre-aggregated as far as the analysis allows before each join, which shrinks the join inputs and
reduces skew from very large orders and high-volume customers.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize, estimate_task_count
from patronlens.functions.money import money_sum
from patronlens.functions.parsing import finite_or_null
from patronlens.operators.cleaning import deduplicate_with_counts
from patronlens.operators.joins import estimate_key_skew, lookup_join
from patronlens.operators.sales import MASTER_KEYS, format_sales_master
from patronlens.sources.schemas import DIMENSIONS


class DimensionTables(NamedTuple):
    """The customer and product dimension tables."""

    customer: DataFrame
    nation: DataFrame
    region: DataFrame
    part: DataFrame


def _clean_line_items(lineitem: DataFrame, *columns: str) -> DataFrame:
    """The order_id, sales and other `columns` of the distinct line items with finite sales above 0."""
    sales = finite_or_null(
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("double")
    )
    valid_items = (
        lineitem.withColumnRenamed("l_orderkey", "order_id")
        .withColumn("sales", sales)
        .filter(sales > 0)
    )
    return deduplicate_with_counts(valid_items, ["order_id", "sales", *columns]).drop(
        "copies"
    )


def _aggregate_by_order(
    items: DataFrame, orders: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate line items by order and `extra_keys`, then join in the order's customer and date."""
    totals = items.groupBy("order_id", *extra_keys).agg(
        money_sum("sales").alias("sales"), F.count("*").alias("line_count")
    )
    valid_orders = orders.dropna(subset=["o_custkey", "o_orderdate"]).select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").cast("date").alias("order_date"),
    )
    return totals.join(valid_orders, "order_id")


def build_warehouse_orders(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per order with sales, for use as the clean lines in customer analyses."""
    return _aggregate_by_order(_clean_line_items(lineitem), orders)


def warehouse_sales_master(
    lineitem: DataFrame, orders: DataFrame, dimensions: DimensionTables
) -> DataFrame:
    """Build the monthly sales master, with a line count instead of profit, which the warehouse lacks.

    An order has one customer and one date, so aggregating by order and then by customer counts both exactly
    without a distinct aggregate.

    The per-order aggregation shares a shuffle with the orders join, and likewise for customers. If a skewed
    key would overload a task, that aggregation uses its own shuffle so its rows are combined map-side first.
    """
    order_skew = estimate_key_skew(lineitem, "l_orderkey")
    customer_skew = estimate_key_skew(orders.dropna(subset="o_custkey"), "o_custkey")
    # A task holds its lines in two hash tables, and its partition of the orders or customers in a third.
    num_partitions = estimate_task_count(
        orders.sparkSession,
        2 * order_skew.rows + max(customer_skew.rows, dimensions.customer.count()),
    )
    categories = dimensions.part.selectExpr(
        "p_partkey AS l_partkey", "p_type AS category"
    )
    items = lookup_join(
        _clean_line_items(lineitem, "l_partkey"),
        categories,
        ["l_partkey"],
        keyed_like=lineitem,
    )
    regions = dimensions.nation.join(
        dimensions.region, F.col("n_regionkey") == F.col("r_regionkey")
    )
    region_names = materialize(
        regions.selectExpr("n_nationkey AS c_nationkey", "r_name")
    )
    customers = lookup_join(dimensions.customer, region_names, ["c_nationkey"]).select(
        F.col("c_custkey").alias("customer_id"),
        F.col("r_name").alias("region"),
        F.col("c_mktsegment").alias("market_segment"),
    )
    if order_skew.crowd <= order_skew.rows / num_partitions:
        items = items.repartition(num_partitions, "order_id")
        orders = orders.hint("shuffle_hash")
    per_order = _aggregate_by_order(items, orders, ["category"])
    if customer_skew.crowd <= customer_skew.rows / num_partitions:
        per_order = per_order.repartition(num_partitions, "customer_id")
        customers = customers.hint("shuffle_hash")
    period = [
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month_num"),
    ]
    per_customer = per_order.groupBy("customer_id", *period, "category").agg(
        money_sum("sales").alias("sales"),
        F.count("*").alias("orders"),
        F.sum("line_count").alias("line_count"),
    )
    totals = (
        per_customer.join(customers, "customer_id")
        .dropna(subset=list(DIMENSIONS))
        .groupBy(*MASTER_KEYS)
        .agg(
            money_sum("sales").alias("total_sales"),
            F.sum("orders").alias("total_orders"),
            F.count("*").alias("total_customers"),
            F.sum("line_count").alias("line_count"),
        )
    )
    return format_sales_master(totals)
