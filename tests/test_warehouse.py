"""Tests that the warehouse sales master shuffles once by order and once by customer, unless either key is skewed."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import ROWS_PER_TASK_CONF
from patronlens.operators.warehouse import DimensionTables, warehouse_sales_master
from tests.support import make_df, session_settings, collect_tuples

METRIC_COLUMNS = ("total_sales", "total_orders", "total_customers", "line_count")
DAY = datetime(2023, 1, 5)
ITEMS = [(n // 2, 1, n, 2.0, 0.5) for n in range(2000)]
ORDERS = [(n, n // 2, DAY) for n in range(1000)]


def build_sales_master(
    spark: SparkSession, items: list[tuple], orders: list[tuple]
) -> DataFrame:
    customers = [(n, 1, "AUTO") for n in range(500)] + [
        (500, None, "AUTO"),
        (501, 1, None),
    ]
    dimensions = DimensionTables(
        make_df(
            spark, "c_custkey bigint, c_nationkey int, c_mktsegment string", customers
        ),
        make_df(spark, "n_nationkey int, n_regionkey int", [(1, 1)]),
        make_df(spark, "r_regionkey int, r_name string", [(1, "ASIA")]),
        make_df(spark, "p_partkey bigint, p_type string", [(1, "SMALL"), (2, None)]),
    )
    item_schema = "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_extendedprice double, l_discount double"
    order_schema = "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz"
    return warehouse_sales_master(
        make_df(spark, item_schema, items),
        make_df(spark, order_schema, orders),
        dimensions,
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def distinct_count_shuffle_keys(df: DataFrame) -> list[str]:
    return re.findall(
        r"Exchange hashpartitioning\((order_id|customer_id)#.*category#",
        get_physical_plan(df),
    )


def test_aggregations_reuse_join_shuffles_and_partitions_scale_with_row_count(spark):
    with session_settings(spark, {ROWS_PER_TASK_CONF: "250"}):
        master_df = build_sales_master(spark, ITEMS, ORDERS)
    assert distinct_count_shuffle_keys(master_df) == []
    partition_counts = re.findall(
        r"Exchange hashpartitioning\((?:order_id|customer_id)#\w+, (\d+)\)",
        get_physical_plan(master_df),
    )
    assert len(partition_counts) == 4 and min(map(int, partition_counts)) >= 20
    assert collect_tuples(master_df, *METRIC_COLUMNS) == [(2000.0, 1000, 500, 2000)]


@pytest.mark.parametrize(
    ("key", "items", "orders", "expected"),
    [
        (
            "order_id",
            [(max(order_id, 799), *rest) for order_id, *rest in ITEMS],
            ORDERS,
            (2000.0, 201, 101, 2000),
        ),
        (
            "customer_id",
            ITEMS,
            [
                (order_id, max(customer_id, 399), day)
                for order_id, customer_id, day in ORDERS
            ],
            (2000.0, 1000, 101, 2000),
        ),
    ],
)
def test_only_skewed_key_is_preaggregated_before_shuffle(
    spark, key, items, orders, expected
):
    master_df = build_sales_master(spark, items, orders)
    assert distinct_count_shuffle_keys(master_df) == [key]
    assert collect_tuples(master_df, *METRIC_COLUMNS) == [expected]


def test_deduplicates_lines_and_drops_unmatched_or_invalid_rows(spark, no_broadcast):
    # Synthetic data: each order and line item has one null, invalid or unmatched required field.
    orders = [
        (1000, None, DAY),
        (1001, 1, None),
        (1002, 500, DAY),
        (1003, 501, DAY),
        (1004, 502, DAY),
        (None, 1, DAY),
    ]
    items = [(order_id, 1, 0, 2.0, 0.5) for order_id in (*range(1000, 1006), None)]
    items += [(1, part_id, 0, 2.0, 0.5) for part_id in (None, 2, 3)] + [
        (1, 1, 0, None, 0.5),
        (1, 1, 0, 2.0, 1.0),
    ]
    master_df = build_sales_master(spark, ITEMS + ITEMS[:50] + items, ORDERS + orders)
    assert collect_tuples(master_df, *METRIC_COLUMNS) == [(2000.0, 1000, 500, 2000)]


def test_duplicate_order_counts_twice_and_empty_fact_tables_return_no_rows(spark):
    assert collect_tuples(
        build_sales_master(spark, ITEMS, ORDERS + ORDERS[:1]), *METRIC_COLUMNS
    ) == [(2002.0, 1001, 500, 2002)]
    assert collect_tuples(build_sales_master(spark, [], [])) == []
