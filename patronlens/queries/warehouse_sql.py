"""DuckDB SQL for the warehouse queries."""

from patronlens.queries.inputs_sql import CUSTOMER_MEASURES, sales_master

_CLEAN_CTE = """
clean AS (
    SELECT o_custkey AS customer_id, o_orderkey AS order_id, o_orderdate::DATE AS order_date, l_partkey,
           l_extendedprice * (1 - l_discount) AS sales
    FROM (SELECT DISTINCT * FROM lineitem) JOIN orders ON l_orderkey = o_orderkey
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND sales > 0 AND isfinite(sales)
)"""

WAREHOUSE_CUSTOMER_RFM = f"WITH {_CLEAN_CTE}, {CUSTOMER_MEASURES} FROM rfm"

WAREHOUSE_REPEAT_CUSTOMERS = f"WITH {_CLEAN_CTE}, {CUSTOMER_MEASURES} FROM repeaters"

WAREHOUSE_SALES_MASTER = f"""
WITH {_CLEAN_CTE},
described AS (
    SELECT clean.*, p_type AS category, r_name AS region, c_mktsegment AS market_segment
    FROM clean
    JOIN part ON l_partkey = p_partkey
    JOIN customer ON customer_id = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
)
{sales_master("described", "count(*) AS line_count")}"""
