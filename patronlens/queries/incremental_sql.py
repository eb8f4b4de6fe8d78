"""DuckDB reference SQL that fully recomputes the expected results of the streaming and merge jobs."""

from patronlens.queries import inputs_sql as sql

_CORRECTED_CTE = f"""
corrected AS (
    SELECT {sql.LINE_COLUMNS}, correction_id FROM line_corrections
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY corrected_at DESC, correction_id DESC) = 1
    UNION ALL
    SELECT *, NULL FROM order_lines WHERE row_id NOT IN (SELECT row_id FROM line_corrections)
)"""

UPSERT_LINE_CORRECTIONS = f"""
WITH {_CORRECTED_CTE}
SELECT row_id, order_id, order_date, customer_id, market_segment, region, category, sales, correction_id
FROM corrected"""

MERGE_SALES_MASTER = f"""
WITH {_CORRECTED_CTE}, {sql.build_cleaning_ctes("corrected")}, {sql.build_cleaning_ctes(prefix="old_")}
SELECT updated.*, previous.total_sales AS previous_sales
FROM ({sql.sales_master("clean")}) updated
LEFT JOIN ({sql.sales_master("old_clean")}) previous USING (year, month_num, category, region, market_segment)"""

MERGE_CUSTOMER_RFM = f"""
WITH {sql.CLEAN_HISTORY_AND_FEED}, {sql.build_cleaning_ctes(prefix="old_")}, {sql.CUSTOMER_MEASURES}
SELECT rfm.*, CASE WHEN had IS NULL THEN 'new' WHEN has > had THEN 'updated' ELSE 'unchanged' END AS status
FROM rfm
JOIN (SELECT customer_id, count(*) AS has FROM clean GROUP BY 1) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS had FROM old_clean GROUP BY 1) USING (customer_id)"""

STREAM_CLEAN_LINES = f"""
WITH {sql.CLEAN_FEED}, {sql.build_cleaning_ctes(prefix="old_")}
SELECT row_id, order_id, customer_id, order_date, sales FROM (FROM clean EXCEPT FROM old_clean)"""

STREAM_SALES_MASTER = f"WITH {sql.CLEAN_FEED} {sql.sales_master('clean')}"

STREAM_MONTH_CLOSE = f"""
WITH {sql.CLEAN_FEED},
arrivals AS (
    SELECT order_date, sales,
           min(received_at) < date_trunc('month', order_date) + INTERVAL '1 month 2 hours' AS on_time
    FROM valid GROUP BY {sql.LINE_COLUMNS}
)
SELECT strftime(order_date, '%Y-%m') AS order_month,
       count(*) FILTER (on_time) AS on_time_lines, coalesce(fsum(sales) FILTER (on_time), 0) AS on_time_sales,
       count(*) FILTER (NOT on_time) AS late_lines, coalesce(fsum(sales) FILTER (NOT on_time), 0) AS late_sales
FROM arrivals GROUP BY 1"""

STREAM_CUSTOMER_SCORES = (
    f"WITH {sql.CLEAN_HISTORY_AND_FEED}, {sql.LATEST_MODELS}, {sql.SCORING} FROM master"
)

STREAM_COHORT_COUNTS = (
    f"WITH {sql.CLEAN_HISTORY_AND_FEED}, {sql.COHORT_CELLS} FROM cells"
)

# The exact counts that stream_approx_kpis estimates.
EXACT_FEED_KPIS = f"""
WITH {sql.CLEAN_FEED}
SELECT coalesce(month, 'all') AS order_month, count(*) AS line_count, coalesce(fsum(sales), 0) AS total_revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM valid) GROUP BY ROLLUP (month)"""

# The retrain_on_new_data output columns that do not depend on model fitting.
RETRAINING_INPUT = f"""
WITH {sql.CLEAN_HISTORY_AND_FEED}
SELECT count(*) AS clean_lines, count(DISTINCT customer_id) AS customers, max(order_date) AS data_end FROM clean"""
