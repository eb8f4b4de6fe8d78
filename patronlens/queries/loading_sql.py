"""DuckDB SQL for the loading and profiling queries."""

from patronlens.queries.inputs_sql import (
    CLEAN_HISTORY,
    LINE_COLUMNS,
    parse_amount_sql,
    parse_date_sql,
)
from patronlens.sources.schemas import LINE_TYPES

CLEAN_TRANSACTIONS = f"WITH {CLEAN_HISTORY} FROM clean"

QUARANTINE_BAD_LINES = f"""
WITH {CLEAN_HISTORY}
SELECT row_id, order_id, customer_id,
       CASE WHEN coalesce(trim(sales, ' '), '') = '' THEN 'missing_sales'
            WHEN {parse_amount_sql("sales")} IS NULL THEN 'unreadable_sales'
            WHEN {parse_amount_sql("sales")} <= 0 THEN 'non_positive_sales'
            WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN coalesce(trim(order_date, ' '), '') = '' THEN 'missing_date'
            WHEN {parse_date_sql("order_date")} IS NULL THEN 'unreadable_date' END AS reason
FROM order_lines WHERE reason IS NOT NULL
UNION ALL
SELECT row_id, order_id, customer_id, 'repeat' FROM valid
QUALIFY row_number() OVER (PARTITION BY {LINE_COLUMNS}) > 1"""

UNREADABLE_DATES = f"""
SELECT column_name, raw_text, count(*) AS row_count, min(row_id) AS first_row_id
FROM (SELECT row_id, 'order_date' AS column_name, order_date AS raw_text FROM order_lines
      UNION ALL SELECT row_id, 'ship_date', ship_date FROM order_lines)
WHERE trim(raw_text, ' ') <> '' AND {parse_date_sql("raw_text")} IS NULL
GROUP BY ALL"""

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS null_count FROM order_lines
        WHERE {name} IS NULL {f"OR isnan({name})" if data_type == "double" else ""}"""
    for name, data_type in LINE_TYPES.items()
)

DUPLICATE_COUNT = """
SELECT *, total_rows - distinct_rows AS duplicate_rows
FROM (SELECT (SELECT count(*) FROM order_lines) AS total_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows)"""

DATASET_OVERVIEW = f"""
WITH {CLEAN_HISTORY}
SELECT (SELECT count(*) FROM order_lines) AS raw_rows,
       (SELECT count(*) FROM (DESCRIBE order_lines))::INT AS column_count,
       count(*) AS clean_lines, min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       coalesce(fsum(sales), 0) AS total_sales,
       coalesce(list_sort(list(DISTINCT year(order_date)::INT)), []) AS years
FROM clean"""

CALENDAR_FEATURES = f"""
WITH {CLEAN_HISTORY}
SELECT row_id, customer_id, order_date, sales, year(order_date)::INT AS year,
       month(order_date)::INT AS month_num, monthname(order_date) AS month_name,
       strftime(order_date, '%b') AS month_short, strftime(order_date, '%Y-%m') AS year_month,
       dayname(order_date) AS day_name
FROM clean"""

PREVIEW_LINES = f"""
SELECT (row_number() OVER (ORDER BY row_id, order_date))::INT AS sort_order,
       row_id, order_date, year, month_num, month_name, day_name
FROM ({CALENDAR_FEATURES}) QUALIFY sort_order <= 8"""
