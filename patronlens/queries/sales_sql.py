"""DuckDB SQL for the sales reports."""

from patronlens.functions.calendar import MONTH_NAMES
from patronlens.queries.inputs_sql import CLEAN_HISTORY, KPI_AGGREGATES

SALES_BY_MONTH = f"""
WITH {CLEAN_HISTORY}
SELECT month(order_date)::INT AS month_num, monthname(order_date) AS month_name, fsum(sales) AS total_sales,
       total_sales = max(total_sales) OVER () AS is_peak
FROM clean GROUP BY 1, 2"""

YEARLY_SALES_GROWTH = f"""
WITH {CLEAN_HISTORY}
SELECT year, total_sales, lag(year) OVER years AS prev_year,
       (total_sales / lag(total_sales) OVER years - 1) * 100 AS growth_pct
FROM (SELECT year(order_date)::INT AS year, fsum(sales) AS total_sales FROM clean GROUP BY 1)
WINDOW years AS (ORDER BY year)"""

MONTHLY_SALES_TREND = f"""
WITH {CLEAN_HISTORY}
SELECT *, (row_number() OVER (PARTITION BY year ORDER BY month_num))::INT AS sort_order
FROM (SELECT year(order_date)::INT AS year, month(order_date)::INT AS month_num,
             monthname(order_date) AS month_name, fsum(sales) AS total_sales
      FROM clean GROUP BY ALL)"""

SALES_BY_QUARTER = f"""
WITH {CLEAN_HISTORY}
SELECT *, total_sales = max(total_sales) OVER (PARTITION BY year) AS is_best
FROM (SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, fsum(sales) AS total_sales
      FROM clean GROUP BY ALL)"""

SEASONALITY_MATRIX = f"""
WITH {CLEAN_HISTORY}
SELECT year(order_date)::INT AS year,
    {", ".join(f"fsum(sales) FILTER (monthname(order_date) = '{m}') AS {m.lower()}" for m in MONTH_NAMES)}
FROM clean GROUP BY 1"""

_BY_DIMENSION = "(UNPIVOT clean ON category, market_segment, region INTO NAME dimension VALUE group_value)"

SALES_BREAKDOWN = f"""
WITH {CLEAN_HISTORY}
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY total_sales, group_value))::INT AS sort_order
FROM (SELECT dimension, group_value, fsum(sales) AS total_sales FROM {_BY_DIMENSION} GROUP BY ALL)"""

BEST_SELLERS = f"""
SELECT dimension, group_value, total_sales,
       100 * total_sales / sum(total_sales) OVER (PARTITION BY dimension) AS share_pct,
       CASE WHEN total_sales >= 999500 THEN format('${{:,.2f}}M', total_sales / 1e6)
            WHEN total_sales >= 1000 THEN format('${{:.0f}}K', total_sales / 1e3)
            ELSE format('${{:,.2f}}', total_sales) END || format(' ({{:.1f}}%)', share_pct) AS caption
FROM (SELECT 'month' AS dimension, month_name AS group_value, total_sales, month_num FROM ({SALES_BY_MONTH})
      UNION ALL SELECT dimension, group_value, total_sales, 0 FROM ({SALES_BREAKDOWN}))
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY total_sales DESC, month_num, group_value) = 1"""

ORDER_VALUE_BY_GROUP = f"""
WITH {CLEAN_HISTORY}
SELECT dimension, group_value, count(*) AS orders, favg(worth) AS avg_order_value
FROM (SELECT dimension, group_value, order_id, fsum(sales) AS worth FROM {_BY_DIMENSION}
      WHERE order_id IS NOT NULL AND dimension <> 'region' GROUP BY ALL)
GROUP BY ALL"""

MONTHLY_KPI_BACKFILL = f"""
WITH {CLEAN_HISTORY},
runs AS (
    SELECT (unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))
            + INTERVAL 1 MONTH)::DATE AS run_date
    FROM clean
)
SELECT run_date, {KPI_AGGREGATES} FROM runs JOIN clean ON order_date < run_date GROUP BY run_date"""

# The exact counts that approx_sales_rollup estimates.
EXACT_SALES_ROLLUP = f"""
WITH {CLEAN_HISTORY}
SELECT dimension, group_value, fsum(sales) AS total_sales,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM (UNPIVOT (SELECT *, 'all' AS "all", strftime(order_date, '%Y') AS year,
                      strftime(order_date, '%Y-%m') AS month FROM clean)
      ON "all", year, month, category, region, market_segment INTO NAME dimension VALUE group_value)
GROUP BY ALL"""
