"""DuckDB SQL for the per-shop measures and health checks."""

from patronlens.queries.inputs_sql import KPI_AGGREGATES

_CLEAN_CTE = """
clean AS (
    SELECT DISTINCT * REPLACE (sales::DOUBLE AS sales) FROM shop_transactions
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL AND sales > 0
)"""

SHOP_RFM = f"""
WITH {_CLEAN_CTE}
SELECT shop_id, customer_id,
       (1 + (epoch_us(max(max(order_ts)) OVER (PARTITION BY shop_id)) - epoch_us(max(order_ts)))
            // 86400000000)::INT AS recency_days,
       count(DISTINCT order_id) AS order_count, fsum(sales) AS monetary
FROM clean GROUP BY shop_id, customer_id"""

SHOP_PURCHASE_SUMMARY = f"""
WITH {_CLEAN_CTE},
purchases AS (
    SELECT shop_id, customer_id, order_ts::DATE AS day, fsum(sales) AS worth,
           row_number() OVER (PARTITION BY shop_id, customer_id ORDER BY day) AS nth,
           max(day) OVER (PARTITION BY shop_id) AS last_day
    FROM clean GROUP BY 1, 2, 3
)
SELECT shop_id, customer_id, count(*) - 1 AS x, max(day) - min(day) AS t_x, max(last_day) - min(day) AS age,
       coalesce(avg(worth) FILTER (nth > 1), 0) AS m
FROM purchases GROUP BY 1, 2"""

SHOP_HEALTH_CHECKS = f"""
WITH {_CLEAN_CTE},
figures AS (
    SELECT shop_id, {KPI_AGGREGATES}
    FROM (SELECT DISTINCT shop_id FROM shop_transactions) LEFT JOIN clean USING (shop_id) GROUP BY shop_id
),
gates AS (
    SELECT shop_id, count(*) AS repeaters, corr(x, m) AS pearson FROM ({SHOP_PURCHASE_SUMMARY}) WHERE x > 0
    GROUP BY shop_id
)
SELECT figures.*, coalesce(repeaters, 0) AS repeat_customers,
       CASE WHEN abs(pearson) <= 1e-9 THEN 0 WHEN isfinite(pearson) THEN pearson END AS correlation,
       total_revenue > 0 AND unique_customers >= 10 AS checks_passed, unique_customers >= 20 AS can_segment,
       coalesce(abs(correlation) < 0.3, false) AS can_fit_spend
FROM figures LEFT JOIN gates USING (shop_id)"""

SHOP_COHORT_RETENTION = f"""
WITH {_CLEAN_CTE}
SELECT shop_id, strftime(first_visit, '%Y-%m') AS cohort_month,
       date_diff('month', first_visit, order_ts)::INT AS cohort_index,
       count(DISTINCT customer_id) AS active_customers,
       first(active_customers) OVER (PARTITION BY shop_id, cohort_month ORDER BY cohort_index) AS cohort_size,
       round_even(active_customers / cohort_size * 10000, 0) / 100 AS retention_pct
FROM (SELECT *, min(order_ts) OVER (PARTITION BY shop_id, customer_id) AS first_visit FROM clean)
GROUP BY 1, 2, 3"""
