"""DuckDB reference SQL for the cohort queries."""

from patronlens.queries.inputs_sql import CLEAN_HISTORY, COHORT_CELLS

_COHORT_CTES = f"{CLEAN_HISTORY}, {COHORT_CELLS}"

ROUNDED_RETENTION_PCT = "round_even(active_customers / cohort_size * 1000, 0) / 10"

LINE_COHORT_INDEX = f"""
WITH {_COHORT_CTES}
SELECT row_id, customer_id, order_date, first_purchase, cohort_month,
       strftime(first_purchase, '%b %Y') AS cohort_label, strftime(order_date, '%Y-%m') AS order_month,
       cohort_index
FROM indexed"""

COHORT_COUNTS = f"WITH {_COHORT_CTES} FROM cells"

COHORT_FIRST_YEAR_MATRIX = f"""
WITH {_COHORT_CTES}
SELECT cohort_month, strftime((cohort_month || '-01')::DATE, '%b %Y') AS cohort_label,
       {", ".join(f"max({ROUNDED_RETENTION_PCT}) FILTER (cohort_index = {n}) AS month_{n}" for n in range(13))}
FROM cells GROUP BY cohort_month"""

RETENTION_CURVE = f"""
WITH {_COHORT_CTES}
SELECT cohort_index, count(*) AS cohorts, avg({ROUNDED_RETENTION_PCT}) AS avg_retention_pct FROM cells GROUP BY 1"""

RETENTION_BANDS = f"""
SELECT band, count(cohort_index) AS months, avg(curve.avg_retention_pct) AS avg_retention_pct,
       min(curve.avg_retention_pct) AS min_retention_pct, max(curve.avg_retention_pct) AS max_retention_pct
FROM (VALUES ('month_1', 1, 1), ('months_2_to_45', 2, 45), ('months_40_on', 40, 1e9)) bands(band, low, high)
LEFT JOIN ({RETENTION_CURVE}) curve ON cohort_index BETWEEN low AND high
GROUP BY band"""

COHORT_SCORECARD = f"""
WITH {_COHORT_CTES},
buyers AS (SELECT cohort_month, customer_id, count(DISTINCT order_date) AS days FROM indexed GROUP BY ALL)
SELECT cohort_month, cohort_size, one_time_buyers,
       CASE WHEN cohort_month < (SELECT strftime(max(order_date), '%Y-%m') FROM clean)
            THEN 100 * coalesce(max(active_customers) FILTER (cohort_index = 1), 0) / cohort_size
       END AS month_1_pct,
       first(cohort_index ORDER BY active_customers DESC, cohort_index) FILTER (cohort_index > 0) AS peak_index,
       100 * max(active_customers) FILTER (cohort_index > 0) / cohort_size AS peak_pct
FROM cells
JOIN (SELECT cohort_month, count(*) FILTER (days = 1) AS one_time_buyers FROM buyers GROUP BY 1)
USING (cohort_month)
GROUP BY cohort_month, cohort_size, one_time_buyers"""
