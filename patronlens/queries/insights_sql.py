"""DuckDB reference SQL for the segment and LTV insight queries."""

from patronlens.queries.cohorts_sql import ROUNDED_RETENTION_PCT
from patronlens.queries.inputs_sql import (
    COHORT_CELLS,
    CUSTOMER_MEASURES,
    SCORED_HISTORY,
    SCORING,
    SEGMENTS,
)

LTV_BY_SEGMENT = f"""
WITH {SCORED_HISTORY}
SELECT rfm_segment, count(*) AS customers, round_even(avg(ltv_12m), 2) AS avg_ltv,
       round_even(coalesce(sum(ltv_12m), 0), 2) AS total_ltv, round_even(avg(prob_alive), 2) AS avg_prob_alive,
       round_even(avg(pred_purchases_365d), 2) AS avg_pred_orders,
       (row_number() OVER (ORDER BY avg(ltv_12m) DESC NULLS LAST, rfm_segment))::INT AS sort_order
FROM master GROUP BY rfm_segment"""

CAC_CAPS = f"""
WITH {SCORED_HISTORY}
SELECT rfm_segment, count(ltv_12m) AS scored_customers, avg(ltv_12m) AS avg_ltv,
       0.20 * avg_ltv AS cac_low, 0.25 * avg_ltv AS cac_high
FROM master GROUP BY rfm_segment"""

TOP_LTV_CUSTOMERS = f"""
WITH {SCORED_HISTORY}
SELECT customer_id, rfm_segment, ltv_12m, prob_alive, rank() OVER (ORDER BY ltv_12m DESC) AS ltv_rank,
       ltv_12m >= (SELECT quantile_cont(ltv_12m, 0.99) FROM master) AS in_top_percent
FROM master WHERE ltv_12m >= (SELECT quantile_cont(ltv_12m, 0.9) FROM master)"""

LTV_BY_COHORT = f"""
WITH {SCORED_HISTORY}
SELECT strftime(order_date, '%Y-%m') AS cohort_month, count(*) AS customers, fsum(monetary) AS revenue_to_date,
       count(ltv_12m) AS scored_customers, coalesce(sum(ltv_12m), 0) AS total_ltv, avg(ltv_12m) AS avg_ltv,
       coalesce(sum(prob_alive), 0) AS expected_active
FROM master JOIN purchases USING (customer_id) WHERE nth = 1 GROUP BY 1"""

EARLY_REPEAT_LIFT = f"""
WITH {SCORED_HISTORY},
returns AS (
    SELECT customer_id, max(order_date) - min(order_date) <= 30 AS early FROM purchases WHERE nth <= 2 GROUP BY 1
)
SELECT count(ltv_12m) FILTER (early) AS early_customers, count(ltv_12m) FILTER (NOT early) AS other_customers,
       avg(ltv_12m) FILTER (early) AS early_avg_ltv, avg(ltv_12m) FILTER (NOT early) AS other_avg_ltv,
       early_avg_ltv / nullif(other_avg_ltv, 0) AS lift
FROM forecasts JOIN returns USING (customer_id)"""

RETENTION_BY_SEGMENT = f"""
WITH {SCORED_HISTORY}, {COHORT_CELLS},
segment_cells AS (
    SELECT rfm_segment, cohort_month, cohort_index, count(DISTINCT customer_id) AS active_customers,
           first(active_customers) OVER (PARTITION BY rfm_segment, cohort_month ORDER BY cohort_index)
               AS cohort_size
    FROM indexed JOIN segmented USING (customer_id) GROUP BY 1, 2, 3
)
SELECT rfm_segment, cohort_index, sum(active_customers)::BIGINT AS active_customers, count(*) AS cohorts,
       avg({ROUNDED_RETENTION_PCT}) AS avg_retention_pct
FROM segment_cells GROUP BY 1, 2"""

SEGMENT_MIGRATION = f"""
WITH {SCORED_HISTORY},
earlier_lines AS (FROM clean WHERE order_date <= (SELECT max(order_date) - 30 FROM clean)),
earlier AS (WITH clean AS (FROM earlier_lines), {CUSTOMER_MEASURES}, {SEGMENTS} FROM segmented)
SELECT coalesce(earlier.rfm_segment, 'New') AS from_segment, segmented.rfm_segment AS to_segment,
       count(*) AS customers, fsum(segmented.monetary) AS monetary
FROM segmented LEFT JOIN earlier USING (customer_id) GROUP BY 1, 2"""

MODEL_VERSION_DRIFT = f"""
WITH {SCORED_HISTORY},
previous_run AS (
    SELECT max(run_id) FROM (
        SELECT run_id FROM model_params WHERE run_id < (SELECT max(run_id) FROM model_params)
        GROUP BY run_id HAVING bool_or(model = 'scaler') AND bool_or(model = 'kmeans')
    )
),
previous AS (WITH saved AS (FROM model_params WHERE run_id = (FROM previous_run)), {SCORING} FROM master)
SELECT previous.rfm_segment AS old_segment, master.rfm_segment AS new_segment, count(*) AS customers,
       avg(previous.ltv_12m) AS old_avg_ltv, avg(master.ltv_12m) AS new_avg_ltv,
       avg(abs(master.ltv_12m - previous.ltv_12m)) AS mean_abs_change
FROM master JOIN previous USING (customer_id) GROUP BY 1, 2"""
