"""DuckDB reference SQL for the evaluation and export outputs."""

from patronlens.queries.inputs_sql import (
    CLEAN_HISTORY,
    COHORT_CELLS,
    KPI_AGGREGATES,
    SCORED_HISTORY,
    sales_master,
)


def _rounded_kpis_sql(source: str) -> str:
    return f"""
SELECT * REPLACE (round_even(total_revenue::DECIMAL(38, 6), 2)::DOUBLE AS total_revenue,
                  round_even(avg_order_value, 2) AS avg_order_value)
FROM (SELECT {KPI_AGGREGATES}, min(order_date) AS start_date, max(order_date) AS end_date FROM {source})"""


def _top_seller_sql(name: str) -> str:
    return f"(SELECT {name} FROM valid WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY fsum(sales) DESC, 1 LIMIT 1)"


_CHECKED = f"""{CLEAN_HISTORY},
checked AS (
    SELECT run_id, figures.*, {_top_seller_sql("category")} AS top_category, {_top_seller_sql("region")} AS top_region,
           customers_ltv AS customers_modelled, avg_ltv AS avg_ltv_12m, median_ltv AS median_ltv_12m,
           top10_ltv AS top10_ltv_12m, best_k AS optimal_k,
           CASE WHEN avg_ltv <> 0 THEN avg_ltv > 100 AND avg_ltv < 50000 END AS ltv_in_range,
           total_revenue > 0 AS revenue_positive, unique_customers >= 10 AS min_customers,
           model IS NOT NULL AS bgnbd_exists,
           ltv_in_range IS NOT false AND revenue_positive AND min_customers AND bgnbd_exists AS all_checks_passed
    FROM training_runs
    LEFT JOIN (SELECT DISTINCT run_id, model FROM model_params WHERE model = 'bgnbd') USING (run_id),
    ({_rounded_kpis_sql("valid")}) figures
)"""

EVALUATE_MODELS = f"WITH {_CHECKED} FROM checked ORDER BY run_id DESC LIMIT 1"

SANITY_CHECKS = f"""
WITH {_CHECKED}
SELECT run_id, check_name, passed
FROM (UNPIVOT checked ON ltv_in_range, revenue_positive, min_customers, bgnbd_exists, all_checks_passed
      INTO NAME check_name VALUE passed)"""

MODEL_INVENTORY = """
SELECT run_id, model, model <> 'gamma_gamma' AS required, count(param) > 0 AS present,
       count(param) AS param_count
FROM (SELECT run_id, unnest(['scaler', 'kmeans', 'bgnbd', 'gamma_gamma']) AS model FROM training_runs)
LEFT JOIN model_params USING (run_id, model)
GROUP BY run_id, model"""

EXPORT_CUSTOMER_MASTER = f"WITH {SCORED_HISTORY} FROM master"

EXPORT_SALES_MASTER = f"WITH {CLEAN_HISTORY} {sales_master('clean')}"

EXPORT_KPI_SUMMARY = f"""
WITH {CLEAN_HISTORY}
SELECT unnest(['Total Revenue', 'Unique Customers', 'Total Orders', 'Avg Order Value']) AS metric,
       unnest([total_revenue, unique_customers, total_orders, avg_order_value]) AS value
FROM ({_rounded_kpis_sql("clean")})"""

EXPORT_COHORT_RETENTION = f"""
WITH {CLEAN_HISTORY}, {COHORT_CELLS}
SELECT cohort_month, cohort_index, round_even(active_customers / cohort_size * 10000, 0) / 100 AS retention_pct
FROM (SELECT DISTINCT cohort_month, unnest((SELECT list(DISTINCT cohort_index) FROM cells)) AS cohort_index
      FROM cells)
LEFT JOIN cells USING (cohort_month, cohort_index)"""

EXPORT_OUTPUTS = f"""
SELECT 'customer_master' AS output_name, count(*) AS row_count,
       (SELECT if(count(DISTINCT model) = 2, 11, 6) FROM model_params
        WHERE model IN ('bgnbd', 'gamma_gamma') AND run_id = (SELECT max(run_id) FROM model_params))
           AS column_count,
       coalesce(fsum(monetary), 0) AS control_total
FROM ({EXPORT_CUSTOMER_MASTER})
UNION ALL SELECT 'sales_master', count(*), 11, coalesce(fsum(total_sales), 0) FROM ({EXPORT_SALES_MASTER})
UNION ALL SELECT 'kpi_summary', count(*), 2, fsum(value) FROM ({EXPORT_KPI_SUMMARY})
UNION ALL SELECT 'cohort_retention', count(DISTINCT cohort_month), 1 + count(DISTINCT cohort_index)::INT,
                 coalesce(fsum(retention_pct), 0)
          FROM ({EXPORT_COHORT_RETENTION})"""
