"""DuckDB SQL for the purchase summary and the forecasts from saved models."""

from patronlens.queries import inputs_sql as sql

_MEASURE_CTES = f"{sql.CLEAN_HISTORY}, {sql.CUSTOMER_MEASURES}"
_FORECAST_CTES = f"{_MEASURE_CTES}, {sql.LATEST_MODELS}, {sql.FORECASTS}"

PURCHASE_SUMMARY = f"WITH {_MEASURE_CTES} FROM summary"

FREQUENCY_MONETARY_GATE = f"""
WITH {_MEASURE_CTES}
SELECT count(*) AS repeat_customers, CASE WHEN isfinite(corr(x, m)) THEN corr(x, m) END AS correlation,
       coalesce(abs(correlation) < 0.3, false) AS passed
FROM repeaters"""

CUSTOMER_PROB_ALIVE = f"""
WITH {_FORECAST_CTES}
SELECT customer_id, x, t_x, age, prob_alive FROM repeaters JOIN purchase_forecasts USING (customer_id)"""

EXPECTED_PURCHASES = f"""
WITH {_FORECAST_CTES}
SELECT customer_id, x, pred_purchases_90d, pred_purchases_180d, pred_purchases_365d
FROM repeaters JOIN purchase_forecasts USING (customer_id)"""

EXPECTED_ORDER_VALUE = f"""
WITH {_FORECAST_CTES}
SELECT customer_id, x, m, exp_order_value FROM repeaters JOIN spend_forecasts USING (customer_id)"""

CUSTOMER_LTV = f"WITH {_FORECAST_CTES} SELECT customer_id, ltv_12m FROM forecasts"

FREQUENCY_RECENCY_GRID = f"""
WITH {_MEASURE_CTES}, {sql.LATEST_MODELS}, {sql.COEFFICIENTS},
frequencies AS MATERIALIZED (
    SELECT *, {sql.purchases_if_alive("90")} AS if_alive
    FROM (SELECT unnest(range(max(x) + 1)) AS x, max(age) AS age FROM repeaters), bgnbd
),
grid AS (SELECT *, {sql.PROB_ALIVE} AS alive FROM (SELECT *, unnest(range(age + 1))::INT AS t_x FROM frequencies))
SELECT x, t_x, {sql.zero_if_negligible("alive * if_alive")} AS pred_purchases_90d,
       {sql.zero_if_negligible("alive")} AS prob_alive
FROM grid"""

FORECAST_SUMMARY = f"""
WITH {_FORECAST_CTES}
SELECT count(*) AS customers_modelled, avg(pred_purchases_90d) AS avg_purchases_90d,
       avg(pred_purchases_180d) AS avg_purchases_180d, avg(pred_purchases_365d) AS avg_purchases_365d,
       avg(prob_alive) AS avg_prob_alive, avg(ltv_12m) AS avg_ltv, median(ltv_12m) AS median_ltv,
       quantile_cont(ltv_12m, 0.9) AS top10_ltv, quantile_cont(ltv_12m, 0.99) AS top1_ltv
FROM repeaters LEFT JOIN forecasts USING (customer_id)"""

FORECAST_HISTOGRAMS = f"""
WITH {_FORECAST_CTES},
measured AS (UNPIVOT forecasts ON ltv_12m, prob_alive INTO NAME measure VALUE value),
spans AS (
    SELECT measure, if(measure = 'ltv_12m', 50, 30) AS bins, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM measured GROUP BY measure
),
edges AS (
    SELECT measure, bin, bin = bins AS is_last,
           low + (bin - 1) * ((high - low) / bins) AS lo, low + bin * ((high - low) / bins) AS hi
    FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin FROM spans)
)
SELECT edges.measure, bin, lo, hi, count(value) AS customers
FROM edges LEFT JOIN measured ON edges.measure = measured.measure AND value >= lo AND (value < hi OR is_last)
GROUP BY ALL"""
