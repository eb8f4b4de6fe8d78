"""DuckDB SQL for the RFM and segmentation queries."""

from patronlens.queries.inputs_sql import (
    CLEAN_HISTORY,
    CUSTOMER_MEASURES,
    LATEST_MODELS,
    SEGMENTS,
)

_MEASURE_CTES = f"{CLEAN_HISTORY}, {CUSTOMER_MEASURES}"
_SEGMENT_CTES = f"{_MEASURE_CTES}, {LATEST_MODELS}, {SEGMENTS}"

CUSTOMER_RFM = f"WITH {_MEASURE_CTES} FROM rfm"

RFM_WITH_ATTRIBUTES = f"""
WITH {_MEASURE_CTES}
FROM rfm JOIN (
    SELECT customer_id,
           any_value(market_segment ORDER BY row_id, market_segment) AS market_segment,
           any_value(region ORDER BY row_id, region) AS region
    FROM clean GROUP BY customer_id
) USING (customer_id)"""

_MEASURE_COLUMNS_BY_CTE = {
    "rfm": ("recency_days", "order_count", "monetary"),
    "repeaters": ("x", "t_x", "age", "m"),
}

DESCRIBE_CUSTOMERS = f"WITH {_MEASURE_CTES} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS measure, count(v) AS customers, avg(v) AS mean, stddev_samp(v) AS std,
               min(v) AS minimum, quantile_cont(v, 0.25) AS p25, median(v) AS median,
               quantile_cont(v, 0.75) AS p75, max(v) AS maximum
        FROM (SELECT {column}::DOUBLE AS v FROM {table})"""
    for table, columns in _MEASURE_COLUMNS_BY_CTE.items()
    for column in columns
)

RFM_SCALED_FEATURES = f"""
WITH {_MEASURE_CTES}
SELECT customer_id,
       coalesce((r - avg(r) OVER ()) / nullif(stddev_pop(r) OVER (), 0), 0) AS z_recency,
       coalesce((f - avg(f) OVER ()) / nullif(stddev_pop(f) OVER (), 0), 0) AS z_frequency,
       coalesce((m - avg(m) OVER ()) / nullif(stddev_pop(m) OVER (), 0), 0) AS z_monetary
FROM (SELECT customer_id, recency_days AS r, ln(1 + order_count) AS f, ln(1 + monetary) AS m FROM rfm)"""

ASSIGN_CLUSTERS = (
    f"WITH {_SEGMENT_CTES} SELECT customer_id, cluster, distance FROM assigned"
)

LABEL_CLUSTERS = f"WITH {_SEGMENT_CTES} FROM named_clusters"

SEGMENT_SUMMARY = f"""
WITH {_SEGMENT_CTES}
SELECT rfm_segment, count(*) AS customers, 100 * count(*) / (SELECT count(*) FROM rfm) AS share_pct,
       favg(monetary) AS avg_revenue, avg(order_count) AS avg_orders, avg(recency_days) AS avg_recency,
       (row_number() OVER (ORDER BY avg_revenue DESC, rfm_segment))::INT AS sort_order
FROM segmented GROUP BY rfm_segment"""
