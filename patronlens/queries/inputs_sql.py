"""Building blocks of the DuckDB SQL that the tests compare the queries with.

The SQL states each definition as directly as it can and ignores scale. Every block is a list of named
subqueries for a WITH clause.
"""

from patronlens.sources.schemas import LINE_TYPES

LINE_COLUMNS = ", ".join(LINE_TYPES)


def parse_date_sql(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, ' *(\d+/\d+/0000|0000-.*) *') THEN NULL
        WHEN regexp_full_match({text}, ' *\d\d?/\d\d?/\d{{4}} *') THEN try_strptime(trim({text}), '%m/%d/%Y')
        WHEN regexp_full_match({text}, ' *\d{{4}}-\d\d-\d\d *') THEN try_strptime(trim({text}), '%Y-%m-%d')
    END::DATE"""


def parse_amount_sql(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE)
    END"""


def build_cleaning_ctes(source: str = "order_lines", prefix: str = "") -> str:
    """`valid` and `clean`: the valid lines of `source` with and without their repeats."""
    return f"""
{prefix}valid AS (
    SELECT * FROM (
        SELECT * REPLACE (
            {parse_date_sql("order_date")} AS order_date,
            {parse_date_sql("ship_date")} AS ship_date,
            {parse_amount_sql("sales")} AS sales,
            CASE WHEN NOT isnan(discount) THEN discount END AS discount,
            CASE WHEN NOT isnan(profit) THEN profit END AS profit
        ) FROM {source}
    ) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND sales > 0
),
{prefix}clean AS (SELECT DISTINCT {LINE_COLUMNS} FROM {prefix}valid)"""


CLEAN_HISTORY = build_cleaning_ctes()
CLEAN_FEED = build_cleaning_ctes("order_feed")
CLEAN_HISTORY_AND_FEED = build_cleaning_ctes(
    f"(FROM order_lines UNION ALL SELECT {LINE_COLUMNS} FROM order_feed)"
)

# `rfm`, `summary` and `repeaters`, from `clean`.
CUSTOMER_MEASURES = """
rfm AS (
    SELECT customer_id,
           ((SELECT max(order_date) FROM clean) - max(order_date) + 1)::INT AS recency_days,
           count(DISTINCT order_id) AS order_count,
           fsum(sales) AS monetary
    FROM clean GROUP BY customer_id
),
purchases AS (
    SELECT customer_id, order_date, fsum(sales ORDER BY sales) AS worth,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS nth
    FROM clean GROUP BY customer_id, order_date
),
summary AS (
    SELECT customer_id,
           count(*) - 1 AS x,
           (max(order_date) - min(order_date))::INT AS t_x,
           ((SELECT max(order_date) FROM clean) - min(order_date))::INT AS age,
           coalesce(avg(worth ORDER BY nth) FILTER (nth > 1), 0) AS m
    FROM purchases GROUP BY customer_id
),
repeaters AS (FROM summary WHERE x > 0)"""

# `indexed`: the `clean` lines with their cohort; `cells`: the cohort counts.
COHORT_CELLS = """
indexed AS (
    SELECT *, strftime(first_purchase, '%Y-%m') AS cohort_month,
           date_diff('month', first_purchase, order_date)::INT AS cohort_index
    FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_purchase FROM clean)
),
cells AS (
    SELECT cohort_month, cohort_index, active_customers, cohort_size
    FROM (SELECT cohort_month, cohort_index, count(DISTINCT customer_id) AS active_customers
          FROM indexed GROUP BY ALL)
    JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM indexed GROUP BY ALL)
    USING (cohort_month)
)"""

LATEST_MODELS = (
    "saved AS (FROM model_params WHERE run_id = (SELECT max(run_id) FROM model_params))"
)

# `assigned`, `named_clusters` and `segmented`, from `rfm` and `saved`.
SEGMENTS = """
scaler AS (
    SELECT list(value ORDER BY idx) FILTER (param = 'mean') AS mean,
           list(value ORDER BY idx) FILTER (param = 'scale') AS scale
    FROM saved WHERE model = 'scaler'
),
centroids AS (
    SELECT idx AS cluster, [max(value) FILTER (param = 'z_recency'),
                            max(value) FILTER (param = 'z_frequency'),
                            max(value) FILTER (param = 'z_monetary')] AS centroid
    FROM saved WHERE model = 'kmeans' GROUP BY idx
),
assigned AS (
    SELECT rfm.*, cluster, list_distance(centroid, [(recency_days - mean[1]) / scale[1],
                                                    (ln(1 + order_count) - mean[2]) / scale[2],
                                                    (ln(1 + monetary) - mean[3]) / scale[3]]) AS distance
    FROM rfm, scaler, centroids
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, cluster) = 1
),
profiles AS (
    SELECT cluster, count(*) AS customers, avg(recency_days) AS avg_recency,
           avg(order_count) AS avg_orders, favg(monetary) AS avg_monetary
    FROM assigned GROUP BY cluster
),
named_clusters AS (
    SELECT *,
        rank() OVER (ORDER BY avg_recency)
            + (count(*) OVER (PARTITION BY avg_recency) - 1) / 2 AS recency_rank,
        rank() OVER (ORDER BY avg_orders DESC)
            + (count(*) OVER (PARTITION BY avg_orders) - 1) / 2 AS frequency_rank,
        rank() OVER (ORDER BY avg_monetary DESC)
            + (count(*) OVER (PARTITION BY avg_monetary) - 1) / 2 AS monetary_rank,
        CASE WHEN monetary_rank = 1 AND recency_rank <= 2 THEN 'Champions'
             WHEN monetary_rank <= 2 AND frequency_rank <= 2 THEN 'Loyal Customers'
             WHEN recency_rank = 1 THEN 'Recent Customers'
             WHEN recency_rank >= count(*) OVER () - 1 THEN 'At Risk'
             ELSE 'Needs Attention' END AS rfm_segment
    FROM profiles
),
segmented AS (SELECT assigned.* EXCLUDE (distance), rfm_segment FROM assigned JOIN named_clusters USING (cluster))"""

# `bgnbd` and `gamma_gamma`: one row of coefficients each, or none, from `saved`.
COEFFICIENTS = """
bgnbd AS (
    SELECT max(value) FILTER (param = 'r') AS r, max(value) FILTER (param = 'alpha') AS alpha,
           max(value) FILTER (param = 'a') AS a, max(value) FILTER (param = 'b') AS b
    FROM saved WHERE model = 'bgnbd' GROUP BY model
),
gamma_gamma AS (
    SELECT max(value) FILTER (param = 'p') AS p, max(value) FILTER (param = 'q') AS q,
           max(value) FILTER (param = 'v') AS v
    FROM saved WHERE model = 'gamma_gamma' GROUP BY model
)"""

PROB_ALIVE = """CASE WHEN x = 0 THEN 1
    ELSE 1 / (1 + a / (b + x - 1) * exp(least(700, (r + x) * ln((alpha + age) / (alpha + t_x))))) END"""


def purchases_if_alive(days: str) -> str:
    """The published formula, after Euler's transformation of its hypergeometric series; a must not be 1."""
    z = f"({days} / (alpha + age + {days}))"
    ratio = f"(a + b - 1 - r + j) * (a - 1 + j) / ((a + b + x - 1 + j) * (j + 1)) * {z}"
    series = f"list_reduce(range(300, -1, -1)::DOUBLE[], lambda rest, j: 1 + rest * {ratio}, 1::DOUBLE)"
    return f"(a + b + x - 1) / (a - 1) * (1 - pow(1 - {z}, a - 1) * {series})"


def zero_if_negligible(value: str) -> str:
    return f"CASE WHEN {value} < 1e-12 THEN 0 ELSE {value} END"


# `purchase_forecasts`, `spend_forecasts` and, if both models are saved, `forecasts`; from `repeaters`.
FORECASTS = f"""{COEFFICIENTS},
expected AS (
    SELECT customer_id, t, {PROB_ALIVE} AS alive, alive * {purchases_if_alive("t")} AS purchases,
           purchases - lag(purchases, 1, 0) OVER (PARTITION BY customer_id ORDER BY t) AS gained
    FROM repeaters, bgnbd, (SELECT unnest(list_append(range(30, 361, 30), 365)) AS t)
),
purchase_forecasts AS (
    SELECT customer_id, {zero_if_negligible("max(alive)")} AS prob_alive,
           {zero_if_negligible("max(purchases) FILTER (t = 90)")} AS pred_purchases_90d,
           {zero_if_negligible("max(purchases) FILTER (t = 180)")} AS pred_purchases_180d,
           {zero_if_negligible("max(purchases) FILTER (t = 365)")} AS pred_purchases_365d,
           sum(gained / pow(1.01, t / 30) ORDER BY t) FILTER (t <= 360) AS discounted
    FROM expected GROUP BY customer_id
),
spend_forecasts AS (
    SELECT customer_id, CASE WHEN p * x + q > 1 THEN p * (v + x * m) / (p * x + q - 1) END AS exp_order_value
    FROM repeaters, gamma_gamma
),
forecasts AS (
    SELECT customer_id, {zero_if_negligible("exp_order_value * discounted")} AS ltv_12m, prob_alive,
           pred_purchases_90d, pred_purchases_180d, pred_purchases_365d
    FROM purchase_forecasts JOIN spend_forecasts USING (customer_id)
)"""

# `master`, from `clean` and `saved`.
SCORING = f"""{CUSTOMER_MEASURES}, {SEGMENTS}, {FORECASTS},
master AS (FROM segmented LEFT JOIN forecasts USING (customer_id))"""

SCORED_HISTORY = f"{CLEAN_HISTORY}, {LATEST_MODELS}, {SCORING}"


def sales_master(
    lines: str, last_column: str = "coalesce(fsum(profit), 0) AS total_profit"
) -> str:
    return f"""
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month_num,
       strftime(order_date, '%b') AS month_name, category, region, market_segment,
       fsum(sales) AS total_sales, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers, favg(sales) AS avg_line_value, {last_column}
FROM {lines} WHERE category IS NOT NULL AND region IS NOT NULL AND market_segment IS NOT NULL
GROUP BY ALL"""


KPI_AGGREGATES = """
    coalesce(fsum(sales), 0) AS total_revenue,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT order_id) AS total_orders,
    fsum(sales) FILTER (order_id IS NOT NULL) / count(DISTINCT order_id) AS avg_order_value"""
