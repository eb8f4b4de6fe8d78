"""Score customers with the purchase and spend models, and summarize the forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize, get_parallelism, create_local_df
from patronlens.functions import lifetime
from patronlens.models import Models, PurchaseModel, SpendModel
from patronlens.operators.customers import RFM_COLUMNS, repeat_customers
from patronlens.operators.order_statistics import (
    SKETCH_ACCURACY,
    exact_quantiles,
    compute_histograms,
    quantiles_per_group,
)
from patronlens.operators.segments import segment_customers

# Forecast horizons in days; lifetime value (LTV) covers twelve 30-day months, discounted by 1% a month.
FORECAST_HORIZON_DAYS = (90, 180, 365)
DAYS_PER_MONTH = 30
LTV_MONTHS = 12
MONTHLY_DISCOUNT_RATE = 0.01

# The spend model assumes spend is independent of frequency, so the absolute correlation must be below this limit.
CORRELATION_LIMIT = 0.3

FORECAST_COLUMNS = (
    "ltv_12m",
    "prob_alive",
    *(f"pred_purchases_{days}d" for days in FORECAST_HORIZON_DAYS),
)
MASTER_COLUMNS = (
    "customer_id",
    *RFM_COLUMNS,
    "cluster",
    "rfm_segment",
    *FORECAST_COLUMNS,
)
LTV_QUANTILES = {"median_ltv": 0.5, "top10_ltv": 0.9, "top1_ltv": 0.99}
HISTOGRAM_BINS = {"ltv_12m": 50, "prob_alive": 30}


def frequency_monetary_gate(
    summary: DataFrame, by: Sequence[str] = (), limit: float = CORRELATION_LIMIT
) -> DataFrame:
    """Check the spend model's independence assumption using the Pearson correlation of repeat customers' x and m.

    If either metric is constant, the correlation is null and the check fails.
    """
    has_variance = (F.min("x") < F.max("x")) & (
        F.max("m") - F.min("m") > F.max("m") * 1e-15
    )
    pearson = F.try_divide(F.covar_pop("x", "m"), F.stddev_pop("x") * F.stddev_pop("m"))
    correlations = (
        repeat_customers(summary)
        .groupBy(*by)
        .agg(
            F.count("*").alias("repeat_customers"),
            F.when(has_variance, pearson).alias("correlation"),
        )
    )
    return correlations.withColumn(
        "passed", F.coalesce(F.abs("correlation") < limit, F.lit(False))
    )


def with_forecasts(
    summary: DataFrame,
    purchases: PurchaseModel | None,
    spend_model: SpendModel | None = None,
    horizons: Sequence[int] = FORECAST_HORIZON_DAYS,
    months: int = LTV_MONTHS,
    discount: float = MONTHLY_DISCOUNT_RATE,
) -> DataFrame:
    """Add prob_alive, pred_purchases_<days>d for each horizon, exp_order_value and ltv_<months>m.

    All forecasts are null for customers with one purchase day. A forecast is also null if a required model is None.
    """
    is_repeat = F.col("x") > 0
    ltv_col = f"ltv_{months}m"
    prediction_cols = [f"pred_purchases_{days}d" for days in horizons]
    forecasts = dict.fromkeys(
        ["prob_alive", *prediction_cols, "exp_order_value", ltv_col],
        F.lit(None).cast("double"),
    )
    if spend_model:
        forecasts["exp_order_value"] = F.when(
            is_repeat, lifetime.expected_order_value(spend_model)
        )
    if not purchases:
        return summary.withColumns(forecasts)

    horizon_weights = {
        name: {days: 1.0} for name, days in zip(prediction_cols, horizons)
    }
    if spend_model:
        horizon_weights[ltv_col] = lifetime.discounted_horizon_weights(
            months, DAYS_PER_MONTH, discount
        )
    with_model_terms = summary.withColumns(
        {
            "_alive": F.when(is_repeat, lifetime.prob_alive(purchases)),
            "_if_alive": lifetime.expected_purchases_if_alive(
                purchases, F.when(is_repeat, F.col("x")), list(horizon_weights.values())
            ),
        }
    )
    expected = {
        name: F.col("_alive") * F.get("_if_alive", index)
        for index, name in enumerate(horizon_weights)
    }
    if spend_model:
        expected[ltv_col] *= forecasts["exp_order_value"]
    for name, value in {"prob_alive": F.col("_alive"), **expected}.items():
        forecasts[name] = lifetime.zero_if_negligible(value)
    return with_model_terms.withColumns(forecasts).drop("_alive", "_if_alive")


def with_published_forecasts(summary: DataFrame, models: Models) -> DataFrame:
    """Apply `with_forecasts` for the customer master: all forecasts are null unless both models are available."""
    return with_forecasts(
        summary,
        *((models.bgnbd, models.gamma_gamma) if models.can_value else (None, None)),
    )


def score_customers(customers: DataFrame, models: Models) -> DataFrame:
    """Add cluster, segment and forecasts to `customer_measures`; select `MASTER_COLUMNS` for the customer master."""
    return with_published_forecasts(segment_customers(customers, models), models)


def frequency_recency_grid(
    summary: DataFrame, purchases: PurchaseModel | None, days: int = 90
) -> DataFrame:
    """Return predicted purchases and prob_alive for every (x, t_x) up to the repeat customers' maximum x and age.

    Age is fixed at its maximum. Only prob_alive depends on t_x, so the series is summed once per x before
    exploding t_x. Returns an empty DataFrame if there is no model.
    """
    if purchases is None:
        schema = f"x long, t_x int, pred_purchases_{days}d double, prob_alive double"
        return create_local_df(summary.sparkSession, [], schema)
    bounds = repeat_customers(summary).agg(
        F.max("x").alias("most"), F.max("age").alias("age")
    )
    frequencies = bounds.select(
        F.explode(F.sequence(F.lit(0), "most")).alias("x"), "age"
    )
    repartitioned = frequencies.repartition(get_parallelism(summary.sparkSession), "x")
    grid = repartitioned.withColumn(
        "if_alive",
        lifetime.expected_purchases_if_alive(purchases, F.col("x"), [{days: 1.0}])[0],
    )
    grid = grid.withColumn("t_x", F.explode(F.sequence(F.lit(0), "age")))
    return grid.withColumn("alive", lifetime.prob_alive(purchases)).select(
        "x",
        "t_x",
        lifetime.zero_if_negligible(F.col("alive") * F.col("if_alive")).alias(
            f"pred_purchases_{days}d"
        ),
        lifetime.zero_if_negligible(F.col("alive")).alias("prob_alive"),
    )


def forecast_summary(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return mean forecasts and exact LTV quantiles for repeat customers, overall or per `by` group."""
    forecasts = materialize(repeat_customers(scored).select(*by, *FORECAST_COLUMNS))
    means = forecasts.groupBy(*by).agg(
        F.count("*").alias("customers_modelled"),
        *(
            F.avg(f"pred_purchases_{days}d").alias(f"avg_purchases_{days}d")
            for days in FORECAST_HORIZON_DAYS
        ),
        F.avg("prob_alive").alias("avg_prob_alive"),
        F.avg("ltv_12m").alias("avg_ltv"),
    )
    if by:
        return means.join(
            quantiles_per_group(forecasts, by, "ltv_12m", LTV_QUANTILES),
            list(by),
            "left",
        )
    thresholds = exact_quantiles(forecasts, ["ltv_12m"], list(LTV_QUANTILES.values()))[
        "ltv_12m"
    ]
    return means.withColumns(
        {
            name: F.lit(value).cast("double")
            for name, value in zip(LTV_QUANTILES, thresholds)
        }
    )


def forecast_histograms(scored: DataFrame) -> DataFrame:
    """Count repeat customers per histogram bin of ltv_12m and prob_alive."""
    forecasts = materialize(repeat_customers(scored).select(*HISTOGRAM_BINS))
    return compute_histograms(forecasts, HISTOGRAM_BINS).withColumnRenamed(
        "count", "customers"
    )


def approx_ltv_quantiles(scored: DataFrame) -> DataFrame:
    """Estimate LTV quantiles per segment and overall ('All') in one pass, with a rank error of at most 0.01%."""
    segment_quantiles = scored.rollup("rfm_segment").agg(
        F.count("ltv_12m").alias("customers"),
        F.percentile_approx(
            "ltv_12m", list(LTV_QUANTILES.values()), SKETCH_ACCURACY
        ).alias("thresholds"),
    )
    return segment_quantiles.filter(
        F.isnull("rfm_segment") | (F.col("customers") > 0)
    ).select(
        F.coalesce("rfm_segment", F.lit("All")).alias("rfm_segment"),
        "customers",
        *(
            F.col("thresholds")[index].alias(name)
            for index, name in enumerate(LTV_QUANTILES)
        ),
    )
