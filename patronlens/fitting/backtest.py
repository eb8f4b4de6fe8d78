"""Backtesting of the purchase model, using the most recent months as a holdout period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.fitting.lifetime import fit_models, build_fallback_requests
from patronlens.functions.calendar import day_literal
from patronlens.functions.lifetime import zero_if_negligible
from patronlens.operators.customers import (
    aggregate_purchase_days,
    repeat_customers,
    summary_from_totals,
)
from patronlens.operators.forecasts import with_forecasts


def backtest_forecast(lines: DataFrame, holdout_days: int = 180) -> DataFrame:
    """Fit on all but the last `holdout_days` days, then compare predicted and actual purchases by frequency x."""
    cutoff = lines.agg(F.date_sub(F.max("order_date"), holdout_days)).first()[0]
    flagged_lines = lines.withColumn(
        "held_back", F.col("order_date") > day_literal(cutoff)
    )
    totals = materialize(aggregate_purchase_days(flagged_lines, by=["held_back"]))
    calibration_df = repeat_customers(
        summary_from_totals(totals.filter(~F.col("held_back")), end=cutoff)
    )
    holdout_df = totals.filter("held_back").select(
        "customer_id", F.col("purchase_days").alias("actual")
    )

    (fit,) = fit_models(calibration_df, build_fallback_requests("bgnbd"))
    scored_df = with_forecasts(
        calibration_df, fit and fit.coefficients, horizons=[holdout_days]
    )
    predicted = F.col(f"pred_purchases_{holdout_days}d")
    actual = F.coalesce("actual", F.lit(0))
    return (
        scored_df.join(holdout_df, "customer_id", "left")
        .groupBy("x")
        .agg(
            F.count("*").alias("customers"),
            zero_if_negligible(F.avg(predicted)).alias("avg_predicted"),
            F.avg(actual).alias("avg_actual"),
            zero_if_negligible(F.avg(F.abs(predicted - actual))).alias(
                "mean_abs_error"
            ),
        )
    )
