"""Queries that fit the BG/NBD and Gamma-Gamma models and generate forecasts from the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import make_run_path, create_local_df
from patronlens.fitting import backtest, lifetime
from patronlens.models import LIFETIME_MODELS, Models
from patronlens.operators import customers, forecasts
from patronlens.queries.inputs import lines, load_saved_models
from patronlens.sources.model_store import ModelStore


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines(spark, data_dir, "customer_id", "order_date", "sales")


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's purchase history into the LTV model inputs: x, t_x, age and m."""
    return customers.compute_purchase_summary(_read_purchases(spark, data_dir))


def frequency_monetary_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the Gamma-Gamma assumption that purchase frequency and monetary value are independent."""
    totals_df = customers.aggregate_purchase_days(_read_purchases(spark, data_dir))
    return forecasts.frequency_monetary_gate(
        customers.with_repeat_purchase_metrics(totals_df)
    )


def _fit_and_save(
    spark: SparkSession, data_dir: str, model_name: str, output_dir: str | None
) -> DataFrame:
    (fit,) = lifetime.fit_models(
        purchase_summary(spark, data_dir), lifetime.build_fallback_requests(model_name)
    )
    store = ModelStore(spark, output_dir or make_run_path(spark, model_name))
    store.save_stage(Models(**{model_name: fit and fit.coefficients}), [model_name])
    coefficient_schema = ", ".join(
        f"{name} double" for name in LIFETIME_MODELS[model_name]._fields
    )
    rows = [fit._asdict() | fit.coefficients._asdict()] if fit else []
    return create_local_df(
        spark,
        rows,
        f"customers long, penalizer double, {coefficient_schema}, objective double",
    )


def fit_bgnbd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the BG/NBD purchase and dropout model; return no rows if there is no data to fit."""
    return _fit_and_save(spark, data_dir, "bgnbd", output_dir)


def fit_gamma_gamma(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the Gamma-Gamma spend model, skipping the independence check.

    Return no rows if there is no data to fit.
    """
    return _fit_and_save(spark, data_dir, "gamma_gamma", output_dir)


def penalizer_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models with each fallback penalizer to measure their sensitivity to regularization."""
    return lifetime.sweep_penalizers(purchase_summary(spark, data_dir))


def coefficient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit both models and return each coefficient with its standard error and 95% confidence interval."""
    fits = lifetime.fit_models(
        purchase_summary(spark, data_dir),
        lifetime.build_fallback_requests(*LIFETIME_MODELS),
    )
    return lifetime.coefficient_summary(spark, fits)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the BG/NBD model against actual purchases, holding out the last 180 days."""
    return backtest.backtest_forecast(_read_purchases(spark, data_dir))


def _compute_forecasts(
    spark: SparkSession, data_dir: str, *required_models: str
) -> DataFrame:
    """Score repeat customers with the saved models; return no rows if any of `required_models` is missing."""
    models = load_saved_models(spark, data_dir)
    summary_df = customers.repeat_customers(purchase_summary(spark, data_dir))
    has_models = F.lit(set(required_models).isdisjoint(models.missing))
    selected_models = [
        getattr(models, name) if name in required_models else None
        for name in LIFETIME_MODELS
    ]
    return forecasts.with_forecasts(summary_df.filter(has_models), *selected_models)


def customer_prob_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each repeat customer is still active."""
    return _compute_forecasts(spark, data_dir, "bgnbd").select(
        "customer_id", "x", "t_x", "age", "prob_alive"
    )


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's expected purchases over the next 90, 180 and 365 days."""
    prediction_columns = [
        f"pred_purchases_{days}d" for days in forecasts.FORECAST_HORIZON_DAYS
    ]
    return _compute_forecasts(spark, data_dir, "bgnbd").select(
        "customer_id", "x", *prediction_columns
    )


def expected_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's expected spend per future purchase."""
    return _compute_forecasts(spark, data_dir, "gamma_gamma").select(
        "customer_id", "x", "m", "exp_order_value"
    )


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's predicted discounted revenue over the next 12 months."""
    return _compute_forecasts(spark, data_dir, "bgnbd", "gamma_gamma").select(
        "customer_id", "ltv_12m"
    )


def frequency_recency_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected purchases and probability alive for each combination of frequency and recency."""
    return forecasts.frequency_recency_grid(
        purchase_summary(spark, data_dir), load_saved_models(spark, data_dir).bgnbd
    )


def _compute_published_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.with_published_forecasts(
        purchase_summary(spark, data_dir), load_saved_models(spark, data_dir)
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean forecasts and the exact 50th, 90th and 99th LTV percentiles."""
    return forecasts.forecast_summary(_compute_published_forecasts(spark, data_dir))


def forecast_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of customer LTV and probability alive."""
    return forecasts.forecast_histograms(_compute_published_forecasts(spark, data_dir))
