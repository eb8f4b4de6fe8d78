"""Test the likelihood fits against a derivative-free optimizer and customers simulated from known models."""

import logging
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from patronlens.fitting import lifetime as fitting
from patronlens.fitting import newton
from patronlens.fitting.lifetime import (
    FitRequest,
    fit_models,
    fit_per_group,
    build_fallback_requests,
)
from patronlens.fitting.likelihoods import log_gamma
from patronlens.plans.train import train_lifetime_value
from patronlens.queries import (
    inputs_sql,
    jobs,
    lifetime,
    lifetime_sql,
    warehouse,
    warehouse_sql,
)
from patronlens.sources.model_store import ModelStore
from tests import brute_force
from tests.support import (
    assert_same_rows,
    write_data_folder,
    make_df,
    line,
    run_sql,
    to_pandas,
    collect_tuples,
)

SUMMARY_SCHEMA = "x long, t_x int, age int, m double"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def repeaters(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, lifetime_sql.PURCHASE_SUMMARY).to_pandas().query("x > 0")


def test_log_gamma_and_its_derivatives():
    z = np.array([1e-12, 0.3, 1.0, 2.5, 40.0, 1e6])
    value, digamma, trigamma = log_gamma(z)
    np.testing.assert_allclose(
        value, [math.lgamma(x) for x in z], rtol=1e-13, atol=1e-13
    )
    assert (digamma[2], trigamma[2]) == pytest.approx(
        (-np.euler_gamma, math.pi**2 / 6), rel=1e-13
    )
    finite_differences = (log_gamma(z * (1 + 1e-5)) - log_gamma(z * (1 - 1e-5))) / (
        2e-5 * z
    )
    np.testing.assert_allclose([digamma, trigamma], finite_differences[:2], rtol=1e-7)


def test_newton_search_converges_on_rosenbrock_function():
    state = newton.start_search([-1.2, 3.0])
    while not state["done"]:
        u, w = state["trial"]
        gradient = np.array([2 * (u - 1) - 400 * u * (w - u * u), 200 * (w - u * u)])
        hessian = np.array([[2 - 400 * w + 1200 * u * u, -400 * u], [-400 * u, 200]])
        state = newton.continue_search(
            state, (1 - u) ** 2 + 100 * (w - u * u) ** 2, gradient, hessian
        )
    assert state["converged"] and state["point"] == pytest.approx([1, 1])


@pytest.mark.parametrize(
    ("query", "model"),
    [(lifetime.fit_bgnbd, "bgnbd"), (lifetime.fit_gamma_gamma, "gamma_gamma")],
)
def test_fit_reaches_minimum_and_is_saved(
    spark, data_dir, repeaters, tmp_path, query, model
):
    customer_count, _, *coefficients, objective = query(
        spark, data_dir, str(tmp_path)
    ).first()
    expected_coefficients, expected_objective = brute_force.minimise_multistart(
        model, repeaters
    )
    assert customer_count == len(repeaters)
    assert objective == pytest.approx(expected_objective, abs=1e-9)
    assert coefficients == pytest.approx(expected_coefficients, rel=1e-4, abs=1e-4)
    assert list(getattr(ModelStore(spark, str(tmp_path)).load(), model)) == coefficients


def test_sweep_reaches_minimum_for_each_penalizer(spark, data_dir, repeaters):
    sweep = lifetime.penalizer_sweep(spark, data_dir).collect()
    assert [row.attempt for row in sweep] == [1, 2, 3, 4, 5, 1, 2, 3, 4]
    for row in sweep:

        def objective(coefficients, row=row):
            return brute_force.OBJECTIVES[row.model](
                coefficients, repeaters, row.penalizer
            )

        assert row.objective == pytest.approx(objective(row.coefficients), abs=1e-9)
        assert (
            row.objective <= brute_force.minimise(objective, row.coefficients)[1] + 1e-9
        )


def test_standard_errors_match_numerical_hessian(spark, sample_dir):
    repeat_customers = (
        run_sql(sample_dir, lifetime_sql.PURCHASE_SUMMARY).to_pandas().query("x > 0")
    )
    for model, rows in to_pandas(
        lifetime.coefficient_summary(spark, sample_dir)
    ).groupby("model"):
        coefficients, steps = rows.coef.to_numpy(), 1e-3 * np.eye(len(rows))
        hessian = [
            [
                sum(
                    s
                    * t
                    * brute_force.OBJECTIVES[model](
                        coefficients * np.exp(s * step_j + t * step_i), repeat_customers
                    )
                    for s in (1, -1)
                    for t in (1, -1)
                )
                / 4e-6
                for step_j in steps
            ]
            for step_i in steps
        ]
        std_errors = coefficients * np.sqrt(
            np.diag(np.linalg.inv(hessian)) / len(repeat_customers)
        )
        np.testing.assert_allclose(rows.std_error, std_errors, rtol=1e-4)
        np.testing.assert_allclose(
            rows.upper_95 - rows.lower_95, 3.92 * std_errors, rtol=1e-4
        )


def test_known_spend_coefficients_are_recovered(spark):
    rng, size = np.random.default_rng(4), 60_000
    x = rng.integers(1, 12, size)
    m = rng.gamma(6.0 * x, 1 / rng.gamma(4.0, 1 / 15.0, size)) / x
    summary = spark.createDataFrame(
        pa.table({"x": x, "t_x": x, "age": x, "m": m})
    ).checkpoint()
    (fit,) = fit_models(summary, [FitRequest("gamma_gamma", [0.0])])
    assert fit.coefficients == pytest.approx((6, 4, 15), rel=0.15)


def test_non_converging_fit_falls_back_to_next_penalizer(spark, caplog):
    # If all customers have identical spend, the unpenalised likelihood is unbounded.
    summary = make_df(spark, SUMMARY_SCHEMA, [(x, 50, 60, 20.0) for x in (1, 2, 3)])
    with caplog.at_level(logging.WARNING, "patronlens"):
        fallback_fit, failed_fit = fit_models(
            summary,
            [FitRequest("gamma_gamma", [0, 0.1]), FitRequest("gamma_gamma", [0])],
        )
    assert fallback_fit.penalizer == 0.1 and failed_fit is None
    assert caplog.text.count("did not converge with penalizer 0.") == 2


def test_failed_sketch_fit_does_not_affect_final_fit(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(
        fitting, "_search_sketch", lambda state, _: state | {"done": True}
    )
    repeat_customers = (
        run_sql(tiny_dir, lifetime_sql.PURCHASE_SUMMARY).to_pandas().query("x > 0")
    )
    for fit in fit_models(
        lifetime.purchase_summary(spark, tiny_dir),
        build_fallback_requests("bgnbd", "gamma_gamma"),
    ):
        assert fit.penalizer == fitting.PENALIZERS[fit.model][0]
        assert fit.objective == pytest.approx(
            brute_force.minimise_multistart(fit.model, repeat_customers)[1], abs=1e-9
        )


def test_groups_are_fitted_independently_when_one_fails(
    spark, sample_dir, no_broadcast
):
    summary = lifetime.purchase_summary(spark, sample_dir).drop("customer_id")
    invalid_summary = make_df(spark, SUMMARY_SCHEMA, [(1, 5, 9, math.inf)])
    combined = (
        summary.selectExpr("1 AS shop", "*")
        .union(invalid_summary.selectExpr("2 AS shop", "*"))
        .checkpoint()
    )
    requests = build_fallback_requests("bgnbd", "gamma_gamma")
    fits = {
        (row.shop, row.model): row.coefficients
        for row in fit_per_group(combined, requests, ["shop"]).collect()
    }
    assert fits[2, "gamma_gamma"] is None and fits[2, "bgnbd"] is not None
    for standalone_fit in fit_models(summary, requests):
        assert fits[1, standalone_fit.model] == pytest.approx(
            standalone_fit.coefficients
        )


def test_training_scores_match_saved_models(spark, sample_dir, tmp_path):
    scored = to_pandas(jobs.train_ltv_models(spark, sample_dir, str(tmp_path)))
    models = ModelStore(spark, str(tmp_path)).load()
    for row in scored.sort_values("x").iloc[::-25].itertuples():
        history = row.x, row.t_x, row.age
        assert (row.prob_alive, row.pred_purchases_180d, row.ltv_12m) == pytest.approx(
            (
                brute_force.prob_alive(models.bgnbd, *history),
                brute_force.expected_purchases(models.bgnbd, *history, 180),
                brute_force.lifetime_value(
                    models.bgnbd, models.gamma_gamma, *history, row.m
                ),
            ),
            rel=1e-8,
        )


def test_failed_correlation_check_skips_spend_model_without_reusing_previous(
    spark, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    correlated_summary = make_df(
        spark, SUMMARY_SCHEMA, [(x, 10 * x, 100, 5.0 * x) for x in range(1, 9)]
    )
    assert (
        train_lifetime_value(correlated_summary, store, correlation_limit=1.1)
        .first()
        .ltv_12m
        > 0
    )
    scored = train_lifetime_value(correlated_summary, store).first()
    assert scored.ltv_12m is None and scored.prob_alive > 0
    assert store.load().gamma_gamma is None
    assert train_lifetime_value(correlated_summary.where("x < 0"), store).isEmpty()
    assert store.load().bgnbd is None


def test_no_models_are_fitted_without_repeat_customers(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, order_lines=[line(n, f"C{n}", "1/5/2023", "5") for n in range(3)]
    )
    for query in (
        lifetime.fit_bgnbd,
        lifetime.coefficient_summary,
        lifetime.forecast_backtest,
    ):
        assert query(spark, data_dir).isEmpty()
    assert (
        collect_tuples(
            lifetime.penalizer_sweep(spark, data_dir), "objective", "coefficients"
        )
        == [(None, None)] * 9
    )


def test_backtest_fits_on_calibration_period_and_predicts_holdout(spark, sample_dir):
    customers = run_sql(
        sample_dir,
        f"""
        WITH {inputs_sql.build_cleaning_ctes(prefix="all_")}, cut AS (SELECT max(order_date) - 180 AS cutoff FROM all_clean),
        clean AS (FROM all_clean WHERE order_date <= (FROM cut)), {inputs_sql.CUSTOMER_MEASURES}
        SELECT x, t_x, (FROM cut) - min(order_date) AS age,
               count(DISTINCT order_date) FILTER (order_date > (FROM cut)) AS actual
        FROM repeaters JOIN all_clean USING (customer_id) GROUP BY customer_id, x, t_x
    """,
    ).to_pandas()
    model, _ = brute_force.minimise_multistart("bgnbd", customers.assign(m=1))
    customers["predicted"] = [
        brute_force.expected_purchases(model, *row, 180)
        for row in customers.values[:, :3].tolist()
    ]
    customers["error"] = (customers.predicted - customers.actual).abs()
    expected = customers.groupby("x")[["predicted", "actual", "error"]].mean()
    result = (
        to_pandas(lifetime.forecast_backtest(spark, sample_dir))
        .set_index("x")
        .sort_index()
    )
    assert result.customers.to_dict() == customers.x.value_counts().to_dict()
    np.testing.assert_allclose(result.drop(columns="customers"), expected, rtol=1e-4)
    assert customers.predicted.sum() == pytest.approx(customers.actual.sum(), rel=0.3)


def test_warehouse_fit_without_churn_converges_at_boundary(spark, sample_dir, tmp_path):
    scored = warehouse.warehouse_ltv(spark, sample_dir, str(tmp_path))
    expected = run_sql(sample_dir, warehouse_sql.WAREHOUSE_REPEAT_CUSTOMERS)
    assert_same_rows(scored.select(expected.column_names), expected)
    models = ModelStore(spark, str(tmp_path)).load()
    customers = to_pandas(scored)
    assert (*models.bgnbd[:2], *models.gamma_gamma) == pytest.approx(
        (3.5809, 874.46, 8.1021, 0.13067, 8.0727), 1e-3
    )
    assert customers.prob_alive.min() > 0.9999
    assert customers.ltv_12m.mean() == pytest.approx(286_788, rel=1e-3)
