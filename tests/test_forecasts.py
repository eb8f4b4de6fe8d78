"""Test the forecast formulas against published values and a term-by-term reference implementation."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.functions.lifetime import sum_purchase_series
from patronlens.models import Models, PurchaseModel, SpendModel
from patronlens.operators import forecasts
from patronlens.queries import insights, jobs, jobs_sql, lifetime
from tests import brute_force
from tests.odd_tables import SAVED_MODELS, model_rows
from tests.support import (
    assert_same_rows,
    write_data_folder,
    make_df,
    read_rows,
    run_sql,
    to_pandas,
    collect_tuples,
)

SUMMARY_SCHEMA = "x long, t_x double, age double, m double"


def evaluate_series(model, x, age, days) -> np.ndarray:
    return sum_purchase_series(*np.array([[x, age, *model]], dtype=float).T, days)[:, 0]


def test_forecasts_match_published_bgnbd_example(spark):
    customer = make_df(spark, SUMMARY_SCHEMA, [(2, 30.43, 38.86, 1.0)])
    scored = forecasts.with_forecasts(
        customer, PurchaseModel(0.243, 4.414, 0.793, 2.426), horizons=[39]
    ).first()
    assert (scored.pred_purchases_39d, scored.prob_alive) == pytest.approx(
        (1.226028, 0.726579), abs=1e-6
    )
    assert scored.ltv_12m is None


def test_order_value_and_lifetime_value(spark):
    purchase_model = PurchaseModel(4, 1000, 0.8, 2.5)
    spend_model = SpendModel(9.79, 0.72, 10.14)
    customer = make_df(spark, SUMMARY_SCHEMA, [(1, 40, 300, 100.0)])
    scored = forecasts.with_forecasts(customer, purchase_model, spend_model).first()
    assert scored.exp_order_value == pytest.approx(113.3828, abs=1e-4)
    assert scored.ltv_12m == pytest.approx(
        brute_force.lifetime_value(purchase_model, spend_model, 1, 40, 300, 100),
        rel=1e-10,
    )
    half_year = forecasts.with_forecasts(
        customer, purchase_model, spend_model, months=6, discount=0
    ).first()
    assert half_year.ltv_6m == pytest.approx(
        scored.exp_order_value * scored.pred_purchases_180d
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    model=st.tuples(
        st.floats(0.05, 20),
        st.floats(20, 2000),
        st.floats(0.01, 0.9) | st.floats(1.1, 9),
        st.floats(1, 30),
    ),
    x=st.integers(0, 1500),
    idle_days=st.integers(0, 1500),
)
def test_purchase_series_matches_published_formula(model, x, idle_days):
    age = x + idle_days
    expected = [
        brute_force.expected_purchases(model, x, age, age, days) for days in (30, 365)
    ]
    prob_alive = brute_force.prob_alive(model, x, age, age)
    assert prob_alive * evaluate_series(model, x, age, [30, 365]) == pytest.approx(
        expected, rel=1e-7
    )


def test_purchase_series_handles_limits_where_published_formula_fails():
    neighbor_values = [
        brute_force.expected_purchases((1.3, 105, a, 5), 3, 400, 400, 365)
        for a in (0.9999, 1.0001)
    ]
    prob_alive = brute_force.prob_alive((1.3, 105, 1, 5), 3, 400, 400)
    assert prob_alive * evaluate_series(
        (1.3, 105, 1, 5), 3, 400, [365]
    ) == pytest.approx(np.mean(neighbor_values), rel=1e-7)
    # Without dropout, purchases continue at the customer's expected rate for any horizon.
    assert evaluate_series((3, 0.5, 1e-15, 1e-6), 2, 2, [1, 3650]) == pytest.approx(
        [2, 7300], rel=1e-9
    )
    assert evaluate_series((3, 10, 1e-15, 1e-6), 1460, 1460, [3650]) == pytest.approx(
        1463 / 1470 * 3650, rel=1e-9
    )
    assert evaluate_series((1, 50, 0.4, 0.6), 0, 100, [90]) == pytest.approx(
        evaluate_series((1, 50, 0.4, 0.6 + 1e-9), 0, 100, [90])
    )


def test_forecasts_are_finite_for_active_and_churned_daily_buyers(spark):
    buyers = make_df(
        spark,
        SUMMARY_SCHEMA,
        [(1460, 1460, 1460, 9e6), (700, 700, 1460, 9e6), (9000, 9000, 99000, 1.0)],
    )
    scored = forecasts.with_forecasts(
        buyers, SAVED_MODELS.bgnbd, SAVED_MODELS.gamma_gamma
    )
    *churned, active = collect_tuples(scored, *forecasts.FORECAST_COLUMNS)
    assert churned == [(0.0,) * 5] * 2
    assert (
        math.isfinite(active[0])
        and 0.99 < active[1] < 1
        and 80 < active[2] < active[3] < active[4] < 365
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, None, False)),
        ([(0, 0.0), (1, 5.0)], (1, None, False)),
        ([(2, 5.0), (2, 6.0)], (2, None, False)),
        ([(1, 0.1), (3, 0.3 / 3), (4, 0.1)], (3, None, False)),
        ([(1, 9.0), (2, 6.0), (3, 3.0)], (3, -1.0, False)),
        ([(1, 1.0), (2, 5.0), (3, 1.0)], (3, 0.0, True)),
    ],
)
def test_frequency_monetary_check_requires_defined_weak_correlation(
    spark, rows, expected
):
    result = forecasts.frequency_monetary_gate(make_df(spark, "x long, m double", rows))
    assert tuple(result.first()) == pytest.approx(expected)


def test_approx_ltv_quantiles_are_close_to_exact_quantiles(spark, sample_dir):
    master = run_sql(sample_dir, jobs_sql.EXPORT_CUSTOMER_MASTER).to_pandas().dropna()
    groups = {"All": master, **dict(iter(master.groupby("rfm_segment")))}
    actual = to_pandas(insights.approx_ltv_quantiles(spark, sample_dir)).set_index(
        "rfm_segment"
    )
    assert actual.customers.to_dict() == {
        name: len(group) for name, group in groups.items()
    }
    for name, group in groups.items():
        for column, quantile in forecasts.LTV_QUANTILES.items():
            low = group.ltv_12m.quantile(quantile - 0.001, "lower")
            high = group.ltv_12m.quantile(quantile + 0.001, "higher")
            assert low * (1 - 1e-9) <= actual.loc[name, column] <= high * (1 + 1e-9)


def test_run_without_spend_model_exports_no_forecasts(spark, odd_dir, tmp_path):
    partial_models = Models(
        SAVED_MODELS.scaler, SAVED_MODELS.kmeans, SAVED_MODELS.bgnbd
    )
    data_dir = write_data_folder(
        tmp_path,
        order_lines=read_rows(odd_dir, "order_lines"),
        model_params=model_rows(
            {1: Models(gamma_gamma=SAVED_MODELS.gamma_gamma), 2: partial_models}
        ),
    )
    assert not lifetime.expected_purchases(spark, data_dir).isEmpty()
    assert lifetime.customer_ltv(spark, data_dir).isEmpty()
    assert lifetime.expected_order_value(spark, data_dir).isEmpty()
    assert insights.model_version_drift(spark, data_dir).isEmpty()
    assert insights.top_ltv_customers(spark, data_dir).isEmpty()
    assert_same_rows(
        jobs.export_outputs(spark, data_dir), run_sql(data_dir, jobs_sql.EXPORT_OUTPUTS)
    )
    master = jobs.export_customer_master(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(master, run_sql(data_dir, jobs_sql.EXPORT_CUSTOMER_MASTER))
    assert (
        len(spark.read.csv(str(tmp_path / "out/customer_master"), header=True).columns)
        == 6
    )
