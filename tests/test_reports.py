"""Tests for tie-breaking, rounding and approximate counts in the sales and retention reports."""

from datetime import date

import pytest

from patronlens.operators import cohorts, sales
from patronlens.queries import incremental, incremental_sql, sales_sql
from patronlens.queries.sales import approx_sales_rollup
from tests.support import make_df, run_sql, to_pandas, collect_tuples


@pytest.fixture
def tied(spark):
    """Two groups whose sales are equal, although 0.1 + 0.2 differs from 0.3 in floating point."""
    schema = "customer_id string, order_id string, order_date date, category string, region string, sales double"
    return make_df(
        spark,
        schema,
        [
            ("A", None, date(2023, 1, 1), "b", "West", 0.1),
            ("A", None, date(2023, 1, 2), "b", "West", 0.2),
            ("A", None, date(2023, 4, 1), "a", None, 0.3),
        ],
    ).selectExpr("*", "'Trade' AS market_segment")


def test_equal_totals_tie_despite_floating_point_error(tied):
    assert collect_tuples(sales.sales_by_month(tied), "is_peak") == [(True,), (True,)]
    assert collect_tuples(sales.sales_by_quarter(tied), "is_best") == [(True,), (True,)]
    assert collect_tuples(
        sales.sales_breakdown(tied, ["category"]), "group_value", "sort_order"
    ) == [("a", 1), ("b", 2)]
    assert collect_tuples(
        sales.compute_kpi_stats(tied), "top_category", "top_region", "avg_order_value"
    ) == [("a", "West", None)]


def test_best_sellers_break_ties_by_earliest_month_and_lowest_group_value(tied):
    assert collect_tuples(
        sales.get_best_sellers(tied, ["category"]), "group_value", "caption"
    ) == [("January", "$0.30 (50.0%)"), ("a", "$0.30 (50.0%)")]


def test_sales_master_falls_back_to_line_count_without_profit_column(tied):
    master_df = sales.sales_master(tied)
    assert master_df.columns[-1] == "line_count"
    assert collect_tuples(master_df) == [
        (2023, 1, "Jan", "b", "West", "Trade", 0.3, 0, 1, 0.15, 2)
    ]


def test_retention_is_rounded_half_to_even(spark):
    counts_df = make_df(
        spark,
        "active_customers long, cohort_size long",
        [(1, 32), (2, 32), (3, 32), (5, 32)],
    )
    assert collect_tuples(
        counts_df.select(
            cohorts.retention_pct(2).alias("fine"),
            cohorts.retention_pct(1).alias("coarse"),
        )
    ) == [(3.12, 3.1), (6.25, 6.2), (9.38, 9.4), (15.62, 15.6)]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "exact_sql"),
    [
        pytest.param(approx_sales_rollup, sales_sql.EXACT_SALES_ROLLUP, id="rollup"),
        pytest.param(
            incremental.stream_approx_kpis, incremental_sql.EXACT_FEED_KPIS, id="stream"
        ),
    ],
)
def test_approx_distinct_counts_are_within_five_percent(
    spark, request, tables, query, exact_sql
):
    data_dir = request.getfixturevalue(tables)
    actual = to_pandas(query(spark, data_dir))
    exact = run_sql(data_dir, exact_sql).to_pandas()
    group_keys = list(exact.select_dtypes(object))
    actual = actual.set_index(group_keys).sort_index()
    exact = exact.set_index(group_keys).sort_index()
    assert actual.index.equals(exact.index)
    for column, expected in exact.items():
        if column in actual:
            assert actual[column].tolist() == pytest.approx(
                expected.tolist(), rel=1e-12
            )
        else:
            assert (
                (actual[f"approx_{column}"] - expected).abs() <= 0.05 * expected
            ).all()
