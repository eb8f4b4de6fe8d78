"""End-to-end tests from CSV to reports, using a synthetic export small enough to verify by hand."""

from datetime import date

import pytest

from patronlens.operators import cleaning, cohorts, customers, profiling, sales
from patronlens.operators.forecasts import score_customers
from patronlens.sources.tables import read_order_lines
from tests.odd_tables import SAVED_MODELS
from tests.support import collect_tuples

EXPORT_CSV = """\
Row ID,Order ID,Order Date,Customer ID,Segment,Region,Category,Sales,Profit
1,O1,1/5/2020,A,Consumer,West,Tech,100,10
2,O1,1/5/2020,A,Consumer,West,Office,50,5
3,O2,2/1/2020,A,Consumer,East,Tech,30,3
4,O3,2/1/2020,A,Consumer,East,Office,20,-2
5,O4,1/10/2021,A,Consumer,West,Tech,70,7
6,O5,1/31/2020,B,Corporate,,Office,40,4
7,O6,3/1/2020,B,Corporate,East,Tech,60,6
7,O6,3/1/2020,B,Corporate,East,Tech,60,6
8,O7,3/15/2020,C,Consumer,West,Office,200,20
9,O8,3/16/2020,C,Consumer,West,Office,-5,0
10,O9,3/17/2020,C,Consumer,West,Office,abc,0
11,O10,3/18/2020,,Consumer,West,Office,10,1
12,O11,,C,Consumer,West,Office,10,1
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "orders.csv"
    path.write_text(EXPORT_CSV)
    return read_order_lines(spark, str(path))


@pytest.fixture(scope="module")
def lines(raw):
    return cleaning.clean_transactions(raw)


def test_cleaning_drops_duplicate_and_invalid_lines(raw, lines):
    assert collect_tuples(profiling.duplicate_count(raw)) == [(13, 12, 1)]
    assert lines.count() == 8
    assert cleaning.clean_transactions(raw, keep_repeats=True).count() == 9
    assert collect_tuples(cleaning.find_dropped_lines(raw), "row_id", "reason") == [
        (7, "repeat"),
        (9, "non_positive_sales"),
        (10, "unreadable_sales"),
        (11, "missing_customer"),
        (12, "missing_date"),
    ]


def test_sales_reports(lines):
    assert [tuple(row) for row in sales.kpi_summary(lines).collect()] == [
        ("Total Revenue", 570.0),
        ("Unique Customers", 3.0),
        ("Total Orders", 7.0),
        ("Avg Order Value", 81.43),
    ]
    assert collect_tuples(sales.sales_breakdown(lines, ["region"])) == [
        ("region", "East", 110.0, 1),
        ("region", "West", 420.0, 2),
    ]
    assert collect_tuples(sales.yearly_sales_growth(lines)) == [
        (2020, 500.0, None, None),
        (2021, 70.0, 2020, -86.0),
    ]
    assert collect_tuples(sales.monthly_sales_trend(lines, year=2021)) == [
        (2021, 1, "January", 70.0, 1)
    ]


def test_customer_measures(lines):
    assert collect_tuples(customers.rfm_with_attributes(lines)) == [
        ("A", 1, 4, 270.0, "Consumer", "West"),
        ("B", 316, 2, 100.0, "Corporate", "East"),
        ("C", 302, 1, 200.0, "Consumer", "West"),
    ]
    assert collect_tuples(customers.compute_purchase_summary(lines)) == [
        ("A", 2, 371, 371, 60.0),
        ("B", 1, 30, 345, 60.0),
        ("C", 0, 0, 301, 0.0),
    ]
    assert collect_tuples(
        customers.compute_purchase_summary(lines, end=date(2020, 2, 10))
    ) == [("A", 1, 27, 36, 50.0), ("B", 0, 0, 10, 0.0)]


def test_one_time_buyers_have_a_segment_but_no_forecast(lines):
    scored = score_customers(customers.customer_measures(lines), SAVED_MODELS)
    assert collect_tuples(
        scored.filter("prob_alive IS NULL AND rfm_segment IS NOT NULL"), "customer_id"
    ) == [("C",)]


def test_cohort_retention(lines):
    counts = cohorts.cohort_counts(lines)
    assert collect_tuples(cohorts.first_year_matrix(counts, months=2, cohorts=1)) == [
        ("2020-01", "Jan 2020", 100.0, 50.0)
    ]
    assert collect_tuples(cohorts.pivot_cohort_matrix(counts, counts.active_customers))[
        0
    ] == ("2020-01", 2, 1, 1, 1)
    matrix = cohorts.pivot_cohort_matrix(counts, cohorts.retention_pct(2))
    assert matrix.columns == ["cohort_month", "0", "1", "2", "12"]
    assert collect_tuples(matrix) == [
        ("2020-01", 100.0, 50.0, 50.0, 50.0),
        ("2020-03", 100.0, None, None, None),
    ]
