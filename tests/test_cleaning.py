"""Tests for the cleaning rules and their options. The invalid rows are synthetic."""

import logging
import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from patronlens.errors import MissingColumnsError, UnreadableDatesError
from patronlens.operators import cleaning
from patronlens.operators.customers import customer_rfm, compute_purchase_summary
from patronlens.operators.profiling import preview_lines
from patronlens.plans import load
from tests.support import make_df, line, order_lines, collect_tuples


def test_deduplicates_on_parsed_values_of_all_columns(spark):
    original = line(1, "A", "1/5/2023", "7.5", ship_date="never", profit=math.nan)
    duplicate = original | {
        "order_date": " 2023-01-05",
        "sales": "+7.50",
        "ship_date": None,
        "profit": None,
    }
    distinct_rows = [
        original | change
        for change in (
            {"row_id": 2},
            {"city": ""},
            {"ship_mode": ""},
            {"region": "west"},
        )
    ]
    raw_df = order_lines(spark, [original, duplicate, *distinct_rows])
    assert (
        cleaning.clean_transactions(raw_df).count()
        == cleaning.clean_lines(raw_df, ["sales"]).count()
        == 5
    )


def test_dropped_rows_preserve_raw_values(spark):
    format_variants = [
        line(1, "A", "1/5/2023", text)
        for text in ("7.5", "7.5", "7.50", "7.500", "7.500")
    ]
    dropped_df = cleaning.find_dropped_lines(
        order_lines(spark, format_variants + [line(2, "A", "1/5/2023", "x")] * 2)
    )
    assert collect_tuples(dropped_df, "sales", "reason") == [
        ("7.5", "repeat"),
        ("7.50", "repeat"),
        ("7.500", "repeat"),
        ("7.500", "repeat"),
        ("x", "unreadable_sales"),
        ("x", "unreadable_sales"),
    ]


def test_reports_every_duplicate_of_heavily_duplicated_line(spark):
    raw_df = spark.range(250_001).selectExpr(
        "'A' AS customer_id",
        "'1/5/2023' AS order_date",
        "'O' AS order_id",
        "'5' AS sales",
    )
    assert (
        cleaning.clean_lines(raw_df).count(),
        cleaning.find_dropped_lines(raw_df).count(),
    ) == (1, 250_000)


def test_error_lists_missing_required_columns(spark):
    raw_df = order_lines(spark, [line(1, "A", "1/5/2023", "1")]).drop(
        "order_id", "sales"
    )
    with pytest.raises(MissingColumnsError, match="order_id, sales"):
        cleaning.clean_transactions(raw_df)


def test_strict_dates_raises_on_unparseable_but_not_blank_dates(spark):
    rows = [line(1, "A", "1/5/2023", "1"), line(2, "A", "  ", "1")]
    assert (
        cleaning.clean_transactions(order_lines(spark, rows), strict_dates=True).count()
        == 1
    )
    invalid_df = order_lines(
        spark, [*rows, line(3, "A", "1/5/2023", "1", ship_date="2/30/2022")]
    )
    with pytest.raises(UnreadableDatesError, match="ship_date '2/30/2022'"):
        cleaning.clean_transactions(invalid_df, strict_dates=True)


def test_cleans_typed_input_with_timestamps_and_extra_columns(spark):
    morning = datetime(2023, 1, 5, 9)
    evening = datetime(2023, 1, 5, 21)
    schema = "customer_id bigint, order_id bigint, order_date timestamp_ntz, sales decimal(12,2), till int"
    raw_df = make_df(
        spark,
        schema,
        [
            (1, 1, morning, Decimal("2.50"), 1),
            (1, 1, morning, Decimal("2.50"), 1),
            (1, 1, morning, Decimal("2.50"), 2),
            (1, 1, evening, Decimal("2.50"), 1),
            (2, 2, datetime(2023, 1, 6, 20), Decimal("1.00"), 1),
        ],
    ).withColumnRenamed("till", "till no.")
    clean_df = cleaning.clean_lines(raw_df)
    assert collect_tuples(clean_df, "order_date") == [(date(2023, 1, 5),)] * 3 + [
        (date(2023, 1, 6),)
    ]
    assert cleaning.find_dropped_lines(raw_df).count() == 1
    assert collect_tuples(customer_rfm(clean_df)) == [(1, 1, 1, 7.5), (2, 1, 1, 1.0)]


def test_load_writes_tables_and_logs_row_counts(spark, tmp_path, caplog):
    raw_df = order_lines(
        spark, [line(1, "A", "1/5/2023", "1")] * 2 + [line(2, None, "1/5/2023", "1")]
    )
    with caplog.at_level(logging.INFO, "patronlens"):
        load.load_transactions(raw_df, str(tmp_path))
        load.quarantine_lines(raw_df, str(tmp_path))
    assert (
        dict(spark.read.parquet(str(tmp_path / "transactions")).dtypes)["ship_date"]
        == "date"
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).columns == [
        *raw_df.columns,
        "reason",
    ]
    assert (
        "1 lines of 1 customers" in caplog.text
        and "1 missing_customer, 1 repeat" in caplog.text
    )


def test_preview_skips_invalid_rows_and_long_runs_of_duplicates(spark):
    rows = [line(1, "A", "1/5/2023", "1")] * 100 + [
        line(n, "A", "1/5/2023", str(n % 2)) for n in range(2, 99)
    ]
    preview_df = preview_lines(
        order_lines(spark, [*rows, line(3, "B", "1/4/2023", "1")]), rows=4
    )
    assert collect_tuples(preview_df, "sort_order", "row_id", "day_name") == [
        (1, 1, "Thursday"),
        (2, 3, "Wednesday"),
        (3, 3, "Thursday"),
        (4, 5, "Thursday"),
    ]


def test_repeat_spend_keeps_precision_after_large_first_purchase(spark):
    raw_df = order_lines(
        spark,
        [
            line(1, "A", "1/5/2023", "1e20"),
            line(2, "A", "1/6/2023", "0.01"),
            line(3, "B", "1/5/2023", "75.5"),
            line(4, "B", "1/6/2023", "1e-20"),
        ],
    )
    assert collect_tuples(
        compute_purchase_summary(cleaning.clean_lines(raw_df)), "customer_id", "m"
    ) == [("A", 0.01), ("B", 1e-20)]
