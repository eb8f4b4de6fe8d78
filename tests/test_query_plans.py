"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators import cleaning, cohorts, customers, uploads
from patronlens.operators.joins import BROADCAST_BYTES_CONF_KEY
from patronlens.queries import inputs, lifetime
from patronlens.queries.cohorts import cohort_counts
from patronlens.sources.schemas import LINE_TYPES
from patronlens.sources.uploads import parse_upload_records
from patronlens.streaming.sightings import (
    DedupKeyStore,
    extract_dedup_keys,
    line_key_spec,
    without_known,
)
from tests.support import (
    HEADER,
    assert_same_rows,
    make_df,
    line,
    order_lines,
    session_settings,
    collect_tuples,
    make_upload,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_keys(df: DataFrame) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", exchange))
        for exchange in re.findall(r"Exchange (.*)", get_physical_plan(df))
    ]


def test_wide_columns_are_not_shuffled_and_each_value_is_parsed_once(spark, tiny_dir):
    lines = inputs.lines(spark, tiny_dir, "order_date", "sales")
    (keys,) = shuffle_keys(lines)
    assert keys & set(LINE_TYPES) == {"order_date", "sales"}
    assert len(re.findall(r"RLIKE\(sales", get_physical_plan(lines))) == 1
    assert "PushedFilters: [IsNotNull(customer_id)]" in get_physical_plan(lines)


def test_retention_scan_is_pruned_to_three_columns(spark, tiny_dir):
    assert (
        "ReadSchema: struct<order_date:string,customer_id:string,sales:string>"
        in get_physical_plan(cohort_counts(spark, tiny_dir))
    )


def test_customer_totals_use_partial_aggregation_before_every_shuffle(spark, tiny_dir):
    plan = get_physical_plan(customers.customer_totals(inputs.lines(spark, tiny_dir)))
    assert re.findall(r"Exchange .*\n[\s+-]*(\w+)", plan) == ["HashAggregate"] * 3
    assert plan.count("FileScan") == 1 and "Window" not in plan and "Join" not in plan


def test_forecast_python_udf_runs_once_and_only_when_needed(spark, tiny_dir):
    assert (
        get_physical_plan(inputs.scored_customers(spark, tiny_dir)).count("EvalPython")
        == 1
    )
    assert "EvalPython" not in get_physical_plan(
        lifetime.customer_prob_alive(spark, tiny_dir)
    )


def test_cohort_index_uses_salted_join_on_large_data(spark, no_broadcast):
    lines = make_df(
        spark,
        "customer_id string, order_date date",
        [("A", date(2023, 1, 31)), ("A", date(2023, 2, 1))],
    )
    result = cohorts.with_cohort_index(lines)
    assert {"customer_id", "_salt"} in shuffle_keys(
        result
    ) and "Window" not in get_physical_plan(result)
    assert collect_tuples(result, "cohort_index") == [(0,), (1,)]


def test_small_batch_dedup_avoids_shuffle_and_full_scan_of_stored_keys(spark, tmp_path):
    lines = cleaning.filter_valid_lines(
        order_lines(spark, [line(n, "A", "1/5/2023", "1") for n in range(9)])
    )
    stored_keys = DedupKeyStore(spark, str(tmp_path)).record(
        0, lines.filter("row_id < 8"), [line_key_spec("sales")]
    )
    new_keys = without_known(
        extract_dedup_keys(lines.filter("row_id IN (1, 8)"), [line_key_spec("sales")]),
        stored_keys,
    )
    assert (
        "And(GreaterThanOrEqual(locator,1),LessThanOrEqual(locator,1))"
        in get_physical_plan(new_keys)
    )
    assert "SortMergeJoin" not in get_physical_plan(new_keys) and collect_tuples(
        new_keys, "locator"
    ) == [(8,)]


def test_dedup_skips_broadcast_and_shuffle_for_lines_above_high_water_mark(
    spark, tmp_path
):
    lines = cleaning.filter_valid_lines(
        order_lines(
            spark, [line(100_000 + n, "A", "1/5/2023", "1") for n in range(5000)]
        )
    )
    stored_keys = DedupKeyStore(spark, str(tmp_path)).record(
        0, lines.filter("row_id <= 100020"), [line_key_spec("sales")]
    )
    with session_settings(spark, {BROADCAST_BYTES_CONF_KEY: "120000"}):
        new_keys = without_known(
            extract_dedup_keys(lines, [line_key_spec("sales")]),
            stored_keys,
            mostly_new=True,
        )
    assert "SortMergeJoin" not in get_physical_plan(new_keys)
    assert collect_tuples(new_keys, "locator") == [
        (n,) for n in range(100_021, 105_000)
    ]


def test_totals_are_exploded_by_cutoff_only_after_last_shuffle(spark):
    purchases = [
        ("A", "O1", 2, 1e11),
        ("A", "O1", 4, 0.1),
        ("A", None, 5, 0.2),
        ("A", "O2", 20, 1 / 3),
        ("A", "O3", 25, 4.0),
        ("B", "O1", 9, 5.0),
        ("B", "O4", 10, 6.0),
        ("C", "O5", 30, 7.0),
    ]
    rows = [
        (*keys, date(2023, 1, day), datetime(2023, 1, day, 12), sales)
        for *keys, day, sales in purchases
    ]
    schema = "customer_id string, order_id string, order_date date, order_ts timestamp_ntz, sales double"
    lines = make_df(spark, schema, rows)
    cutoffs = [date(2023, 1, day) for day in (1, 4, 9, 12, 15, 25)]
    totals = customers.compute_totals_before_cutoffs(lines, F.lit(cutoffs))
    exploded_lines = lines.withColumn("cutoff", F.explode(F.lit(cutoffs))).filter(
        "order_date < cutoff"
    )
    assert_same_rows(
        totals, customers.customer_totals(exploded_lines, ["cutoff"]), tolerance=1e-15
    )
    assert not shuffle_keys(totals)


def test_upload_null_counts_aggregate_before_sorting(spark):
    # Synthetic data: a complete record, records with empty, too few and too many fields, and a header-only file.
    files = [
        make_upload(1, HEADER + b"\nA,1/5/2023,O1,5\n,1/5/2023,,5\nB,1/5/2023\n,,,,,"),
        make_upload(2, HEADER + b","),
    ]
    null_counts = uploads.upload_null_counts(
        parse_upload_records(order_lines(spark, files, "upload_files"))
    )
    plan_above_explode = get_physical_plan(null_counts).partition("Generate")[0]
    assert re.findall(r"HashAggregate|Sort", plan_above_explode)[-1] == "HashAggregate"
    columns = ["Customer ID", "Order Date", "Order ID", "Sales"]
    expected = [(1, *pair) for pair in zip(columns, [1, 0, 2, 1])] + [
        (2, name, 0) for name in ["", *columns]
    ]
    assert collect_tuples(null_counts) == expected
