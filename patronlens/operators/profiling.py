"""Data profiling: null counts, duplicate counts, dataset overview and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.fingerprint import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    quoted_col,
)
from patronlens.operators.cleaning import clean_lines, filter_valid_lines, with_calendar
from patronlens.operators.customers import PURCHASE_SUMMARY_COLUMNS, RFM_COLUMNS
from patronlens.operators.order_statistics import exact_quantiles
from patronlens.operators.sales import headline_figures


def null_counts(frame: DataFrame) -> DataFrame:
    """Count the nulls and NaNs in each column. Strings are not parsed for missing-value markers."""

    def null_count_struct(name: str, data_type: str) -> Column:
        is_missing = F.isnull(quoted_col(name))
        if data_type in ("double", "float"):
            is_missing |= F.isnan(quoted_col(name))
        return F.struct(
            F.lit(name).alias("column_name"), F.count_if(is_missing).alias("null_count")
        )

    counts = frame.agg(
        F.array(*(null_count_struct(*column) for column in frame.dtypes)).alias(
            "counts"
        )
    )
    return counts.select(F.inline("counts"))


def duplicate_count(frame: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts, comparing values as stored."""
    fingerprint_counts = (
        frame.select(fingerprint(*frame.columns)).groupBy(*FINGERPRINT_COLUMNS).count()
    )
    totals = fingerprint_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_rows"),
        F.count("*").alias("distinct_rows"),
    )
    return totals.withColumn(
        "duplicate_rows", F.col("total_rows") - F.col("distinct_rows")
    )


def dataset_overview(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row with the shape of `raw` and the date range, totals and years of its clean `lines`."""
    years = F.array_sort(F.collect_list("year")).alias("years")
    return headline_figures(
        lines.withColumn("year", F.year("order_date")), also={"year": years}
    ).select(
        raw.agg(F.count("*")).scalar().alias("raw_rows"),
        F.lit(len(raw.columns)).alias("column_count"),
        F.col("line_count").alias("clean_lines"),
        F.col("start_date").alias("first_date"),
        F.col("end_date").alias("last_date"),
        F.col("unique_customers").alias("customers"),
        F.col("total_orders").alias("orders"),
        F.col("total_revenue").alias("total_sales"),
        "years",
    )


def preview(frame: DataFrame, order_by: Sequence[str], rows: int = 8) -> DataFrame:
    """Return the first `rows` rows sorted by `order_by`, with a 1-based sort_order column."""
    top_rows = frame.orderBy(*order_by).limit(rows)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("sort_order"), "*"
    )


def preview_lines(raw: DataFrame, rows: int = 8) -> DataFrame:
    """Return the first clean lines in file order, with their calendar columns.

    Every valid row_id has a clean line, so only the lowest few IDs need deduplicating. They are fetched
    without a shuffle; another scan is needed only if duplicates leave too few distinct IDs in a batch.
    """
    sorted_ids = filter_valid_lines(raw).select("row_id").dropna().orderBy("row_id")
    lowest_ids = set()
    while len(lowest_ids) < rows:
        batch = (
            sorted_ids.filter(F.col("row_id") > max(lowest_ids))
            if lowest_ids
            else sorted_ids
        ).take(16 * rows)
        if not batch:
            break
        lowest_ids.update(row.row_id for row in batch)
    order_by = ("row_id", "order_date")
    first_lines = clean_lines(
        raw.filter(F.col("row_id") <= max(lowest_ids, default=0)), order_by
    )
    return with_calendar(preview(first_lines, order_by, rows))


def describe_numeric(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column, ignoring nulls.

    `frame` is scanned several times, so it should be materialized.
    """
    quartiles = exact_quantiles(frame, columns, (0.25, 0.5, 0.75))

    def stats_struct(name: str) -> Column:
        value = F.col(name).cast("double")
        p25, median, p75 = (
            F.lit(quartile).cast("double") for quartile in quartiles[name]
        )
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("minimum"),
            p25.alias("p25"),
            median.alias("median"),
            p75.alias("p75"),
            F.max(value).alias("maximum"),
        )

    return frame.agg(F.array(*map(stats_struct, columns)).alias("measures")).select(
        F.inline("measures")
    )


def describe_customers(measures: DataFrame) -> DataFrame:
    """Summarize each model input: RFM over all customers, the purchase summary over repeat customers."""
    repeat_customer_columns = [
        F.when(F.col("x") > 0, F.col(name)).alias(name)
        for name in PURCHASE_SUMMARY_COLUMNS
    ]
    inputs = measures.select(*RFM_COLUMNS, *repeat_customer_columns)
    return describe_numeric(inputs, inputs.columns).withColumnRenamed(
        "count", "customers"
    )
