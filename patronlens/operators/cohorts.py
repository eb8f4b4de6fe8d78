"""Retention by cohort, defined as the month of a customer's first purchase.

cohort_index is the number of calendar months since that purchase, so 31 January to 1 February is 1. After the first
aggregation, the date range bounds the months per customer, the periods per cohort and the number of cohorts.
Duplicate lines do not affect the counts, so the output of `cleaning.filter_valid_lines` is sufficient input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.functions import calendar
from patronlens.operators.joins import lookup_join

COHORT_KEYS = ("cohort_month", "cohort_index")

# Retention reporting bands as (name, first cohort_index, last cohort_index); None means no upper bound.
RETENTION_BANDS = (
    ("month_1", 1, 1),
    ("months_2_to_45", 2, 45),
    ("months_40_on", 40, None),
)


def with_cohort_index(
    lines: DataFrame, valid_lines: DataFrame | None = None
) -> DataFrame:
    """Add the customer's first purchase date, cohort, order month and cohort index to each order line.

    Pass the `valid_lines` that the cleaned `lines` came from to compute first purchase dates much more cheaply.
    """
    valid_lines = lines if valid_lines is None else valid_lines
    first_purchases = materialize(
        valid_lines.groupBy("customer_id").agg(
            F.min("order_date").alias("first_purchase")
        )
    )
    first_purchase = F.col("first_purchase")
    order_date = F.col("order_date")
    return lookup_join(
        lines, first_purchases, ["customer_id"], keyed_like=valid_lines
    ).select(
        *lines.columns,
        first_purchase,
        calendar.year_month(first_purchase).alias("cohort_month"),
        calendar.month_label(first_purchase).alias("cohort_label"),
        calendar.year_month(order_date).alias("order_month"),
        (
            calendar.month_serial(order_date) - calendar.month_serial(first_purchase)
        ).alias("cohort_index"),
    )


def active_months(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's distinct purchase `months` and whether they purchased on only one day."""
    return lines.groupBy(*by, "customer_id").agg(
        F.collect_set(calendar.month_serial(F.col("order_date"))).alias("months"),
        (F.min("order_date") == F.max("order_date")).alias("bought_once"),
    )


def explode_cohort_periods(customers: DataFrame) -> DataFrame:
    """Explode `months` into one row per customer and active month, with cohort_month and cohort_index."""
    cohort = F.col("cohort")
    return (
        customers.withColumn("cohort", F.array_min("months"))
        .withColumn("cohort_month", calendar.year_month(calendar.month_start(cohort)))
        .withColumn("month", F.explode("months"))
        .withColumn("cohort_index", F.col("month") - cohort)
    )


def with_cohort_size(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cohort_size as the cohort's maximum active_customers, since every customer is active at index 0."""
    cohort_window = Window.partitionBy(*by, "cohort_month")
    return counts.withColumn(
        "cohort_size", F.max("active_customers").over(cohort_window)
    )


def cohort_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return active customers and cohort size for each cohort period with purchases, overall or per `by` group."""
    return count_active_customers(active_months(lines, by), by)


def count_active_customers(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `cohort_counts` from the output of `active_months`, optionally joined with grouping columns."""
    counts = (
        explode_cohort_periods(customers)
        .groupBy(*by, *COHORT_KEYS)
        .agg(F.count("*").alias("active_customers"))
    )
    return with_cohort_size(counts, by)


def retention_pct(decimals: int) -> Column:
    """Return active customers as a percentage of cohort size, rounded half to even (1 of 32 gives 3.12)."""
    retention_rate = F.col("active_customers") / F.col("cohort_size")
    return F.rint(retention_rate * 10.0 ** (decimals + 2)) / 10.0**decimals


def pivot_cohort_matrix(
    counts: DataFrame,
    value: Column,
    indexes: Sequence[int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot `value` to one row per cohort and one column per cohort index; periods without purchases are null.

    `indexes` defaults to every index that occurs in any cohort.
    """
    cells = counts.select(*by, *COHORT_KEYS, value.alias("value"))
    if indexes is None:
        cells = materialize(cells)
        indexes = cells.agg(F.array_sort(F.collect_set("cohort_index"))).first()[0]
    values_by_index = F.map_from_entries(
        F.collect_list(F.struct("cohort_index", "value"))
    ).alias("row")
    cohort_rows = cells.groupBy(*by, "cohort_month").agg(values_by_index)
    return cohort_rows.selectExpr(
        *by, "cohort_month", *(f"row[{index}] AS `{index}`" for index in indexes)
    )


def first_year_matrix(
    counts: DataFrame,
    months: int = 13,
    cohorts: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return retention to one decimal for each cohort's first `months`; `cohorts` keeps only the earliest N."""
    cohort_start = F.concat("cohort_month", F.lit("-01")).cast("date")
    matrix = pivot_cohort_matrix(counts, retention_pct(1), range(months), by).select(
        *by,
        "cohort_month",
        calendar.month_label(cohort_start).alias("cohort_label"),
        *(F.col(str(index)).alias(f"month_{index}") for index in range(months)),
    )
    return matrix if cohorts is None else matrix.orderBy("cohort_month").limit(cohorts)


def retention_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the unweighted mean retention per cohort index, rounding each cohort to one decimal first.

    Cohorts with no purchases at an index are excluded rather than counted as 0, which biases the curve upward
    when cohorts are small.
    """
    return counts.groupBy(*by, "cohort_index").agg(
        F.sum("active_customers").alias("active_customers"),
        F.count("*").alias("cohorts"),
        F.avg(retention_pct(1)).alias("avg_retention_pct"),
    )


def summarize_retention_bands(
    curve: DataFrame, bands: Sequence[tuple[str, int, int | None]] = RETENTION_BANDS
) -> DataFrame:
    """Return the month count and the mean, minimum and maximum retention for each band of the curve."""

    def summarize_band(name: str, start: int, end: int | None) -> Column:
        index = F.col("cohort_index")
        pct = F.when(
            index >= start if end is None else index.between(start, end),
            F.col("avg_retention_pct"),
        )
        return F.struct(
            F.lit(name).alias("band"),
            F.count(pct).alias("months"),
            F.avg(pct).alias("avg_retention_pct"),
            F.min(pct).alias("min_retention_pct"),
            F.max(pct).alias("max_retention_pct"),
        )

    return curve.agg(
        F.array(*(summarize_band(*band) for band in bands)).alias("bands")
    ).select(F.inline("bands"))


def build_cohort_scorecard(lines: DataFrame) -> DataFrame:
    """Return each cohort's size, one-time buyer count, month 1 retention and peak retention after month 0.

    month_1_pct is null for the cohort whose month 1 falls after the end of the data.
    """
    period_counts = (
        explode_cohort_periods(active_months(lines))
        .groupBy("cohort", *COHORT_KEYS)
        .agg(
            F.count("*").alias("active"),
            F.count_if("bought_once").alias("one_time_buyers"),
        )
    )
    index = F.col("cohort_index")
    active = F.col("active")
    cohorts = period_counts.groupBy("cohort", "cohort_month").agg(
        F.max(active).alias("cohort_size"),
        F.sum("one_time_buyers").alias("one_time_buyers"),
        F.sum(F.when(index == 1, active).otherwise(0)).alias("month_1"),
        F.min(F.when(index > 0, F.struct(-active, index, active))).alias("peak"),
        F.max(index).alias("last_index"),
    )
    final_month = F.max(F.col("cohort") + F.col("last_index")).over(
        Window.partitionBy()
    )
    cohort_size = F.col("cohort_size")
    return cohorts.select(
        "cohort_month",
        "cohort_size",
        "one_time_buyers",
        F.when(
            F.col("cohort") < final_month, 100 * F.col("month_1") / cohort_size
        ).alias("month_1_pct"),
        F.col("peak.cohort_index").alias("peak_index"),
        (100 * F.col("peak.active") / cohort_size).alias("peak_pct"),
    )
