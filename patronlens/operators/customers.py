"""Customer-level metrics used for segmentation and forecasting, with one row per customer.

RFM metrics:
    recency_days  days from the last purchase to the day after the data ends, so at least 1; counted in full
                  24-hour periods if the lines have an order_ts timestamp
    order_count   distinct orders
    monetary      total spend

Purchase summary, which treats a customer's lines on the same day as one purchase:
    x             number of repeat purchases
    t_x           days from the first purchase to the last
    age           days from the first purchase to the end of the data
    m             mean value of the repeat purchases, or 0 if there are none

Lines are pre-aggregated by order or day to mitigate skew, so a walk-in account with a third of all lines is
distributed across all tasks. The totals are materialized because the end date is derived from them and model
fitting scans them repeatedly. With `by`, each group is treated as a separate dataset with its own end date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.execution import with_columns_no_pushdown, materialize
from patronlens.functions.calendar import day_literal
from patronlens.functions.money import money_sum
from patronlens.operators.joins import with_group_aggregates

RFM_COLUMNS = ("recency_days", "order_count", "monetary")
PURCHASE_SUMMARY_COLUMNS = ("x", "t_x", "age", "m")
ATTRIBUTE_COLUMNS = ("market_segment", "region")


def _purchase_time(lines: DataFrame) -> Column:
    """Return order_ts, falling back to order_date if the column is missing or null."""
    if "order_ts" not in lines.columns:
        return F.col("order_date")
    return F.coalesce(
        "order_ts", F.col("order_date").cast(lines.schema["order_ts"].dataType)
    )


def _recency_days(last_purchase_col: str, end_col: str) -> Column:
    """Return 1 plus the number of full 24-hour periods elapsed (calendar days for date columns)."""
    return (
        F.extract(F.lit("DAY"), F.col(end_col) - F.col(last_purchase_col)) + 1
    ).alias("recency_days")


def with_repeat_purchase_metrics(totals: DataFrame) -> DataFrame:
    """Add x, t_x and m to purchase-day totals. These metrics do not depend on the end date."""
    x = F.col("purchase_days") - 1
    return totals.withColumns(
        {
            "x": x,
            "t_x": F.datediff("last_purchase", "first_purchase"),
            "m": F.when(x > 0, F.col("repeat_sales") / x).otherwise(0.0),
        }
    )


def _purchase_day_aggregates() -> list[Column]:
    """Return aggregate expressions over a customer's daily sales, ignoring rows with a null order_date."""
    sales = F.when(F.isnotnull("order_date"), F.col("sales"))
    return [
        F.min("order_date").alias("first_purchase"),
        F.max("order_date").alias("last_purchase"),
        F.count("order_date").alias("purchase_days"),
        money_sum(sales).alias("monetary"),
        money_sum(sales, without=F.min_by("sales", "order_date")).alias("repeat_sales"),
    ]


def aggregate_customer_orders(
    lines: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Return each customer's last purchase, order count and spend; `also` adds aggregates over their lines."""
    return lines.groupBy(*by, "customer_id").agg(
        F.max(_purchase_time(lines)).alias("last_purchase"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("sales").alias("monetary"),
        *also,
    )


def aggregate_purchase_days(
    lines: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Return each customer's purchase date range, day count and spend; `also` adds aggregates over daily sales."""
    daily_sales = lines.groupBy(*by, "customer_id", "order_date").agg(
        money_sum("sales").alias("sales")
    )
    return daily_sales.groupBy(*by, "customer_id").agg(
        *_purchase_day_aggregates(), *also
    )


def customer_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `aggregate_purchase_days` plus order_count and last_time (if order_ts exists), in one join-free pass."""
    return _aggregate_days_and_orders(_build_day_and_order_rows(lines, by), by)


def compute_totals_before_cutoffs(lines: DataFrame, cutoffs: Column) -> DataFrame:
    """Compute `customer_totals` for the lines before each date in the `cutoffs` array, keyed by a `cutoff` column.

    Each day or order is counted once, at the first cutoff after it, and carried forward by running totals. Totals
    are materialized only where they change and forward-filled to the other cutoffs, so the result is cheap to scan.
    """
    next_cutoff = F.array_min(
        F.filter(cutoffs, lambda cutoff_date: cutoff_date > F.col("since"))
    )
    subtotals = with_columns_no_pushdown(
        _build_day_and_order_rows(lines, ()), valid_from=next_cutoff
    ).filter(F.isnotnull("valid_from"))
    history = materialize(
        _running_totals(_aggregate_days_and_orders(subtotals, ["valid_from"]))
    )
    cutoff = F.col("cutoff")
    is_current = (cutoff >= F.col("valid_from")) & (
        F.isnull("valid_until") | (cutoff < F.col("valid_until"))
    )
    return (
        history.select(F.explode(cutoffs).alias("cutoff"), "*")
        .filter(is_current)
        .drop("valid_from", "valid_until")
    )


def _running_totals(periods: DataFrame) -> DataFrame:
    """Compute each customer's cumulative totals by period. A window partition has at most one row per cutoff."""
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    intervals = periods.withColumns(
        {
            "valid_until": F.lead("valid_from").over(window),
            "_is_first": F.row_number().over(window) == 1,
        }
    )
    repeat_sales = F.when(F.col("_is_first"), F.col("repeat_sales")).otherwise(
        F.col("monetary")
    )
    return intervals.withColumns(
        {
            "first_purchase": F.min("first_purchase").over(window),
            **{
                name: F.max(name).over(window)
                for name in ("last_purchase", "last_time")
                if name in periods.columns
            },
            **{
                name: F.sum(name).over(window)
                for name in ("purchase_days", "order_count")
            },
            "monetary": money_sum("monetary", over=window),
            "repeat_sales": money_sum(repeat_sales, over=window),
        }
    ).drop("_is_first")


def _build_day_and_order_rows(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return a subtotal row for each customer's purchase days and orders, with its earliest order_date in `since`."""
    customer_keys = [*by, "customer_id"]
    subtotal_keys = ("order_date", "order_id")
    timestamped = lines.withColumns(
        {"last_time": _purchase_time(lines), "since": F.col("order_date")}
    )
    grouped = timestamped.groupingSets(
        [[*customer_keys, key] for key in subtotal_keys], *customer_keys, *subtotal_keys
    )
    last_time_aggs = (
        [F.max("last_time").alias("last_time")] if "order_ts" in lines.columns else []
    )
    return grouped.agg(
        money_sum("sales").alias("sales"),
        F.min("since").alias("since"),
        *last_time_aggs,
    )


def _aggregate_days_and_orders(subtotals: DataFrame, by: Sequence[str]) -> DataFrame:
    last_time = F.max(F.when(F.isnotnull("order_date"), F.col("last_time"))).alias(
        "last_time"
    )
    return subtotals.groupBy(*by, "customer_id").agg(
        *_purchase_day_aggregates(),
        F.count("order_id").alias("order_count"),
        *([last_time] if "last_time" in subtotals.columns else []),
    )


def rfm_from_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Replace last_purchase with recency_days. `totals` should be materialized or read from storage."""
    with_end = with_group_aggregates(totals, by, F.max("last_purchase").alias("end"))
    return with_end.select(
        [
            _recency_days(name, "end") if name == "last_purchase" else name
            for name in totals.columns
        ]
    )


def summary_from_totals(
    totals: DataFrame, by: Sequence[str] = (), end: date | None = None
) -> DataFrame:
    """Add recency_days and the purchase summary to materialized or stored purchase-day totals.

    Age is measured up to `end` if given, and otherwise up to the latest purchase across all customers.
    """
    time_col = "last_time" if "last_time" in totals.columns else "last_purchase"
    with_end = with_group_aggregates(
        totals,
        by,
        F.max("last_purchase").alias("end_day"),
        F.max(time_col).alias("end_time"),
    )
    age = F.datediff(
        "end_day" if end is None else day_literal(end), "first_purchase"
    ).alias("age")
    summary = with_repeat_purchase_metrics(with_end).select(
        "*", age, _recency_days(time_col, "end_time")
    )
    return summary.drop("end_day", "end_time", "purchase_days", "repeat_sales")


def customer_rfm(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the RFM metrics for each customer."""
    return rfm_from_totals(materialize(aggregate_customer_orders(lines, by)), by)


def rfm_with_attributes(
    lines: DataFrame,
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
    order: str = "row_id",
) -> DataFrame:
    """Compute the RFM metrics along with the first non-null value of each column in `attributes`."""
    first_values = [first_recorded(name, order) for name in attributes]
    return rfm_from_totals(
        materialize(aggregate_customer_orders(lines, also=first_values))
    )


def first_recorded(attribute: str, order: str = "row_id") -> Column:
    """Return an aggregate for the first non-null `attribute` sorted by `order`, breaking ties by lowest value."""
    return F.min(F.when(F.isnotnull(attribute), F.struct(order, attribute)))[
        attribute
    ].alias(attribute)


def compute_purchase_summary(
    lines: DataFrame, by: Sequence[str] = (), end: date | None = None
) -> DataFrame:
    """Compute each customer's purchase summary as of the latest order date, or as of an earlier or later `end`."""
    if end is not None:
        lines = lines.filter(F.col("order_date") <= day_literal(end))
    summary = summary_from_totals(
        materialize(aggregate_purchase_days(lines, by)), by, end
    )
    return summary.select(*by, "customer_id", *PURCHASE_SUMMARY_COLUMNS)


def customer_measures(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each customer's RFM metrics, purchase summary, and first and last purchase dates."""
    return summary_from_totals(materialize(customer_totals(lines, by)), by)


def repeat_customers(summary: DataFrame) -> DataFrame:
    """Filter to customers with more than one purchase day; only these are modelled and forecast."""
    return summary.filter(F.col("x") > 0)
