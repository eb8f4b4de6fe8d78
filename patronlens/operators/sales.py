"""Sales reports over clean lines.

Window functions here run on data already aggregated to one row per period or dimension value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions import calendar
from patronlens.functions.money import format_money, money_sum
from patronlens.functions.sketches import distinct_estimate, distinct_sketch
from patronlens.sources.schemas import DIMENSIONS

MASTER_KEYS = ("year", "month_num", *DIMENSIONS)
TOP_SELLER_DIMENSIONS = ("category", "region")
# Maps each metric label in the KPI table to its source column.
KPI_METRICS = {
    "Total Revenue": "total_revenue",
    "Unique Customers": "unique_customers",
    "Total Orders": "total_orders",
    "Avg Order Value": "avg_order_value",
}


def _total_sales() -> Column:
    return money_sum("sales").alias("total_sales")


def _aggregate_sales_by_period(
    lines: DataFrame, *periods: str, by: Sequence[str] = ()
) -> DataFrame:
    date_parts = {"year": F.year, "quarter": F.quarter, "month_num": F.month}
    return lines.groupBy(
        *by, *(date_parts[name]("order_date").alias(name) for name in periods)
    ).agg(_total_sales())


def _month_name() -> Column:
    return calendar.month_name(F.col("month_num")).alias("month_name")


def _is_max_sales(*partition_by: str) -> Column:
    return F.col("total_sales") == F.max("total_sales").over(
        Window.partitionBy(*partition_by)
    )


def _unpivot_dimensions(
    lines: DataFrame, dimensions: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per line and dimension, dropping null dimension values."""
    unpivoted = lines.unpivot(
        list(id_columns), list(dimensions), "dimension", "group_value"
    )
    return unpivoted.filter(F.isnotnull("group_value"))


def aggregate_monthly_sales(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate sales by month start date and dimensions, to replace the lines in additive reports."""
    month = F.trunc("order_date", "month").alias("order_date")
    return lines.groupBy(*by, month, *DIMENSIONS).agg(money_sum("sales").alias("sales"))


def sales_by_month(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum sales per calendar month across all years; is_peak flags every month with the highest total."""
    months = _aggregate_sales_by_period(lines, "month_num", by=by)
    return months.select(
        *by,
        "month_num",
        _month_name(),
        "total_sales",
        _is_max_sales(*by).alias("is_peak"),
    )


def yearly_sales_growth(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute yearly sales and percentage growth over the most recent earlier year with sales."""
    year_window = Window.partitionBy(*by).orderBy("year")
    prev_sales = F.lag("total_sales").over(year_window)
    return _aggregate_sales_by_period(lines, "year", by=by).withColumns(
        {
            "prev_year": F.lag("year").over(year_window),
            "growth_pct": F.try_divide(F.col("total_sales") - prev_sales, prev_sales)
            * 100,
        }
    )


def monthly_sales_trend(
    lines: DataFrame, year: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the monthly sales series for all years or a single `year`, omitting months without sales."""
    if year is not None:
        lines = lines.filter(F.year("order_date") == year)
    sort_order = F.row_number().over(
        Window.partitionBy(*by, "year").orderBy("month_num")
    )
    months = _aggregate_sales_by_period(lines, "year", "month_num", by=by)
    return months.select(
        *by,
        "year",
        "month_num",
        _month_name(),
        "total_sales",
        sort_order.alias("sort_order"),
    )


def sales_by_quarter(lines: DataFrame) -> DataFrame:
    """Sum sales per quarter; is_best flags every quarter with the highest total of its year."""
    return _aggregate_sales_by_period(lines, "year", "quarter").withColumn(
        "is_best", _is_max_sales("year")
    )


def seasonality_matrix(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot sales to one row per year and twelve month columns, with null for months without sales."""
    month_columns = [
        F.max(F.when(F.col("month_num") == month_num, F.col("total_sales"))).alias(
            name.lower()
        )
        for month_num, name in enumerate(calendar.MONTH_NAMES, start=1)
    ]
    return (
        _aggregate_sales_by_period(lines, "year", "month_num", by=by)
        .groupBy(*by, "year")
        .agg(*month_columns)
    )


def sales_breakdown(
    lines: DataFrame, dimensions: Sequence[str] = DIMENSIONS, by: Sequence[str] = ()
) -> DataFrame:
    """Sum sales per dimension value; sort_order ranks the values of each dimension by ascending total."""
    sales_window = Window.partitionBy(*by, "dimension").orderBy(
        "total_sales", "group_value"
    )
    groups = _unpivot_dimensions(lines, dimensions, [*by, "sales"]).groupBy(
        *by, "dimension", "group_value"
    )
    return groups.agg(_total_sales()).withColumn(
        "sort_order", F.row_number().over(sales_window)
    )


def get_best_sellers(
    lines: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return the peak calendar month and each dimension's top value, with its sales, share and a caption.

    Ties are broken by the earliest month or the lowest value.
    """
    with_month = lines.withColumn(
        "month", F.lpad(F.month("order_date").cast("string"), 2, "0")
    )
    groups = _unpivot_dimensions(with_month, ["month", *dimensions], ["sales"]).groupBy(
        "dimension", "group_value"
    )
    top_sellers = (
        groups.agg(money_sum("sales").alias("sales"))
        .groupBy("dimension")
        .agg(
            F.min_by("group_value", F.struct(-F.col("sales"), "group_value")).alias(
                "leader"
            ),
            F.max("sales").alias("total_sales"),
            (100 * F.max("sales") / money_sum("sales")).alias("share_pct"),
        )
    )
    top_value = F.col("leader")
    is_month = F.col("dimension") == "month"
    label = F.when(is_month, calendar.month_name(top_value.cast("int"))).otherwise(
        top_value
    )
    caption = F.format_string(
        "%s (%.1f%%)", format_money(F.col("total_sales")), "share_pct"
    )
    return top_sellers.select(
        "dimension",
        label.alias("group_value"),
        "total_sales",
        "share_pct",
        caption.alias("caption"),
    )


def order_value_by_group(
    lines: DataFrame, dimensions: Sequence[str] = ("market_segment", "category")
) -> DataFrame:
    """Compute order count and mean value per group; an order spanning groups counts in each with its sales there."""
    order_lines = _unpivot_dimensions(
        lines.filter(F.isnotnull("order_id")), dimensions, ["order_id", "sales"]
    )
    order_count = F.count_distinct("order_id")
    return order_lines.groupBy("dimension", "group_value").agg(
        order_count.alias("orders"),
        (money_sum("sales") / order_count).alias("avg_order_value"),
    )


def with_master_keys(lines: DataFrame) -> DataFrame:
    """Drop lines with a null dimension and add the sales master's year and month_num grouping keys."""
    complete_lines = lines.dropna(subset=list(DIMENSIONS))
    return complete_lines.withColumns(
        {"year": F.year("order_date"), "month_num": F.month("order_date")}
    )


def format_sales_master(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Project per-group totals to the sales master schema, using line_count if total_profit is absent."""
    return totals.select(
        *by,
        "year",
        "month_num",
        calendar.month_short(F.col("month_num")).alias("month_name"),
        *DIMENSIONS,
        "total_sales",
        "total_orders",
        "total_customers",
        (F.col("total_sales") / F.col("line_count")).alias("avg_line_value"),
        "total_profit" if "total_profit" in totals.columns else "line_count",
    )


def sales_master(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales, distinct orders and customers, and profit by month, category, region and market segment."""
    profit = (
        [money_sum("profit").alias("total_profit")] if "profit" in lines.columns else []
    )
    totals = (
        with_master_keys(lines)
        .groupBy(*by, *MASTER_KEYS)
        .agg(
            _total_sales(),
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("total_customers"),
            F.count("*").alias("line_count"),
            *profit,
        )
    )
    return format_sales_master(totals, by)


def _aggregate_by_column_value(
    lines: DataFrame,
    by: Sequence[str],
    extra_keys: Sequence[str],
    amount_columns: Sequence[str] = ("sales",),
) -> DataFrame:
    """Aggregate in a single pass to one row for each customer, each order and each value of `extra_keys`."""
    keys = ["customer_id", "order_id", *extra_keys]
    return lines.groupingSets([[*by, key] for key in keys], *by, *keys).agg(
        *(money_sum(name).alias(name) for name in amount_columns),
        F.count("*").alias("lines"),
        F.min("order_date").alias("start_date"),
        F.max("order_date").alias("end_date"),
    )


def _kpi_aggregates(amount_column: str = "sales") -> dict[str, Column]:
    """Return the KPI aggregate expressions to apply to the output of `_aggregate_by_column_value`."""
    is_customer = F.isnotnull("customer_id")
    is_order = F.isnotnull("order_id")
    return {
        "total_revenue": money_sum(F.when(is_customer, F.col(amount_column))),
        "unique_customers": F.count("customer_id"),
        "total_orders": F.count("order_id"),
        "avg_order_value": F.try_divide(
            money_sum(F.when(is_order, F.col(amount_column))), F.count("order_id")
        ),
        "line_count": F.coalesce(F.sum(F.when(is_customer, F.col("lines"))), F.lit(0)),
        "start_date": F.min("start_date"),
        "end_date": F.max("end_date"),
    }


def _build_kpi_struct(amount_column: str, leaders: Sequence[str]) -> Column:
    """Build a struct of KPIs rounded to cents and each `leaders` column's top seller (lowest value on ties)."""
    kpis = _kpi_aggregates(amount_column)
    for name in ("total_revenue", "avg_order_value"):
        kpis[name] = F.bround(kpis[name], 2)
    for name in leaders:
        kpis[f"top_{name}"] = F.min(
            F.when(F.isnotnull(name), F.struct(-F.col(amount_column), name))
        )[name]
    return F.struct(*(value.alias(name) for name, value in kpis.items()))


def headline_figures(
    lines: DataFrame, by: Sequence[str] = (), also: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute revenue, customers, orders, mean order value, line count and date range, overall or per `by` group.

    `also` maps additional columns to aggregates over their distinct values.
    """
    also = also or {}
    kpis = [value.alias(name) for name, value in _kpi_aggregates().items()]
    return (
        _aggregate_by_column_value(lines, by, list(also))
        .groupBy(*by)
        .agg(*kpis, *also.values())
    )


def compute_kpi_stats(
    lines: DataFrame, leaders: Sequence[str] = TOP_SELLER_DIMENSIONS
) -> DataFrame:
    """Return one row of KPIs rounded to cents, with the top seller of each `leaders` column in top_<name>."""
    totals = _aggregate_by_column_value(lines, (), leaders)
    return totals.agg(_build_kpi_struct("sales", leaders).alias("stats")).select(
        "stats.*"
    )


def compute_clean_and_delivered_kpis(
    lines: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return `compute_kpi_stats` per group as two structs: `clean` (deduplicated) and `delivered` (with duplicates).

    `lines` must have a `copies` count. Duplicates only affect the sums, so a single pass computes both.
    """
    weighted = lines.withColumn("delivered", F.col("sales") * F.col("copies"))
    return (
        _aggregate_by_column_value(
            weighted, by, TOP_SELLER_DIMENSIONS, ["sales", "delivered"]
        )
        .groupBy(*by)
        .agg(
            _build_kpi_struct("sales", ()).alias("clean"),
            _build_kpi_struct("delivered", TOP_SELLER_DIMENSIONS).alias("delivered"),
        )
    )


def unpivot_kpis(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the KPI_METRICS columns of `compute_kpi_stats` to (metric, value) rows in published order."""
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"), F.col(name).cast("double").alias("value")
        )
        for metric, name in KPI_METRICS.items()
    ]
    return stats.select(*by, F.inline(F.array(*metric_structs)))


def kpi_summary(lines: DataFrame) -> DataFrame:
    """Return revenue, customers, orders and mean order value as (metric, value) rows."""
    return unpivot_kpis(compute_kpi_stats(lines, leaders=()))


def monthly_kpi_backfill(lines: DataFrame) -> DataFrame:
    """Backfill the KPIs that a refresh on the first of each month would have published.

    Each customer and order is counted in the month of its first line, which turns the running distinct counts
    into running sums and avoids a scan per month.
    """
    keys = ["customer_id", "order_id", "month"]
    month = calendar.month_serial(F.col("order_date"))
    with_month = lines.withColumns(
        {"month": month, "order_sales": F.when(F.isnotnull("order_id"), F.col("sales"))}
    )
    key_totals = with_month.groupingSets([[key] for key in keys], *keys).agg(
        F.min(month).alias("first_month"),
        money_sum("sales").alias("sales"),
        money_sum("order_sales").alias("order_sales"),
    )
    monthly_increments = key_totals.groupBy("first_month").agg(
        money_sum(F.when(F.isnotnull("month"), F.col("sales"))).alias("sales"),
        money_sum(F.when(F.isnotnull("month"), F.col("order_sales"))).alias(
            "order_sales"
        ),
        F.count("customer_id").alias("customers"),
        F.count("order_id").alias("orders"),
    )
    month_window = Window.orderBy("first_month")
    next_month = F.col("first_month") + 1
    running_totals = monthly_increments.select(
        F.sequence(
            next_month, F.coalesce(F.lead("first_month").over(month_window), next_month)
        ).alias("runs"),
        F.sum("sales").over(month_window).alias("total_revenue"),
        F.sum("customers").over(month_window).alias("unique_customers"),
        F.sum("orders").over(month_window).alias("total_orders"),
        F.try_divide(
            F.sum("order_sales").over(month_window), F.sum("orders").over(month_window)
        ).alias("avg_order_value"),
    )
    runs = running_totals.withColumn("run", F.explode("runs"))
    return runs.select(
        calendar.month_start(F.col("run")).alias("run_date"),
        *running_totals.columns[1:],
    )


def approx_sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up exact sales and approximate distinct orders and customers, overall and per year, month and dimension.

    Yearly and overall counts come from merging the monthly sketches rather than rescanning the lines.
    """
    with_month = lines.withColumn("month", calendar.year_month(F.col("order_date")))
    groups = (
        _unpivot_dimensions(
            with_month, ["month", *DIMENSIONS], ["order_id", "customer_id", "sales"]
        )
        .groupBy("dimension", "group_value")
        .agg(
            money_sum("sales").alias("sales"),
            distinct_sketch("order_id").alias("orders"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )

    def rollup_key(dimension: Column, value: Column) -> Column:
        return F.struct(dimension.alias("dimension"), value.alias("group_value"))

    base_key = rollup_key(F.col("dimension"), F.col("group_value"))
    parent_keys = [
        rollup_key(F.lit("year"), F.substring("group_value", 1, 4)),
        rollup_key(F.lit("all"), F.lit("all")),
    ]
    rollup_keys = F.when(
        F.col("dimension") == "month", F.array(base_key, *parent_keys)
    ).otherwise(F.array(base_key))
    return (
        groups.select(F.inline(rollup_keys), "sales", "orders", "customers")
        .groupBy("dimension", "group_value")
        .agg(
            _total_sales(),
            distinct_estimate("orders").alias("approx_orders"),
            distinct_estimate("customers").alias("approx_customers"),
        )
    )
