"""Incremental sales aggregates over the order stream. Late-arriving lines count in the month of their order_date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.functions import calendar
from patronlens.functions.money import money_add, money_sum
from patronlens.functions.sketches import distinct_estimate, distinct_sketch
from patronlens.operators.cleaning import filter_valid_lines
from patronlens.operators.sales import (
    MASTER_KEYS,
    format_sales_master,
    with_master_keys,
)
from patronlens.streaming.job import StreamingJob, to_order_lines
from patronlens.streaming.sightings import (
    DedupKeySpec,
    DedupKeyStore,
    kind_indicator,
    line_key_spec,
)
from patronlens.streaming.stores import SnapshotTable

# The monthly refresh runs at this hour on the first of the month.
REFRESH_HOUR = 2


def merge_totals(
    existing: DataFrame | None, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `deltas` to the `existing` totals per key. Double columns are summed as money, all others as counts."""
    combined = (
        deltas
        if existing is None
        else deltas.unionByName(existing.select(deltas.columns))
    )
    agg_exprs = [
        (money_sum(name) if data_type == "double" else F.sum(name)).alias(name)
        for name, data_type in deltas.drop(*keys).dtypes
    ]
    return combined.groupBy(*keys).agg(*agg_exprs)


class SalesMasterJob(StreamingJob):
    """Maintains the sales master table, with exact distinct order and customer counts per group."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = DedupKeyStore(spark, f"{folder}/seen")
        self.table = SnapshotTable(spark, f"{folder}/sales_master")

    def process(self, batch: int, batch_df: DataFrame) -> None:
        month = calendar.month_serial(F.col("order_date"))
        new_keys = self.seen.record(
            batch,
            with_master_keys(filter_valid_lines(to_order_lines(batch_df))),
            [
                line_key_spec(*MASTER_KEYS, "sales", "profit"),
                DedupKeySpec(
                    "order",
                    (*MASTER_KEYS, "order_id"),
                    MASTER_KEYS,
                    month,
                    when=F.isnotnull("order_id"),
                ),
                DedupKeySpec(
                    "customer", (*MASTER_KEYS, "customer_id"), MASTER_KEYS, month
                ),
            ],
        )
        deltas = new_keys.select(
            *MASTER_KEYS,
            F.col("sales").alias("total_sales"),
            F.col("profit").alias("total_profit"),
            kind_indicator("line").alias("line_count"),
            kind_indicator("order").alias("total_orders"),
            kind_indicator("customer").alias("total_customers"),
        )
        self.table.commit(
            batch,
            lambda: merge_totals(self.table.latest(before=batch), deltas, MASTER_KEYS),
        )

    def result(self) -> DataFrame:
        return format_sales_master(self.table.latest())


class MonthCloseJob(StreamingJob):
    """Maintains monthly line counts and sales, split by whether the lines arrived before that month's refresh.

    A line is on time if any of its duplicates is, regardless of processing order. All other lines are late.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = DedupKeyStore(spark, f"{folder}/seen")
        self.table = SnapshotTable(spark, f"{folder}/month_close")

    def process(self, batch: int, batch_df: DataFrame) -> None:
        next_month = F.date_add(F.last_day("order_date"), 1).cast("timestamp_ntz")
        is_on_time = F.col("received_at") < next_month + F.make_dt_interval(
            hours=F.lit(REFRESH_HOUR)
        )
        lines = filter_valid_lines(batch_df).withColumn(
            "order_month", calendar.year_month(F.col("order_date"))
        )
        line_spec = line_key_spec("order_month", "sales")
        new_keys = self.seen.record(
            batch,
            lines,
            [line_spec, line_spec._replace(kind="on_time", when=is_on_time)],
        )
        deltas = new_keys.select(
            "order_month",
            kind_indicator("line").alias("lines"),
            (kind_indicator("line") * F.col("sales")).alias("sales"),
            kind_indicator("on_time").alias("on_time_lines"),
            (kind_indicator("on_time") * F.col("sales")).alias("on_time_sales"),
        )
        self.table.commit(
            batch,
            lambda: merge_totals(
                self.table.latest(before=batch), deltas, ["order_month"]
            ),
        )

    def result(self) -> DataFrame:
        late_lines = F.col("lines") - F.col("on_time_lines")
        late_sales = F.when(
            late_lines > 0, money_add("sales", -F.col("on_time_sales"))
        ).otherwise(0.0)
        return self.table.latest().select(
            "order_month",
            "on_time_lines",
            "on_time_sales",
            late_lines.alias("late_lines"),
            late_sales.alias("late_sales"),
        )


class ApproxKpisJob(StreamingJob):
    """Maintains revenue and approximate distinct customer and order counts, per month and overall ('all').

    Rows are not deduplicated. State is two 16 KB HLL sketches per month, regardless of the number of customers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = SnapshotTable(spark, f"{folder}/monthly_sketches")

    def process(self, batch: int, batch_df: DataFrame) -> None:
        monthly = (
            filter_valid_lines(batch_df)
            .groupBy(calendar.year_month(F.col("order_date")).alias("order_month"))
            .agg(
                F.count("*").alias("line_count"),
                money_sum("sales").alias("total_revenue"),
                distinct_sketch("customer_id").alias("customers"),
                distinct_sketch("order_id").alias("orders"),
            )
        )
        existing = self.table.latest(before=batch)
        if existing is not None:
            monthly = (
                monthly.unionByName(existing)
                .groupBy("order_month")
                .agg(
                    *self._exact_totals(),
                    *(
                        F.hll_union_agg(name).alias(name)
                        for name in ("customers", "orders")
                    ),
                )
            )
        self.table.commit(batch, lambda: monthly)

    def result(self) -> DataFrame:
        monthly = self.table.latest()
        agg_exprs = [
            *self._exact_totals(),
            *(
                distinct_estimate(name).alias(f"approx_{name}")
                for name in ("customers", "orders")
            ),
        ]
        overall = monthly.agg(F.lit("all").alias("order_month"), *agg_exprs)
        return monthly.groupBy("order_month").agg(*agg_exprs).unionByName(overall)

    @staticmethod
    def _exact_totals() -> list:
        return [
            F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
            money_sum("total_revenue").alias("total_revenue"),
        ]
