"""Business analyses that combine segments, forecasts and cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently, materialize
from patronlens.functions import calendar
from patronlens.functions.money import money_sum
from patronlens.models import Models
from patronlens.operators import cohorts
from patronlens.operators.customers import (
    aggregate_purchase_days,
    aggregate_customer_orders,
    rfm_from_totals,
    summary_from_totals,
)
from patronlens.operators.forecasts import score_customers, with_published_forecasts
from patronlens.operators.order_statistics import exact_quantiles, with_descending_rank
from patronlens.operators.segments import segment_customers


def ltv_by_segment(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count all customers and aggregate non-null forecasts per segment, ranked by descending mean LTV."""
    segments = scored.groupBy(*by, "rfm_segment").agg(
        F.count("*").alias("customers"),
        F.avg("ltv_12m").alias("avg_ltv"),
        F.coalesce(F.sum("ltv_12m"), F.lit(0.0)).alias("total_ltv"),
        F.avg("prob_alive").alias("avg_prob_alive"),
        F.avg("pred_purchases_365d").alias("avg_pred_orders"),
    )
    ltv_window = Window.partitionBy(*by).orderBy(
        F.desc_nulls_last("avg_ltv"), "rfm_segment"
    )
    ranked = segments.withColumn("sort_order", F.row_number().over(ltv_window))
    return ranked.withColumns(
        {name: F.bround(name, 2) for name in segments.columns[-4:]}
    )


def compute_cac_caps(
    scored: DataFrame, low_ratio: float = 0.20, high_ratio: float = 0.25
) -> DataFrame:
    """Compute low and high customer acquisition cost (CAC) caps as fractions of each segment's mean LTV."""
    avg_ltv = F.avg("ltv_12m")
    return scored.groupBy("rfm_segment").agg(
        F.count("ltv_12m").alias("scored_customers"),
        avg_ltv.alias("avg_ltv"),
        (avg_ltv * low_ratio).alias("cac_low"),
        (avg_ltv * high_ratio).alias("cac_high"),
    )


def ltv_by_cohort(scored: DataFrame) -> DataFrame:
    """Return each cohort's revenue to date, forecast LTV and expected number of active repeat customers."""
    return scored.groupBy(
        calendar.year_month(F.col("first_purchase")).alias("cohort_month")
    ).agg(
        F.count("*").alias("customers"),
        money_sum("monetary").alias("revenue_to_date"),
        F.count("ltv_12m").alias("scored_customers"),
        F.coalesce(F.sum("ltv_12m"), F.lit(0.0)).alias("total_ltv"),
        F.avg("ltv_12m").alias("avg_ltv"),
        F.coalesce(F.sum("prob_alive"), F.lit(0.0)).alias("expected_active"),
    )


def get_top_ltv_customers(scored: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Return ranked customers with LTV at or above the given `quantile`; in_top_percent flags the top 1%."""
    forecasts = materialize(
        scored.select("customer_id", "rfm_segment", "ltv_12m", "prob_alive")
    )
    min_ltv, p99_ltv = exact_quantiles(forecasts, ["ltv_12m"], [quantile, 0.99])[
        "ltv_12m"
    ]
    ltv = F.col("ltv_12m")
    ranked = with_descending_rank(
        forecasts.filter(ltv >= F.lit(min_ltv)), "ltv_12m", "customer_id", "ltv_rank"
    )
    return ranked.withColumn("in_top_percent", ltv >= F.lit(p99_ltv))


def compute_early_repeat_lift(
    lines: DataFrame, models: Models, days: int = 30
) -> DataFrame:
    """Return one row comparing the LTV of customers who repurchased within `days` against other repeat customers."""
    # The collected list is bounded: at most one entry per calendar day for each customer.
    second_purchase = F.get(F.sort_array(F.collect_list("order_date")), 1).alias(
        "second_purchase"
    )
    summary = summary_from_totals(
        materialize(aggregate_purchase_days(lines, also=[second_purchase]))
    )
    is_early = F.datediff("second_purchase", "first_purchase") <= days
    early_ltv = F.when(is_early, F.col("ltv_12m"))
    other_ltv = F.when(~is_early, F.col("ltv_12m"))
    return with_published_forecasts(summary, models).agg(
        F.count(early_ltv).alias("early_customers"),
        F.count(other_ltv).alias("other_customers"),
        F.avg(early_ltv).alias("early_avg_ltv"),
        F.avg(other_ltv).alias("other_avg_ltv"),
        F.try_divide(F.avg(early_ltv), F.avg(other_ltv)).alias("lift"),
    )


def retention_by_segment(lines: DataFrame, segmented: DataFrame) -> DataFrame:
    """Compute a retention curve per segment, applying each customer's current segment to their entire history."""
    by = ["rfm_segment"]
    customers = cohorts.active_months(lines).join(
        segmented.select("customer_id", *by), "customer_id"
    )
    return cohorts.retention_curve(cohorts.count_active_customers(customers, by), by)


def compute_segment_migration(
    lines: DataFrame, models: Models, days: int = 30
) -> DataFrame:
    """Return customer count and total spend per segment transition over the last `days` of the data.

    Lines up to the cutoff are segmented as a standalone dataset. Customers with no such lines migrate from 'New'.
    """
    cutoff = lines.agg(F.date_sub(F.max("order_date"), days)).scalar()
    snapshots = F.when(F.col("order_date") <= cutoff, F.lit(["from", "to"])).otherwise(
        F.lit(["to"])
    )
    snapshot_lines = lines.withColumn("views", snapshots).withColumn(
        "view", F.explode_outer("views")
    )
    totals = materialize(aggregate_customer_orders(snapshot_lines, by=["view"]))

    def segment_snapshot(snapshot: str) -> DataFrame:
        rfm = rfm_from_totals(totals.filter(F.col("view") == snapshot))
        return segment_customers(rfm, models).withColumnRenamed(
            "rfm_segment", f"{snapshot}_segment"
        )

    previous, current = run_concurrently(
        lines.sparkSession,
        lambda: segment_snapshot("from"),
        lambda: segment_snapshot("to"),
    )
    transitions = current.join(
        previous.select("customer_id", "from_segment"), "customer_id", "left"
    )
    return (
        transitions.fillna({"from_segment": "New"})
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"), money_sum("monetary").alias("monetary"))
    )


def compute_model_version_drift(
    customers: DataFrame, old_models: Models, new_models: Models
) -> DataFrame:
    """Compare the same customers' LTV under two model versions, grouped by old and new segment."""
    for version, models in {"old": old_models, "new": new_models}.items():
        customers = score_customers(customers, models).select(
            *customers.columns,
            F.col("rfm_segment").alias(f"{version}_segment"),
            F.col("ltv_12m").alias(f"{version}_ltv"),
        )
    return customers.groupBy("old_segment", "new_segment").agg(
        F.count("*").alias("customers"),
        F.avg("old_ltv").alias("old_avg_ltv"),
        F.avg("new_ltv").alias("new_avg_ltv"),
        F.avg(F.abs(F.col("new_ltv") - F.col("old_ltv"))).alias("mean_abs_change"),
    )
