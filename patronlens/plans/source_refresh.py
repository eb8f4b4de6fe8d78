"""Full refresh for multiple sources in one run, with each source processed independently."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently, materialize
from patronlens.fitting.kmeans import SEED
from patronlens.models import ALL_MODELS, LIFETIME_MODELS
from patronlens.operators import cohorts, sales
from patronlens.operators.customers import customer_measures
from patronlens.operators.forecasts import MASTER_COLUMNS, forecast_summary
from patronlens.operators.joins import lookup_join
from patronlens.operators.segments import CUSTOMERS_PER_SPLIT
from patronlens.operators.validation import with_checks
from patronlens.plans import groups
from patronlens.plans.evaluate import write_group_reports
from patronlens.plans.study import write_tables

SOURCE_KEYS = ("source_id",)
_LTV_METRICS = ("avg_ltv", "median_ltv", "top10_ltv")


def refresh_sources(
    lines: DataFrame, run_id: int, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Train, evaluate and export each source with enough customers, given the valid rows of `deduplicate_records`.

    Writes the models to `output_dir`, along with the report and the four CSV tables partitioned by source. Returns
    one row per source with its customer count, status and, unless the status is too_few_customers, training metrics.
    """
    spark = lines.sparkSession
    stats = materialize(sales.compute_clean_and_delivered_kpis(lines, SOURCE_KEYS))
    has_enough_customers = F.col("clean.unique_customers") >= CUSTOMERS_PER_SPLIT
    eligible_stats = stats.filter(has_enough_customers)
    lines = lookup_join(lines, eligible_stats.select(*SOURCE_KEYS), SOURCE_KEYS, "semi")
    customers = materialize(customer_measures(lines, SOURCE_KEYS))
    models = groups.train_groups(customers, SOURCE_KEYS, output_dir, seed)
    scored_df = materialize(groups.score_groups(customers, models, SOURCE_KEYS))

    def validate_and_write_reports() -> DataFrame:
        validation_df = materialize(
            with_checks(
                _runs(
                    eligible_stats,
                    models,
                    forecast_summary(scored_df, SOURCE_KEYS),
                    run_id,
                )
            )
        )
        write_group_reports(validation_df, SOURCE_KEYS, output_dir)
        return validation_df

    def build_sales_master() -> DataFrame:
        master_df = sales.sales_master(lines, [*SOURCE_KEYS, "has_profit"])
        output_df = master_df.withColumn(
            "total_profit", F.when(F.col("has_profit"), F.col("total_profit"))
        )
        return output_df.drop("has_profit").hint("rebalance", *SOURCE_KEYS)

    def build_cohort_retention() -> DataFrame:
        matrix = cohorts.pivot_cohort_matrix(
            cohorts.cohort_counts(lines, SOURCE_KEYS),
            cohorts.retention_pct(2),
            by=SOURCE_KEYS,
        )
        return matrix.repartition(*SOURCE_KEYS).sortWithinPartitions(
            *SOURCE_KEYS, "cohort_month"
        )

    builders = {
        "customer_master": lambda: scored_df.select(*SOURCE_KEYS, *MASTER_COLUMNS).hint(
            "rebalance", *SOURCE_KEYS
        ),
        "sales_master": build_sales_master,
        "kpi_summary": lambda: sales.unpivot_kpis(
            eligible_stats.select(*SOURCE_KEYS, "clean.*"), SOURCE_KEYS
        ),
        "cohort_retention": build_cohort_retention,
    }
    validation_df, _ = run_concurrently(
        spark,
        validate_and_write_reports,
        lambda: write_tables(spark, builders, output_dir, SOURCE_KEYS),
    )
    status = F.when(has_enough_customers, "trained").otherwise("too_few_customers")
    sources = stats.select(
        *SOURCE_KEYS,
        F.col("clean.unique_customers").alias("customers"),
        status.alias("status"),
    )
    training_metrics = validation_df.select(
        *SOURCE_KEYS, "best_k", "customers_ltv", *_LTV_METRICS, "all_checks_passed"
    )
    return sources.join(training_metrics, "source_id", "left")


def _runs(
    stats: DataFrame, models: groups.GroupModels, ltv_metrics: DataFrame, run_id: int
) -> DataFrame:
    """Return each source's as-delivered KPIs, training metadata and saved parameter count per model."""
    segment_param_counts = models.segments.select(
        *SOURCE_KEYS,
        F.col("k").alias("best_k"),
        (2 * F.size("mean")).alias("scaler"),
        F.size(F.flatten("centroids")).alias("kmeans"),
    )
    lifetime_param_counts = models.lifetime.select(
        *SOURCE_KEYS,
        F.col("repeat_customers").alias("customers_ltv"),
        *(F.array_size(name).alias(name) for name in LIFETIME_MODELS),
    )
    rounded_metrics = ltv_metrics.select(
        *SOURCE_KEYS, *(F.bround(name, 2).alias(name) for name in _LTV_METRICS)
    )
    now = datetime.now(UTC).replace(tzinfo=None).isoformat()
    runs = stats.select(
        *SOURCE_KEYS,
        "delivered.*",
        F.lit(run_id).alias("run_id"),
        F.lit(now).alias("trained_at"),
    )
    for metrics_df in (segment_param_counts, lifetime_param_counts, rounded_metrics):
        runs = runs.join(metrics_df, "source_id", "left")
    return runs.fillna(0, list(ALL_MODELS))
