"""Incrementally update cohort activity counts from the order feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.operators.cleaning import filter_valid_lines
from patronlens.operators.cohorts import (
    COHORT_KEYS,
    active_months,
    explode_cohort_periods,
    with_cohort_size,
)
from patronlens.operators.joins import lookup_join, estimate_row_bytes
from patronlens.streaming.job import HISTORY_BATCH, StreamingJob
from patronlens.streaming.sales import merge_totals
from patronlens.streaming.stores import CompactedLog, SnapshotTable

_CUSTOMER_BUCKETS = 1024


class ActiveMonths(CompactedLog):
    """Changelog of each customer's active months, with the updated set in `months` and the previous set in `before`.

    Rows are clustered by `bucket`, a hash of customer_id, so a small batch skips most files. Compaction keeps
    one row per customer.
    """

    def arranged(self, df: DataFrame) -> DataFrame:
        return _get_latest_per_customer(df.repartition("bucket")).sortWithinPartitions(
            "bucket"
        )

    def record(self, batch_id: int, valid_df: DataFrame) -> DataFrame:
        """Append and return a row for each customer with a new active month in `valid_df`."""

        def compute_changes() -> DataFrame:
            bucket = F.pmod(F.xxhash64("customer_id"), F.lit(_CUSTOMER_BUCKETS)).alias(
                "bucket"
            )
            incoming_df = active_months(valid_df).select(
                bucket, "customer_id", "months"
            )
            stored_df = self.rows(before=batch_id)
            if stored_df is None:
                return incoming_df.withColumn("before", F.array().cast("array<int>"))
            incoming_df = materialize(incoming_df)
            buckets, size_bytes = incoming_df.agg(
                F.collect_set("bucket"),
                F.sum(estimate_row_bytes(incoming_df.select("customer_id"))),
            ).first()
            pruned_df = stored_df.filter(
                f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
            previous_df = _get_latest_per_customer(
                lookup_join(
                    pruned_df,
                    incoming_df.select("customer_id"),
                    ["customer_id"],
                    "semi",
                    size_bytes or 0,
                )
            )
            joined_df = incoming_df.join(
                previous_df.select("customer_id", F.col("months").alias("before")),
                "customer_id",
                "left",
            )
            old_months = F.coalesce("before", F.array())
            merged_df = joined_df.withColumns(
                {"months": F.array_union(old_months, "months"), "before": old_months}
            )
            return merged_df.filter(F.size("months") > F.size("before"))

        return self.append(batch_id, compute_changes)


class CohortCounts(StreamingJob):
    """Maintains `cohort_counts` over the raw `history` and the feed combined.

    A customer with a new active month is retracted from their previous cohort periods and added to their current
    ones. This also handles a late-arriving first purchase, which moves all their activity to an earlier cohort.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.history = history
        self.months = ActiveMonths(spark, f"{folder}/active_months")
        self.table = SnapshotTable(spark, f"{folder}/cohort_counts")

    def prepare(self) -> None:
        if not self.table.batches():
            self.process(HISTORY_BATCH, self.history)

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        changes_df = self.months.record(batch_id, filter_valid_lines(batch_df))

        def build_snapshot() -> DataFrame:
            counts_df = merge_totals(
                self.table.latest(before=batch_id),
                _compute_cohort_deltas(changes_df),
                COHORT_KEYS,
            )
            return with_cohort_size(counts_df.filter(F.col("active_customers") > 0))

        self.table.commit(batch_id, build_snapshot)


def _get_latest_per_customer(df: DataFrame) -> DataFrame:
    """Return each customer's latest row, which is the one with the most active months."""
    latest = F.max_by(F.struct("months", "before"), F.size("months")).alias("newest")
    return (
        df.groupBy("bucket", "customer_id")
        .agg(latest)
        .select("bucket", "customer_id", "newest.*")
    )


def _compute_cohort_deltas(changes_df: DataFrame) -> DataFrame:
    """Emit -1 for each of a customer's previous cohort periods and +1 for each current one."""

    def build_delta(months_col: str, sign: int) -> Column:
        return F.struct(
            F.col(months_col).alias("months"),
            F.lit(sign).cast("long").alias("active_customers"),
        )

    deltas_df = changes_df.select(
        F.inline(F.array(build_delta("before", -1), build_delta("months", 1)))
    )
    return explode_cohort_periods(deltas_df).select(*COHORT_KEYS, "active_customers")
