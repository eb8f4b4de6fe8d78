"""Incrementally update customer metrics and scores from new order lines without reprocessing the history."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import bounded_tasks, run_concurrently, materialize
from patronlens.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from patronlens.functions.money import money_add, money_sum
from patronlens.models import SEGMENT_MODELS
from patronlens.operators.cleaning import filter_valid_lines
from patronlens.operators.customers import (
    RFM_COLUMNS,
    rfm_from_totals,
    summary_from_totals,
)
from patronlens.operators.forecasts import MASTER_COLUMNS, score_customers
from patronlens.operators.joins import can_broadcast, measure_bytes
from patronlens.sources.model_store import ModelStore
from patronlens.streaming.job import HISTORY_BATCH, StreamingJob, to_order_lines
from patronlens.streaming.sightings import (
    BATCH,
    DedupKeySpec,
    DedupKeyStore,
    kind_indicator,
    line_key_spec,
)
from patronlens.streaming.stores import SnapshotTable

log = logging.getLogger(__name__)


class CustomerTotalsStore:
    """Maintains running `customer_totals`, with `in_history` and `in_feed` flags for each customer.

    Each batch stores only previously unseen records. Totals combine a base snapshot with later batches, which are
    periodically compacted into a new snapshot. Recency and age are derived from stored dates at read time, so they
    advance for every customer as new data arrives.
    """

    BATCHES_PER_FOLD = 8

    def __init__(self, spark: SparkSession, folder: str):
        self.seen = DedupKeyStore(spark, f"{folder}/seen")
        self.base = SnapshotTable(spark, f"{folder}/customer_totals")

    def totals(self) -> DataFrame:
        """Return customer totals across all batches added so far."""
        snapshot_id = max(self.base.batches(), default=-1)
        base_df = self.base.latest()
        recent_df = self.seen.rows(after=snapshot_id)
        if base_df is None:
            return _customer_deltas(recent_df, in_history=True)
        return (
            base_df
            if recent_df is None
            else _upsert(
                base_df, materialize(_customer_deltas(recent_df, in_history=False))
            )
        )

    def add(self, batch_id: int, raw_df: DataFrame, metadata: object = None) -> None:
        """Store the lines, purchase days and orders in `raw_df`, deduplicated against earlier batches."""
        self.seen.record(
            batch_id,
            filter_valid_lines(to_order_lines(raw_df)),
            _dedup_key_specs(),
            metadata,
        )
        self._fold_if_due(batch_id)

    def add_each(
        self,
        batch_metadata: Mapping[int, object],
        raw_df: DataFrame,
        callback: Callable[[int], None],
    ) -> None:
        """Add each batch in `batch_metadata`, calling `callback` after each. `raw_df` has the batch ids in `BATCH`."""

        def on_recorded(batch_id: int) -> None:
            self._fold_if_due(batch_id)
            callback(batch_id)

        if len(batch_metadata) == 1:
            (batch_id,) = batch_metadata
            self.add(batch_id, raw_df, batch_metadata[batch_id])
            callback(batch_id)
        else:
            with bounded_tasks(raw_df):
                self.seen.record_each(
                    batch_metadata,
                    filter_valid_lines(to_order_lines(raw_df, BATCH)),
                    _dedup_key_specs(),
                    on_recorded,
                )

    def _fold_if_due(self, batch_id: int) -> None:
        snapshot_ids = self.base.batches()
        if not snapshot_ids or batch_id - snapshot_ids[-1] >= self.BATCHES_PER_FOLD:
            self.base.commit(self.seen.batches()[-1], self.totals)


def _dedup_key_specs() -> list[DedupKeySpec]:
    purchase_day_key = ("customer_id", "order_date")
    # Order ids are mostly increasing, so their numeric part clusters a batch's orders in a narrow range.
    order_number = F.right(F.regexp_replace("order_id", r"\D", ""), F.lit(18)).try_cast(
        "long"
    )
    return [
        line_key_spec(*purchase_day_key, "sales"),
        DedupKeySpec(
            "day", purchase_day_key, purchase_day_key, F.unix_date("order_date")
        ),
        DedupKeySpec(
            "order",
            ("customer_id", "order_id"),
            ["customer_id"],
            order_number,
            F.isnotnull("order_id"),
        ),
    ]


def _customer_deltas(new_keys_df: DataFrame, in_history: bool) -> DataFrame:
    """Aggregate newly seen lines, purchase days and orders into per-customer deltas."""
    daily_df = new_keys_df.groupBy("customer_id", "order_date").agg(
        money_sum("sales").alias("sales"),
        F.sum(kind_indicator("day")).alias("days"),
        F.sum(kind_indicator("order")).alias("orders"),
    )
    first_day_sales = F.min_by("sales", "order_date")
    return daily_df.groupBy("customer_id").agg(
        F.min("order_date").alias("first_purchase"),
        F.max("order_date").alias("last_purchase"),
        F.sum("days").alias("purchase_days"),
        F.sum("orders").alias("order_count"),
        money_sum("sales").alias("monetary"),
        first_day_sales.alias("first_day_sales"),
        money_sum("sales", without=first_day_sales).alias("repeat_sales"),
        F.lit(in_history).alias("in_history"),
        F.lit(not in_history).alias("in_feed"),
    )


def _upsert(stored_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Merge deltas into the stored totals. Unchanged customers avoid a shuffle if the changed ids can be broadcast."""
    changed_ids_df = deltas_df.select("customer_id")
    if not can_broadcast(changed_ids_df, measure_bytes(changed_ids_df)):
        return _merge_totals(stored_df, deltas_df)
    affected_df, unchanged_df = (
        stored_df.join(F.broadcast(changed_ids_df), "customer_id", how)
        for how in ("semi", "anti")
    )
    return unchanged_df.unionByName(materialize(_merge_totals(affected_df, deltas_df)))


def _merge_totals(stored_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    def column_pair(name: str) -> list[Column]:
        return [F.col(f"stored.{name}"), F.col(f"gained.{name}")]

    def zero_filled_pair(name: str) -> list[Column]:
        return [F.coalesce(column, F.lit(0)) for column in column_pair(name)]

    # A late-arriving line may fall on the first purchase day, or precede it and turn its sales into repeat sales.
    first_purchase = F.least(*column_pair("first_purchase"))
    first_days = list(
        zip(column_pair("first_purchase"), column_pair("first_day_sales"))
    )
    first_day_sales = [
        F.when(day == first_purchase, sales).otherwise(0.0) for day, sales in first_days
    ]
    reclassified_sales = [
        F.when(day > first_purchase, sales).otherwise(0.0) for day, sales in first_days
    ]
    return (
        stored_df.alias("stored")
        .join(deltas_df.alias("gained"), "customer_id", "full")
        .select(
            "customer_id",
            first_purchase.alias("first_purchase"),
            F.greatest(*column_pair("last_purchase")).alias("last_purchase"),
            sum(zero_filled_pair("purchase_days")).alias("purchase_days"),
            sum(zero_filled_pair("order_count")).alias("order_count"),
            money_add(*zero_filled_pair("monetary")).alias("monetary"),
            money_add(*first_day_sales).alias("first_day_sales"),
            money_add(*zero_filled_pair("repeat_sales"), *reclassified_sales).alias(
                "repeat_sales"
            ),
            *(
                F.greatest(*column_pair(name)).alias(name)
                for name in ("in_history", "in_feed")
            ),
        )
    )


def merge_customer_rfm(
    history: DataFrame, feed_df: DataFrame, folder: str
) -> DataFrame:
    """Initialize customer totals from `history`, merge `feed_df` in monthly batches by received_at, and return RFM.

    Each batch is recorded with its month and a checksum, so a rerun skips a month only if its contents exactly
    match an earlier batch. `status` is new, updated or unchanged relative to the history.
    """
    totals_store = CustomerTotalsStore(history.sparkSession, folder)
    _, months = run_concurrently(
        feed_df.sparkSession,
        lambda: totals_store.add(HISTORY_BATCH, history),
        lambda: list(_monthly_batches(feed_df)),
    )
    committed_ids = totals_store.seen.batches()
    committed_metadata = [
        totals_store.seen.note(batch_id) for batch_id in committed_ids
    ]
    if pending := list(
        enumerate(
            (month for month in months if month[0] not in committed_metadata),
            committed_ids[-1] + 1,
        )
    ):
        batch_metadata = {batch_id: metadata for batch_id, (metadata, _) in pending}
        batch_id_expr = F.coalesce(
            *(F.when(is_in_month, batch_id) for batch_id, (_, is_in_month) in pending)
        )
        pending_df = feed_df.withColumn(BATCH, batch_id_expr).filter(F.isnotnull(BATCH))
        totals_store.add_each(
            batch_metadata,
            pending_df,
            lambda batch_id: log.info(
                "Merged the %(rows)d rows received in %(month)s.",
                batch_metadata[batch_id],
            ),
        )

    status = (
        F.when(~F.col("in_history"), "new")
        .when(F.col("in_feed"), "updated")
        .otherwise("unchanged")
    )
    return rfm_from_totals(totals_store.totals()).select(
        "customer_id", *RFM_COLUMNS, status.alias("status")
    )


def _monthly_batches(feed_df: DataFrame) -> Iterator[tuple[dict, Column]]:
    """Yield metadata (month, row count, order-independent checksum) and a filter per received_at month, in order."""
    received_at = F.col("received_at")
    month_start = F.trunc(received_at.cast("date"), "month")
    checksum_expr = F.concat_ws(
        ":", *(F.sum(F.col(name).cast("decimal(38,0)")) for name in FINGERPRINT_COLUMNS)
    )
    hashed_df = feed_df.select(received_at, *fingerprint(*feed_df.columns))
    by_month = hashed_df.groupBy(
        month_start.cast("string"), F.add_months(month_start, 1).cast("string")
    )
    for start, end, row_count, checksum in sorted(
        by_month.agg(F.count("*"), checksum_expr).collect()
    ):
        start_ts, end_ts = (F.lit(day).cast("timestamp_ntz") for day in (start, end))
        metadata = {"month": start[:7], "rows": row_count, "digest": checksum}
        yield metadata, (received_at >= start_ts) & (received_at < end_ts)


class CustomerScoringJob(StreamingJob):
    """Keeps the customer master up to date between training runs, starting from the raw `history`.

    Every batch rescores all customers, because a later as-of date changes their recency and age and may relabel the
    clusters. A new run in `model_store` also triggers rescoring, even if no new lines have arrived.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        model_store: ModelStore,
    ):
        super().__init__(spark, folder)
        self.history = history
        self.store = model_store
        self.ledger = CustomerTotalsStore(spark, folder)
        self.table = SnapshotTable(spark, f"{folder}/customer_master")
        self._writing = threading.RLock()

    def prepare(self) -> None:
        self.store.load().require(*SEGMENT_MODELS)
        self.ledger.add(HISTORY_BATCH, self.history)

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        with self._writing:
            self.ledger.add(batch_id, batch_df)
            self.review()

    def review(self) -> None:
        with self._writing:
            run_id, models = self.store.latest_run()
            lineage = {"batch": self.ledger.seen.batches()[-1], "run_id": run_id}
            versions = self.table.batches()
            if not versions or self.table.note(versions[-1]) != lineage:
                master_df = score_customers(
                    summary_from_totals(self.ledger.totals()), models
                ).select(*MASTER_COLUMNS)
                self.table.commit(
                    max(versions, default=0) + 1, lambda: master_df, lineage
                )
