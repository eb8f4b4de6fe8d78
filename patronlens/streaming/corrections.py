"""Upsert order line corrections into the stored history and sales master.

A correction replaces the entire line with the same row_id. Conflicts are resolved by latest corrected_at, then
highest correction_id, so applying corrections is idempotent and independent of order and batching.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import (
    bounded_tasks,
    run_concurrently,
    dense_shuffles,
    materialize,
)
from patronlens.functions import calendar
from patronlens.operators.cleaning import (
    deduplicate_with_counts,
    is_valid,
    parse_lines,
    filter_valid_lines,
)
from patronlens.operators.joins import lookup_join, estimate_row_bytes
from patronlens.operators.sales import MASTER_KEYS, sales_master
from patronlens.sources.schemas import DIMENSIONS, LINE_TYPES, REQUIRED_COLUMNS
from patronlens.streaming.job import HISTORY_BATCH, to_order_lines
from patronlens.streaming.stores import PartitionedTable, SnapshotTable

_VERSION_COLUMN_TYPES = {"corrected_at": "timestamp_ntz", "correction_id": "bigint"}
_ROWS_PER_RANGE = 16_000_000
_MIN_RANGES = 8
_MASTER_INPUT_COLUMNS = ("row_id", *REQUIRED_COLUMNS, *DIMENSIONS, "profit")
# Partition value for tombstones: corrected lines excluded from the master and stored only to track their version.
_NULL_MONTH_SENTINEL = -1
# Ids sorted by group compress up to roughly this many times better in a shuffle than unsorted ids.
_RUN_COMPRESSION = 3


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Materialize the latest correction per row_id, with its twenty line columns, corrected_at and correction_id."""
    latest = F.max_by(
        F.struct(*LINE_TYPES, *_VERSION_COLUMN_TYPES), F.struct(*_VERSION_COLUMN_TYPES)
    ).alias("line")
    return materialize(corrections_df.groupBy("row_id").agg(latest).select("line.*"))


class CorrectedHistory:
    """Order history with corrections applied, range-partitioned by row_id.

    A batch of corrections rewrites only the affected partitions, which are usually the most recent ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedTable(spark, folder, "id_range")

    def load(self, history: DataFrame) -> None:
        """Write the uncorrected history, unless the table is already initialized."""
        if self.table.batches():
            return
        min_id, max_id, row_count = history.agg(
            F.min("row_id"), F.max("row_id"), F.count("*")
        ).first()
        layout = [
            min_id or 0,
            (max_id or 0) + 1,
            max(_MIN_RANGES, row_count // _ROWS_PER_RANGE),
        ]
        with bounded_tasks(history):
            self._write([], _with_null_version_columns(to_order_lines(history)), layout)

    def upsert(self, corrections_df: DataFrame) -> None:
        """Replace all stored rows for each corrected row_id with its latest correction, or insert it if new."""
        layout = self.table.layout()
        affected_partitions = corrections_df.agg(
            F.collect_set(_row_id_bucket(*layout))
        ).first()[0]
        if not affected_partitions:
            return
        # Include previously applied corrections in the comparison, so a stale correction cannot overwrite them.
        stored_df = self.table.rows(affected_partitions)
        is_corrected = F.isnotnull("correction_id")
        with bounded_tasks(stored_df.unionByName(corrections_df)):
            latest_df = get_latest_corrections(
                corrections_df.unionByName(stored_df.filter(is_corrected))
            )
            unchanged_df = lookup_join(
                stored_df.filter(~is_corrected),
                latest_df.select("row_id"),
                ["row_id"],
                "anti",
            )
            self._write(
                affected_partitions, unchanged_df.unionByName(latest_df), layout
            )

    def rows(self) -> DataFrame:
        """Return the current lines with the corrected_at and correction_id of any applied correction."""
        return self.table.rows()

    def _write(
        self, partitions: list[int], lines_df: DataFrame, layout: list[int]
    ) -> None:
        partitioned_df = lines_df.withColumn("id_range", _row_id_bucket(*layout))
        if layout[-1] > _MIN_RANGES:
            # Rebalance so that tasks do not each write a file to every partition. Very large ones are still split.
            partitioned_df = partitioned_df.hint("rebalance", "id_range")
        self.table.replace(partitions, partitioned_df, layout)


def _with_null_version_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in _VERSION_COLUMN_TYPES.items()
        }
    )


def _row_id_bucket(lower: int, upper: int, num_buckets: int) -> Column:
    """Return the range bucket of row_id. Ids outside the bounds go to an underflow or overflow bucket."""
    return F.coalesce(
        F.width_bucket("row_id", F.lit(float(lower)), F.lit(float(upper)), num_buckets),
        F.lit(0),
    )


class CorrectedSalesMaster:
    """Maintains the sales master for a raw `history` as corrections arrive.

    Distinct counts are not additive, so the underlying clean lines are also stored, partitioned by month and
    sorted by group and row_id. The history is read once, and each merge rewrites only the affected months.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        self.spark = spark
        self.history = to_order_lines(history)
        self.lines = PartitionedTable(spark, f"{folder}/master_lines", "month")
        self.uncorrected = SnapshotTable(spark, f"{folder}/uncorrected_master")
        self.table = SnapshotTable(spark, f"{folder}/sales_master")

    def merge(self, corrections_df: DataFrame) -> DataFrame:
        """Apply corrections and return the master, with sales before any correction in previous_sales."""
        latest_df, _ = run_concurrently(
            self.spark,
            lambda: _to_stored_lines(get_latest_corrections(corrections_df)),
            self._load,
        )
        self._restate(latest_df)
        with dense_shuffles(self.spark, _RUN_COMPRESSION):
            uncorrected_df = self.uncorrected.commit(
                HISTORY_BATCH, lambda: sales_master(self.lines.read([HISTORY_BATCH]))
            )
            return self.table.commit(
                self.lines.batches()[-1], lambda: self._updated(uncorrected_df)
            )

    def _load(self) -> None:
        if not self.lines.batches():
            valid_df = filter_valid_lines(self.history).dropna(subset=list(DIMENSIONS))
            self._write(
                [],
                _with_null_version_columns(
                    deduplicate_with_counts(valid_df, _MASTER_INPUT_COLUMNS).drop(
                        "copies"
                    )
                ),
            )

    def _restate(self, latest_df: DataFrame) -> None:
        """Upsert each correction in `latest_df`, unless the stored line has the same or a newer version."""
        versions_df = latest_df.select(
            "row_id", F.struct(*_VERSION_COLUMN_TYPES).alias("offered")
        )
        min_id, max_id, size_bytes = versions_df.agg(
            F.min("row_id"), F.max("row_id"), F.sum(estimate_row_bytes(versions_df))
        ).first()
        if not size_bytes:
            return
        matched_df = lookup_join(
            self.lines.rows().filter(F.col("row_id").between(min_id, max_id)),
            versions_df,
            ["row_id"],
            size=size_bytes,
        )
        is_newer = F.isnull("correction_id") | (
            F.col("offered") > F.struct(*_VERSION_COLUMN_TYPES)
        )
        match_summary_df = matched_df.groupBy("row_id").agg(
            F.collect_set(_month_partition()).alias("left"),
            F.bool_and(is_newer).alias("wins"),
        )
        upserts_df = materialize(
            latest_df.join(match_summary_df, "row_id", "left").filter(
                "wins IS NOT FALSE"
            )
        )
        affected_month = F.explode(
            F.array_append(F.coalesce("left", F.array()), _month_partition())
        ).alias("month")
        if (
            months := upserts_df.select(affected_month)
            .agg(F.collect_set("month"))
            .first()[0]
        ):
            unchanged_df = lookup_join(
                self.lines.rows(months),
                upserts_df.select("row_id"),
                ["row_id"],
                "anti",
                size_bytes,
            )
            self._write(
                months, unchanged_df.unionByName(upserts_df.drop("left", "wins"))
            )

    def _write(self, months: list[int], lines_df: DataFrame) -> None:
        partitioned_df = lines_df.withColumn("month", _month_partition()).hint(
            "rebalance", "month"
        )
        # Distinct counts shuffle each order and customer with its grouping keys, which compress well only if sorted.
        self.lines.replace(
            months, partitioned_df.sortWithinPartitions("month", *DIMENSIONS, "row_id")
        )

    def _updated(self, uncorrected_df: DataFrame) -> DataFrame:
        """Return the master with changed months re-aggregated, dropping groups that no longer have any lines."""
        last_batch_id = max(self.table.batches(), default=HISTORY_BATCH)
        months = self.lines.changed_after(last_batch_id)
        join_keys = list(MASTER_KEYS)
        stored_df = (
            self.table.latest().drop("previous_sales")
            if last_batch_id
            else uncorrected_df
        )
        unchanged_df = stored_df.filter(
            ~calendar.month_serial(F.make_date("year", "month_num", F.lit(1))).isin(
                months
            )
        )
        master_df = unchanged_df.unionByName(
            sales_master(self.lines.rows(set(months) - {_NULL_MONTH_SENTINEL}))
        )
        previous_sales_df = uncorrected_df.select(
            *join_keys, F.col("total_sales").alias("previous_sales")
        )
        return master_df.join(previous_sales_df, join_keys, "left").select(
            *uncorrected_df.columns, "previous_sales"
        )


def _month_partition() -> Column:
    return F.coalesce(
        calendar.month_serial(F.col("order_date")), F.lit(_NULL_MONTH_SENTINEL)
    )


def _to_stored_lines(corrections_df: DataFrame) -> DataFrame:
    """Convert corrections to the stored line schema, nulling order_date for lines excluded from the master."""
    is_included = is_valid() & F.least(*map(F.isnotnull, DIMENSIONS))
    lines_df = parse_lines(corrections_df).withColumn(
        "order_date", F.when(is_included, F.col("order_date"))
    )
    return lines_df.select(*_MASTER_INPUT_COLUMNS, *_VERSION_COLUMN_TYPES)
