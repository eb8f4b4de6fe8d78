"""Clean and deduplicate the order feed into an append-only transactions table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently
from patronlens.functions.fingerprint import fingerprint
from patronlens.operators.cleaning import find_invalid_lines, filter_valid_lines
from patronlens.sources.schemas import LINE_TYPES
from patronlens.streaming.job import StreamingJob, to_order_lines
from patronlens.streaming.sightings import without_known
from patronlens.streaming.stores import AppendTable


class CleanLinesJob(StreamingJob):
    """Appends valid lines, deduplicated against the raw `history` and earlier batches, and quarantines invalid rows.

    The stored lines also serve as the deduplication state. Duplicates share a row_id, so only stored lines within
    the batch's row_id range are read and compared.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.history = filter_valid_lines(to_order_lines(history)).select(*LINE_TYPES)
        self.table = AppendTable(spark, f"{folder}/transactions")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        def get_new_lines() -> DataFrame:
            appended_df = self.table.rows(before=batch_id)
            existing_df = (
                self.history
                if appended_df is None
                else self.history.unionByName(appended_df)
            )
            return without_known(
                _with_dedup_keys(filter_valid_lines(to_order_lines(batch_df))),
                _with_dedup_keys(existing_df),
            ).select(*LINE_TYPES)

        run_concurrently(
            self.spark,
            lambda: self.table.commit(batch_id, get_new_lines),
            lambda: self.quarantine.commit(
                batch_id, lambda: find_invalid_lines(batch_df)
            ),
        )

    def result(self) -> DataFrame:
        return self.table.rows()


def _with_dedup_keys(lines_df: DataFrame) -> DataFrame:
    locator = F.col("row_id").alias("locator")
    return lines_df.select(
        "*", F.lit("line").alias("kind"), locator, *fingerprint(*LINE_TYPES)
    )
