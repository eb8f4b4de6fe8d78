"""Streaming jobs that ingest uploaded files from a table or a watched folder."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.execution import run_concurrently, materialize, staged
from patronlens.operators.cleaning import is_valid
from patronlens.operators.joins import lookup_join
from patronlens.operators.sales import headline_figures
from patronlens.operators.uploads import deduplicate_records, validate_uploads
from patronlens.plans.source_refresh import SOURCE_KEYS, refresh_sources
from patronlens.sources.uploads import (
    FILE_COLUMNS,
    list_upload_folder,
    read_upload_folder,
    parse_upload_records,
)
from patronlens.streaming.job import HISTORY_BATCH, StreamingJob
from patronlens.streaming.stores import AppendTable, CompactedLog, SnapshotTable


class UploadJob(StreamingJob):
    """Maintains one row per source for its latest accepted file, and quarantines rejected files.

    Files are ordered by uploaded_at and then file_id, so a late-arriving older file never replaces a newer one.
    Use a state folder with either a table or a watched folder, not both.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = SnapshotTable(spark, f"{folder}/source_figures")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self.picked_up = CompactedLog(spark, f"{folder}/picked_up")

    @abstractmethod
    def describe(self, batch: int, lines: DataFrame) -> DataFrame:
        """Compute the job-specific columns per source_id from the valid lines of each updated source's latest file."""

    def process(self, batch: int, batch_df: DataFrame) -> None:
        with staged(deduplicate_records(parse_upload_records(batch_df))) as records:
            files = materialize(validate_uploads(records))
            is_accepted = F.col("status") == "accepted"
            run_concurrently(
                self.spark,
                lambda: self.quarantine.commit(
                    batch, lambda: files.filter(~is_accepted)
                ),
                lambda: self.table.commit(
                    batch,
                    lambda: self._replaced(batch, files.filter(is_accepted), records),
                ),
            )

    def catch_up_folder(self, path: str) -> DataFrame:
        """Process each new or overwritten CSV file under `path` exactly once, and return the result.

        Spark's file source ignores files overwritten under the same name, so the job tracks ingested files itself.
        """
        batch = max(self.picked_up.batches(), default=HISTORY_BATCH)
        if batch and not (
            batch in self.table.batches() and batch in self.quarantine.batches()
        ):
            self.process(
                batch,
                read_upload_folder(self.spark, path, self.picked_up.read([batch])),
            )
        files = list_upload_folder(self.spark, path)
        seen_files = self.picked_up.rows()
        new_files = materialize(
            files if seen_files is None else files.join(seen_files, "file_id", "anti")
        )
        if seen_files is None or not new_files.isEmpty():
            self.process(
                batch + 1,
                read_upload_folder(
                    self.spark,
                    path,
                    self.picked_up.append(batch + 1, lambda: new_files),
                ),
            )
        return self.result()

    def watch_folder(self, path: str, interval: str) -> StreamingQuery:
        """Call `catch_up_folder` at an `interval` such as '5 minutes'. The rate stream serves only as a trigger."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.option(
            "checkpointLocation", f"{self.folder}/ticks"
        ).trigger(processingTime=interval)
        return writer.foreachBatch(lambda *_: self.catch_up_folder(path)).start()

    def _replaced(
        self, batch: int, accepted_files: DataFrame, records: DataFrame
    ) -> DataFrame:
        existing = self.table.latest(before=batch)
        version = F.struct("uploaded_at", "file_id")
        dropped_count = (F.col("records") - F.col("clean_lines")).alias(
            "dropped_records"
        )
        latest_file = F.max_by(
            F.struct(*FILE_COLUMNS, "clean_lines", dropped_count), version
        ).alias("newest")
        updates = (
            accepted_files.groupBy(*SOURCE_KEYS).agg(latest_file).select("newest.*")
        )
        if existing is not None:
            updates = updates.join(
                existing.select(*SOURCE_KEYS, version.alias("current")),
                "source_id",
                "left",
            )
            updates = updates.filter(
                F.isnull("current") | (version > F.col("current"))
            ).drop("current")
        updates = materialize(updates)
        lines = lookup_join(
            records.filter(is_valid()), updates.select("file_id"), ["file_id"], "semi"
        )
        upserts = updates.join(self.describe(batch, lines), "source_id")
        return (
            upserts
            if existing is None
            else existing.join(updates, "source_id", "anti").unionByName(upserts)
        )


class UploadRefreshJob(UploadJob):
    """Maintains the headline metrics for each source's latest accepted file."""

    def describe(self, batch: int, lines: DataFrame) -> DataFrame:
        return headline_figures(lines, SOURCE_KEYS).drop(
            "line_count", "start_date", "end_date"
        )


class SourceRetrainingJob(UploadJob):
    """Runs a full refresh for a source whenever its latest accepted file changes, using only that file.

    Sources in the same batch share a folder under `output_dir`. Each source's `outputs` column points to the folder
    with its models, report and tables, so they are replaced atomically and never mixed with stale outputs.
    """

    def __init__(self, spark: SparkSession, folder: str, output_dir: str):
        super().__init__(spark, folder)
        self.output_dir = output_dir

    def describe(self, batch: int, lines: DataFrame) -> DataFrame:
        run_dir = f"{self.output_dir}/run-{batch:08d}"
        sources = refresh_sources(lines, batch, run_dir)
        return sources.withColumn(
            "outputs", F.when(F.col("status") == "trained", run_dir)
        )
