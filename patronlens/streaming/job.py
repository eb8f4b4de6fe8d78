"""Shared base for streaming jobs: state folder, batch ids, and processing-time or available-now triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.errors import InputError
from patronlens.execution import create_local_df
from patronlens.sources.schemas import LINE_TYPES, UNTYPED_VALUES
from patronlens.streaming.stores import BatchFolders

# Batch 0 is reserved for the history; micro-batch ids start at 1.
HISTORY_BATCH = 0
REVIEW_SECONDS = 60


def to_order_lines(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the twenty order line columns, filling missing ones with null, plus any `extra_columns`."""
    if UNTYPED_VALUES in df.columns:
        raise InputError(
            "Stored lines must fit the declared types; `clean` shows in untyped_values those that do not."
        )
    return df.select(
        [
            (
                F.col(name)
                if name in df.columns
                else F.lit(None).cast(data_type).alias(name)
            )
            for name, data_type in LINE_TYPES.items()
        ]
        + list(extra_columns)
    )


class StreamingJob(ABC):
    """Base class for jobs that merge micro-batches into `table`, keeping all state under `folder`.

    On restart, Spark replays the unfinished batch with the same id. Every step of `process` commits under
    that id, so completed steps are skipped and replays are idempotent.
    """

    table: BatchFolders

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        """Process one micro-batch."""

    def prepare(self) -> None:
        """Initialize the job's state, unless an earlier run already did."""

    def review(self) -> None:
        """Refresh the table if its non-streaming dependencies changed. May be called while a batch is running."""

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.latest()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, such as '5 minutes', or with availableNow if omitted."""
        self.prepare()
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.process(batch_id + 1, batch_df)
        ).start()

    def follow(self, stream_df: DataFrame, every: str) -> None:
        """Start the query and call `review` periodically until it terminates."""
        query = self.start(stream_df, every)
        while not query.awaitTermination(REVIEW_SECONDS):
            self.review()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        if not self.table.batches():
            self.process(
                HISTORY_BATCH, create_local_df(self.spark, [], stream_df.schema)
            )
        self.review()
        return self.result()
