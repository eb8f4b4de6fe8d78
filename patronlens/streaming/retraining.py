"""Streaming job that retrains the models when new order lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.plans.refresh import refresh
from patronlens.sources.model_store import ModelStore
from patronlens.streaming.job import StreamingJob, to_order_lines
from patronlens.streaming.stores import AppendTable, SnapshotTable


class RetrainingJob(StreamingJob):
    """Appends each batch to the arrivals table, then runs a full refresh on `history` and all arrivals.

    All files pending at a trigger are processed in one run. The output table holds a single row summarizing the
    last run. It is committed last, so an interrupted run is completed on restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        store: ModelStore,
        output_dir: str,
    ):
        super().__init__(spark, folder)
        self.history = to_order_lines(history)
        self.store = store
        self.output_dir = output_dir
        self.arrivals = AppendTable(spark, f"{folder}/arrivals")
        self.table = SnapshotTable(spark, f"{folder}/last_run")

    def process(self, batch: int, batch_df: DataFrame) -> None:
        if self.table.batches() and batch_df.isEmpty():
            return
        self.arrivals.commit(batch, lambda: to_order_lines(batch_df))
        self.table.commit(batch, self._refresh)

    def _refresh(self) -> DataFrame:
        arrivals = self.arrivals.rows()
        history = self.history.select(
            [F.col(name).cast(data_type) for name, data_type in arrivals.dtypes]
        )
        result = refresh(history.unionByName(arrivals), self.store, self.output_dir)
        return result.report.select(
            result.figures.select("line_count").scalar().alias("clean_lines"),
            F.col("unique_customers").alias("customers"),
            F.col("end_date").alias("data_end"),
            F.col("optimal_k").alias("best_k"),
            F.col("customers_modelled").alias("customers_ltv"),
            *(
                F.col(f"{name}_12m").alias(name)
                for name in ("avg_ltv", "median_ltv", "top10_ltv")
            ),
        )
