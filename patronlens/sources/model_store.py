"""Model persistence backed by two append-only tables: model parameters and training runs.

Readers load all models from a single run, so a skipped fit never falls back to an older model. Earlier runs
remain available for comparison. Training a single stage copies the other models into the new run.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import create_local_df
from patronlens.models import Models, Scaler
from patronlens.sources.folders import HadoopFolder
from patronlens.sources.schemas import SCHEMAS
from patronlens.sources.tables import read_table, table_path


class ModelStore:
    """Manages the model_params and training_runs tables in one folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def params(self) -> DataFrame:
        return self._read("model_params")

    def runs(self) -> DataFrame:
        return self._read("training_runs")

    def load(self) -> Models:
        """Load the models of the latest run in the parameter table. An empty store yields an empty `Models`."""
        return self.latest_run()[1]

    def latest_run(self) -> tuple[int | None, Models]:
        """Return the id and models of the latest run."""
        run_id, param_rows = self._numbers_per_run().orderBy(
            F.desc("run_id")
        ).first() or (None, [])
        return run_id, Models.from_rows(param_rows)

    def load_previous(self) -> Models | None:
        """Load the most recent run before the latest that has both a scaler and a k-means model, if any."""
        latest_id = self.params().agg(F.max("run_id")).scalar()
        can_segment = F.array_contains("numbers.model", "scaler") & F.array_contains(
            "numbers.model", "kmeans"
        )
        earlier_runs_df = self._numbers_per_run().filter(
            (F.col("run_id") < latest_id) & can_segment
        )
        previous_run = earlier_runs_df.orderBy(F.desc("run_id")).first()
        return Models.from_rows(previous_run.numbers) if previous_run else None

    def all_runs(self) -> list[tuple[int, date, Models]]:
        """Return the id, training date and models of every full training run, oldest first."""
        run_dates_df = self.runs().select("run_id", F.col("trained_at").cast("date"))
        runs = sorted(
            run_dates_df.join(self._numbers_per_run(), "run_id", "left").collect(),
            key=lambda run: run.run_id,
        )
        return [
            (run_id, run_date, Models.from_rows(param_rows or []))
            for run_id, run_date, param_rows in runs
        ]

    def save(self, models: Models, metadata: Mapping | None = None) -> int:
        """Save `models` as a new run and return its id. Full training runs also pass a `metadata` row."""
        id_dfs = [
            self._read(table).select("run_id")
            for table in ("model_params", "training_runs")
            if self._has(table)
        ]
        latest_id = (
            reduce(DataFrame.union, id_dfs).agg(F.max("run_id")).first()[0]
            if id_dfs
            else None
        )
        run_id = (latest_id or 0) + 1
        # Always write a timestamp row, so that even a run with no fitted models supersedes earlier runs.
        timestamp_row = {
            "model": "run",
            "param": "saved_at",
            "idx": 0,
            "value": time.time(),
        }
        self._append(
            "model_params",
            [{"run_id": run_id, **row} for row in (timestamp_row, *models.to_rows())],
        )
        if metadata is not None:
            self._append("training_runs", [{"run_id": run_id, **metadata}])
        return run_id

    def save_stage(self, models: Models, model_names: Sequence[str]) -> int:
        """Save a new run that takes `model_names` from `models`, even if None, and the rest from the latest run."""
        if ("scaler" in model_names) != ("kmeans" in model_names):
            raise ValueError(
                "Centroids only fit their own scaler, so the two are replaced together."
            )
        latest_models = self.load() if self._has("model_params") else Models()
        return self.save(
            replace(
                latest_models, **{name: getattr(models, name) for name in model_names}
            )
        )

    def save_scaler(self, scaler: Scaler) -> None:
        """Save a standalone scaler in a separate store, so it is never paired with another scaler's centroids."""
        self._lone_scalers().save(Models(scaler=scaler))

    def load_scaler(self) -> Scaler:
        """Load the scaler most recently saved by `save_scaler`."""
        return self._lone_scalers().load().require("scaler").scaler

    def _lone_scalers(self) -> "ModelStore":
        return ModelStore(self.spark, f"{self.folder}/feature_scalers")

    def _numbers_per_run(self) -> DataFrame:
        param_struct = F.struct("model", "param", "idx", "value")
        # A run has only a few dozen parameters, so coalesce to one partition to avoid a shuffle.
        return (
            self.params()
            .coalesce(1)
            .groupBy("run_id")
            .agg(F.collect_list(param_struct).alias("numbers"))
        )

    def _has(self, table: str) -> bool:
        return HadoopFolder(self.spark, table_path(self.folder, table)).exists()

    def _read(self, table: str) -> DataFrame:
        if self._has(table):
            return read_table(self.spark, self.folder, table)
        return create_local_df(self.spark, [], SCHEMAS[table])

    def _append(self, table: str, rows: list[dict]) -> None:
        # Write a single file so that the append is atomic.
        single_partition_df = create_local_df(
            self.spark, rows, SCHEMAS[table]
        ).coalesce(1)
        single_partition_df.write.mode("append").parquet(table_path(self.folder, table))
