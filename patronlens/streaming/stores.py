"""Crash-safe Parquet tables with atomic, idempotent batch commits.

Each batch is written to its own folder, which becomes visible only once it contains a commit marker. Committed
data is immutable, so readers never see a partial batch and a replayed batch is skipped.
"""

import json
import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronlens.sources.folders import HadoopFolder

log = logging.getLogger(__name__)

_METADATA_FILE = "_batch.json"
_COMMIT_MARKER = "_committed"


class BatchFolders:
    """Manages the numbered batch folders under a path. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = HadoopFolder(spark, path)
        self._known: set[int] = set()

    def folder(self, batch: int) -> HadoopFolder:
        return self.root / f"batch-{batch:08d}"

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order.

        Uses one directory listing. Commits are never rolled back, so markers already found are not checked again.
        """
        listed = sorted(
            int(name.removeprefix("batch-"))
            for name in self.root.find("batch-" + "[0-9]" * 8)
        )
        committed = [
            batch
            for batch in listed
            if batch in self._known or (self.folder(batch) / _COMMIT_MARKER).exists()
        ]
        self._known = set(committed)
        return committed

    def note(self, batch: int) -> object:
        """Return the custom metadata that the writer attached to a committed batch."""
        return self._description(batch)["note"]

    def schema(self, batch: int) -> StructType:
        return StructType.fromJson(self._description(batch)["schema"])

    def read(self, batches: Sequence[int]) -> DataFrame | None:
        if not batches:
            return None
        return self.spark.read.schema(self.schema(batches[-1])).parquet(
            *(self.folder(n).path for n in batches)
        )

    def commit(
        self,
        batch: int,
        build_df: Callable[[], DataFrame],
        note: object = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write the result of `build_df` as `batch` unless it is already committed, and return the stored rows.

        `note` is custom commit metadata. If callable, it is evaluated after the rows are written.
        """
        folder = self.folder(batch)
        if not (folder / _COMMIT_MARKER).exists():
            rows = build_df()
            rows.write.mode("overwrite").partitionBy(*partition_by).parquet(folder.path)
            schema = rows.drop(*partition_by).schema.jsonValue()
            folder.write_text(
                _METADATA_FILE,
                json.dumps(
                    {"schema": schema, "note": note() if callable(note) else note}
                ),
            )
            folder.write_text(_COMMIT_MARKER, "")
            self._committed(folder)
        return self.read([batch])

    def _committed(self, folder: HadoopFolder) -> None:
        """Post-commit hook, called for each batch written by this instance."""

    def _description(self, batch: int) -> dict:
        return json.loads(self.folder(batch).read_text(_METADATA_FILE))


class AppendTable(BatchFolders):
    """An append-only table in which each batch adds rows."""

    def rows(self, after: int = -1, before: int | None = None) -> DataFrame | None:
        """Read all batches, or those between `after` and `before` (exclusive). Return None if no batch matches."""
        return self.read(
            [n for n in self.batches() if n > after and (before is None or n < before)]
        )


class CompactedLog(AppendTable):
    """An append-only table that speeds up per-batch lookups with compacted copies of every 8, 64, ... batches.

    Reading n batches opens O(log n) folders. Batch 0, the historical load, is never compacted.
    """

    FAN_IN = 8

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._merged = BatchFolders(spark, f"{path}/merged")

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Hook for subclasses to optimize the layout of `rows` for lookups before writing."""
        return rows

    def append(
        self, batch: int, build_df: Callable[[], DataFrame], note: object = None
    ) -> DataFrame:
        """Commit a batch, run compaction if it is due, and return only that batch's rows."""
        rows = self.commit(batch, lambda: self.arranged(build_df()), note)
        if (span := self._span(batch)) > 1:
            self._merged.commit(
                batch, lambda: self.arranged(self.rows(batch - span, batch + 1))
            )
        return rows

    def rows(self, after: int = -1, before: int | None = None) -> DataFrame | None:
        remaining = [
            n for n in self.batches() if n > after and (before is None or n < before)
        ]
        if not remaining:
            return None
        compacted = self._merged.batches()
        schema = self.schema(remaining[-1])
        paths = []
        while remaining:
            last = remaining[-1]
            span = (
                self._span(last)
                if last in compacted and last - self._span(last) >= after
                else 1
            )
            paths.append((self._merged if span > 1 else self).folder(last).path)
            remaining = [n for n in remaining if n <= last - span]
        return self.spark.read.schema(schema).parquet(*paths)

    def _span(self, batch: int) -> int:
        """Return the number of batches in the largest compaction range that ends at `batch`."""
        return (
            self.FAN_IN * self._span(batch // self.FAN_IN)
            if batch and not batch % self.FAN_IN
            else 1
        )


class PartitionedTable(BatchFolders):
    """A table partitioned by an integer column, in which each batch rewrites only the partitions it changes.

    Each commit's metadata includes a manifest of all partitions, so readers need only the latest one.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        super().__init__(spark, path)
        self.part = partition_col

    def changed_after(self, batch: int) -> list[int]:
        """Return the partitions that were overwritten or emptied after `batch`."""
        return [
            partition
            for partition, commit_batch, _ in self._newest_note()["parts"]
            if commit_batch > batch
        ]

    def layout(self) -> object:
        """Return the partitioning scheme recorded by the writer."""
        return self._newest_note()["layout"]

    def rows(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default), without the partition column."""
        paths = [
            f"{self.folder(commit_batch).path}/{self.part}={partition}"
            for partition, commit_batch, has_rows in self._newest_note()["parts"]
            if has_rows and (parts is None or partition in parts)
        ]
        return self.spark.read.schema(self.schema(0)).parquet(*paths)

    def replace(
        self, parts: Collection[int], rows: DataFrame, layout: object = None
    ) -> None:
        """Commit `rows`, overwriting the partitions in `parts` and any other partitions present in `rows`."""
        batch = len(self.batches())
        previous_manifest = self._newest_note()["parts"]

        def build_manifest() -> dict:
            non_empty = {
                int(name.split("=")[1])
                for name in self.folder(batch).find(f"{self.part}=*")
            }
            overwritten = non_empty.union(parts)
            unchanged = [
                entry for entry in previous_manifest if entry[0] not in overwritten
            ]
            return {
                "layout": layout,
                "parts": unchanged
                + [[p, batch, p in non_empty] for p in sorted(overwritten)],
            }

        self.commit(batch, lambda: rows, build_manifest, partition_by=[self.part])

    def _newest_note(self) -> dict:
        batches = self.batches()
        return self.note(batches[-1]) if batches else {"layout": None, "parts": []}


class SnapshotTable(BatchFolders):
    """A table in which each batch writes a full snapshot.

    A job expires only the old snapshots that it wrote itself. Snapshots from earlier runs are never deleted, but
    a message is logged when they are `superseded`.
    """

    KEPT_VERSIONS = 3

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own_versions: list[HadoopFolder] = []

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Read the latest snapshot, optionally the latest before a given batch. Return None if there is none."""
        return self.read(
            [n for n in self.batches() if before is None or n < before][-1:]
        )

    def superseded(self) -> list[str]:
        """Return the paths of snapshots beyond the retention limit, which no job or reader still needs."""
        return [
            self.folder(batch).path for batch in self.batches()[: -self.KEPT_VERSIONS]
        ]

    def _committed(self, folder: HadoopFolder) -> None:
        self._own_versions.append(folder)
        if len(self._own_versions) > self.KEPT_VERSIONS:
            self._own_versions.pop(0).remove()
        elif stale_paths := self.superseded():
            log.info(
                "%d old versions, up to %s, may be expired.",
                len(stale_paths),
                stale_paths[-1],
            )
