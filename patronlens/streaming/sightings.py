"""Cross-batch deduplication, so that a record counts once no matter how late a duplicate arrives.

A watermark would drop late lines, and streaming state without one would grow unbounded on the executors. State
is therefore kept in a Parquet table of fingerprints. A dedup key can identify a whole line or anything else that
must be counted once, such as a customer within a group, which makes exact distinct counts additive across batches.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patronlens.execution import materialize, scratch_folder
from patronlens.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from patronlens.operators.joins import can_broadcast
from patronlens.sources.schemas import LINE_TYPES
from patronlens.streaming.stores import CompactedLog, PartitionedTable

BATCH = "batch"

_BYTES_PER_FINGERPRINT = 48
_BANDS_PER_E_FOLD = 100
_MOST_RANGES = 6


class DedupKeySpec(NamedTuple):
    """Defines a dedup key that is derived from a line and counted only on its first occurrence.

    identity: the columns that uniquely identify a key of this `kind`.
    kept: the payload columns stored with the key; they must be functionally dependent on the identity.
    locator: a number determined by the identity that spans a narrow range within a batch, such as a line
        number or a day. Used only for data skipping.
    when: the condition a line must meet to produce the key; defaults to all lines.
    """

    kind: str
    identity: Sequence[str]
    kept: Sequence[str]
    locator: Column | int = 0
    when: Column | bool = True


def line_key_spec(*kept: str) -> DedupKeySpec:
    """Return the key spec that deduplicates whole lines on all twenty columns."""
    return DedupKeySpec("line", tuple(LINE_TYPES), kept, F.col("row_id"))


def extract_dedup_keys(lines: DataFrame, kinds: Sequence[DedupKeySpec]) -> DataFrame:
    """Return one row per line and matching spec: kind, locator, fingerprint and payload columns (null if unused)."""
    payload_cols = list(dict.fromkeys(name for spec in kinds for name in spec.kept))

    def build_key_struct(kind: DedupKeySpec) -> Column:
        payload = [
            F.when(F.lit(name in kind.kept), F.col(name)).alias(name)
            for name in payload_cols
        ]
        locator = F.coalesce(F.lit(kind.locator).cast("long"), F.lit(0)).alias(
            "locator"
        )
        label = F.lit(kind.kind).alias("kind")
        condition = F.lit(kind.when).alias("_occurs")
        return F.struct(
            condition,
            label,
            locator,
            *fingerprint(F.lit(kind.kind), *kind.identity),
            *payload
        )

    return (
        lines.select(F.inline(F.array(*map(build_key_struct, kinds))))
        .filter("_occurs")
        .drop("_occurs")
    )


def kind_indicator(kind: str) -> Column:
    """Return a column that is 1 for keys of this kind and 0 otherwise."""
    return (F.col("kind") == kind).cast("long")


def without_known(
    candidates: DataFrame, known: DataFrame, mostly_new: bool = False
) -> DataFrame:
    """Return the distinct `candidates` whose fingerprint is not in `known`. Both need kind and locator columns.

    Only known rows within the candidates' locator ranges are scanned. If the candidates are small enough, their
    fingerprints are broadcast to avoid shuffling the large side. Set `mostly_new` when few duplicates are
    expected: an extra lookup then excludes candidates above the highest known locator from the broadcast.
    """
    candidates = materialize(candidates.distinct())
    # Log-scale bucketing yields at most a few thousand bands, regardless of the locator distribution.
    band = F.floor(F.asinh("locator") * _BANDS_PER_E_FOLD).alias("band")
    bands = (
        candidates.groupBy("kind", band)
        .agg(
            F.min("locator").alias("low"),
            F.max("locator").alias("high"),
            F.count("*").alias("size"),
        )
        .collect()
    )
    join_keys = list(FINGERPRINT_COLUMNS)
    possible_duplicates = candidates
    if mostly_new:
        bands = _clip_bands(bands, known)
        possible_duplicates = candidates.filter(_build_range_filter(bands))
    known_in_range = known.filter(_build_range_filter(bands)).select(join_keys)
    if not can_broadcast(
        candidates, _BYTES_PER_FINGERPRINT * sum(band.size for band in bands)
    ):
        return candidates.join(known_in_range.distinct(), join_keys, "anti")
    duplicates = known_in_range.join(
        F.broadcast(possible_duplicates.select(join_keys)), join_keys, "semi"
    ).distinct()
    return candidates.join(F.broadcast(duplicates), join_keys, "anti")


def _clip_bands(bands: Sequence[Row], known: DataFrame) -> list[Row]:
    """Clip `bands` to an upper bound on the `known` locators of each kind.

    The search starts at the first band of at least average size, so a few late lines do not trigger a history scan.
    """
    upper_bounds, predicate = {}, F.lit(False)
    for kind, group in groupby(sorted(bands), lambda band: band.kind):
        kind_bands = list(group)
        mean_size = sum(band.size for band in kind_bands) // len(kind_bands)
        upper_bounds[kind] = next(
            band.low for band in kind_bands if band.size >= mean_size
        )
        predicate |= (F.col("kind") == kind) & (F.col("locator") > upper_bounds[kind])
    upper_bounds.update(
        known.filter(predicate).groupBy("kind").agg(F.max("locator")).collect()
    )
    overlapping = [band for band in bands if band.low <= upper_bounds[band.kind]]
    return [
        Row(**band.asDict() | {"high": min(band.high, upper_bounds[band.kind])})
        for band in overlapping
    ]


def _build_range_filter(bands: Sequence[Row]) -> Column:
    """Build a predicate that covers all bands with a few locator ranges per kind, skipping the widest gaps.

    With a single range, one very old line in a batch would force a scan of all history since that line.
    """
    ranges = []
    for kind, group in groupby(sorted(bands), lambda band: band.kind):
        kind_bands = list(group)
        gaps = sorted(
            range(1, len(kind_bands)),
            key=lambda i: kind_bands[i].low - kind_bands[i - 1].high,
            reverse=True,
        )
        for start, end in pairwise(
            [0, *sorted(gaps[: _MOST_RANGES - 1]), len(kind_bands)]
        ):
            ranges.append(
                (F.col("kind") == kind)
                & F.col("locator").between(
                    kind_bands[start].low, kind_bands[end - 1].high
                )
            )
    return reduce(operator.or_, ranges, F.lit(False))


class DedupKeyStore(CompactedLog):
    """Stores every dedup key seen so far under the batch in which it first appeared."""

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Sort within partitions so that locator range filters can skip data using Parquet statistics."""
        return rows.sortWithinPartitions("kind", "locator")

    def record(
        self,
        batch: int,
        lines: DataFrame,
        kinds: Sequence[DedupKeySpec],
        note: object = None,
    ) -> DataFrame:
        """Store and return the dedup keys in `lines` that did not appear in an earlier batch."""

        def find_new_keys() -> DataFrame:
            candidates = extract_dedup_keys(lines, kinds)
            known = self.rows(before=batch)
            new_keys = (
                candidates.distinct()
                if known is None
                else without_known(candidates, known)
            )
            return new_keys.select(candidates.columns)

        return self.append(batch, find_new_keys, note)

    def record_each(
        self,
        notes: Mapping[int, object],
        lines: DataFrame,
        kinds: Sequence[DedupKeySpec],
        on_commit: Callable[[int], None],
    ) -> None:
        """Record several subsequent batches with one pass over `lines` and one lookup against the stored keys.

        `notes` maps batch numbers, in order, to their metadata, and the `BATCH` column holds each line's batch
        number. Batches are still committed individually, and `on_commit` is called after each.
        """
        batch_keys = extract_dedup_keys(
            lines, [spec._replace(kept=[*spec.kept, BATCH]) for spec in kinds]
        )
        first_seen = batch_keys.groupBy(batch_keys.drop(BATCH).columns).agg(
            F.min(BATCH).alias(BATCH)
        )
        new_keys = without_known(
            first_seen, self.rows(before=min(notes)), mostly_new=True
        )
        with scratch_folder(self.spark, "sightings") as staging_dir:
            staging_table = PartitionedTable(self.spark, staging_dir, BATCH)
            staging_table.replace([], new_keys.select(first_seen.columns))
            for batch, note in notes.items():
                self.append(batch, partial(staging_table.rows, [batch]), note)
                on_commit(batch)
