"""Helpers for NumPy and Arrow code that runs inside Spark tasks."""

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_SLICE_BYTES = 4 * 1024 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkerSingleton:
    """An object built lazily from broadcast `arguments`, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            # Reference cycles may keep objects from earlier jobs alive, and NumPy workloads rarely trigger GC.
            gc.collect()
            pa.default_memory_pool().release_unused()
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `TEXT_SLICE_BYTES`, unless the session already sets a limit.

    Spark's default batch size is 64 MB, and the JVM and the Python worker each hold several copies per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, TEXT_SLICE_BYTES)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query instead of waiting for garbage collection.

    An explicit session setting is left unchanged.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def iter_text_slices(
    batches: Iterable[pa.Array], target_bytes: int = TEXT_SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about `target_bytes` bytes, replacing nulls with empty strings. A text is never split."""
    for texts in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(texts).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.unique(byte_offsets // target_bytes, return_index=True)[
            1
        ].tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(texts)]):
            yield texts[start:end].cast(pa.string()).fill_null("")


def pack_runs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive runs of `values` into a zero-copy Arrow binary array with one element per run."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def unpack_runs(runs: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array without nulls into flat values and run lengths. Inverse of `pack_runs`."""
    offsets = np.frombuffer(
        runs.buffers()[1], np.int32, len(runs) + 1, 4 * runs.offset
    ).astype(np.int64)
    values = np.frombuffer(runs.buffers()[2][offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // values.itemsize


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` into tables of about `target_rows` rows, never splitting a key across tables."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            table = pa.Table.from_batches(buffer)
            keys = table[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield table[:last_group_start]
                buffer = table[last_group_start:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def sum_batch_arrays(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum the fixed-`shape` arrays that `batch_fn` returns for each batch of `df`. Spark merges the per-partition sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
