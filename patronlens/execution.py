"""Helpers for storing intermediate results, sizing partitions and running independent Spark actions concurrently."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlens.sources.folders import HadoopFolder

SHARED_DIR_CONF = "spark.checkpoint.dir"
ROWS_PER_TASK_CONF = "spark.patronlens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Approximate compressed size of one order line in a Parquet file or a shuffle.
_STORED_ROW_BYTES = 48
# A scan partition of up to this multiple of the target row count uses a few hundred MB; not worth an extra shuffle.
_SKIP_SPLIT_THRESHOLD = 5
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured unless the session is local, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="patronlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_run_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/patronlens/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared directory, so it is computed once and survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(frame.sparkSession))
    return frame.checkpoint()


def write_table(
    frame: DataFrame, base_dir: str, name: str, **options: object
) -> DataFrame:
    """Overwrite the Parquet table `name` under `base_dir` and read it back. Other tables are left untouched."""
    frame.write.options(**options).mode("overwrite").parquet(f"{base_dir}/{name}")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{base_dir}/{name}")


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a new path from `make_run_path` and delete it on exit."""
    scratch = HadoopFolder(spark, make_run_path(spark, name))
    try:
        yield scratch.path
    finally:
        scratch.remove()


@contextmanager
def staged(frame: DataFrame, **options: object) -> Iterator[DataFrame]:
    """Stage a line-level result as a temporary Parquet table, so that each reader scans only the columns it needs."""
    with scratch_folder(frame.sparkSession, "staged") as scratch_dir:
        yield write_table(frame, scratch_dir, "rows", **options)


def with_columns_no_pushdown(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive `columns` so that downstream filters on them do not recompute them.

    Catalyst pushes a predicate below a projection by inlining the expressions it references. It cannot push
    through a generator, so the columns are added with a single-row generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", F.inline(F.array(struct_col)))


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as model coefficients, as a local relation that needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
    )


def estimate_task_count(spark: SparkSession, buffered_rows: int) -> int:
    """Estimate the task count for `buffered_rows`, which counts a row once per hash table or sort that buffers it."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    return max(
        spark.sparkContext.defaultParallelism, -(-buffered_rows // rows_per_task)
    )


@contextmanager
def bounded_tasks(lines: DataFrame) -> Iterator[int]:
    """Temporarily tune partitioning so that task count, rather than task size, scales with `lines`.

    Spark sizes tasks by compressed bytes and never adds shuffle partitions, but a row takes about twenty times
    its stored size in a hash table or a sort. Settings that already give small enough partitions are unchanged;
    the others are restored on exit. `lines` should be cheap to count, such as a Parquet table.

    No setting can split a Parquet row group, so this yields the number of splits that `split_partitions` should
    apply to the scan partitions of `lines`. It is 1 unless a partition is far above the target row count.
    """
    spark = lines.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    target_bytes = rows_per_task * _STORED_ROW_BYTES
    with _temporary_conf(
        spark,
        {
            name: target_bytes
            for name in _PARTITION_SIZE_CONFS
            if target_bytes < _parse_byte_size(spark.conf.get(name))
        },
    ):
        row_counts = (
            lines.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        num_partitions, num_splits = (
            -(-(count or 0) // rows_per_task)
            for count in row_counts.agg(F.sum("count"), F.max("count")).first()
        )
        needs_more_partitions = num_partitions > int(
            spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        )
        with _temporary_conf(
            spark,
            {_SHUFFLE_PARTITIONS_CONF: num_partitions} if needs_more_partitions else {},
        ):
            yield num_splits if num_splits > _SKIP_SPLIT_THRESHOLD else 1


def split_partitions(df: DataFrame, num_splits: int) -> DataFrame:
    """Split each partition of `df` into `num_splits` blocks, which AQE packs into partitions of its target size.

    The shuffle has only `num_splits` partitions and hashes on row content, so oversized tasks neither buffer nor
    sort their rows, and retries are deterministic. Identical rows from different tasks may not be co-located.
    """
    if num_splits == 1:
        return df
    # Use a derived hash: a groupBy would reuse a shuffle on the columns themselves, preventing partition splitting.
    return (
        df.withColumn("_content", F.hash("*"))
        .hint("rebalance", num_splits, "_content")
        .drop("_content")
    )


@contextmanager
def dense_shuffles(spark: SparkSession, factor: int) -> Iterator[None]:
    """Keep rows per task stable for shuffles that compress up to `factor` times better than usual.

    AQE coalesces partitions by compressed size, so its size settings are divided by `factor` and restored on exit.
    """
    with _temporary_conf(
        spark,
        {
            name: max(1, _parse_byte_size(spark.conf.get(name)) // factor)
            for name in _AQE_COALESCE_CONFS
        },
    ):
        yield


@contextmanager
def _temporary_conf(spark: SparkSession, values: Mapping[str, int]) -> Iterator[None]:
    conf = spark.conf
    original_values = {name: conf.get(name, None) for name in values}
    for name, value in values.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as 512, 64MB or 1g, into bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results in order. Exceptions propagate."""
    with ThreadPoolExecutor(max_workers=min(len(actions), 8)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
