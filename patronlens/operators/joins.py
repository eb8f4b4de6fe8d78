"""Skew-resistant joins for data in which a hot key accounts for a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from patronlens.execution import materialize, get_parallelism
from patronlens.functions.fingerprint import quoted_col

BROADCAST_BYTES_CONF_KEY = "spark.patronlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Hash partitioning distributes salts unevenly, so use many salts per task for each hot key.
_SALTS_PER_TASK = 32
_KEY_BUCKETS = 64


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression for an upper estimate of each row's in-memory size in bytes."""
    size = F.lit(16 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(quoted_col(field.name)), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += F.coalesce(
                F.octet_length(quoted_col(field.name).cast("string")) * 3, F.lit(0)
            )
    return size


def measure_bytes(df: DataFrame) -> int:
    """Estimate the size of `df` in bytes from a scan rather than plan statistics; 0 only if it is empty."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def can_broadcast(df: DataFrame, size: int) -> bool:
    return size <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def estimate_key_skew(df: DataFrame, key: str) -> Row:
    """Return the total row count (`rows`) and the approximate row count of the most frequent `key` (`crowd`).

    Only a few hash buckets are counted, so the shuffle is minimal. A hot key raises its bucket's count above the mean.
    """
    bucket_counts = df.groupBy(F.pmod(F.xxhash64(key), _KEY_BUCKETS)).count()
    total, max_count = (
        F.coalesce(agg_fn("count"), F.lit(0)) for agg_fn in (F.sum, F.max)
    )
    return bucket_counts.agg(
        total.alias("rows"), (max_count - total / _KEY_BUCKETS).alias("crowd")
    ).first()


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a large `df` to a `lookup` table with few rows per key, using an inner, left, semi or anti join.

    Unless its `size` in bytes is given, the lookup is measured first, so it should be cheap to scan. Small lookups
    are broadcast; large ones fall back to `salted_join`.
    """
    if can_broadcast(lookup, measure_bytes(lookup) if size is None else size):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, how, keyed_like)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its row count.

    Keys are counted first. If `df` is expensive, pass a cheaper DataFrame with the same hot keys as `keyed_like`.
    """
    join_keys = list(join_keys)
    key_counts = (df if keyed_like is None else keyed_like).groupBy(join_keys).count()
    rows_per_task = key_counts.agg(F.sum("count")).scalar() / get_parallelism(
        df.sparkSession
    )
    # Fewer than four keys per task can exceed 25% of the mean rows per task, which bounds the broadcast size.
    hot_keys = key_counts.withColumn("_shares", F.col("count") / rows_per_task).filter(
        F.col("_shares") > 0.25
    )
    hot_key_salts = F.ceil(F.col("_shares") * _SALTS_PER_TASK).alias("_salts")
    salt_counts = F.broadcast(materialize(hot_keys.select(*join_keys, hot_key_salts)))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salting by input partition ID also distributes duplicate rows and is deterministic across task retries.
    salted = df.join(salt_counts, join_keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(F.spark_partition_id()), num_salts)
    )
    replicated = lookup.join(salt_counts, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group or global aggregates to every row without shuffling a whole group into one partition.

    `df` is scanned once here and again by the caller, so it should be materialized.
    """
    aggregated = df.groupBy(*by).agg(*aggregates)
    if by:
        return lookup_join(df, materialize(aggregated), by)
    # Collect as strings so that timestamps are not affected by the Python process's time zone.
    string_values = aggregated.select(
        [F.col(name).cast("string") for name in aggregated.columns]
    ).first()
    return df.withColumns(
        {
            name: F.lit(string_values[name]).cast(data_type)
            for name, data_type in aggregated.dtypes
        }
    )
