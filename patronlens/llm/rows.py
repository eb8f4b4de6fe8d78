"""Helpers for preserving input columns through an operator and for distributed row numbering."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize, create_local_df
from patronlens.llm.tasks import lengths_to_offsets


def wrap_rows(df: DataFrame, *columns: Column, **named_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add the given working columns, avoiding name collisions."""
    aliased_columns = [column.alias(name) for name, column in named_columns.items()]
    return df.select(F.struct("*").alias("row"), *columns, *aliased_columns)


def unwrap_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Restore the columns nested by `wrap_rows` and append `extra_columns`, replacing any with the same name."""
    replaced_names = {name.lower() for name in extra_columns}
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *extra_columns
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add `output_col`, the sum of `weight` over all preceding rows in `order_by` order, and also return the grand total.

    Prefix sums are computed within each range partition, then offset by the totals of the preceding partitions.
    Sampling the range boundaries scans `df` an extra time, so it should be materialized.
    """

    @F.arrow_udf("long")
    def prefix_sum_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for weights in batches:
            prefix_sums = running_total + lengths_to_offsets(weights.to_numpy())
            running_total = prefix_sums[-1]
            yield pa.array(prefix_sums[:-1])

    # Break ties on the input partition ID so that a skewed sort key can span several range partitions.
    weighted_df = df.withColumns(
        {"_weight": weight.cast("long"), "_source": F.spark_partition_id()}
    )
    sorted_df = weighted_df.repartitionByRange(
        *order_by, "_source"
    ).sortWithinPartitions(*order_by)
    local_prefix_sum = prefix_sum_udf.asNondeterministic()("_weight")
    local_sums_df = materialize(
        sorted_df.withColumns(
            {output_col: local_prefix_sum, "_range": F.spark_partition_id()}
        )
    )
    partition_totals = sorted(
        local_sums_df.groupBy("_range").agg(F.sum("_weight")).collect()
    )
    offsets = [0, *accumulate(total for _, total in partition_totals)]
    offset_rows = [
        {"_range": partition_id, "_shift": offset}
        for (partition_id, _), offset in zip(partition_totals, offsets)
    ]
    # Safe to broadcast: one row per shuffle partition.
    joined_df = local_sums_df.join(
        F.broadcast(
            create_local_df(df.sparkSession, offset_rows, "_range int, _shift long")
        ),
        "_range",
    )
    return (
        joined_df.select(
            *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
        ),
        offsets[-1],
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row number in `order_by` order, and also return the row count."""
    return with_exclusive_prefix_sum(df, order_by, F.lit(1), output_col)
