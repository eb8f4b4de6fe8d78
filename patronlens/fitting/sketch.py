"""A fixed-size, mergeable sketch of any number of three-dimensional points, built like a Spark aggregate.

Points are binned into grid cells, each storing a count, mean and scatter. The sketch uses the finest grid
with at most `limit` occupied cells, so it adapts to both tight clusters and outliers, and it is
lossless for up to `limit` distinct points. No sampling is used. Each task sketches its own rows,
and only the partial sketches are shuffled and merged; the result does not depend on the partitioning.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlens.execution import get_parallelism

ROWS_PER_CHUNK = 500_000
MOST_SKETCHES_PER_MERGE = 256

_AXES = ("_axis_0", "_axis_1", "_axis_2")
_CELL_SCHEMA = "_code long, _dropped_bits long, _weight double, _scatter double"


class GridSketch(NamedTuple):
    """Per-cell centroid, point count and scatter (sum of squared distances to the centroid)."""

    means: np.ndarray
    weights: np.ndarray
    scatter: np.ndarray


def apply_to_sketches(
    rows: DataFrame,
    by: Sequence[str],
    part: Column,
    coordinates: Sequence[Column],
    limit: int,
    func: Callable[[dict[int, GridSketch]], list[dict]],
    schema: str,
) -> DataFrame:
    """Build a sketch per `by` group and integer `part`, then apply `func` to each group's sketches on an executor.

    The result contains the `by` columns and the rows returned by `func`, which must match `schema`.
    """
    keys = list(by) or ["_everyone"]
    axes = [value.cast("double").alias(name) for value, name in zip(coordinates, _AXES)]
    points_df = rows.withColumn("_everyone", F.lit(True)).select(
        *keys, part.alias("_part"), *axes
    )
    cell_schema = StructType([*points_df.schema, *StructType.fromDDL(_CELL_SCHEMA)])
    result_schema = StructType(
        [*points_df.select(keys).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    result_arrow_schema = to_arrow_schema(result_schema)
    sketch_keys = [*keys, "_part"]

    def sketch_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_sketches(map(_quantize_points, batches))

    def merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _compact_batches(batches, sketch_keys, limit):
            yield from cells.to_batches()

    def apply_to_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells = pa.concat_tables(_compact_batches(batches, sketch_keys, limit))
        sketches = {
            part_id: _unpack_sketch(
                _coarsen_sketch(cells.filter(pc.equal(cells["_part"], part_id)), limit)
            )
            for part_id in sorted(pc.unique(cells["_part"]).to_pylist())
        }
        key_values = {name: value.as_py() for name, value in zip(keys, key)}
        yield pa.RecordBatch.from_pylist(
            [key_values | row for row in func(sketches)], result_arrow_schema
        )

    num_partitions = get_parallelism(rows.sparkSession)
    sketches_df = points_df.mapInArrow(sketch_points, cell_schema)
    if num_partitions > MOST_SKETCHES_PER_MERGE:
        salt = F.spark_partition_id() % math.isqrt(num_partitions)
        sketches_df = sketches_df.repartition(num_partitions, *keys, salt).mapInArrow(
            merge_sketches, cell_schema
        )
    # Sketches are small, so without an explicit partition count Spark would coalesce all groups into one task.
    partitioned_df = sketches_df.repartition(num_partitions if by else 1, *keys)
    return (
        partitioned_df.groupBy(keys)
        .applyInArrow(apply_to_group, result_schema)
        .drop("_everyone")
    )


def _quantize_points(points: pa.RecordBatch) -> pa.RecordBatch:
    """Convert each point to a cell at the finest grid resolution.

    The cell's Morton (Z-order) code interleaves 21 bits per axis, so dropping its last bit merges two adjacent cells.
    The arctangent transform is nearly linear within 8 of the origin and compresses all other values into the grid.
    """
    codes = np.zeros(points.num_rows, dtype=np.int64)
    interleave_table = sum(
        ((np.arange(128) >> bit) & 1) << (3 * bit) for bit in range(7)
    )
    for axis, name in enumerate(_AXES):
        bin_idx = (
            (np.arctan(points[name].to_numpy() / 8) / np.pi + 0.5) * (2**21 - 1)
        ).astype(np.int64)
        for bit in (0, 7, 14):
            codes |= interleave_table[(bin_idx >> bit) & 127] << (3 * bit + axis)
    cell_columns = {
        "_code": codes,
        "_dropped_bits": np.zeros_like(codes),
        "_weight": np.ones(len(codes)),
        "_scatter": np.zeros(len(codes)),
    }
    for name, values in cell_columns.items():
        points = points.append_column(name, pa.array(values))
    return points


def _compact_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], limit: int
) -> Iterator[pa.Table]:
    """Compact a stream of cells in chunks, flushing the buffer when many small groups fill it."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= ROWS_PER_CHUNK:
            cells = _coarsen_oversized_sketches(
                pa.Table.from_batches(buffer), keys, limit
            )
            if cells.num_rows > ROWS_PER_CHUNK // 2:
                yield cells
                buffer, num_rows = [], 0
            else:
                buffer = cells.to_batches()
                num_rows = cells.num_rows
    if num_rows:
        yield _coarsen_oversized_sketches(pa.Table.from_batches(buffer), keys, limit)


def _coarsen_oversized_sketches(
    cells: pa.Table, keys: list[str], limit: int
) -> pa.Table:
    """Coarsen each sketch in `cells` that has more than `limit` rows."""
    if cells.num_rows <= limit:
        return cells
    indexed = cells.select(keys).append_column(
        "row", pa.array(np.arange(cells.num_rows))
    )
    group_indices = indexed.group_by(keys, use_threads=False).aggregate(
        [("row", "list")]
    )["row_list"]
    is_oversized = pc.greater(pc.list_value_length(group_indices), limit)
    within_limit = cells.take(
        pc.list_flatten(group_indices.filter(pc.invert(is_oversized)))
    )
    coarsened = [
        _coarsen_sketch(cells.take(indices.values), limit)
        for indices in group_indices.filter(is_oversized)
    ]
    return pa.concat_tables([within_limit, *coarsened])


def _coarsen_sketch(sketch: pa.Table, limit: int) -> pa.Table:
    """Merge a sketch's cells at the finest resolution that leaves at most `limit` cells, sorted by Morton code."""
    sketch = sketch.sort_by("_code")
    codes = sketch["_code"].to_numpy()
    adjacent_xor = codes[1:] ^ codes[:-1]
    dropped_bits = pc.max(sketch["_dropped_bits"]).as_py()
    if len(adjacent_xor) >= limit:
        dropped_bits = max(
            dropped_bits, int(np.partition(adjacent_xor, -limit)[-limit]).bit_length()
        )
    is_cell_start = np.concatenate([[True], (adjacent_xor >> dropped_bits) != 0])
    starts = np.flatnonzero(is_cell_start)
    cell_ids = np.cumsum(is_cell_start) - 1

    source = _unpack_sketch(sketch)
    weights = np.add.reduceat(source.weights, starts)
    offsets = (source.means - source.means[starts][cell_ids]) * source.weights[:, None]
    means = source.means[starts] + np.add.reduceat(offsets, starts) / weights[:, None]
    scatter = np.add.reduceat(
        source.scatter
        + source.weights * ((source.means - means[cell_ids]) ** 2).sum(axis=1),
        starts,
    )

    merged = sketch.take(starts)
    updates = {
        "_dropped_bits": np.full(len(starts), dropped_bits),
        "_weight": weights,
        "_scatter": scatter,
    }
    updates |= dict(zip(_AXES, means.T))
    return pa.table(
        [updates.get(name, merged[name]) for name in merged.column_names],
        schema=merged.schema,
    )


def _unpack_sketch(sketch: pa.Table) -> GridSketch:
    means = np.column_stack([sketch[name].to_numpy() for name in _AXES])
    return GridSketch(
        means, sketch["_weight"].to_numpy(), sketch["_scatter"].to_numpy()
    )
