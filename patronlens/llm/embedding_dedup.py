"""Exact near-duplicate detection for embeddings, using tiled comparisons pruned along the principal axes.

After rotating onto those axes, the leading dimensions account for most of the cosine similarity, and the rest
contribute at most the product of the two vectors' residual norms. This bound prunes most pairs after a quarter of
the dimensions. Vectors far apart along the first axis are never assigned to the same tile.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize, get_parallelism
from patronlens.functions.fingerprint import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    quoted_col,
)
from patronlens.llm.components import min_per_component, union_components
from patronlens.llm.rows import with_row_number
from patronlens.llm.tasks import lengths_to_offsets, sum_batch_arrays
from patronlens.llm.vectors import (
    filter_comparable_vectors,
    lists_to_matrix,
    l2_normalize_rows,
)
from patronlens.operators.joins import lookup_join

_BANDS = 256
_BLOCK_BYTES = 32 * 1024 * 1024
_PANEL_ROWS = 1024
# Fractions of the dimensions after which the upper bound is checked.
_PRUNING_FRACTIONS = (0.25, 0.5)
# Bounds are computed in single precision; the rounding error is well below this tolerance.
_BOUND_TOLERANCE = 1e-3


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int | None = None,
) -> DataFrame:
    """Cluster rows by linking every pair whose double-precision cosine similarity is at least `threshold`.

    Returns one row per input row with `key`, n_links (number of directly linked rows), component_id (minimum key
    in the connected component) and kept (whether that is the row's own key). Each task holds two blocks of
    `block_rows` vectors, sized by default to fit in memory. Identical vectors are deduplicated before comparison,
    and tasks emit only link counts and a spanning forest.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or does not have the
    most common dimension. Duplicate rows link to each other. A row with a null key is linked as usual and is kept
    only if its component has no non-null key. Other columns are dropped.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold must be from -1 to 1.")
    vectors, dimension, num_vectors = filter_comparable_vectors(embeddings, key, vector)
    block_rows = block_rows or _choose_block_size(
        num_vectors, dimension, get_parallelism(embeddings.sparkSession)
    )
    distinct_df = materialize(
        vectors.groupBy("vector").agg(
            F.count("*").alias("copies"), F.min("key").alias("least")
        )
    )
    axes = compute_principal_axes(distinct_df.select("vector"), dimension)

    @F.arrow_udf("int")
    def band_on_first_axis(batch: pa.Array) -> pa.Array:
        projections = l2_normalize_rows(lists_to_matrix(batch)) @ axes[:, 0]
        return pa.array(
            ((projections + 1) / 2 * _BANDS).astype(np.int32).clip(0, _BANDS - 1)
        )

    banded_df = distinct_df.select(
        "*", band_on_first_axis("vector").alias("band"), *fingerprint("vector")
    )
    nodes, _ = with_row_number(banded_df, ["band", *FINGERPRINT_COLUMNS], "node")
    matches_df = materialize(
        _compare_tiles(
            _assign_to_tiles(nodes, threshold, block_rows), axes, threshold, block_rows
        )
    )

    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    component_min_df = min_per_component(
        nodes, matches_df.filter("parent < node").select("node", "parent"), "least"
    )
    lookup_df = nodes.join(
        link_counts_df.join(component_min_df, "node"), "node", "left"
    ).select(
        *FINGERPRINT_COLUMNS,
        F.coalesce("lowest", "least").alias("lowest"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    # The hash skips null elements, so a longer vector containing nulls could collide with a valid one.
    size_checked_vector = F.when(
        F.size(quoted_col(vector)) == dimension, quoted_col(vector)
    )
    rows_df = embeddings.select(
        quoted_col(key).alias("key"), *fingerprint(size_checked_vector)
    )
    rows_df = lookup_join(
        rows_df, materialize(lookup_df.filter("links > 0")), FINGERPRINT_COLUMNS, "left"
    )
    component_id = F.coalesce("lowest", "key")
    return rows_df.select(
        F.col("key").alias(key),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key")).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Return the eigenvectors of the normalized vectors' second-moment matrix as columns, largest eigenvalue first.

    The result is orthogonal, so it preserves cosine similarities. The vectors are not centred, as that would not.
    """

    def compute_second_moments(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = l2_normalize_rows(lists_to_matrix(batch["vector"]))
        return unit_vectors.T @ unit_vectors

    return np.linalg.eigh(
        sum_batch_arrays(vectors, compute_second_moments, (dimension, dimension))
    )[1][:, ::-1].copy()


class Panel:
    """A batch of unit vectors, rotated and split into pruning stages, with the residual norms after each stage."""

    def __init__(self, unit_vectors: np.ndarray, axes: np.ndarray):
        self.units = unit_vectors
        rotated = (unit_vectors @ axes).astype(np.float32)
        ends = [math.ceil(fraction * len(axes)) for fraction in _PRUNING_FRACTIONS]
        self.rests = [np.linalg.norm(rotated[:, end:], axis=1) for end in ends]
        # Append the residual norm as a column so one matrix product gives the partial sum plus the residual bound.
        self.stages = [
            np.column_stack([rotated[:, start:end], norms])
            for start, end, norms in zip([0, *ends], ends, self.rests)
        ]

    def links(self, other: "Panel", threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in this panel and `other` of all pairs with cosine similarity at least `threshold`."""
        rows = np.arange(len(self.units))
        columns = np.arange(len(other.units))
        partial_sums = None
        for stage in range(len(self.stages)):
            bounds = self.stages[stage][rows] @ other.stages[stage][columns].T
            if partial_sums is not None:
                bounds += partial_sums
            is_candidate = bounds >= threshold - _BOUND_TOLERANCE
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            partial_sums = bounds[row_mask][:, column_mask] - np.outer(
                self.rests[stage][rows], other.rests[stage][columns]
            )
        match_rows, match_columns = np.nonzero(
            self.units[rows] @ other.units[columns].T >= threshold
        )
        return rows[match_rows], columns[match_columns]


def _choose_block_size(num_vectors: int, dimension: int, num_tasks: int) -> int:
    """Pick the largest block that fits in memory and gives each task a tile, as vectors are shuffled once per block."""
    return max(
        _PANEL_ROWS,
        min(
            _BLOCK_BYTES // (8 * dimension),
            math.ceil(num_vectors / math.isqrt(2 * num_tasks)),
        ),
    )


def _assign_to_tiles(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Replicate each vector to the (low, high) tiles pairing its block with blocks whose bands could hold a match.

    Matching unit vectors are at most sqrt(2 - 2 * threshold) apart, which also bounds their gap on the first axis.
    """
    band_counts = dict(nodes.groupBy("band").count().collect())
    band_offsets = lengths_to_offsets(
        np.array([band_counts.get(band, 0) for band in range(_BANDS)])
    )
    bands = np.arange(_BANDS)
    band_radius = math.ceil(math.sqrt(2 - 2 * threshold) / 2 * _BANDS) + 1
    first_block = band_offsets[(bands - band_radius).clip(0)] // block_rows
    last_block = (
        band_offsets[(bands + band_radius + 1).clip(max=_BANDS)] - 1
    ) // block_rows
    candidate_blocks = F.sequence(
        F.get(F.lit(first_block), "band"), F.get(F.lit(last_block), "band")
    )
    block = F.expr(f"node div {block_rows}")
    exploded_df = nodes.select(
        "node", "copies", "vector", F.explode(candidate_blocks).alias("partner")
    )
    return exploded_df.withColumns(
        {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
    ).drop("partner")


def _compare_tiles(
    tiled_df: DataFrame, axes: np.ndarray, threshold: float, block_rows: int
) -> DataFrame:
    """For each tile, return every linked node's count of linked rows and `parent`, its component's minimum node."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()

        def build_panels(block: int) -> dict[int, Panel]:
            first, end = np.searchsorted(
                nodes, [block * block_rows, (block + 1) * block_rows]
            ).tolist()
            chunks = {
                start: tile["vector"][start:end][:_PANEL_ROWS]
                for start in range(first, end, _PANEL_ROWS)
            }
            return {
                start: Panel(l2_normalize_rows(lists_to_matrix(chunk)), axes)
                for start, chunk in chunks.items()
            }

        link_counts = np.zeros(len(tile), np.int64)
        labels = np.arange(len(tile))
        right_panels = build_panels(high)
        for left_start, left_panel in (
            right_panels if low == high else build_panels(low)
        ).items():
            for right_start, right_panel in right_panels.items():
                if left_start <= right_start:
                    left, right = left_panel.links(right_panel, threshold)
                    in_upper_triangle = left + left_start < right + right_start
                    left = left[in_upper_triangle] + left_start
                    right = right[in_upper_triangle] + right_start
                    np.add.at(link_counts, left, copies[right])
                    np.add.at(link_counts, right, copies[left])
                    union_components(labels, left, right)
        return pa.table(
            {"node": nodes, "links": link_counts, "parent": nodes[labels]}
        ).filter(link_counts > 0)

    tiles = tiled_df.repartition(
        get_parallelism(tiled_df.sparkSession), "low", "high"
    ).groupBy("low", "high")
    return tiles.applyInArrow(compare_tile, "node long, links long, parent long")
