"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into an HLL sketch. Values are hashed first so empty strings count."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )


def distinct_estimate(sketch_column: str) -> Column:
    """Merge a group's HLL sketches and return the estimated distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
