"""Nearest-centroid lookup as a generated-code expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.models import FEATURES


def squared_distances(centroids: str, most: int) -> Column:
    """The squared distance from a row's features to each of up to `most` centroids, as an array.

    The column `centroids` holds their coordinates end to end. As they are data rather than constants in the
    expression, every step of a fit reuses the same compiled code. Slots beyond the last centroid are null.
    """

    def distance(slot: int) -> str:
        gaps = [
            f"{name} - get({centroids}, {3 * slot + axis})"
            for axis, name in enumerate(FEATURES)
        ]
        return " + ".join(f"pow({gap}, 2D)" for gap in gaps)

    return F.expr(f"array({', '.join(distance(slot) for slot in range(most))})")


def nearest_centroid_index(distances: Column) -> Column:
    """The position, from 0, of the smallest distance; the first one on ties."""
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
