"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints close in Hamming distance."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from patronlens.execution import materialize
from patronlens.functions.fingerprint import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    quoted_col,
)
from patronlens.llm.components import min_per_component
from patronlens.llm.pigeonhole import FINGERPRINT_BITS, link_similar_fingerprints
from patronlens.llm.rows import unwrap_rows, wrap_rows
from patronlens.llm.tasks import iter_text_slices
from patronlens.operators.joins import lookup_join

SHINGLE_SEED = 42
# Largest batch of shingles that cannot overflow the uint16 bit counters.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column, shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of `shingle_size` words (or
    the whole text, if shorter) is hashed with XXH64, and a bit is set if it is set in more than half of the hashes.
    Null or blank text hashes to 0.
    """

    def hash_text(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_size, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), ">u8"
        )
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)

    @F.arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(
                [
                    hash_text(text_bytes)
                    for text_bytes in texts.cast(pa.binary()).to_pylist()
                ],
                pa.int64(),
            )

    return simhash_udf(text.cast("string"))


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's `key`, fingerprint and component_id (the minimum key in its connected component).

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, so all null or blank
    texts form one group. Duplicate rows are preserved. Rows with a null key are matched like any other, and a group
    with only null keys has a null component_id. All other columns are dropped.
    """
    fingerprints_df = materialize(
        documents_df.select(
            quoted_col(key).alias("key"),
            simhash(quoted_col(text), shingle_size).alias("node"),
        )
    )
    components_df = _with_component_min(fingerprints_df, "key", max_distance)
    return components_df.select("key", "node", "lowest").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per `find_near_duplicate_groups` group, preserving all columns.

    The row with the smallest key is kept, with null keys ordered last. Ties between rows with the same key and text
    are broken arbitrarily.
    """
    row_hash_columns = fingerprint(key, text)
    sort_key = F.struct(
        quoted_col(key).isNull().alias("lacks_key"),
        quoted_col(key).alias("key"),
        *row_hash_columns,
    )
    fingerprints_df = documents_df.select(
        sort_key.alias("member"), simhash(quoted_col(text), shingle_size).alias("node")
    )
    components_df = _with_component_min(
        materialize(fingerprints_df), "member", max_distance
    )
    is_canonical = F.bool_or(F.col("member") == F.col("lowest")).alias("stays")
    dedup_status_df = components_df.groupBy(
        *(f"member.{name}" for name in FINGERPRINT_COLUMNS)
    ).agg(is_canonical, F.count("*").alias("rows"))
    duplicates_df = materialize(
        dedup_status_df.filter(~F.col("stays") | (F.col("rows") > 1)).drop("rows")
    )

    wrapped_df = wrap_rows(documents_df, *row_hash_columns)
    deduped_df = lookup_join(
        wrapped_df, duplicates_df.drop("stays"), FINGERPRINT_COLUMNS, "left_anti"
    )
    canonical_duplicates_df = duplicates_df.filter("stays").drop("stays")
    if not canonical_duplicates_df.isEmpty():
        deduped_df = deduped_df.unionByName(
            lookup_join(
                wrapped_df, canonical_duplicates_df, FINGERPRINT_COLUMNS, "left_semi"
            ).dropDuplicates([*FINGERPRINT_COLUMNS])
        )
    return unwrap_rows(deduped_df)


def _with_component_min(
    fingerprints_df: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Add `lowest`, the minimum of `column` in the row's connected component. Identical fingerprints share one node."""
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(
            F.min(column).alias("least"), F.count("*").alias("rows")
        )
    )
    component_min_df = min_per_component(
        nodes_df,
        link_similar_fingerprints(nodes_df.select("node"), max_distance),
        "least",
    )
    duplicate_nodes_df = nodes_df.join(component_min_df, "node", "left").filter(
        (F.col("rows") > 1) | F.isnotnull("lowest")
    )
    lookup_df = materialize(
        duplicate_nodes_df.select("node", F.coalesce("lowest", "least").alias("lowest"))
    )
    return lookup_join(fingerprints_df, lookup_df, ["node"], "left").withColumn(
        "lowest", F.coalesce("lowest", column)
    )
