"""Pack documents into as few fixed-length training sequences as possible, splitting only those that are too long.

`chunk_documents` creates the chunks, `pack_chunks` assigns each a sequence and offset, and `assemble_sequences`
concatenates their token ids. Packing shuffles entire rows twice, so for a large corpus drop the token ids first and
join them back to the assignments afterwards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronlens.execution import materialize, get_parallelism
from patronlens.functions.fingerprint import quoted_col
from patronlens.llm.packing_evolution import Island
from patronlens.llm.rows import unwrap_rows, with_row_number, wrap_rows
from patronlens.llm.tasks import (
    WorkerSingleton,
    pack_runs,
    expand_runs,
    iter_text_slices,
)
from patronlens.llm.tokens import library_encoder, read_tokenizer, flatten_with_eos

_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"
_INDIVIDUAL_SCHEMA = (
    "pool long, island int, sizes array<int>, cost double, packing array<int>"
)


@dataclass(frozen=True)
class EvolutionSettings:
    """Genetic algorithm settings for `pack_chunks`. Compute cost is proportional to islands x epochs x generations.

    pool_size: maximum number of chunks packed together, which bounds memory use per task.
    islands: number of separate populations per pool, each with `population` packings.
    epochs: number of Spark stages, each producing `generations` children per island. Between epochs, each island's
        best packing migrates to the next island.
    """

    pool_size: int = 32_768
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 60
    seed: int = 0


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `eos_token_id`, and split the result into chunks of at most `capacity` tokens.

    Returns only `key_col`, piece (zero-based chunk index), start (token offset in the document), length and ids
    (little-endian uint32). A null or empty text yields one chunk containing `eos_token_id`. Rows with null or
    duplicate keys are chunked like any other.
    """
    encoder = WorkerSingleton(
        documents.sparkSession, library_encoder, read_tokenizer(tokenizer_path)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices([batch["text"]]):
                token_ids, token_counts = flatten_with_eos(
                    encoder.get()(texts), eos_token_id, "<u4"
                )
                row_idx, chunk_idx = expand_runs(-(-token_counts // capacity))
                lengths = np.minimum(
                    token_counts[row_idx] - chunk_idx * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_offset + row_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": chunk_idx * capacity,
                        "length": lengths,
                        "ids": pack_runs(token_ids, lengths),
                    }
                )
                row_offset += len(texts)

    texts_df = documents.select(
        quoted_col(key_col).alias("key"),
        quoted_col(text_col).cast("string").alias("text"),
    )
    schema = StructType([texts_df.schema["key"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    return texts_df.mapInArrow(chunk_batches, schema).withColumnRenamed("key", key_col)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    length_col: str = "length",
    settings: EvolutionSettings = EvolutionSettings(),
) -> DataFrame:
    """Add sequence_id and offset columns, replacing any with those names. Each sequence is contiguous from offset 0.

    Chunks are assigned to pools round-robin by descending length, so all pools have a similar length distribution.
    An island-model genetic algorithm then packs each pool. It uses only the lengths, and the result does not depend
    on partitioning.

    Duplicate rows are treated as separate chunks. A row whose length is null, non-positive or greater than
    `capacity` cannot be packed and gets nulls in both columns.
    """
    size = F.when(
        quoted_col(length_col).between(1, capacity), quoted_col(length_col).cast("int")
    )
    sized_df = materialize(wrap_rows(chunks, size=size))
    ranked_df, _ = with_row_number(
        sized_df, [F.desc_nulls_last("size"), F.xxhash64(F.to_json("row"))], "rank"
    )
    num_full, num_partial = ranked_df.agg(
        F.count_if(F.col("size") == capacity), F.count_if(F.col("size") < capacity)
    ).first()
    num_pools = max(1, math.ceil(num_partial / settings.pool_size))

    by_pool = ranked_df.filter(F.col("size") < capacity).groupBy(
        ((F.col("rank") - num_full) % num_pools).alias("pool")
    )
    best_packings_df = _find_best_packings(
        by_pool.agg(F.sort_array(F.collect_list("size"), False).alias("sizes")),
        capacity,
        settings,
    )
    items_df = best_packings_df.select(
        "pool", F.posexplode(F.arrays_zip("sizes", "packing"))
    ).select(
        "pool",
        "col.*",
        (num_full + F.col("pos").cast("long") * num_pools + F.col("pool")).alias(
            "rank"
        ),
    )
    # Use the rank of a sequence's first chunk as its id, just as a full-length chunk uses its own rank.
    sequence_window = Window.partitionBy("pool", "packing").orderBy("rank")
    offset = F.sum("sizes").over(sequence_window) - F.col("sizes")
    assignments_df = items_df.select(
        "rank",
        F.min("rank").over(sequence_window).alias("sequence_id"),
        offset.alias("offset"),
    )
    is_full = F.col("size") == capacity
    packed_df = ranked_df.join(assignments_df, "rank", "left").withColumns(
        {
            "sequence_id": F.when(is_full, F.col("rank")).otherwise(
                F.col("sequence_id")
            ),
            "offset": F.when(is_full, 0).otherwise(F.col("offset")),
        }
    )
    return unwrap_rows(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: sequence_id, length, ids and the chunks' start offsets."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    assigned_df = packed_chunks.dropna(subset="sequence_id")
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Return (pool, sizes, packing) for each (pool, sizes) row, with the lowest-cost packing across its islands."""
    individuals_df = pools.withColumn(
        "island", F.explode(F.sequence(F.lit(0), F.lit(settings.islands - 1)))
    )
    for epoch in range(settings.epochs):
        individuals_df = _run_epoch(individuals_df, epoch, capacity, settings)
    best = F.min(F.struct("cost", "packing", "sizes")).alias("best")
    return (
        individuals_df.groupBy("pool")
        .agg(best)
        .select("pool", "best.sizes", "best.packing")
    )


def _run_epoch(
    individuals: DataFrame, epoch: int, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Evolve each island and migrate a copy of its best packing to the next island in the pool's ring topology."""

    def evolve_island(table: pa.Table) -> pa.Table:
        pool_id = table["pool"][0].as_py()
        island_id = table["island"][0].as_py()
        sizes = table["sizes"][0].values.to_numpy()
        island = Island(
            sizes,
            capacity,
            np.random.default_rng([settings.seed, pool_id, island_id, epoch]),
        )
        if epoch:
            population = sorted(
                (packing.values.to_numpy() for packing in table["packing"]),
                key=np.ndarray.tobytes,
            )
        else:
            population = island.first_population(settings.population)
        survivors = island.evolve(population, settings.population, settings.generations)
        packings = [*survivors, survivors[0]]
        return pa.table(
            {
                "pool": [pool_id] * len(packings),
                "island": pa.array(
                    [island_id] * len(survivors) + [(island_id + 1) % settings.islands],
                    pa.int32(),
                ),
                "sizes": [sizes] * len(packings),
                "cost": [island.cost(packing) for packing in packings],
                "packing": [packing.astype(np.int32) for packing in packings],
            }
        )

    repartitioned_df = individuals.repartition(
        get_parallelism(individuals.sparkSession), "pool", "island"
    )
    return repartitioned_df.groupBy("pool", "island").applyInArrow(
        evolve_island, _INDIVIDUAL_SCHEMA
    )
