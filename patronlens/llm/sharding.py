"""Consistent hashing of rows to named shards using a Maglev lookup table (Eisenbud et al., 2016).

Slots are distributed almost evenly across shards, and adding or removing a shard reassigns few rows between the
other shards.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.fingerprint import quoted_col
from patronlens.llm.rows import unwrap_rows, wrap_rows

DEFAULT_SLOTS = 65_537
# Caps the broadcast lookup table at about two million integer pairs.
MAX_SLOTS = 2_000_003


def shard_names(num_shards: int) -> list[str]:
    """Generate sequential shard names. Existing names stay the same when more shards are added."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_maglev_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Build the lookup table that maps each slot to an index into `shards`.

    Each shard name is hashed to an offset and a skip. Because `slots` is prime, these define a permutation of all
    slots. The table is filled round-robin in shard name order, using the next free slot in each shard's permutation.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("Give at least one shard, and no name twice.")
    if not len(shards) < slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime above the number of shards, up to {MAX_SLOTS}."
        )
    permutations = []
    for shard_index, name in sorted(enumerate(shards), key=lambda shard: shard[1]):
        digest = hashlib.sha256(name.encode()).digest()
        offset, skip = (
            int.from_bytes(digest[:8]) % slots,
            int.from_bytes(digest[8:16]) % (slots - 1) + 1,
        )
        permutations.append(
            (shard_index, (position % slots for position in count(offset, skip)))
        )
    table = [None] * slots
    for i in range(slots):
        shard_index, permutation = permutations[i % len(permutations)]
        table[next(slot for slot in permutation if table[slot] is None)] = shard_index
    return table


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or replace the `slot` and `shard` columns without shuffling `df`.

    Rows with the same key go to the same shard, as do all rows with a null key. Keep `slots` constant when adding
    or removing shards. With 100 slots per shard, the shards' slot counts are within 1% of each other.
    """
    shard_indices = F.split(
        F.lit(",".join(map(str, build_maglev_table(shards, slots)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_indices).alias("slot", "owner")
    )
    hashed_df = wrap_rows(
        df, slot=F.pmod(F.xxhash64(quoted_col(key)), F.lit(slots)).cast("int")
    )
    sharded_df = hashed_df.join(F.broadcast(lookup_df), "slot").withColumn(
        "shard", F.get(F.lit(list(shards)), "owner")
    )
    return unwrap_rows(sharded_df, "slot", "shard")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet partitioned by shard, then read them back. `path` must not already exist.

    A shard that is too large for one task, e.g. because of a hot key, is split across several tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
