"""Write a corpus as binary token shards in pre-shuffled training order.

Documents are sorted by key and concatenated into one token stream, which is split into sequences. A keyed permutation
assigns each sequence a slot (its position in training order), and consecutive slots form a shard of fixed-length
records. A trainer reads the shards sequentially and can resume from any slot by seeking.

    manifest.json            the `ShardLayout`; written last, so it doubles as the success marker
    documents/               Parquet: each document's key, start offset in the stream and n_tokens
    shards/shard=<n>/part-*  one file of records: a sequence's little-endian token IDs, then one zero ID
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronlens.execution import materialize, scratch_folder, create_local_df, staged
from patronlens.functions.fingerprint import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    quoted_col,
)
from patronlens.llm.tasks import (
    WorkerSingleton,
    pack_runs,
    expand_runs,
    lengths_to_offsets,
    releasing_shuffles,
    iter_text_slices,
    unpack_runs,
)
from patronlens.llm.tokens import (
    library_encoder,
    parse_tokenizer,
    read_tokenizer,
    flatten_with_eos,
)
from patronlens.sources.folders import HadoopFolder

MANIFEST_FILE = "manifest.json"
SEQUENCE_SCHEMA = (
    "slot long, shard long, byte_offset long, sequence long, n_tokens long, ids binary"
)
_FEISTEL_ROUNDS = 8
# Write the shards in several passes so that only a fraction of the tokens occupies shuffle storage at a time.
_WRITE_PASSES = 3
# Sentinel pass number for fragments shorter than a full sequence.
_INCOMPLETE = -1
_ENCODED_SCHEMA = "before long, n_tokens long, ids binary"
# Each task that reads or writes token IDs holds one row group in memory.
_SCRATCH_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 1024 * 1024}


class FeistelPermutation:
    """A keyed permutation of 0..size-1, computed on demand without a lookup table.

    A balanced Feistel network permutes a domain rounded up to a power of four. Out-of-range values are permuted
    again until they are in range (cycle-walking), which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(1, math.ceil((size - 1).bit_length() / 2))
        self._keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
        )

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys)

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values, pending, mask = (
            values.astype(np.uint64),
            np.arange(len(values)),
            (1 << self._half_bits) - 1,
        )
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (_splitmix64_finalize(right + key) & mask)
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot in the shard files and map it back to its sequence."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    shuffle_key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Record size in bytes, including the separator."""
        return (self.sequence_length + 1) * np.dtype(self.dtype).itemsize

    @property
    def slots(self) -> FeistelPermutation:
        """Permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.shuffle_key)

    def locate(self, slot: int | np.ndarray) -> tuple:
        """Return the shard ID and byte offset of the record at `slot`."""
        return (
            slot // self.sequences_per_shard,
            slot % self.sequences_per_shard * self.stride,
        )


def write_training_order(
    documents: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    shuffle_key: str,
    eos_id: int,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: str = "doc_id",
    text_col: str = "text",
) -> ShardLayout:
    """Tokenize each text in full, append `eos_id`, and write shards shuffled by `shuffle_key` to a new `output_dir`.

    The output bytes depend only on the rows, not on their partitioning. Texts are range-partitioned, sorted and
    tokenized once into a staging table. Document positions are derived from one offset per partition, which avoids
    any document-level join or broadcast. The last sequence is padded with `eos_id`.

    A null or empty text yields only `eos_id`. Null keys sort first, distinct texts that share a key are all written,
    and rows are deduplicated on key and text. Other columns are ignored; empty input produces no shards.
    """
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    max_token_id = max(eos_id, *parse_tokenizer(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    texts = documents.select(
        quoted_col(key).alias("key"), quoted_col(text_col).cast("string").alias("text")
    )
    encoded_df = _encode_ranges(
        texts, WorkerSingleton(spark, library_encoder, tokenizer_json), eos_id, dtype
    )
    with releasing_shuffles(spark), scratch_folder(spark, "fragments") as scratch_dir:
        with staged(encoded_df, **_SCRATCH_OPTIONS) as staged_df:
            token_stream, total_tokens = _concatenate_ranges(staged_df)
            layout = ShardLayout(
                total_tokens,
                sequence_length,
                sequences_per_shard,
                dtype,
                eos_id,
                shuffle_key,
            )
            token_stream.select(
                F.col("key").alias(key), "start", "n_tokens"
            ).write.parquet(f"{output_dir}/documents")
            bounds = [
                layout.shards * pass_id // _WRITE_PASSES
                for pass_id in range(_WRITE_PASSES + 1)
            ]
            fragments = _split_into_fragments(token_stream, layout, bounds)
            fragments.write.options(**_SCRATCH_OPTIONS).partitionBy("pass").parquet(
                scratch_dir
            )
        _write_shards(
            spark.read.schema(fragments.schema).parquet(scratch_dir),
            layout,
            bounds,
            f"{output_dir}/shards",
        )
    HadoopFolder(spark, output_dir).write_text(
        MANIFEST_FILE, json.dumps(asdict(layout), indent=2)
    )
    return layout


def read_layout(spark: SparkSession, input_dir: str) -> ShardLayout:
    return ShardLayout(
        **json.loads(HadoopFolder(spark, input_dir).read_text(MANIFEST_FILE))
    )


def read_sequences(
    spark: SparkSession, input_dir: str, from_slot: int = 0
) -> DataFrame:
    """Read the records starting at `from_slot` as `SEQUENCE_SCHEMA` rows, without opening earlier shards.

    n_tokens is the token count excluding padding.
    """
    layout = read_layout(spark, input_dir)
    seq_len = layout.sequence_length
    if not layout.tokens:
        return create_local_df(spark, [], SEQUENCE_SCHEMA)

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                first_slot = max(from_slot, shard * layout.sequences_per_shard)
                buffer = content.as_buffer()[layout.locate(first_slot)[1] :]
                ids = np.frombuffer(buffer, layout.dtype).reshape(-1, seq_len + 1)
                slots = first_slot + np.arange(len(ids))
                (shards, byte_offsets), seq_idx = layout.locate(
                    slots
                ), layout.slots.backward(slots)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": shards,
                        "byte_offset": byte_offsets,
                        "sequence": seq_idx,
                        "n_tokens": np.minimum(
                            layout.tokens - seq_idx * seq_len, seq_len
                        ),
                        "ids": pack_runs(
                            ids[:, :seq_len].flatten(), np.full(len(ids), seq_len)
                        ),
                    }
                )

    shard_files = spark.read.format("binaryFile").load(f"{input_dir}/shards")
    remaining_files = shard_files.filter(F.col("shard") >= layout.locate(from_slot)[0])
    return remaining_files.select("shard", "content").mapInArrow(
        parse_records, SEQUENCE_SCHEMA
    )


def _encode_ranges(
    texts: DataFrame, encoder: WorkerSingleton, eos_id: int, dtype: str
) -> DataFrame:
    """Deduplicate and tokenize documents per `range` partition; `before` is the token offset within the partition."""
    sort_cols = ["key", *FINGERPRINT_COLUMNS]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in _drop_consecutive_duplicates(batches):
            for text_slice in iter_text_slices([batch["text"]]):
                rows, batch = batch[: len(text_slice)], batch[len(text_slice) :]
                ids, counts = flatten_with_eos(encoder.get()(text_slice), eos_id, dtype)
                offsets = next_offset + lengths_to_offsets(counts)
                next_offset = offsets[-1]
                encoded = {
                    "before": offsets[:-1],
                    "n_tokens": counts,
                    "ids": pack_runs(ids, counts),
                }
                yield pa.record_batch(
                    {name: rows[name] for name in sort_cols} | encoded
                )

    # Use the input partition ID as a tiebreaker so that heavily duplicated rows can span several range partitions.
    hashed_df = texts.select(
        "*", *fingerprint("key", "text"), F.spark_partition_id().alias("source")
    )
    sorted_df = hashed_df.repartitionByRange(*sort_cols, "source").sortWithinPartitions(
        *sort_cols
    )
    schema = StructType(
        [*hashed_df.select(sort_cols).schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
    )
    return sorted_df.mapInArrow(encode, schema).withColumn(
        "range", F.spark_partition_id()
    )


def _drop_consecutive_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop rows that have the same fingerprint as the previous row."""
    previous = None
    for batch in batches:
        hashes = np.column_stack([batch[name] for name in FINGERPRINT_COLUMNS])
        yield batch.filter(
            np.append(
                not np.array_equal(hashes[0], previous),
                (hashes[1:] != hashes[:-1]).any(axis=1),
            )
        )
        previous = hashes[-1]


def _concatenate_ranges(encoded_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents with their global token offset in `start`, and the total token count.

    A partition's first document is dropped if it duplicates the last document of the previous partition.
    """
    doc_hash = F.struct(*FINGERPRINT_COLUMNS)
    range_stats = encoded_df.groupBy("range").agg(
        F.sum("n_tokens"),
        F.min_by("n_tokens", "before"),
        F.min_by(doc_hash, "before"),
        F.max_by(doc_hash, "before"),
    )
    rows, total_tokens, previous_hash = [], 0, None
    for range_id, range_tokens, first_doc_tokens, first_hash, last_hash in sorted(
        range_stats.collect()
    ):
        skipped = first_doc_tokens if first_hash == previous_hash else 0
        rows.append(
            {"range": range_id, "skipped": skipped, "shift": total_tokens - skipped}
        )
        total_tokens = total_tokens + range_tokens - skipped
        previous_hash = last_hash
    # Small enough to broadcast: one row per shuffle partition.
    offsets_df = F.broadcast(
        create_local_df(
            encoded_df.sparkSession, rows, "range int, skipped long, shift long"
        )
    )
    token_stream = encoded_df.join(offsets_df, "range").filter(
        F.col("before") >= F.col("skipped")
    )
    return (
        token_stream.withColumn("start", F.col("before") + F.col("shift")),
        total_tokens,
    )


def _split_into_fragments(
    token_stream: DataFrame, layout: ShardLayout, bounds: list[int]
) -> DataFrame:
    """Split tokens at sequence boundaries, tagging each fragment with its slot, offset in the slot and write pass.

    Contiguous documents in a batch are merged before splitting, so nearly all fragments are full sequences. Each
    pass covers the shards between two consecutive `bounds`.
    """
    seq_len = layout.sequence_length

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, (ids, counts) = batch["start"].to_numpy(), unpack_runs(
                batch["ids"], layout.dtype
            )
            run_boundaries = np.flatnonzero(
                np.append(True, starts[1:] != (starts + counts)[:-1])
            )
            starts = starts[run_boundaries]
            counts = np.add.reduceat(counts, run_boundaries)
            run_idx, fragment_idx = expand_runs(
                (starts + counts - 1) // seq_len - starts // seq_len + 1
            )
            seq_idx = starts[run_idx] // seq_len + fragment_idx
            offsets = np.maximum(starts[run_idx] - seq_idx * seq_len, 0)
            sizes = (
                np.minimum((starts + counts)[run_idx] - seq_idx * seq_len, seq_len)
                - offsets
            )
            slots = layout.slots.forward(seq_idx)
            pass_ids = np.where(
                sizes < seq_len,
                _INCOMPLETE,
                np.digitize(layout.locate(slots)[0], bounds) - 1,
            )
            yield pa.record_batch(
                {
                    "slot": slots,
                    "place": offsets,
                    "ids": pack_runs(ids, sizes),
                    "pass": pass_ids,
                }
            )

    return token_stream.select("start", "ids").mapInArrow(
        split_batches, "slot long, place long, ids binary, pass long"
    )


def _write_shards(
    fragments: DataFrame, layout: ShardLayout, bounds: list[int], path: str
) -> None:
    """Merge partial fragments into sequences, then write the shards in passes that each read only their own data."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"]
    padding = np.array(layout.end_id, layout.dtype).tobytes()
    ids = F.aggregate(
        sorted_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded = F.rpad(ids, layout.sequence_length * len(padding), F.lit(padding)).alias(
        "ids"
    )
    merged_sequences = materialize(
        fragments.filter(F.col("pass") == _INCOMPLETE).groupBy("slot").agg(padded)
    )
    shard = F.expr(f"int(slot div {layout.sequences_per_shard})")
    for pass_id, (start, end) in enumerate(pairwise(bounds)):
        if shards := range(start, end):
            full_sequences = fragments.filter(F.col("pass") == pass_id).select(
                "slot", "ids"
            )
            sequences = full_sequences.union(
                merged_sequences.filter(shard.between(start, end - 1))
            )
            _write_records(sequences.withColumn("shard", shard), layout, shards, path)


def _write_records(
    sequences: DataFrame, layout: ShardLayout, shards: range, path: str
) -> None:
    """Write one file for each shard in `shards`, with its sequences sorted by slot."""
    # The partition boundaries are known, so skip the sampling that range partitioning would need.
    records = sequences.repartitionById(len(shards), F.col("shard") - shards.start)
    # The text writer passes bytes through unchanged and uses Spark's commit protocol on any file system.
    lines = records.sortWithinPartitions("shard", "slot").select(
        "shard", F.col("ids").cast("string")
    )
    writer = (
        lines.write.mode("append").partitionBy("shard").option("maxRecordsPerFile", 0)
    )
    writer.text(
        path, compression="none", lineSep="\0" * np.dtype(layout.dtype).itemsize
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
