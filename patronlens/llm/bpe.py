"""Byte-pair encoding (BPE) and decoding using the vocabulary and merges of a tokenizer file.

Normalization and pre-tokenization are delegated to the tokenizer defined in the file. This module implements
the BPE merges and the decoding of token ids back to text.
"""

import json
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.fingerprint import quoted_col
from patronlens.llm.rows import unwrap_rows, wrap_rows
from patronlens.llm.tasks import WorkerSingleton, lengths_to_offsets, iter_text_slices
from patronlens.llm.tokens import (
    TextEncoder,
    byte_alphabet,
    pack_token_ids,
    parse_tokenizer,
    read_tokenizer,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "fuse_unk",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_PRETOKEN_CACHE_SIZE = 100_000
_DECODE_BATCH_SIZE = 500
_MERGED_SENTINEL = -1


def encode(
    documents: DataFrame, tokenizer_path: str, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Encode each text as token ids in the `output` column, replacing any existing column of that name.

    No special tokens are added, but any that appear literally in the text map to their ids. Null and empty texts
    produce no ids, long texts are never truncated, and all rows are preserved, including duplicates.
    """
    encoder = WorkerSingleton(
        documents.sparkSession,
        _build_encoder,
        _validate_tokenizer(read_tokenizer(tokenizer_path)),
    )

    @F.arrow_udf("array<int>")
    def bpe_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(encoder.get(), iter_text_slices(batches))

    return documents.withColumn(
        output, bpe_ids.asNondeterministic()(quoted_col(text).cast("string"))
    )


def decode(
    encoded_df: DataFrame,
    tokenizer_path: str,
    ids: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids to text in the `output` column, replacing any existing column of that name.

    A byte-level decoder restores the original bytes; without a decoder, tokens are joined with spaces. Special
    tokens are kept, null and unknown ids are skipped, and a null or empty array decodes to an empty string.
    """
    decoder = WorkerSingleton(
        encoded_df.sparkSession,
        _Decoder,
        _validate_tokenizer(read_tokenizer(tokenizer_path)),
    )

    @F.arrow_udf("string")
    def bpe_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(decoder.get(), _slice_batches(batches))

    return encoded_df.withColumn(output, bpe_text(quoted_col(ids)))


def encode_and_decode(
    documents: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add `ids` and `decoded` as `encode` and `decode` do, with one Python worker per task instead of two."""
    definition = _validate_tokenizer(read_tokenizer(tokenizer_path))
    codec = WorkerSingleton(
        documents.sparkSession,
        lambda config: (_build_encoder(config), _Decoder(config)),
        definition,
    )

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = codec.get()
        for ids in _slice_batches(map(encoder, iter_text_slices(batches))):
            yield pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    wrapped_df = wrap_rows(
        documents,
        coded=bpe_round_trip.asNondeterministic()(quoted_col(text).cast("string")),
    )
    return unwrap_rows(wrapped_df.select("row", "coded.*"), "ids", "decoded")


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply `merges`, a mapping of pair to (rank, merged id), lowest rank first with ties broken left to right.

    Symbols are stored in a doubly linked list and candidate merges in a priority queue. Stale entries, whose
    symbols have changed since they were queued, are skipped, so merging n symbols takes O(n log n) time.
    """
    queue = [
        (merge, left)
        for left, pair in enumerate(zip(symbols, symbols[1:]))
        if (merge := merges.get(pair))
    ]
    heapify(queue)
    # A single sentinel, which never merges, terminates the linked list at both ends.
    symbols = [*symbols, _MERGED_SENTINEL]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))
    while queue:
        merge, left = heappop(queue)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) != merge:
            continue
        merged_id = merge[1]
        before = prev_index[left]
        after = next_index[right]
        symbols[left], symbols[right] = merged_id, _MERGED_SENTINEL
        next_index[left], prev_index[after] = after, left
        if merge := merges.get((symbols[before], merged_id)):
            heappush(queue, (merge, before))
        if merge := merges.get((merged_id, symbols[after])):
            heappush(queue, (merge, left))
    return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]


def _slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            yield batch.slice(start, _DECODE_BATCH_SIZE)


def _validate_tokenizer(definition: str) -> str:
    """Return `definition`, or raise ValueError if its options would give different ids from the tokenizer library."""
    config = json.loads(definition)
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(option)
    ]
    unsupported += [
        option
        for token in config["added_tokens"]
        for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        if token[option]
    ]
    for section, expected_type in (("model", "BPE"), ("decoder", "ByteLevel")):
        if config[section] and config[section]["type"] != expected_type:
            unsupported.append(f"the {section} {config[section]['type']}")
    if unsupported:
        raise ValueError(
            f"The tokenizer file uses what is not supported: {', '.join(sorted(set(unsupported)))}."
        )
    return definition


def _build_encoder(definition: str) -> TextEncoder:
    config = json.loads(definition)
    tokenizer = parse_tokenizer(definition)
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = config["model"]["vocab"]
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    unk_id = vocabulary.get(config["model"].get("unk_token"))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = {
        (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
        for rank, (a, b) in enumerate(pairs)
    }
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    special_regex = re.compile(f"({special_pattern or '(?!)'})")

    @lru_cache(_PRETOKEN_CACHE_SIZE)
    def encode_pretoken(pretoken: str) -> list[int]:
        symbols = [
            vocabulary.get(symbol, unk_id)
            for symbol in (*pretoken[:-1], pretoken[-1] + word_suffix)
        ]
        return merge_symbols(
            [symbol for symbol in symbols if symbol is not None], merges
        )

    def encode_text(text: str) -> list[int]:
        ids = []
        for segment in special_regex.split(text):
            if segment in special_tokens:
                ids.append(special_tokens[segment])
            elif normalized := (
                normalizer.normalize_str(segment) if normalizer else segment
            ):
                for pretoken, _ in (
                    pre_tokenizer.pre_tokenize_str(normalized)
                    if pre_tokenizer
                    else [(normalized, None)]
                ):
                    ids += encode_pretoken(pretoken)
        return ids

    return TextEncoder(
        lambda texts: pack_token_ids([encode_text(text) for text in texts.to_pylist()])
    )


class _Decoder:
    def __init__(self, definition: str):
        config = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._byte_level = config["decoder"] is not None
        char_to_byte = (
            {character: byte for byte, character in enumerate(byte_alphabet())}
            if self._byte_level
            else {}
        )
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token_id, token in id_to_token.items()
        }
        self._strings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        self._known = pa.array(id_to_token, pa.int64())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        is_known = pc.is_in(ids, self._known).to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        token_lists = pa.ListArray.from_arrays(
            offsets, self._strings.take(ids.filter(is_known))
        )
        if not self._byte_level:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(token_lists, b"").to_pylist()
            ]
        )
