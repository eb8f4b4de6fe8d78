"""Encode full texts as token IDs using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from patronlens.llm.tasks import pack_runs, lengths_to_offsets, unpack_runs
from patronlens.llm.word_cache import WordCache

# A plain word consists of these Latin letters, optionally followed by these punctuation characters.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x180))
    if letter.isalpha() and len(letter.lower()) == 1
)
_PUNCTUATION = '.,;:!?")#$%&*+/=@_~-'
_WORDS_PER_CALL = 64


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as a JSON string. The contents are broadcast, so only the driver needs the file."""
    return Path(path).read_text(encoding="utf-8")


def parse_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer from its JSON `definition`, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_alphabet() -> list[str]:
    """Return the byte-level alphabet: printable bytes map to themselves, the rest to code points from 256 up."""
    printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in printable_bytes else next(fallback_code_points))
        for byte in range(256)
    ]


class TextEncoder:
    """Tokenizes text arrays using `encode`, which maps a string array to token IDs in `pack_token_ids` format.

    If the tokenizer discards whitespace, a text's IDs are the concatenation of its words' IDs, so each distinct
    word is encoded once and cached. Otherwise, texts are encoded whole.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        phrase_ids, first_word_ids, second_word_ids = encode(
            pa.array([" to \n\tbe ", "to", "be"])
        ).to_pylist()
        self._words = (
            WordCache(encode)
            if phrase_ids == first_word_ids + second_word_ids
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._words is None:
            ids, counts = unpack_runs(self._encode(texts), np.int32)
            return pa.ListArray.from_arrays(lengths_to_offsets(counts), ids)
        words = pc.ascii_split_whitespace(texts)
        ids, counts = unpack_runs(
            self._words.lookup(words.values).dictionary_decode(), np.int32
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[words.offsets.to_numpy()], ids
        )


def pack_token_ids(sequences: Sequence[Sequence[int]]) -> pa.Array:
    """Pack each sequence of token IDs into a binary value of 32-bit integers."""
    return pack_runs(
        np.fromiter(chain.from_iterable(sequences), np.int32),
        np.fromiter(map(len, sequences), np.int64),
    )


def library_encoder(definition: str) -> TextEncoder:
    """Build an encoder for any tokenizer definition. No special tokens are added."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = parse_tokenizer(definition)

    def encode_full_pipeline(strings: pa.Array) -> pa.Array:
        return pack_token_ids(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    strings.to_pylist(), add_special_tokens=False
                )
            ]
        )

    def encode_with_fast_path(strings: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            strings, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        ).to_numpy(zero_copy_only=False)
        packed_ids = pa.concat_arrays(
            [
                encode_full_pipeline(strings.filter(~is_plain)),
                encode_plain_words(strings.filter(is_plain)),
            ]
        )
        return packed_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    encode_plain_words = _build_plain_word_encoder(tokenizer)
    probe_words = pa.array(
        [
            f"{letter}a{letter}{punct}"
            for letter in _LETTERS
            for punct in ["", *_PUNCTUATION, _PUNCTUATION]
        ]
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    use_fast_path = encode_plain_words(probe_words) == encode_full_pipeline(
        probe_words
    ) and all(token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens)
    return TextEncoder(encode_with_fast_path if use_fast_path else encode_full_pipeline)


def flatten_with_eos(
    ids: pa.ListArray, eos_id: int, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token IDs with `eos_id` after each text, and the per-text token counts including EOS."""
    offsets = ids.offsets.to_numpy()
    return (
        np.insert(ids.values.to_numpy().astype(dtype), offsets[1:], eos_id),
        np.diff(offsets).astype(np.int64) + 1,
    )


def _build_plain_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a fast path for plain words. Only valid for lowercasing, byte-level tokenizers with an end-of-word suffix.

    Normalization and pre-tokenization dominate the library's runtime. For plain words they reduce to simple array
    operations, so only the tokenizer's model needs to run.
    """
    minimal_tokenizer = Tokenizer(tokenizer.model)
    minimal_tokenizer.pre_tokenizer = CharDelimiterSplit(byte_alphabet()[ord(" ")])
    code_points = np.array(list(map(ord, byte_alphabet())), "<u2")
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    vocabulary = tokenizer.get_vocab()
    is_end_of_word = np.zeros(max(vocabulary.values()) + 1, bool)
    is_end_of_word[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True

    def encode(words: pa.Array) -> pa.Array:
        words = pc.utf8_lower(words)
        word_bytes, lengths = unpack_runs(words, np.uint8)
        end_offsets = lengths.cumsum()
        punct_lengths = (
            lengths - pc.binary_length(pc.ascii_rtrim(words, _PUNCTUATION)).to_numpy()
        )
        has_punct = punct_lengths > 0
        delimited_bytes = np.insert(
            word_bytes,
            np.append(end_offsets, (end_offsets - punct_lengths)[has_punct]),
            ord(" "),
        )
        text = code_points[delimited_bytes].tobytes().decode("utf-16-le")
        chunk_starts = lengths_to_offsets(lengths + 1 + has_punct)[
            :-1:_WORDS_PER_CALL
        ].tolist()
        encodings = minimal_tokenizer.encode_batch_fast(
            [
                text[start:end]
                for start, end in zip(chunk_starts, [*chunk_starts[1:], None])
            ]
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        word_offsets = np.searchsorted(
            lengths_to_offsets(is_end_of_word[ids]), lengths_to_offsets(1 + has_punct)
        ).clip(max=len(ids))
        return pack_runs(ids, np.diff(word_offsets))

    return encode
