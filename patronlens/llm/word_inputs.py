"""Input features for the toxicity network: sliding windows of words and an embedding for each word.

Half of each embedding comes from the whole word and half from its character n-grams, so inflected, misspelt and unseen
words stay close to known ones. Both use feature hashing into one embedding table, so no vocabulary is stored.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.tasks import expand_runs, lengths_to_offsets

TABLE_BITS = 20
TABLE_WIDTH = 8
PADDING = -1
_NGRAM_LENGTHS = (3, 5)
_WORD_BATCH_SIZE = 10_000
# Polynomial hash base and bit-mixing multiplier. Any large odd numbers would work.
_BASE, _SPREAD = 0x100000001B3, 0x9E3779B97F4A7C15


class WordFeatures(NamedTuple):
    """Embedding indices: `whole` has one per word, and `characters` has a row for each of a word's `lengths` positions.

    Each row holds the indices of the character n-grams and the prefix that end at that position.
    """

    whole: np.ndarray
    characters: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Self:
        """Extract features from normalized `words`, adding a space at both ends of each as a boundary marker."""
        if len(words) > _WORD_BATCH_SIZE:
            batches = (
                cls.of(words.slice(start, _WORD_BATCH_SIZE))
                for start in range(0, len(words), _WORD_BATCH_SIZE)
            )
            return cls(*map(np.concatenate, zip(*batches)))
        padded_text = "".join(f" {word} " for word in words.to_pylist())
        codes = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        powers, inverses = (
            np.full(len(codes), base, np.uint64).cumprod()
            for base in (_BASE, pow(_BASE, -1, 2**64))
        )
        prefix_sums = np.append(np.uint64(0), (codes * powers).cumsum())

        def hash_spans(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
            hashes = (prefix_sums[end] - prefix_sums[begin]) * inverses[begin]
            return (
                (hashes ^ hashes >> 29) * np.uint64(_SPREAD) >> 64 - TABLE_BITS
            ).astype(np.int32)

        lengths = pc.utf8_length(words).to_numpy() + 1
        word_idx, char_idx = expand_runs(lengths)
        offsets = lengths_to_offsets(lengths + 1)
        begin = offsets[word_idx]
        end = offsets[word_idx] + char_idx + 2
        ngrams = [
            hash_spans(np.maximum(begin, end - length), end)
            for length in _NGRAM_LENGTHS
        ]
        return cls(
            hash_spans(offsets[:-1] + 1, offsets[1:] - 1) ^ 1,
            np.column_stack([*ngrams, hash_spans(begin, end)]),
            lengths,
        )

    def take(self, indices: np.ndarray, offsets: np.ndarray) -> Self:
        """Select the features of the words at `indices`; `offsets` is `lengths_to_offsets(self.lengths)`."""
        word_idx, char_idx = expand_runs(self.lengths[indices])
        return type(self)(
            self.whole[indices],
            self.characters[offsets[indices][word_idx] + char_idx],
            self.lengths[indices],
        )

    def embed(self, table: np.ndarray) -> np.ndarray:
        """Return one embedding per word, twice as wide as `table`."""
        char_embeddings = sum(
            table.take(column, axis=0) for column in self.characters.T
        )
        return np.hstack(
            [
                table[self.whole],
                np.add.reduceat(char_embeddings, lengths_to_offsets(self.lengths)[:-1]),
            ]
        )

    def table_gradient(self, gradients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate `gradients` through `embed`, returning the table row indices it read and their gradients."""
        word_grads, char_grads = np.hsplit(gradients, 2)
        feature_grads = np.vstack(
            [
                word_grads,
                char_grads.repeat(self.lengths * self.characters.shape[1], axis=0),
            ]
        )
        row_idx, inverse_idx = np.unique(
            np.append(self.whole, self.characters), return_inverse=True
        )
        return row_idx, np.column_stack(
            [np.bincount(inverse_idx, column) for column in feature_grads.T]
        )

    def table_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Count the lookups of each embedding table row, given each word's frequency in `word_counts`."""
        position_counts = word_counts.repeat(self.lengths)
        subword_counts = sum(
            np.bincount(column, position_counts, 2**TABLE_BITS)
            for column in self.characters.T
        )
        return subword_counts + np.bincount(self.whole, word_counts, 2**TABLE_BITS)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` on whitespace, returning a flat array of raw words and the word count of each text."""
    word_lists = pc.utf8_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return word_lists.values.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words), r"^[^\pL\pN]+|[^\pL\pN\pM]+$", ""
    )


def build_sliding_windows(
    words: np.ndarray, counts: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build windows over concatenated texts of `counts` words, returning each window's text index and padded words."""
    text_idx, window_idx = expand_runs(
        np.where(counts > 0, -(-(counts - size).clip(0) // stride) + 1, 0)
    )
    starts = lengths_to_offsets(counts)[text_idx] + window_idx * stride
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(words, (0, size)), size)[
        starts
    ]
    windows[np.arange(size) >= (counts[text_idx] - window_idx * stride)[:, None]] = (
        PADDING
    )
    return text_idx, windows
