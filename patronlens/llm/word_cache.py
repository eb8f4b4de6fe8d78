"""Cache per-word computations so that they run once per distinct word instead of once per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.tasks import unpack_runs

CACHE_BYTES = 48 * 1024 * 1024
_WORD_BATCH_SIZE = 5_000


class WordCache:
    """Memoizes `compute`, a function that maps an array of words to one binary value per word.

    When the cache exceeds `max_bytes` it evicts the newest entries, since the words seen first tend to be frequent.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = _GrowableArray(pa.string())
        self._values = _GrowableArray(pa.binary())

    def lookup(self, words: pa.Array) -> pa.DictionaryArray:
        """Return the values for `words` as a dictionary-encoded array, computing any cache misses."""
        encoded = pc.dictionary_encode(words)
        # Build the hash table on the few input words and probe it with the many cached ones, to keep it small.
        input_idx = (
            pc.index_in(self._words.view(), encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(encoded.dictionary), -1)
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx[input_idx[hits]] = hits
        new_words = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(input_idx) + np.arange(len(new_words))
        self._words.extend(new_words)
        for start in range(0, len(new_words), _WORD_BATCH_SIZE):
            self._values.extend(self._compute(new_words.slice(start, _WORD_BATCH_SIZE)))
        values = self._values.view().take(cache_idx)
        used_bytes = self._words.view().nbytes + self._values.view().nbytes
        if used_bytes > self._max_bytes:
            self._words.length = self._values.length = int(
                self._words.length * 0.75 * self._max_bytes / used_bytes
            )
        return pa.DictionaryArray.from_arrays(encoded.indices, values, safe=False)


class _GrowableArray:
    """A string or binary array that supports in-place appends. Reduce `length` to truncate it."""

    def __init__(self, kind: pa.DataType):
        self.length = 0
        self._kind = kind
        self._offsets = np.zeros(1, np.int32)
        self._bytes = np.zeros(1, np.uint8)

    def view(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._bytes)]
        return pa.Array.from_buffers(self._kind, self.length, buffers)

    def extend(self, values: pa.Array) -> None:
        (data, lengths), end = unpack_runs(values, np.uint8), self._offsets[self.length]
        self._bytes = _written(self._bytes, end, data)
        self._offsets = _written(self._offsets, self.length + 1, end + lengths.cumsum())
        self.length += len(values)


def _written(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at offset `start` and return the buffer, reallocating it if it is too small."""
    end = int(start) + len(values)
    if end > len(buffer):
        buffer, old_buffer = np.empty(2 * end, buffer.dtype), buffer
        buffer[:start] = old_buffer[:start]
    buffer[start:end] = values
    return buffer
