"""Word-level tokenization with a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tiffin.llm.batches import hash_strings, get_offsets_and_bytes, to_list

Built = TypeVar("Built")

# The cache uses at most 76 MB: the bytes, token ids and four hash slots for each of this many words. It is cleared
# when full, which does not affect results.
MAX_CACHED_WORDS = 1 << 20
_BYTES_PER_WORD = 20
_ID_BYTES_PER_WORD = 32
_SLOTS_PER_WORD = 4


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Wrap `factory` so each worker reuses its result across tasks, cached in the worker's copy of a broadcast."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


class _ByteStringBuffer:
    """A fixed-size buffer of contiguous byte strings. Index 0 is the empty string."""

    def __init__(self, avg_bytes: int):
        self._offsets = np.zeros(MAX_CACHED_WORDS + 1, np.int32)
        self._data = np.empty(MAX_CACHED_WORDS * avg_bytes, np.uint8)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return (
            pa.Array.from_buffers(pa.binary(), self.count, buffers)
            .take(indices)
            .cast(pa.large_binary())
        )

    def extend(self, strings: pa.Array) -> bool:
        """Append all the strings, or none if they do not fit. Return whether they were appended."""
        (offsets, data), used = get_offsets_and_bytes(strings), int(
            self._offsets[self.count]
        )
        if self.count + len(strings) > MAX_CACHED_WORDS or used + len(data) > len(
            self._data
        ):
            return False
        self._data[used : used + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = used + offsets
        self.count += len(strings)
        return True


class WordwiseEncoder:
    """Encodes texts as lists of token ids, caching the ids of each word.

    `find_splits` marks the UTF-8 bytes before which a text can be split without changing its tokens, and `encode_words`
    returns each word's ids as the bytes of 32-bit integers. Cached words are stored in flat arrays, which use a third
    of the memory of a dictionary. Each word hashes to two candidate slots, and hits are verified by comparing bytes.
    """

    def __init__(
        self,
        find_splits: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
    ):
        self._may_cut = find_splits
        self._encode_words = encode_words
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        offsets, data = get_offsets_and_bytes(texts)
        is_split = np.append(self._may_cut(data), True)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        dict_encoded = words.dictionary_encode()
        id_offsets, id_bytes = get_offsets_and_bytes(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(splits, offsets)] // 4, id_bytes.view(np.int32)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        slots = hash_strings(words).view(np.uint32).reshape(-1, 2).T % len(self._slots)
        indices = np.zeros(len(words), np.int32)
        misses = np.arange(len(words))
        for probe_slots in slots:
            indices[misses] = self._slots[probe_slots[misses]]
            misses = misses[
                pc.not_equal(
                    self._words.take(indices[misses]), words.take(misses)
                ).to_numpy(zero_copy_only=False)
            ]
        encoded = pa.array(
            self._encode_words(to_list(words.take(misses))), pa.large_binary()
        )
        gather_indices = np.arange(len(words))
        gather_indices[misses] = len(words) + np.arange(len(misses))
        token_ids = pa.concat_arrays([self._ids.take(indices), encoded]).take(
            gather_indices
        )

        primary, secondary = slots[:, misses]
        self._slots[np.where(self._slots[primary], secondary, primary)] = (
            self._words.count + np.arange(len(misses))
        )
        if not (self._words.extend(words.take(misses)) and self._ids.extend(encoded)):
            self._forget()
        return token_ids

    def _forget(self) -> None:
        self._slots = np.zeros(MAX_CACHED_WORDS * _SLOTS_PER_WORD, np.int32)
        self._words, self._ids = _ByteStringBuffer(_BYTES_PER_WORD), _ByteStringBuffer(
            _ID_BYTES_PER_WORD
        )
