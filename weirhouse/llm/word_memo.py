"""A fixed-size cache that maps words to their token ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirhouse.llm.arrays import RaggedArray, splitmix64

# Token ids in a binary column are packed as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

_SLOTS_PER_WORD = 4
_BYTES_PER_WORD = 12
_IDS_PER_WORD = 5
# Sentinel for empty slots: this byte never occurs in valid UTF-8.
_EMPTY_MARKER = 0xFF


class WordMemo:
    """Caches the token ids of words, calling ``encode_words`` only on cache misses.

    Each word hashes to a single slot, from which a later word may evict it. Keys are
    compared in full, so a collision only costs re-encoding a word. The cache holds
    about ``capacity`` words at 56 bytes each, and is cleared when full.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], RaggedArray], capacity: int = 1_200_000
    ) -> None:
        self._encode_words = encode_words
        self._row_in_slot = np.zeros(capacity * _SLOTS_PER_WORD, np.int32)
        self._words = _allocate_buffer(capacity, _BYTES_PER_WORD, np.uint8)
        self._ids = _allocate_buffer(capacity, _IDS_PER_WORD, TOKEN_ID)
        _write_rows(self._words, 0, RaggedArray.of([[_EMPTY_MARKER]], np.uint8))
        self._rows = 1

    def ids_of(self, words: pa.Array) -> RaggedArray:
        """Return one row of token ids for each of the given distinct words."""
        slots = _hash_words(RaggedArray.of_texts(words)) % len(self._row_in_slot)
        rows = self._row_in_slot.take(slots.astype(np.int64))
        cached_words = self._words.take(rows).to_binary()
        is_miss = pc.not_equal(cached_words, words.view(pa.binary())).to_numpy(
            zero_copy_only=False
        )
        cached_ids = self._ids.take(rows[~is_miss])
        if not is_miss.any():
            return cached_ids
        new_words = words.filter(is_miss)
        new_ids = self._encode_words(new_words)
        self._remember(slots[is_miss], RaggedArray.of_texts(new_words), new_ids)
        return RaggedArray.interleave([cached_ids, new_ids], is_miss)

    def _remember(
        self, slots: np.ndarray, words: RaggedArray, ids: RaggedArray
    ) -> None:
        if not self._has_room(words, ids):
            self._row_in_slot.fill(0)
            self._rows = 1
        if self._has_room(words, ids):
            _write_rows(self._words, self._rows, words)
            _write_rows(self._ids, self._rows, ids)
            self._row_in_slot[slots] = self._rows + np.arange(len(words))
            self._rows += len(words)

    def _has_room(self, words: RaggedArray, ids: RaggedArray) -> bool:
        return self._rows + len(words) <= len(self._words) and all(
            len(new_rows.values) <= len(buffer.values) - buffer.offsets[self._rows]
            for buffer, new_rows in ((self._words, words), (self._ids, ids))
        )


def _allocate_buffer(
    num_rows: int, values_per_row: int, dtype: np.dtype | type
) -> RaggedArray:
    return RaggedArray(
        np.empty(num_rows * values_per_row, dtype), np.zeros(num_rows + 1, np.int32)
    )


def _write_rows(buffer: RaggedArray, start_row: int, new_rows: RaggedArray) -> None:
    start = buffer.offsets[start_row]
    buffer.values[start : start + len(new_rows.values)] = new_rows.values
    buffer.offsets[start_row : start_row + len(new_rows) + 1] = start + new_rows.offsets


def _hash_words(words: RaggedArray) -> np.ndarray:
    """Hash each word by its length and its first, middle and last eight bytes."""
    padded = np.append(words.values, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(words.values) + 1, "<u8", padded, 0, (1,))
    lengths = words.lengths
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    tail_offsets = np.maximum(lengths - 8, 0)
    hashes = lengths.astype(np.uint64)
    for offset in (0, tail_offsets // 2, tail_offsets):
        hashes = splitmix64(
            hashes ^ (uint64_windows[words.offsets[:-1] + offset] << excess_bits)
        )
    return hashes
