"""Normalize texts to arrays of lowercase code points, and hash their words and n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from weirhouse.llm.arrays import RaggedArray, lengths_to_offsets, splitmix64

# Replaces each run of non-letter characters between words.
WORD_SEPARATOR = 0

_WORD_HASH_BASE = 0x9E3779B97F4A7C15
_NGRAM_HASH_BASE = np.uint32(0x9E3779B1)


def extract_letters(texts: pa.Array) -> RaggedArray:
    """Return the lowercase code points of each text's words, bounded by single separators.

    A word is a run of letters and combining marks. A text with no words yields one separator.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        _normalize_char(chr(point)) for point in distinct_code_points
    ]
    normalized = lookup.take(code_points)
    offsets = lengths_to_offsets([*map(len, padded)])
    is_letter = normalized != WORD_SEPARATOR
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    return RaggedArray(normalized[positions], np.searchsorted(positions, offsets))


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else WORD_SEPARATOR
    )


def hash_words(letters: RaggedArray, prefix_lengths: Sequence[int]) -> RaggedArray:
    """Compute 64-bit hashes of each word in each text and of its prefixes of the given lengths.

    The hash is 0 if the word is shorter than the prefix length.
    """
    boundaries = np.flatnonzero(np.diff(letters.values != WORD_SEPARATOR)) + 1
    starts, stops = boundaries[0::2], boundaries[1::2]
    # Polynomial hashing modulo 2^64: a substring's hash is a difference of two cumulative sums.
    size = len(letters.values)
    cum_hashes = np.cumsum(
        letters.values * np.cumprod(np.full(size, _WORD_HASH_BASE, np.uint64))
    )
    inv_powers = np.cumprod(
        np.full(size, pow(_WORD_HASH_BASE, -1, 2**64), np.uint64)
    )[starts]
    start_hashes = cum_hashes[starts - 1]
    hashes = [splitmix64((cum_hashes[stops - 1] - start_hashes) * inv_powers)]
    for length in prefix_lengths:
        prefix_hash = cum_hashes.take(starts + length - 1, mode="clip") - start_hashes
        hashes.append(
            splitmix64(prefix_hash * inv_powers, seed=length)
            * (stops - starts >= length)
        )
    return RaggedArray(
        np.stack(hashes, axis=1), np.searchsorted(starts, letters.offsets)
    )


def hash_ngrams(
    letters: RaggedArray, max_length: int, bucket_bits: int
) -> list[np.ndarray]:
    """Return the hash bucket of the n-gram ending at each position, for n up to ``max_length``.

    N-grams are truncated at the start of their text.
    """
    buckets = []
    hashes = np.zeros(len(letters.values), np.uint32)
    for length in range(1, max_length + 1):
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[letters.offsets[:-1]] = 0
        hashes = (
            (prev_hashes ^ (prev_hashes >> 15)) + letters.values + length
        ) * _NGRAM_HASH_BASE
        buckets.append(hashes >> (32 - bucket_bits))
    return buckets
