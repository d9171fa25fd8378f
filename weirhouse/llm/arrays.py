"""NumPy and Arrow building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths, end to end. Row ``i`` runs from ``offsets[i]`` to the next."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def with_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of(cls, rows: Sequence[Sequence[int]], dtype: np.dtype | type) -> RaggedArray:
        return cls.with_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), [*map(len, rows)]
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """The UTF-8 bytes of strings that are not null, without a copy."""
        _, offsets, content = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[texts.offset :]
        return cls(np.frombuffer(content or b"", np.uint8), offsets)[0 : len(texts)]

    @classmethod
    def stack(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        values = np.concatenate([part.values for part in parts])
        return cls.with_lengths(
            values, np.concatenate([part.lengths for part in parts])
        )

    @classmethod
    def interleave(
        cls, parts: Sequence[RaggedArray], sources: np.ndarray
    ) -> RaggedArray:
        """Put rows back in order that were dealt out to the parts named by ``sources``."""
        places = np.empty(len(sources), np.int64)
        places[np.argsort(sources, kind="stable")] = np.arange(len(sources))
        return cls.stack(parts).take(places)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> RaggedArray:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop]
            for start, stop in zip(self.offsets, self.offsets[1:])
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        return gather_spans(self.values, starts, self.offsets[1:][rows] - starts)

    def lookup(self, rows: RaggedArray) -> RaggedArray:
        """Replace each row number in ``rows`` by the values of that row."""
        found = self.take(rows.values)
        return RaggedArray(found.values, found.offsets[rows.offsets])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Each row as the bytes of its values."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where each of these lengths starts if they are laid end to end, and their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def gather_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Copy stretches of ``values``, one per row."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(len(positions))
    return RaggedArray(values.take(positions, axis=0), offsets)


def chunk_by_weight(weights: Sequence[int], limit: int) -> Iterator[slice]:
    """Cut items into runs that weigh at most ``limit``. A heavier item is a run of its own."""
    reached, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(reached, reached[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of each unsigned 64-bit value (the SplitMix64 finaliser)."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def union_components(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Link pairs of nodes, keeping ``roots[node]`` the least node that it is connected to."""
    while len(first):
        first, second = roots[first], roots[second]
        apart = first != second
        first, second = (
            np.maximum(first, second)[apart],
            np.minimum(first, second)[apart],
        )
        np.minimum.at(roots, first, second)
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above
