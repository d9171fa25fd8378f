"""Re-Pair compression: encode an id sequence as a grammar by replacing frequent pairs with rules.

See Larsson and Moffat, "Off-Line Dictionary-Based Compression" (2000). The original
algorithm replaces one pair at a time. This implementation replaces thousands of the
most frequent pairs per pass, resolving overlaps in favour of the more frequent pair.
"""

from __future__ import annotations

import io
from dataclasses import astuple, dataclass

import numpy as np

from weirhouse.llm.arrays import lengths_to_offsets

# A rule takes about as much storage as this many symbols, so rarer pairs save no space.
_MIN_PAIR_COUNT = 4
_PAIRS_PER_PASS = 16_000
_SLOT_BITS = 19
_NOT_CHOSEN = 0x7FFF


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of ids.

    The lowest symbols are terminals that index into ``alphabet``. Each remaining
    symbol is a row of ``rules``, a pair of earlier symbols. ``lengths`` holds the
    expanded length of each symbol, allowing random access without full decompression.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the four arrays consecutively in NumPy format, each in its smallest dtype."""
        buffer = io.BytesIO()
        for array in astuple(self):
            np.save(buffer, array.astype(np.min_scalar_type(array.max(initial=0))))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Grammar:
        buffer = io.BytesIO(content)
        return cls(*(np.load(buffer).astype(np.uint32) for _ in range(4)))

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only rules that overlap the range."""
        offsets = lengths_to_offsets(self.lengths.take(self.sequence))
        stop = int(offsets[-1] if stop is None else min(stop, offsets[-1]))
        decoded = np.zeros(max(stop - start, 0), np.uint32)
        window = slice(
            offsets.searchsorted(start, "right") - 1, offsets.searchsorted(stop)
        )
        symbols = self.sequence[window]
        positions = offsets[:-1][window] - start
        while len(symbols):
            if positions.min() < 0 or positions.max() >= len(decoded):
                in_range = (positions < len(decoded)) & (
                    positions + self.lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_rule = symbols >= len(self.alphabet)
            terminal_idx = np.flatnonzero(~is_rule)
            rule_idx = np.flatnonzero(is_rule)
            decoded[positions.take(terminal_idx)] = symbols.take(terminal_idx)
            lefts, rights = self.rules.take(
                symbols.take(rule_idx) - len(self.alphabet), axis=0
            ).T
            positions = positions.take(rule_idx)
            positions = np.concatenate(
                [positions, positions + self.lengths.take(lefts)]
            )
            symbols = np.concatenate([lefts, rights])
        return self.alphabet.take(decoded)


def compress(ids: np.ndarray) -> Grammar:
    """Compress ``ids`` by replacing pairs until none is frequent enough to justify a rule.

    Rules beyond the 16-bit symbol range double the size of every symbol, so they
    are kept only if they make the serialized grammar smaller.
    """
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used).astype(np.uint32)
    sequence = (np.cumsum(is_used) - 1).astype(np.uint32).take(ids)
    grammar = Grammar(
        alphabet, np.empty((0, 2), np.uint32), np.ones_like(alphabet), sequence
    )
    if len(alphabet) > 2**15:
        return _RuleBuilder(grammar, "<u4").finished()
    grammar16 = _RuleBuilder(grammar, "<u2").finished()
    if len(grammar16.lengths) < np.iinfo(np.uint16).max:
        return grammar16
    return min(
        grammar16,
        _RuleBuilder(grammar16, "<u4").finished(),
        key=lambda g: len(g.to_bytes()),
    )


class _RuleBuilder:
    """Adds rules to a grammar using fixed-width symbols. The largest value, ``gap``, is reserved."""

    def __init__(self, grammar: Grammar, dtype: str) -> None:
        self.symbol = np.dtype(dtype)
        self.gap = np.iinfo(dtype).max
        self.alphabet = grammar.alphabet
        self.lengths = grammar.lengths
        self.sequence = grammar.sequence.astype(dtype)
        # Each pair is packed into one integer of twice the symbol width.
        self.pairs = (
            grammar.rules.astype(dtype).ravel().view(f"<u{2 * self.symbol.itemsize}")
        )

    def finished(self) -> Grammar:
        sequence = self.sequence
        while len(sequence) > _MIN_PAIR_COUNT:
            pairs = self._neighbours(sequence)
            if not len(top_pairs := _select_frequent_pairs(pairs, self.gap)):
                break
            if len(top_pairs) < _PAIRS_PER_PASS:
                keep_idx = self._replace_in_stretches(sequence, pairs, top_pairs)
            else:
                keep_idx = self._replace(sequence, pairs, top_pairs)
            if len(keep_idx) == len(sequence):
                break
            sequence = sequence.take(keep_idx)
        rules = self.pairs.view(self.symbol).reshape(-1, 2)
        return Grammar(self.alphabet, rules, self.lengths, sequence)

    def _neighbours(self, sequence: np.ndarray) -> np.ndarray:
        """Return adjacent pairs, masking every second one in a same-symbol run to avoid overlap."""
        pairs = np.ndarray(
            len(sequence) - 1, self.pairs.dtype, sequence, 0, sequence.strides
        )
        pairs = pairs.copy()
        run_idx = np.flatnonzero(sequence[1:] == sequence[:-1])
        run_starts = np.maximum.accumulate(
            np.where(np.diff(run_idx, prepend=-2) > 1, run_idx, 0)
        )
        pairs[run_idx[(run_idx - run_starts) % 2 == 1]] = self.gap
        return pairs

    def _replace_in_stretches(
        self, sequence: np.ndarray, pairs: np.ndarray, top_pairs: np.ndarray
    ) -> np.ndarray:
        """Run replacement passes on only the spans covered by ``top_pairs``.

        ``top_pairs`` must hold all frequent pairs. Late passes replace little; this keeps them cheap.
        """
        occupied_slots = np.zeros(1 << _SLOT_BITS, bool)
        occupied_slots[_hash_to_slots(top_pairs)] = True
        is_frequent = np.pad(occupied_slots.take(_hash_to_slots(pairs)), (2, 1))
        is_covered = is_frequent[2:] | is_frequent[1:-1]
        # Include the position after each span to hold the sentinel separating it from the next.
        positions = np.flatnonzero(is_covered | is_frequent[:-2])
        spans = sequence.take(positions)
        spans[~is_covered.take(positions)] = self.gap
        while len(
            top_pairs := _select_frequent_pairs(
                pairs := self._neighbours(spans), self.gap
            )
        ):
            keep_idx = self._replace(spans, pairs, top_pairs)
            if len(keep_idx) == len(spans):
                break
            spans = spans.take(keep_idx)
            positions = positions.take(keep_idx)
        is_symbol = spans != self.gap
        keep_mask = ~is_covered
        sequence[positions[is_symbol]], keep_mask[positions[is_symbol]] = (
            spans[is_symbol],
            True,
        )
        return np.flatnonzero(keep_mask)

    def _replace(
        self, sequence: np.ndarray, pairs: np.ndarray, top_pairs: np.ndarray
    ) -> np.ndarray:
        """Run one in-place pass replacing pairs with rule symbols; return the indices to keep."""
        starts, ranks = _find_occurrences(pairs, top_pairs)
        # A replacement symbol of 0 leaves the pair unchanged.
        symbols = np.zeros(len(top_pairs), self.symbol)
        lengths = self.lengths
        _, existing_idx, rule_idx = np.intersect1d(
            top_pairs, self.pairs, assume_unique=True, return_indices=True
        )
        symbols[existing_idx] = len(self.alphabet) + rule_idx
        needs_rule = (symbols == 0) & (
            np.bincount(ranks, minlength=len(top_pairs)) >= _MIN_PAIR_COUNT
        )
        new_idx = np.flatnonzero(needs_rule)[: self.gap - len(lengths)]
        symbols[new_idx] = len(lengths) + np.arange(len(new_idx))
        self.pairs = np.append(self.pairs, top_pairs[new_idx])
        children = top_pairs[new_idx].view(self.symbol)
        self.lengths = np.append(
            lengths, lengths[children[0::2]] + lengths[children[1::2]]
        )
        return _replace_pairs(sequence, starts, symbols.take(ranks))


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return (pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits))) >> (
        bits - _SLOT_BITS
    )


def _select_frequent_pairs(adjacent_pairs: np.ndarray, sentinel: int) -> np.ndarray:
    """Return the pairs to replace in one pass, in descending order of frequency."""
    sorted_pairs = np.sort(adjacent_pairs)
    lag = _MIN_PAIR_COUNT - 1
    repeats = sorted_pairs[lag:][sorted_pairs[lag:] == sorted_pairs[:-lag]]
    stops = np.append(np.flatnonzero(repeats[1:] != repeats[:-1]) + 1, len(repeats))[
        : len(repeats)
    ]
    pairs = repeats[stops - 1]
    counts = np.diff(stops, prepend=0)
    is_valid = (pairs & sentinel != sentinel) & (
        pairs >> sentinel.bit_length() != sentinel
    )
    pairs, counts = pairs[is_valid], counts[is_valid]
    # Break ties by hash. In sorted order, each pair of a repeated passage would lose to a neighbour.
    return pairs[np.lexsort([_hash_to_slots(pairs), -counts])[:_PAIRS_PER_PASS]]


def _find_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ranks of selected pairs that outrank both overlapping neighbours."""
    # On a hash collision, the lower-priority pair is deferred to the next pass.
    slots, first_idx = np.unique(_hash_to_slots(top_pairs), return_index=True)
    rank_by_slot = np.full(1 << _SLOT_BITS, _NOT_CHOSEN, np.uint16)
    rank_by_slot[slots] = first_idx
    ranks = rank_by_slot.take(_hash_to_slots(pairs))
    is_mismatch = top_pairs.take(ranks, mode="clip") != pairs
    ranks |= is_mismatch * np.uint16(_NOT_CHOSEN)
    padded_ranks = np.pad(ranks, 1, constant_values=_NOT_CHOSEN)
    starts = np.flatnonzero((ranks < padded_ranks[:-2]) & (ranks < padded_ranks[2:]))
    return starts, ranks.take(starts)


def _replace_pairs(
    sequence: np.ndarray, starts: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Write each nonzero symbol in place at the start of its pair; return the indices to keep."""
    nonzero_idx = np.flatnonzero(symbols != 0)
    starts = starts.take(nonzero_idx)
    sequence[starts] = symbols.take(nonzero_idx)
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][starts] = False
    return np.flatnonzero(keep_mask)
