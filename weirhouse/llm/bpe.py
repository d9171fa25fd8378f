"""Byte-pair encoding (BPE) and decoding, using a pair occurrence index to encode.

A typical encoder repeatedly scans each word for its lowest-ranked pair. Here, each
task concatenates the distinct words in its partition and indexes the positions of
every mergeable pair. It then applies the merges that occur in ascending rank order,
each to all of its positions at once, and indexes the newly created pairs by rank.

The ``tokenizers`` library is used only for normalisation and pre-tokenization, so
that characters are classified according to its Unicode tables.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weirhouse.llm.arrays import RaggedArray
from weirhouse.llm.rows import in_portions, release_memory, text_of
from weirhouse.llm.tokenizer_files import TextEncoder, is_word_separable
from weirhouse.llm.word_memo import TOKEN_ID

_NO_RANK = -1
# Each index covers the uncached words in this many bytes of text, which bounds task memory.
_INDEXED_BYTES = 6_000_000
# Index pairs in batches: indexing a pair takes several times more memory than storing it.
_PAIRS_AT_ONCE = 1 << 17
# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {
    **{chr(byte): byte for byte in _PRINTABLE_BYTES},
    **{chr(256 + i): byte for i, byte in enumerate(_OTHER_BYTES)},
}


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted id ``pairs``, their ``ranks``, and merged ids (``results``) by rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[str, str]], vocab: dict[str, int]) -> MergeTable:
        triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left_ids, right_ids, merged_ids = np.array(triples, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged_ids), dtype=np.int32)
        creation_ranks = np.full(max(vocab.values()) + 1, _NO_RANK)
        np.maximum.at(creation_ranks, merged_ids, ranks)
        if (
            np.maximum(creation_ranks[left_ids], creation_ranks[right_ids]) >= ranks
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        pairs = np.append(left_ids << 32 | right_ids, np.iinfo(np.int64).max)
        order = np.argsort(pairs)
        return cls(
            pairs[order], np.append(ranks, np.int32(_NO_RANK))[order], merged_ids
        )

    def rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_RANK)


class PairIndex:
    """A batch of words as one linked list of symbols, with pair positions indexed by merge rank.

    Position lists may contain stale entries, so they are checked against ``rank_at``.
    """

    _BORDER, _MERGED_AWAY = -1, -2

    def __init__(self, words: RaggedArray, merges: MergeTable) -> None:
        self.merges = merges
        self.symbols = np.insert(
            words.values.astype(np.int32), words.offsets, self._BORDER
        )
        indices = np.arange(len(self.symbols), dtype=np.int32)
        self.following = indices + 1
        self.preceding = indices - 1
        self.rank_at = np.full_like(indices, _NO_RANK)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for offset in range(0, len(indices) - 1, _PAIRS_AT_ONCE):
            self._file(indices[:-1][offset : offset + _PAIRS_AT_ONCE])

    def merge_all(self) -> RaggedArray:
        """Apply all applicable merges in rank order and return each word's token ids."""
        while self.active_ranks:
            self._apply(heapq.heappop(self.active_ranks))
        remaining = self.symbols[self.symbols != self._MERGED_AWAY]
        boundaries = np.flatnonzero(remaining == self._BORDER)
        return RaggedArray(
            np.delete(remaining, boundaries).astype(TOKEN_ID),
            boundaries - np.arange(len(boundaries)),
        )

    def _file(self, starts: np.ndarray) -> None:
        """Index the pairs that begin at ``starts`` by merge rank."""
        ranks = self.merges.rank_of(
            self.symbols[starts], self.symbols[self.following[starts]]
        )
        self.rank_at[starts] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | starts)[ranks != _NO_RANK])
        if not len(entries):
            return
        ranks = entries >> 32
        starts = entries.astype(np.int32)
        offsets = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, offset, stop in zip(
            ranks[offsets].tolist(), offsets, [*offsets[1:], None]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(starts[offset:stop])

    def _apply(self, rank: int) -> None:
        starts = np.concatenate(self.positions.pop(rank))
        starts = starts[self.rank_at[starts] == rank]
        if not len(starts):
            return
        if self.symbols[starts[0]] == self.symbols[self.following[starts[0]]]:
            starts = self._without_overlaps(np.sort(starts))
        ends = self.following[starts]
        successors = self.following[ends]
        self.symbols[starts], self.symbols[ends] = (
            self.merges.results[rank],
            self._MERGED_AWAY,
        )
        self.following[starts], self.preceding[successors] = successors, starts
        self.rank_at[ends] = _NO_RANK
        predecessors = self.preceding[starts]
        self._file(
            np.concatenate([starts, predecessors[self.rank_at[predecessors] != rank]])
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        indices = np.arange(len(starts))
        is_run_start = self.preceding[starts] != np.roll(starts, 1)
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


@dataclass(frozen=True)
class BpeCodec:
    """A byte-level BPE tokenizer that can be serialised and sent to executors.

    ``letter_ids`` holds the word-internal and end-of-word ids of each byte-level character.
    ``spellings`` holds the bytes of each token id, which are joined by ``separator`` when decoding.
    """

    merges: MergeTable
    letter_ids: np.ndarray
    special_ids: dict[str, int]
    spellings: pa.Array
    separator: bytes
    splitter_json: str
    wordwise: bool

    @classmethod
    def from_json(cls, tokenizer_json: str) -> BpeCodec:
        """Parse ``tokenizers`` JSON, rejecting unsupported settings that would change the ids."""
        config = json.loads(tokenizer_json)
        _require_plain_bpe(config)
        model = config["model"]
        vocab = model["vocab"]
        char_ids = np.zeros((2, 256 + len(_OTHER_BYTES)), np.int32)
        for char in _CHAR_TO_BYTE:
            end_of_word_token = char + (model.get("end_of_word_suffix") or "")
            char_ids[:, ord(char)] = vocab[char], vocab[end_of_word_token]

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in {**vocab, **special_ids}.items()
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        overrides = {"model": {**model, "vocab": {}, "merges": []}, "added_tokens": []}
        return cls(
            merges=MergeTable.of(pairs, vocab),
            letter_ids=char_ids,
            special_ids=special_ids,
            spellings=pa.array(
                [*map(id_to_bytes.get, range(max(id_to_bytes) + 2))], pa.binary()
            ),
            separator=b"" if config["decoder"] else b" ",
            splitter_json=json.dumps(config | overrides),
            wordwise=is_word_separable(config),
        )

    def encoder(self) -> TextEncoder:
        """Create an encoder for use within a single task."""
        split = _build_pre_tokenizer(
            Tokenizer.from_str(self.splitter_json), [*self.special_ids]
        )
        return TextEncoder(
            partial(self._encode_words, split), self.wordwise, _INDEXED_BYTES
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to bytes, skipping out-of-vocabulary ids."""
        tokens = self.spellings.take(np.minimum(ids.values, len(self.spellings) - 1))
        unknown = np.flatnonzero(tokens.is_null()) if tokens.null_count else []
        offsets = pa.array(
            ids.offsets - np.searchsorted(unknown, ids.offsets), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self.separator
        )

    def _encode_words(
        self, split: Callable[[str], list[str]], words: pa.Array
    ) -> RaggedArray:
        word_chunks = (
            chunk.to_numpy(zero_copy_only=False) for (chunk,) in in_portions(words)
        )
        pre_tokens = pa.concat_arrays(
            [pa.array(map(split, w), pa.list_(pa.string())) for w in word_chunks]
        )
        # Dictionary-encode with special tokens first, then merge each distinct pre-token once.
        markers = pa.array(
            [_mark_special_token(token) for token in self.special_ids], pa.string()
        )
        encoded = pa.concat_arrays([markers, pre_tokens.values]).dictionary_encode()
        pair_index = PairIndex(
            self._letters(encoded.dictionary[len(markers) :]), self.merges
        )
        special_ids = RaggedArray.of(
            [[token_id] for token_id in self.special_ids.values()], TOKEN_ID
        )
        indices = RaggedArray(
            encoded.indices[len(markers) :].to_numpy(), pre_tokens.offsets.to_numpy()
        )
        return RaggedArray.stack([special_ids, pair_index.merge_all()]).lookup(indices)

    def _letters(self, pre_tokens: pa.Array) -> RaggedArray:
        joined = "".join(pre_tokens.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_ids = RaggedArray.with_lengths(
            self.letter_ids[0][code_points], pc.utf8_length(pre_tokens).to_numpy()
        )
        ends = char_ids.offsets[1:] - 1
        char_ids.values[ends] = self.letter_ids[1][code_points[ends]]
        return char_ids


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported.append(token["normalized"] and config["normalizer"])
    is_byte_level = decoder["type"] == "ByteLevel" and "ByteLevel" in str(
        config["pre_tokenizer"]
    )
    if model.get("type", "BPE") != "BPE" or not is_byte_level or any(unsupported):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _token_to_bytes(token: str) -> bytes:
    if set(token) <= _CHAR_TO_BYTE.keys():
        return bytes(_CHAR_TO_BYTE[char] for char in token)
    return token.encode()


def _mark_special_token(special_token: str) -> str:
    """Mark a special token with a leading space, which never occurs in the byte-level alphabet."""
    return f" {special_token}"


def _build_pre_tokenizer(
    tokenizer: Tokenizer, special_tokens: list[str]
) -> Callable[[str], list[str]]:
    """Build a function that splits text into byte-level pre-tokens, within which merges apply."""
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )

    def split(text: str) -> list[str]:
        pre_tokens = []
        for i, part in enumerate(special_pattern.split(text)):
            if i % 2:
                pre_tokens.append(_mark_special_token(part))
            else:
                pre_tokens += [
                    pre_token for pre_token, _ in pre_tokenize(normalize(part))
                ]
        return pre_tokens

    return split


def encode(codec: BpeCodec, text: Column | str) -> Column:
    """Encode text as token ids, packed into one binary value as little-endian uint32.

    Null text is treated as empty. No special tokens are added, but those present
    in the text are mapped to their ids. Texts and words are never truncated.
    When identical pairs overlap, the leftmost one is merged.
    """
    return _map_ids(codec, text, RaggedArray.to_binary, "binary")


def decode(codec: BpeCodec, token_ids: Column | str) -> Column:
    """Decode ids from :func:`encode` to text, keeping special tokens. Null is treated as empty.

    If the tokenizer has no decoder, its tokens are joined with spaces.
    """

    def decode_batch(values: pa.Array) -> pa.Array:
        decoded = []
        for (chunk,) in in_portions(values):
            ids = np.frombuffer(b"".join(chunk.to_pylist()), TOKEN_ID)
            lengths = pc.binary_length(chunk).to_numpy() // TOKEN_ID.itemsize
            decoded.append(codec.decode(RaggedArray.with_lengths(ids, lengths)))
        return pa.concat_arrays(decoded)

    return text_of(
        F.arrow_udf(decode_batch, "binary")(F.coalesce(token_ids, F.lit(b""))).cast(
            "string"
        )
    )


def encode_and_decode(
    docs: DataFrame, codec: BpeCodec, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` columns in one pass, without a shuffle.

    See :func:`encode` and :func:`decode`. Duplicate rows are preserved, and empty
    input returns no rows. Existing columns with the same names are overwritten.
    """

    def to_result_struct(ids: RaggedArray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [ids.to_binary(), codec.decode(ids)], ["ids", "text"]
        )

    struct_col = F.col("token_ids")
    result = _map_ids(
        codec, text_column, to_result_struct, "struct<ids binary, text binary>"
    )
    return docs.withColumn("token_ids", result).withColumns(
        {
            "n_tokens": (F.octet_length(struct_col["ids"]) / TOKEN_ID.itemsize).cast(
                "bigint"
            ),
            "decoded": text_of(struct_col["text"].cast("string")),
            "token_ids": struct_col["ids"],
        }
    )


def _map_ids(
    codec: BpeCodec,
    text: Column | str,
    transform: Callable[[RaggedArray], pa.Array],
    return_type: str,
) -> Column:
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = codec.encoder()
        for texts in batches:
            yield from map(transform, encoder.encode(texts))
        del encoder
        release_memory()

    return F.arrow_udf(encode_batches, return_type).asNondeterministic()(text_of(text))
