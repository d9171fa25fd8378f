"""Load tokenizer files and tokenize a corpus, caching the encoding of each distinct word."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from weirhouse.llm.arrays import RaggedArray, chunk_by_weight
from weirhouse.llm.rows import in_portions, release_memory, text_of
from weirhouse.llm.word_memo import TOKEN_ID, WordMemo

# Split patterns that never match or look across whitespace, and split letters from punctuation.
_WORDWISE_PATTERNS = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
# Normalisers that transform each word independently of its neighbours.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Latin, Greek and Cyrillic code points, in which no two letters compose into one.
_ALPHABETS = range(0x500)

_SPLIT_BYTES = 1_000_000
_WORDS_AT_ONCE = 50_000
_BYTES_PER_CALL = 100_000
_WORDS_PER_LINE = 32


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver, and its contents are serialised with the tasks.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def is_word_separable(description: dict) -> bool:
    """Return whether encoding whitespace-delimited words separately is known to give the same ids."""
    normalizer = description["normalizer"] or {"normalizers": []}
    first, *rest = _get_pre_tokenizers(description)
    added_tokens = [token["content"] for token in description["added_tokens"]]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first.get("pattern", {}).get("Regex") in _WORDWISE_PATTERNS
        and (first["behavior"], first["invert"]) == ("Removed", True)
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(re.search(r"^\w|[\s.,]", token) for token in added_tokens)
    )


def _get_pre_tokenizers(description: dict) -> list[dict]:
    pre_tokenizer = description["pre_tokenizer"] or {}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


class TextEncoder:
    """Encodes texts word by word with ``encode_words``, keeping the results in a bounded cache.

    If the tokenizer fails :func:`is_word_separable`, each text is treated as a single word.
    ``encode_words`` receives the uncached words from at most ``text_bytes`` of text per call.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], RaggedArray],
        wordwise: bool,
        text_bytes: int,
    ) -> None:
        self.text_bytes = text_bytes
        self._memo = WordMemo(encode_words)
        self._wordwise = wordwise

    def encode(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield the token ids of the texts in chunks. Texts must not be null."""
        for (chunk,) in in_portions(texts, limit=self.text_bytes):
            word_indices, distinct_words = self._numbered_words(chunk.cast(pa.string()))
            ids = self._memo.ids_of(distinct_words)
            for rows in chunk_by_weight(word_indices.lengths, _WORDS_AT_ONCE):
                yield ids.lookup(word_indices[rows])

    def _numbered_words(self, texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
        """Dictionary-encode the words, returning the indices for each text and the dictionary."""
        words, offsets = texts, np.arange(len(texts) + 1)
        if self._wordwise:
            split = pc.ascii_split_whitespace(_separate_punctuation(texts))
            words = split.values
            offsets = split.offsets.to_numpy()
        encoded = words.dictionary_encode()
        return RaggedArray(encoded.indices.to_numpy(), offsets), encoded.dictionary


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each period or comma that follows a-z, to reduce word cardinality."""
    content = RaggedArray.of_texts(texts)
    before = content.values[:-1]
    after = content.values[1:]
    is_punct = (after == ord(".")) | (after == ord(","))
    positions = (
        np.flatnonzero(is_punct & (before >= ord("a")) & (before <= ord("z"))) + 1
    )
    spaced = np.insert(content.values, positions, ord(" "))
    shifted_offsets = content.offsets + positions.searchsorted(content.offsets)
    return RaggedArray(spaced, shifted_offsets).to_binary().view(pa.string())


def build_library_encoder(tokenizer_json: str) -> TextEncoder:
    """Build a ``tokenizers``-backed encoder that does not truncate, pad or add special tokens."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    description = json.loads(tokenizer_json)
    wordwise = is_word_separable(description)
    if wordwise and description["model"].get("end_of_word_suffix"):
        encode_chunk = _LineEncoder(tokenizer, description).encode
    else:
        encode_chunk = partial(_encode_individually, tokenizer)

    def encode_words(words: pa.Array) -> RaggedArray:
        return RaggedArray.stack(
            [
                encode_chunk(*chunk)
                for chunk in in_portions(words, limit=_BYTES_PER_CALL)
            ]
        )

    return TextEncoder(encode_words, wordwise, _SPLIT_BYTES)


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """Return the number of tokens in the full text, or 0 for a null text."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = build_library_encoder(tokenizer_json)
        for texts in batches:
            lengths = [ids.lengths for ids in encoder.encode(texts)]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *lengths]))
        del encoder
        release_memory()

    return F.arrow_udf(count, "bigint")(text_of(text))


def _encode_individually(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    text_list = texts.to_numpy(zero_copy_only=False).tolist()
    encodings = tokenizer.encode_batch_fast(text_list, add_special_tokens=False)
    return RaggedArray.of([encoding.ids for encoding in encodings], TOKEN_ID)


class _LineEncoder:
    """Fast path for plain words, for word-separable tokenizers with an end-of-word suffix.

    A plain word contains only letters unchanged by normalisation, so it is already a single
    pre-token. Plain words are joined into lines for the tokenizer's model, and the ids are
    split again at end-of-word tokens. All other words go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, description: dict) -> None:
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        letters = [c for c in map(chr, _ALPHABETS) if c.isalpha() and normalize(c) == c]
        self._plain_word = f"^[{''.join(letters)}]+$"
        self._lowers = normalize("A") == "a"

        self._whole = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        byte_level_steps = [
            ByteLevel(add_prefix_space=step["add_prefix_space"], use_regex=False)
            for step in _get_pre_tokenizers(description)[1:]
        ]
        self._bare.pre_tokenizer = Sequence([WhitespaceSplit(), *byte_level_steps])

        vocab = tokenizer.get_vocab()
        suffix = description["model"]["end_of_word_suffix"]
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True

    def encode(self, words: pa.Array) -> RaggedArray:
        normalized = pc.ascii_lower(words) if self._lowers else words
        is_plain = pc.match_substring_regex(normalized, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        fallback_ids = _encode_individually(self._whole, words.filter(~is_plain))
        return RaggedArray.interleave(
            [fallback_ids, self._in_lines(normalized.filter(is_plain))], is_plain
        )

    def _in_lines(self, words: pa.Array) -> RaggedArray:
        line_offsets = pa.array(
            [*range(0, len(words), _WORDS_PER_LINE), len(words)], pa.int32()
        )
        lines = pc.binary_join(pa.ListArray.from_arrays(line_offsets, words), " ")
        ids = _encode_individually(self._bare, lines).values
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) == len(words):
            return RaggedArray(ids, np.append(0, word_ends))
        # Fall back: a word has no end-of-word token if its last letter is out of vocabulary.
        return _encode_individually(self._whole, words)
