import json
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    TEXTS,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, configured, frame
from weirhouse.llm.grammar import Grammar, compress
from weirhouse.llm.token_files import read_token_files, write_token_files
from weirhouse.llm.tokenizer_files import build_library_encoder, read_tokenizer

PHRASES = st.lists(
    st.tuples(st.lists(st.integers(0, 4), max_size=5), st.integers(1, 20))
)


@given(PHRASES, st.integers(0, 200), st.integers(0, 200))
def test_grammar_round_trips_any_slice(phrases, start, stop):
    ids = np.array(
        [token for phrase, repeats in phrases for token in phrase * repeats], np.uint32
    )
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize(
    "vocabulary, length", [(50, 500), (30_000, 90_000), (200_000, 60_000)]
)
def test_compresses_repeats_for_any_vocabulary_size(vocabulary, length):
    ids = np.tile(
        np.random.default_rng(1).integers(vocabulary, size=length, dtype=np.uint32), 12
    )
    grammar = compress(ids)
    assert len(grammar.rules) > 0 and len(grammar.sequence) < 0.7 * len(ids)
    assert np.array_equal(Grammar.from_bytes(grammar.to_bytes()).expand(), ids)


def max_pair_count(sequence):
    """Return the highest number of non-overlapping occurrences of any adjacent pair."""
    pair_counts, last_end_by_pair = Counter(), {}
    for i, pair in enumerate(pairwise(sequence.tolist())):
        if last_end_by_pair.get(pair) != i:
            pair_counts[pair] += 1
            last_end_by_pair[pair] = i + 1
    return max(pair_counts.values(), default=0)


@given(PHRASES)
def test_compress_replaces_all_frequent_pairs(phrases):
    ids = np.array(
        [token for phrase, repeats in phrases for token in phrase * repeats], np.uint32
    )
    assert max_pair_count(compress(ids).sequence) < 4


def test_compress_replaces_repeated_passage_in_mostly_random_input():
    noise = np.random.default_rng(1).integers(20_000, size=200_000, dtype=np.uint32)
    ids = np.concatenate(
        [np.append(chunk, noise[:256]) for chunk in np.split(noise, 8)]
    )
    grammar = compress(ids)
    assert len(grammar.sequence) == len(noise) - 255 + 8
    assert np.array_equal(grammar.expand(), ids)


def test_rule_ids_exceed_16_bits_when_it_improves_compression():
    ids = np.tile(
        np.random.default_rng(1).integers(30_000, size=90_000, dtype=np.uint32), 24
    )
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    assert max_pair_count(grammar.sequence) < 4
    assert np.array_equal(grammar.expand(), ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_match_reference_tokenizer(spark, tmp_path, name):
    rows = [
        (n * 7 % 400, prose(n, n % 50), "en", "web") for n in range(400)
    ] + make_edge_case_documents()
    docs_df = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))
    path = str(tmp_path / "tokens")
    write_token_files(docs_df, path, read_tokenizer(name), end_id=1, shard_tokens=700)

    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    expected = []
    offset = 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    assert_rows_equal(read_token_files(spark, path), expected)
    expected_in_range = [
        row for row in expected if row[0] is not None and -5 <= row[0] <= 120
    ]
    assert_rows_equal(
        read_token_files(spark, path, between=(-5, 120)), expected_in_range
    )


@settings(deadline=None, max_examples=30)
@given(st.lists(TEXTS, min_size=10, max_size=30))
def test_per_word_encoding_matches_full_text_encoding(texts):
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    batches = build_library_encoder(tokenizer_json).encode(pa.array(texts))
    actual = [ids.tolist() for batch in batches for ids in batch]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert actual == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("normalizers", [["NFC", "Lowercase"], ["NFD"], []])
@pytest.mark.parametrize("added", [[], ["ab"]])
def test_plain_word_fast_path_matches_reference_tokenizer(normalizers, added):
    config = json.loads(read_tokenizer("word_bpe_49k.json"))
    config["normalizer"]["normalizers"] = [{"type": name} for name in normalizers]
    tokenizer = Tokenizer.from_str(json.dumps(config))
    tokenizer.add_tokens(added)
    texts = [f"{c} J{c}ab {c}{c} e{c}" for c in map(chr, range(0x600))]
    batches = build_library_encoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for batch in batches for ids in batch] == [
        encoding.ids for encoding in expected
    ]


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    path = str(tmp_path / "tokens")
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    write_token_files(frame(spark, DOCUMENT_SCHEMA, []), path, tokenizer_json, end_id=1)
    assert read_token_files(spark, path).collect() == []


def test_write_preserves_session_arrow_batch_size(spark, tmp_path):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    tokenizer_name = "word_bpe_49k.json"
    with configured(spark, {conf_key: "20MB"}):
        write_token_files(
            frame(spark, DOCUMENT_SCHEMA, []),
            str(tmp_path),
            read_tokenizer(tokenizer_name),
            1,
        )
        assert spark.conf.get(conf_key) == "20MB"
