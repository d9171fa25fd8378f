import json
import tracemalloc
from functools import partial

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
from tests.support import assert_rows_equal, frame, get_query_plan
from weirhouse.llm import tokenizer_files
from weirhouse.llm.arrays import RaggedArray
from weirhouse.llm.bpe import BpeCodec, PairIndex, decode, encode, encode_and_decode
from weirhouse.llm.tokenizer_files import read_tokenizer, token_count
from weirhouse.llm.word_memo import WordMemo


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    tokenizer_json = read_tokenizer(request.param)
    return BpeCodec.from_json(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(TEXTS, min_size=1, max_size=4), max_size=3))
def test_batch_encoding_matches_reference_tokenizer(both, batches):
    codec, tokenizer = both
    encoder = codec.encoder()
    for texts in batches:
        actual = [
            ids.tolist() for chunk in encoder.encode(pa.array(texts)) for ids in chunk
        ]
        assert actual == [encode_with_library(tokenizer, text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    codec, tokenizer = both
    monkeypatch.setattr(tokenizer_files, "WordMemo", partial(WordMemo, capacity=150))
    monkeypatch.setattr("weirhouse.llm.bpe._INDEXED_BYTES", 700)
    texts = [prose(seed, 50) for seed in range(20)]
    actual = [
        ids.tolist()
        for chunk in codec.encoder().encode(pa.array(texts))
        for ids in chunk
    ]
    assert actual == [encode_with_library(tokenizer, text) for text in texts]


def test_indexing_pairs_in_small_batches_does_not_change_token_ids(both, monkeypatch):
    codec, tokenizer = both
    monkeypatch.setattr("weirhouse.llm.bpe._PAIRS_AT_ONCE", 7)
    texts = [prose(1, 50), "a" * 41, "!" * 30]
    actual = [
        ids.tolist()
        for chunk in codec.encoder().encode(pa.array(texts))
        for ids in chunk
    ]
    assert actual == [encode_with_library(tokenizer, text) for text in texts]


def test_pair_index_peak_memory_is_close_to_retained_memory(both):
    codec, _ = both
    letters = np.random.default_rng(0).integers(ord("a"), ord("z"), 1_000_000)
    words = RaggedArray.with_lengths(codec.letter_ids[0][letters], [10] * 100_000)
    tracemalloc.start()
    try:
        index = PairIndex(words, codec.merges)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert index.active_ranks and peak_bytes < 1.5 * retained_bytes


def test_encode_and_token_count_tasks_release_memory(spark, tmp_path, monkeypatch):
    for module in ("bpe", "tokenizer_files"):
        monkeypatch.setattr(
            f"weirhouse.llm.{module}.release_memory", (tmp_path / module).touch
        )
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    df = frame(spark, "text string", [("a",)])
    df.select(encode(BpeCodec.from_json(tokenizer_json), "text")).collect()
    df.select(token_count("text", tokenizer_json)).collect()
    assert {path.name for path in tmp_path.iterdir()} == {"bpe", "tokenizer_files"}


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()])
def test_edge_case_round_trip_matches_reference_tokenizer(spark, both, rows):
    codec, tokenizer = both
    result_df = encode_and_decode(
        with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows)), codec
    )
    assert "Exchange" not in get_query_plan(result_df)
    expected = [
        (row[0], np.array(ids, "<u4").tobytes(), len(ids), tokenizer.decode(ids, False))
        for row, ids in ((row, encode_with_library(tokenizer, row[1])) for row in rows)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "token_ids", "n_tokens", "decoded"), expected
    )


def test_decode_handles_unknown_ids_and_truncated_characters(spark, both):
    codec, tokenizer = both
    sequences = [
        [],
        [500, 4_000_000, 600],
        encode_with_library(tokenizer, "é🙂日")[:-1],
    ]
    df = frame(
        spark,
        "ids binary",
        [(None,), *[(np.array(ids, "<u4").tobytes(),) for ids in sequences]],
    )
    expected = [("",), *[(tokenizer.decode(ids, False),) for ids in sequences]]
    assert_rows_equal(df.select(decode(codec, "ids")), expected)
    round_trip_df = frame(spark, "text string", [("A test",)]).select(
        decode(codec, encode(codec, "text"))
    )
    assert_rows_equal(
        round_trip_df, [(tokenizer.decode(encode_with_library(tokenizer, "A test")),)]
    )


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(read_tokenizer("word_bpe_49k.json"))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError):
        BpeCodec.from_json(json.dumps(config))
