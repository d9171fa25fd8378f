"""Integration tests that run the queries on stored tables and compare with reference libraries."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.support import assert_rows_equal
from weirhouse.llm import __main__ as command_line
from weirhouse.llm import queries
from weirhouse.llm.tokenizer_files import read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer(queries.TOKENIZER))


@pytest.fixture(scope="module")
def ids_of(data_dir, tokenizer):
    docs = (
        pq.read_table(Path(data_dir, "documents.parquet")).sort_by("doc_id").to_pydict()
    )
    encodings = tokenizer.encode_batch(
        [t or "" for t in docs["text"]], add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(docs["doc_id"], encodings)}


def test_stored_token_ids_match_reference_tokenizer_with_eos_appended(
    spark, data_dir, ids_of
):
    offsets = accumulate((len(ids) + 1 for ids in ids_of.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        for (doc_id, ids), offset in zip(ids_of.items(), offsets)
    ]
    assert_rows_equal(queries.stored_token_ids(spark, data_dir), expected)


def test_cli_writes_bpe_round_trip_digests(
    spark, data_dir, tmp_path, monkeypatch, tokenizer, ids_of
):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(
        ["bpe-round-trip", "--data-dir", data_dir, "--output", f"{tmp_path}/out"]
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
        for doc_id, ids in ids_of.items()
        for payloads in [(np.array(ids, "<u4"), tokenizer.decode(ids, False).encode())]
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_mixture_matches_target_language_weights(spark, data_dir, tokenizer):
    mixed_df = queries.source_mixture(spark, str(Path(data_dir).with_name("sf0.1")))
    rows = mixed_df.select("lang", "text").collect()
    token_counts = Counter()
    encodings = tokenizer.encode_batch(
        [row.text or "" for row in rows], add_special_tokens=False
    )
    for row, encoding in zip(rows, encodings):
        token_counts[row.lang] += len(encoding) + 1
    shares = {
        language: count / token_counts.total()
        for language, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.02)
