"""Token files: a tokenized corpus sorted by document id, Re-Pair compressed with random access.

A token file directory contains two Parquet tables.

``shards``
    One row per run of whole documents: their ``ids`` and token ``counts``, and their
    tokens as one :class:`~weirhouse.llm.grammar.Grammar`. ``offset`` is the shard's
    token offset within its ``part``, the id range partition written by one task.
``parts``
    The global token offset of each partition. It is written last, so a directory
    without it is incomplete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.llm.arrays import RaggedArray, lengths_to_offsets, chunk_by_weight
from weirhouse.llm.grammar import Grammar, compress
from weirhouse.llm.rows import compute_id_boundaries, small_batches, text_of
from weirhouse.llm.tokenizer_files import build_library_encoder
from weirhouse.llm.word_memo import TOKEN_ID
from weirhouse.storage import publish

_SHARD_SCHEMA = (
    "part int, offset bigint, tokens bigint, first_id bigint, last_id bigint,"
    " ids array<bigint>, counts array<bigint>, grammar binary"
)
# Shards are megabytes each, and Parquet would otherwise buffer at least 100 rows per file.
_SHARDS_PER_FILE = 16


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = 1_000_000,
    docs_per_partition: int = 50_000,
) -> None:
    """Tokenize each full text, append ``end_id``, and write to a new directory in id order.

    A shard is flushed once it reaches ``shard_tokens``, which bounds task memory. Each
    task handles about ``docs_per_partition`` documents. A null text is treated as empty
    and stored as ``end_id`` alone. Null ids sort first. Rows with duplicate ids are all
    kept, ordered by text. A very long text produces an oversized shard. Other columns
    are ignored, and empty input produces files with no rows.
    """
    spark = docs.sparkSession
    texts_df = docs.select(F.col(id_column).cast("bigint"), text_of(text_column)).toDF(
        "id", "text"
    )
    num_partitions = max(
        math.ceil(texts_df.count() / docs_per_partition),
        spark.sparkContext.defaultParallelism,
    )
    boundaries = compute_id_boundaries(texts_df, "id", num_partitions)
    sorted_df = (
        boundaries.locate(texts_df, "part", F.col("id"), field="id")
        .repartitionById(boundaries.size + 1, "part")
        .sortWithinPartitions("id", "text")
    )
    shards = sorted_df.mapInArrow(
        partial(_encode_shards, tokenizer_json, end_id, shard_tokens), _SHARD_SCHEMA
    )
    with small_batches(spark):
        shards.write.option("maxRecordsPerFile", _SHARDS_PER_FILE).parquet(
            f"{path}/shards"
        )

    # The global window is small: one row per partition, at most about MAX_RANGES.
    partition_sizes = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("tokens").alias("tokens"))
    )
    partition_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    publish(
        partition_sizes.select("part", partition_offset.alias("before")),
        f"{path}/parts",
    )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each ``doc_id`` with its global ``start`` offset, ``n_tokens`` and ``token_ids``.

    Token ids are packed into one binary value as little-endian unsigned 32-bit integers.
    ``between`` selects an inclusive range of document ids: shards outside it are
    pruned, and only the matching part of a shard is decompressed.
    """
    shards = _read_shards(spark, path)
    if between is not None:
        shards = shards.filter(
            (F.col("last_id") >= between[0]) & (F.col("first_id") <= between[1])
        )
    with_offsets = shards.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")
    return with_offsets.selectExpr(
        "before + offset AS start", "ids", "counts", "grammar"
    ).mapInArrow(
        partial(_decode_documents, between),
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _encode_shards(
    tokenizer_json: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode the sorted documents of one partition into shards."""
    encoder = build_library_encoder(tokenizer_json)
    pending, offset, pending_tokens = [], 0, 0
    for batch in batches:
        keys = batch.select(["part", "id"])
        for encoded in encoder.encode(batch["text"]):
            terminated = np.insert(encoded.values, encoded.offsets[1:], end_id)
            token_ids = RaggedArray.with_lengths(terminated, encoded.lengths + 1)
            for rows in chunk_by_weight(token_ids.lengths, shard_tokens):
                pending.append((keys[rows], token_ids[rows]))
                pending_tokens += len(token_ids[rows].values)
                if pending_tokens >= shard_tokens:
                    yield _build_shard(pending, offset)
                    pending = []
                    offset = offset + pending_tokens
                    pending_tokens = 0
            keys = keys[len(token_ids) :]
    if pending:
        yield _build_shard(pending, offset)


def _build_shard(
    pending: list[tuple[pa.RecordBatch, RaggedArray]], offset: int
) -> pa.RecordBatch:
    keys = pa.concat_batches([chunk for chunk, _ in pending])
    tokens = RaggedArray.stack([chunk for _, chunk in pending])
    return pa.record_batch(
        {
            "part": keys["part"][:1],
            "offset": [offset],
            "tokens": [len(tokens.values)],
            "first_id": pa.array([pc.min(keys["id"])], pa.int64()),
            "last_id": pa.array([pc.max(keys["id"])], pa.int64()),
            "ids": pa.ListArray.from_arrays([0, len(keys)], keys["id"]),
            "counts": [tokens.lengths],
            "grammar": [compress(tokens.values).to_bytes()],
        }
    )


def _decode_documents(
    between: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, id_list, counts, grammar in zip(*batch.columns):
            doc_ids = id_list.values
            first = 0
            stop = len(id_list)
            if between is not None:
                non_null_ids = doc_ids.drop_null().to_numpy()
                first = doc_ids.null_count + non_null_ids.searchsorted(between[0])
                stop = doc_ids.null_count + non_null_ids.searchsorted(
                    between[1], "right"
                )
            if first >= stop:
                continue
            offsets = lengths_to_offsets(counts.values.to_numpy())[first : stop + 1]
            tokens = Grammar.from_bytes(grammar.as_py()).expand(offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[first:stop],
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": RaggedArray(
                        tokens.astype(TOKEN_ID), offsets - offsets[0]
                    ).to_binary(),
                }
            )
