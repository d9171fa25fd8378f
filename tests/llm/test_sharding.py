import random
import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, get_query_plan
from weirhouse.llm.queries import balanced_shards
from weirhouse.llm.sharding import assign_shards, write_shards

DOC_SIZE_SCHEMA = "doc_id bigint, size bigint"
LINK_SCHEMA = "first bigint, second bigint"


def assert_contiguous_slots(shards_pdf):
    for _, shard in shards_pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_label_propagation_reduces_edge_cut_and_balances_shards(spark):
    rng = random.Random(1)
    sizes = [(node, rng.randint(50, 150)) for node in range(800)]
    links = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(800)
        for _ in range(4)
    ]
    shards_df = assign_shards(
        frame(spark, DOC_SIZE_SCHEMA, sizes),
        frame(spark, LINK_SCHEMA, links),
        4,
        max_passes=6,
    )
    assert "Python" not in get_query_plan(shards_df) and "Arrow" not in get_query_plan(
        shards_df
    )
    shards_pdf = shards_df.toPandas()
    shard_by_doc = dict(zip(shards_pdf.doc_id, shards_pdf.shard))
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.25 * len(links)
    shard_sizes = shards_pdf.groupby("shard")["size"].sum()
    assert len(shards_pdf) == 800 and shard_sizes.max() < 1.05 * shard_sizes.mean()
    assert_contiguous_slots(shards_pdf)


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, tmp_path):
    rows = [row for row in make_edge_case_documents() if len(row[1] or "") < 1_000]
    rows += [
        (seed, prose(0 if seed < 700 else seed, 30), "en", "web")
        for seed in range(2_100)
    ]
    rows += [
        (3_000 + seed, prose(-1 - seed // 5, 30), "en", "web") for seed in range(200)
    ]
    docs_df = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    shards_pdf = balanced_shards(spark, str(tmp_path)).toPandas()

    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (-1 if doc_id is None else doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded
    ]
    assert_rows_equal(
        zip(shards_pdf.doc_id.fillna(-1), shards_pdf["size"], shards_pdf.text_crc32),
        expected,
    )
    shard_sizes = shards_pdf.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 8
        and shard_sizes.max() - shard_sizes.min() < 0.05 * shard_sizes.mean()
    )
    assert_contiguous_slots(shards_pdf)
    shards_per_text = (
        shards_pdf[shards_pdf.doc_id.between(3_000, 3_199)]
        .groupby("text_crc32")
        .shard.nunique()
    )
    assert (shards_per_text == 1).all()
    assert (
        shards_pdf[shards_pdf.doc_id.between(0, 699)].shard.value_counts().max() > 200
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, -4), (None, 3), (None, 3), (1, 0)]]
)
def test_assign_shards_handles_empty_input_and_edge_case_sizes_and_links(spark, rows):
    links_df = frame(spark, LINK_SCHEMA, [(1, 1), (1, None), (1, 99), (1, 2), (2, 1)])
    shards_df = assign_shards(
        with_conflicting_columns(frame(spark, DOC_SIZE_SCHEMA, rows)), links_df, 3
    )
    assert_rows_equal(shards_df.select("doc_id", "size"), rows)
    assert_contiguous_slots(shards_df.toPandas())


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    rows = [(n % 2, n // 2) for n in random.Random(2).sample(range(400), 400)]
    write_shards(frame(spark, "shard int, slot bigint", rows), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(200))
