from collections import Counter

import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import configured, frame
from weirhouse.llm import queries
from weirhouse.llm.rows import in_portions
from weirhouse.llm.tokenizer_files import read_tokenizer
from weirhouse.storage import materialize

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_corpus(spark, corpus_dir, documents, labels):
    docs = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, documents))
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    frame(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return docs


def test_each_stage_takes_effect_and_filters_preserve_clean_documents(spark, tmp_path):
    english = [(seed, prose(seed, 200), "en", f"src{seed % 3}") for seed in range(200)]
    greek = [
        (seed, prose(seed, 200, "αβγδεζηθ"), "el", "src12") for seed in range(200, 240)
    ]
    # "grak" is a made-up toxic word.
    toxic = [
        (seed, prose(seed, 200) + " grak", "en", "src0") for seed in range(300, 340)
    ]
    duplicates = [
        (400, english[1][1], "en", "src5"),
        (401, english[2][1].upper(), "en", "src5"),
    ]
    labels = [
        (row[0], int(row in toxic)) for row in english[::2] + greek[::2] + toxic[::2]
    ]
    docs = write_corpus(
        spark,
        tmp_path,
        [*english, *greek, *toxic, *duplicates, *make_edge_case_documents()],
        labels,
    )

    retained_ids = [[row.doc_id for row in docs.collect()]]
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        retained_ids.append([row.doc_id for row in docs.select("doc_id").collect()])
    dropped_ids = [
        set(before) - set(after)
        for before, after in zip(retained_ids, retained_ids[1:])
    ]
    clean_ids = {row[0] for row in english + greek}
    assert dropped_ids[0] == {row[0] for row in toxic}
    assert {9_000, 9_001, 9_005} <= dropped_ids[1] and not dropped_ids[1] & clean_ids
    assert dropped_ids[2] == {400, 401} and retained_ids[3].count(9_103) == 2
    assert dropped_ids[3] and set(retained_ids[4]) < set(retained_ids[3])
    assert sorted(retained_ids[5], key=str) == sorted(retained_ids[4], key=str)


@pytest.mark.parametrize("single_pass", [False, True])
def test_equally_weighted_sources_contribute_equal_token_counts(
    spark, tmp_path, single_pass
):
    # Synthetic documents, half of them in a script that does not use spaces.
    spaced = [(n, "word " * 30, "en", "src0") for n in range(100)]
    unspaced = [(n, "山川" * 8, "en", "src1") for n in range(100, 200)]
    docs = write_corpus(spark, tmp_path, spaced + unspaced, [])
    corpus_dir = str(tmp_path)
    if single_pass:
        mixed_df = corpus_pipeline.mixed(spark, docs, corpus_dir)
    else:
        mixed_df = queries.source_mixture(spark, corpus_dir)

    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER))
    token_counts = Counter()
    for source, text in mixed_df.select("source", "text").collect():
        token_counts[source] += (
            len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
        )
    assert token_counts["src0"] > 0 and token_counts["src1"] == pytest.approx(
        token_counts["src0"], rel=0.02
    )


@pytest.mark.parametrize("documents", [[], [(1, "alone", "en", "src0")]])
def test_handles_empty_or_single_document_corpus(spark, tmp_path, documents):
    write_corpus(spark, tmp_path, documents, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.select("doc_id", "n_tokens").collect() == [(1, 1)] * len(documents)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_processes_large_partition_in_small_batches(
    spark, tmp_path, monkeypatch, name
):
    def chunk_with_size_check(*columns, **kwargs):
        if TaskContext.get() is not None and columns[0].nbytes > 4_500_000:
            raise MemoryError(f"a batch of {columns[0].nbytes} bytes")
        return in_portions(*columns, **kwargs)

    monkeypatch.setattr("weirhouse.llm.rows.in_portions", chunk_with_size_check)
    monkeypatch.setattr(
        "weirhouse.llm.tokenizer_files.in_portions", chunk_with_size_check
    )
    documents = [
        (seed, prose(seed, 50).ljust(100_000), "en", "src0") for seed in range(60)
    ]
    docs = write_corpus(
        spark, tmp_path, documents, [(seed, seed % 2) for seed in range(60)]
    )
    with configured(spark, {BATCH_BYTES_CONF: "64MB"}):
        stage = dict(corpus_pipeline.STAGES)[name]
        assert (
            materialize(
                stage(spark, materialize(docs.coalesce(1)), str(tmp_path))
            ).count()
            > 0
        )


def test_run_restores_session_batch_size(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    with configured(spark, {BATCH_BYTES_CONF: "32MB"}):
        corpus_pipeline.run(spark, str(tmp_path))
        assert spark.conf.get(BATCH_BYTES_CONF) == "32MB"
