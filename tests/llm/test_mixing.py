from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame
from weirhouse.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    compute_leaf_budgets,
    mix_sources,
)


def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark):
    available_tokens = {
        ("web", "en", "small"): 10,
        ("web", "en", "large"): 1_000,
        ("web", "de", "large"): 1_000,
        ("books", "en", "large"): 1_000,
        ("books", "de", "small"): 20,
        ("books", "de", "banned"): 1_000,
        ("code", None, "small"): 50,
    }
    levels = [
        MixtureLevel("domain", {"web": 2, "books": 1, "code": 1}),
        MixtureLevel("lang", {"en": 3}),
        MixtureLevel("source", {"banned": 0}),
    ]
    token_counts_df = frame(
        spark, "path array<string>, tokens bigint", available_tokens.items()
    )
    budgets_df = compute_leaf_budgets(
        token_counts_df, MixtureConfig(levels, tokens=1_300, max_epochs=2)
    )
    assert {tuple(row.path): row.budget for row in budgets_df.collect()} == {
        ("web", "en", "small"): 20,
        ("web", "en", "large"): 580,
        ("web", "de", "large"): 200,
        ("books", "en", "large"): 360,
        ("books", "de", "small"): 40,
        ("code", None, "small"): 100,
    }


def test_each_leaf_samples_across_epochs_until_budget_is_met(spark):
    rows = [
        (n, "word " * (n % 17), "en", "hot" if n % 10 else "rare") for n in range(1_500)
    ]
    docs = frame(spark, DOCUMENT_SCHEMA, rows)
    config = MixtureConfig([MixtureLevel("source")], tokens=6_000, max_epochs=4, seed=7)
    sort_keys = [
        F.xxhash64(F.lit(7), F.lit(epoch), F.xxhash64("doc_id", "text"))
        for epoch in range(4)
    ]
    candidates = docs.select(
        "doc_id", "source", F.posexplode(F.array(*sort_keys))
    ).collect()
    expected, sampled_tokens = [], Counter()
    for doc_id, source, epoch, _ in sorted(candidates, key=lambda row: row[2:]):
        if sampled_tokens[source] < 3_000:
            sampled_tokens[source] += doc_id % 17 + 1
            expected.append((doc_id, epoch))
    assert max(epoch for _, epoch in expected) == 2
    assert_rows_equal(
        mix_sources(docs.repartition(3), config).select("doc_id", "epoch"), expected
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()])
def test_budget_exceeding_corpus_size_selects_every_row_in_every_epoch(spark, rows):
    docs = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))
    result_df = mix_sources(
        docs,
        MixtureConfig(
            [MixtureLevel("lang"), MixtureLevel("source")], share=10, max_epochs=2
        ),
    )
    assert result_df.dtypes == [*docs.dtypes, ("epoch", "int")]
    expected = [(*row, epoch) for row in rows for epoch in (0, 1)]
    assert_rows_equal(
        result_df.select("doc_id", "text", "lang", "source", "epoch"), expected
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("source", {"web": -1})
