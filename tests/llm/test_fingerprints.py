import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import frame
from weirhouse.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_snapshots,
    compare_versions,
    fingerprint,
    fingerprint_difference,
    paragraph_digests,
)

VERSION_SCHEMA = "text string, edited string"


def edited(text, num_edits):
    lines = text.split("\n")
    for i in random.Random(num_edits).sample(range(len(lines)), num_edits):
        lines[i] += " more"
    return "\n".join(lines)


def assert_difference_matches(diff, old_text, new_text):
    before = paragraph_digests(old_text or "")
    after = paragraph_digests(new_text or "")
    assert sorted(digest % 2**64 for digest in diff.removed) == sorted(before - after)
    assert sorted(digest % 2**64 for digest in diff.added) == sorted(after - before)
    assert diff.likeness == (
        len(before & after) / len(before | after) if before | after else 1
    )


def test_recovers_diff_and_grows_fingerprint_only_as_needed(spark):
    long_text = prose(1, 60_000)
    pairs = [
        (long_text, edited(long_text, num_edits)) for num_edits in (0, 1, 40, 5_000)
    ]
    pairs += [("a\nb\na\na", "b\na")] * 2 + [
        (old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS
    ]
    df = with_conflicting_columns(frame(spark, VERSION_SCHEMA, pairs))
    results = compare_versions(df, "text", ["edited"]).collect()
    assert [(row.text, row.edited) for row in results] == pairs
    for row in results:
        assert_difference_matches(row.edited_difference, row.text, row.edited)
        assert (row.fingerprint == row.edited_fingerprint) == (
            row.edited_difference.likeness == 1
        )
    cell_counts = [row.edited_difference.cells for row in results[:4]]
    assert (
        cell_counts[0]
        == cell_counts[1]
        == DEFAULT_CELLS
        < cell_counts[2]
        < cell_counts[3]
    )


def test_stored_fingerprints_recover_only_small_diffs(spark):
    text = prose(2, 6_000)
    df = frame(
        spark, VERSION_SCHEMA, [(text, edited(text, 2)), (text, edited(text, 200))]
    )
    fingerprints_df = df.select(
        fingerprint("text").alias("old"), fingerprint("edited").alias("new")
    )
    (small_diff,), (large_diff,) = fingerprints_df.select(
        fingerprint_difference("old", "new")
    ).collect()
    assert_difference_matches(small_diff, text, edited(text, 2))
    assert large_diff is None


def test_compare_snapshots_handles_diffs_of_any_size(spark):
    text = prose(3, 3_000)
    old = {1: text, 2: text, 3: text, 4: "gone", 6: None}
    new = {1: text, 2: edited(text, 1), 3: edited(text, 100), 5: "come", 6: "filled"}
    schema = "doc_id bigint, text string"
    snapshot_dfs = [
        frame(spark, schema, [*snapshot.items(), (1, text), (None, "x")])
        for snapshot in (old, new)
    ]
    results = compare_snapshots(*snapshot_dfs).collect()
    assert sorted(row.doc_id for row in results) == [1, 2, 3, 4, 5, 6]
    for doc_id, diff in results:
        assert_difference_matches(diff, old.get(doc_id), new.get(doc_id))


def test_text_without_line_breaks_is_split_into_paragraphs():
    text = prose(4, 1_000).replace("\n", " ")
    assert len(paragraph_digests(text) - paragraph_digests(text + " More.")) <= 1
    assert len(paragraph_digests(text)) > 5


def test_empty_input_returns_no_rows_and_invalid_cell_count_raises(spark):
    assert (
        compare_versions(frame(spark, VERSION_SCHEMA, []), "text", ["edited"]).collect()
        == []
    )
    with pytest.raises(ValueError):
        fingerprint("text", cells=10)
