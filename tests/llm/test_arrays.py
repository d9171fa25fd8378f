import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import reference_connected_components
from weirhouse.llm.arrays import RaggedArray, chunk_by_weight, union_components
from weirhouse.llm.letters import hash_ngrams, extract_letters, hash_words


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_components_uses_smallest_node_as_root(edges):
    roots = np.arange(30)
    for batch in (edges[::2], edges[1::2]):
        union_components(roots, *np.array(batch, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(30), edges)


@given(st.lists(st.integers(0, 20)), st.integers(1, 30))
def test_chunks_cover_all_rows_and_respect_weight_limit(weights, limit):
    chunks = [weights[row_slice] for row_slice in chunk_by_weight(weights, limit)]
    assert sum(chunks, []) == weights
    assert all(sum(chunk) <= limit or len(chunk) == 1 for chunk in chunks)


def test_lookup_replaces_indices_with_row_values():
    result = RaggedArray.of([[1, 2], [], [3]], int).lookup(
        RaggedArray.of([[2, 0], [], [1, 2]], int)
    )
    assert result.to_lists().to_pylist() == [[3, 1, 2], [], [3]]


def test_word_hashes_are_position_independent():
    hashes = hash_words(
        extract_letters(pa.array(["Straße, 12 ab", "", "ab STRAßEN straße"])), [4]
    )
    (singular, short), empty, (short_repeat, plural, singular_repeat) = hashes
    assert len(empty) == 0
    assert (singular == singular_repeat).all() and (short == short_repeat).all()
    assert singular[0] != plural[0] and singular[1] == plural[1] and short[1] == 0


def test_ngrams_do_not_cross_document_boundaries():
    standalone = hash_ngrams(extract_letters(pa.array(["ab c"])), 4, 16)
    batched = hash_ngrams(extract_letters(pa.array(["xyz", "ab c"])), 4, 16)
    assert all(
        (expected == actual[-len(expected) :]).all()
        for expected, actual in zip(standalone, batched)
    )
