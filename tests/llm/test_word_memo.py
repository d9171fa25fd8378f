import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from weirhouse.llm.arrays import RaggedArray
from weirhouse.llm.word_memo import TOKEN_ID, WordMemo

# These words differ only in a byte the hash ignores, so they collide in the same slot.
COLLIDING_WORDS = [f"{'a' * 9}{letter}{'a' * 40}" for letter in "xyz"]
WORDS = st.one_of(
    st.text("ab\x00é", max_size=3),
    st.text(max_size=30),
    st.sampled_from(COLLIDING_WORDS),
)


def code_points(words):
    return RaggedArray.of(
        [[7, *map(ord, word)] for word in words.to_pylist()], TOKEN_ID
    )


@settings(deadline=None)
@given(st.lists(st.lists(WORDS, unique=True)), st.integers(1, 60))
def test_hash_collisions_and_full_cache_do_not_change_token_ids(batches, capacity):
    memo = WordMemo(code_points, capacity)
    for batch in batches:
        words = pa.array(["skipped", *batch], pa.string())[1:]
        assert memo.ids_of(words).to_lists() == code_points(words).to_lists()


def test_cached_word_is_not_reencoded_at_any_position():
    encoded_words = []

    def encode_words(words):
        encoded_words.extend(words.to_pylist())
        return code_points(words)

    memo = WordMemo(encode_words)
    memo.ids_of(pa.array(["a", "", "straßenbahnhaltestelle", "of"]))
    memo.ids_of(pa.array(["of", "straßenbahnhaltestelle", "new", "", "a"]))
    assert encoded_words == ["a", "", "straßenbahnhaltestelle", "of", "new"]
