import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.word_cache import WordCache

# Words near the size limits of a cache slot, and words that differ only in trailing NULs or past the key length.
BOUNDARY_WORDS = [
    "a",
    "a\0",
    "\0" * 32,
    "x" * 16,
    "x" * 17,
    "é" * 16,
    "東" * 10 + "ab",
    "東" * 10 + "abc",
    "東" * 10 + "abd",
]


def code_points_of(words: pa.Array) -> pa.ListArray:
    code_points = [
        [ord(char) for char in word if char != "-"] for word in words.to_pylist()
    ]
    return pa.array(code_points, pa.list_(pa.uint32()))


@pytest.mark.parametrize("size", [1, 7, 1000])
@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(BOUNDARY_WORDS) | st.text("ab-é", min_size=1), unique=True
        ),
        max_size=6,
    )
)
def test_token_ids_are_independent_of_cache_state(size, batches):
    cache = WordCache(size, code_points_of)
    for batch in batches * 2:
        words = pa.array(batch, pa.string())
        assert cache.ids_of(words).to_pylist() == code_points_of(words).to_pylist()


def test_cached_word_is_not_reencoded():
    encoded_words = []

    def encode(words):
        encoded_words.extend(words.to_pylist())
        return code_points_of(words)

    cache = WordCache(1000, encode)
    for batch in (["one", "two", "y" * 40], ["two", "three", "one", "y" * 40]):
        cache.ids_of(pa.array(batch))
    assert encoded_words == ["one", "two", "y" * 40, "three", "y" * 40]
