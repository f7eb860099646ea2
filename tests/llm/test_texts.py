"""Test word and shingle hashing against a regex-based reference tokeniser."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loopwise.llm.texts import (
    ALPHANUMERIC,
    NON_BLANK,
    iter_batch_slices,
    hash_shingles,
    split_words,
)

LONG_WORD = st.text("ab", min_size=7, max_size=30)
TEXTS = st.lists(
    st.none() | st.text("aAbZé語0 \n,\0", max_size=40) | LONG_WORD, max_size=6
)


def factorize(values) -> list[int]:
    """Encode values as integers by first appearance, so two lists get equal codes only if they map one to one."""
    codes = {}
    return [codes.setdefault(value, len(codes)) for value in values]


@pytest.mark.parametrize(
    ("kinds", "word"),
    [(ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (NON_BLANK, rb"\S+")],
)
@settings(deadline=None, database=None, derandomize=True)
@given(texts=TEXTS, width=st.integers(1, 5))
def test_hashes_match_iff_words_and_shingles_match(kinds, word, texts, width):
    texts = texts * 2
    expected = [re.findall(word, (text or "").encode().lower()) for text in texts]
    words = split_words(pa.array(["before", *texts], pa.string())[1:], kinds)
    assert words.counts.tolist() == list(map(len, expected))
    assert factorize(words.hashes) == factorize(sum(expected, []))

    shingles = [
        (row, tuple(tokens[i : i + width]))
        for row, tokens in enumerate(expected)
        for i in get_ngram_offsets(len(tokens), width)
    ]
    row_indices, hashes = hash_shingles(words.hashes, words.counts, width)
    assert row_indices.tolist() == [row for row, _ in shingles]
    assert factorize(hashes) == factorize(shingle for _, shingle in shingles)


def get_ngram_offsets(word_count: int, width: int) -> range:
    return range(max(word_count - width + 1, 1) if word_count else 0)


def test_batch_slices_cover_all_texts_and_respect_row_limit():
    texts = pa.array([None] * 50 + ["x" * 5_000] + ["x" * 100] * 50)
    batches = list(iter_batch_slices(texts, size=1_000, rows=10))
    assert [row for batch in batches for row in range(batch.start, batch.stop)] == list(
        range(len(texts))
    )
    assert max(batch.stop - batch.start for batch in batches) == 10
