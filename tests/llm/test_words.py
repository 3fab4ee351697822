"""Tests for word hashing and the underlying array helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slowspot.llm.arrays import KeyTable, lengths_to_offsets, distinct_per_row, mix_keys
from slowspot.llm.words import WORD, hash_words
from tests.llm.support import EDGE_CASE_TEXTS, words_of


def test_word_keys_match_iff_words_are_equal():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    keys, offsets = hash_words(pa.array(texts))
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(words, keys))) == len(set(words)) == len(set(keys))


@settings(deadline=None, max_examples=25)
@given(st.lists(st.text(st.characters(codec="utf-8"))))
def test_key_counts_match_word_regex(texts):
    offsets = hash_words(pa.array(texts, pa.string())).bounds
    assert np.diff(offsets).tolist() == [len(WORD.findall(text)) for text in texts]


@given(st.lists(st.lists(st.integers(0, 3))))
def test_distinct_values_are_counted_per_row(rows):
    flat = np.array([value for row in rows for value in row], np.int64)
    values, counts, offsets = distinct_per_row(
        flat, lengths_to_offsets([len(row) for row in rows])
    )
    for row, start, end in zip(rows, offsets, offsets[1:]):
        assert np.repeat(values[start:end], counts[start:end]).tolist() == sorted(row)
        assert end - start == len(set(row))


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_key_table_returns_all_matching_pairs(build_keys, probe_keys):
    matches = KeyTable(mix_keys(np.array(build_keys, np.uint64))).matches(
        mix_keys(np.array(probe_keys, np.uint64))
    )
    expected = [
        (i, j)
        for i, probe in enumerate(probe_keys)
        for j, key in enumerate(build_keys)
        if probe == key
    ]
    assert list(zip(*matches)) == expected
