"""Tests for word splitting, shingle hashing and batch slicing against pure Python references."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from driftmend.llm.batches import iter_slices
from driftmend.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    count_words,
    hash_shingles,
    shingles_by_width,
    split_words,
)

TEXTS = st.lists(
    st.text("abAB É,\n\x1f\xa0\U0001f600", max_size=14), min_size=1, max_size=6
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


@hypothesis_settings
@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    batch = pa.array(["cut off", *texts])[1:]
    patterns = {
        NON_SPACE: r"[^\x20\x09-\x0D]+",
        ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for word_bytes, pattern in patterns.items():
        expected = [re.findall(pattern, ascii_lower(text)) for text in texts]
        assert split_words(batch, word_bytes).as_lists().to_pylist() == expected
        assert count_words(batch, word_bytes).tolist() == list(map(len, expected))


@hypothesis_settings
@given(TEXTS)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts):
    words = split_words(pa.array(texts), NON_SPACE)
    shingles = [
        tuple(doc_words[start : start + 3])
        for doc_words in words.as_lists().to_pylist()
        for start in range(max(len(doc_words) - 2, bool(doc_words)))
    ]
    hashes, _ = hash_shingles(words, 3)
    assert (
        len(set(hashes))
        == len(set(shingles))
        == len(set(zip(hashes, shingles, strict=True)))
    )
    assert set(hashes) <= {
        h
        for _, width_hashes in shingles_by_width(words, [1, 2, 3])
        for h in width_hashes
    }


def test_slices_cover_batch_without_splitting_long_text():
    batch = pa.array(["a" * 300] * 20 + ["b" * 9000] + [""] * 20)
    parts = [batch[part].to_pylist() for part in iter_slices(batch, 1000)]
    assert sum(parts, []) == batch.to_pylist()
    assert all(
        sum(map(len, part[:-1])) <= 1000 and 0 < len(part) < 10 for part in parts
    )
