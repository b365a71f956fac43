"""Vectorized word tokenization and 64-bit hashing of words and shingles (word n-grams)."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftmend.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    ranges,
    to_string_array,
    to_utf8_bytes,
)


def build_byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for ``byte_class_mask`` from a single-byte regular expression."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Byte classes that define word characters. All non-ASCII characters are treated as letters.
NON_SPACE = build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")
LETTERS = build_byte_class(rb"[A-Za-z\x80-\xFF]")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


class Words(NamedTuple):
    """The words in a batch of texts, as a flat array with per-text offsets."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def as_lists(self) -> pa.ListArray:
        """Return one list of words per text."""
        return to_list_array(self.values, self.bounds)


def byte_class_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a class from ``build_byte_class``."""
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


def word_start_mask(in_word: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first byte of each word in the ``in_word`` mask."""
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = text_offsets[text_offsets < len(in_word)]
    is_start[text_starts] = in_word[text_starts]
    return is_start


def count_words(texts: pa.Array, word_bytes: bytes) -> np.ndarray:
    """Count the words (maximal runs of ``word_bytes``) in each text."""
    data, offsets = to_utf8_bytes(texts)
    starts = np.flatnonzero(word_start_mask(byte_class_mask(data, word_bytes), offsets))
    return np.diff(np.searchsorted(starts, offsets))


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Split each text into words (maximal runs of ``word_bytes``), lowercasing A-Z."""
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    in_word = byte_class_mask(data, word_bytes)
    is_start = word_start_mask(in_word, offsets)
    buffer = data[in_word]
    values = to_string_array(
        buffer, np.append(np.flatnonzero(is_start[in_word]), len(buffer))
    )
    return Words(values, np.searchsorted(np.flatnonzero(is_start), offsets))


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string. Strings must be non-empty.

    Each 8-byte chunk is mixed with its distance from the string's end, and the results are summed.
    """
    data, offsets = to_utf8_bytes(values)
    padded = np.append(data, np.zeros(8, np.uint8))
    sliding_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    counts = (np.diff(offsets) + 7) >> 3
    chunk_offsets = sizes_to_offsets(counts)
    starts = np.repeat(offsets[:-1] - 8 * chunk_offsets[:-1], counts) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    remaining = (np.repeat(offsets[1:], counts) - starts).view(np.uint64)
    chunks = sliding_windows[starts] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(mix64(mix64(chunks) + remaining), chunk_offsets[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _rolling_hashes(words: Words, max_width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the polynomial rolling hashes of all word windows of that width."""
    hashes = word_hashes = hash_strings(words.values)
    for width in range(1, max_width + 1):
        yield width, hashes
        hashes = hashes[:-1] * GOLDEN_RATIO + word_hashes[width:]


def shingles_by_width(
    words: Words, widths: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield shingle start indices and hashes per width. Shingles never cross text boundaries."""
    for width, hashes in _rolling_hashes(words, max(widths)):
        if width in widths:
            starts = ranges(words.bounds[:-1], np.maximum(words.counts - width + 1, 0))
            yield starts, mix64(hashes[starts])


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle hashes in order, as a flat array with per-text offsets.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    word_counts = words.counts
    starts = words.bounds[:-1]
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = sizes_to_offsets(sizes)
    shingles = np.empty(offsets[-1], np.uint64)
    for length, hashes in _rolling_hashes(words, width):
        mask = np.minimum(word_counts, width) == length
        shingles[ranges(offsets[:-1][mask], sizes[mask])] = hashes[
            ranges(starts[mask], sizes[mask])
        ]
    return mix64(shingles), offsets
