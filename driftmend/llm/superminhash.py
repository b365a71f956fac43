"""SuperMinHash signatures, LSH bands and exact intersection sizes for batches of shingle sets."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from driftmend.llm.batches import sizes_to_offsets, list_sums, list_parent_indices
from driftmend.llm.words import (
    GOLDEN_RATIO,
    NON_SPACE,
    mix64,
    hash_shingles,
    split_words,
)

_UNFILLED = np.iinfo(np.uint64).max

# Number of shared shingles processed per batch when computing intersection sizes.
_SHINGLE_BATCH_SIZE = 4096


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text, as a flat array with offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> Self:
        """Build shingle sets from texts, splitting on ASCII whitespace and lowercasing A-Z."""
        hashes, offsets = hash_shingles(split_words(texts, NON_SPACE), shingle_words)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes), np.bool_)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[offsets < len(hashes)]] = True
        return cls(hashes[is_first], sizes_to_offsets(list_sums(is_first, offsets)))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set for detecting identical sets."""
        sets = np.split(self.hashes, self.bounds[1:-1])
        return pa.array(
            [xxh3_128_digest(hashes.tobytes()) for hashes in sets], pa.binary()
        )

    def signatures(self, length: int) -> np.ndarray:
        """Return a matrix of SuperMinHash signatures (Ertl, 2017), with one row per set.

        Each element generates its own permutation of the slots and a candidate value between ``j``
        and ``j + 1`` for the slot at rank ``j``; each slot keeps the minimum. The per-slot
        collision probability matches MinHash, but a single element rarely supplies the minimum
        for multiple slots, which lowers the variance.

        Each iteration runs one vectorized Fisher-Yates step across all elements. A set terminates
        early once all its slots are filled, because later ranks cannot yield smaller values. A
        large set therefore needs only one draw per element, regardless of signature length.
        """
        signatures = np.full((len(self.sizes), length), _UNFILLED)

        def update(
            rank: int, draws: np.ndarray, set_ids: np.ndarray, slots: np.ndarray
        ) -> np.ndarray:
            """Update slot minimums and return a mask of elements whose sets have unfilled slots."""
            candidates = (rank << 32) | (draws & 0xFFFFFFFF)
            np.minimum.at(signatures.ravel(), set_ids * length + slots, candidates)
            return (signatures == _UNFILLED).any(axis=1)[set_ids]

        # The first draw needs no permutation, so very long texts never allocate one per element.
        states, set_ids = self.hashes + GOLDEN_RATIO, list_parent_indices(self.bounds)
        draws = mix64(states)
        slots = _scale_to_range(length, draws)
        active = update(0, draws, set_ids, slots)
        states, set_ids = states[active], set_ids[active]
        permutations = np.tile(
            np.arange(length, dtype=np.min_scalar_type(length)), len(states)
        )
        rows = np.arange(len(states)) * length
        permutations[rows + slots[active]] = 0

        rank = 1
        while len(states):
            states += GOLDEN_RATIO
            draws = mix64(states)
            swap_indices = rows + rank + _scale_to_range(length - rank, draws)
            slots = permutations[swap_indices]
            permutations[swap_indices] = permutations[rows + rank]
            active = update(rank, draws, set_ids, slots)
            states, set_ids, rows, rank = (
                states[active],
                set_ids[active],
                rows[active],
                rank + 1,
            )
        return signatures

    def buckets(self, bands: int, rows_per_band: int) -> np.ndarray:
        """Return a matrix of LSH bucket hashes, with one row per set and one column per band."""
        banded = self.signatures(bands * rows_per_band).reshape(
            -1, bands, rows_per_band
        )
        buckets = np.arange(bands, dtype=np.uint64)
        for row in range(rows_per_band):
            buckets = mix64(buckets * GOLDEN_RATIO + banded[:, :, row])
        return buckets.view(np.int64)

    def overlaps(self) -> np.ndarray:
        """Return exact pairwise intersection sizes as a strictly upper triangular matrix."""
        order = np.argsort(self.hashes)
        hashes = self.hashes[order]
        set_ids = list_parent_indices(self.bounds)[order]
        is_duplicate = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
        is_shared = is_duplicate[:-1] | is_duplicate[1:]
        set_ids = set_ids[is_shared]
        columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

        overlaps = np.zeros((len(self.sizes),) * 2, np.int64)
        column_count = columns.max(initial=-1) + 1
        for start in range(0, column_count, _SHINGLE_BATCH_SIZE):
            width = min(_SHINGLE_BATCH_SIZE, column_count - start)
            batch_slice = slice(*np.searchsorted(columns, [start, start + width]))
            membership = np.zeros((len(overlaps), width), np.float32)
            membership[set_ids[batch_slice], columns[batch_slice] - start] = 1
            overlaps += (membership @ membership.T).astype(np.int64)
        return np.triu(overlaps, 1)


def _scale_to_range(limit: int, draws: np.ndarray) -> np.ndarray:
    """Map the upper 32 bits of each random draw to an integer in ``[0, limit)``."""
    return ((draws >> 32) * limit >> 32).view(np.int64)
