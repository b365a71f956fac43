"""Build an inverted index shard and search it with block-max WAND (Ding and Suel, 2011).

Scores are sums of integer *impacts*, so they do not depend on the order in which terms are added.
Identical documents therefore tie exactly across shards, and score bounds have no rounding error.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftmend.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    list_parent_indices,
    ranges,
    iter_slices,
)
from driftmend.llm.words import ALPHANUMERIC, split_words

# Each shard is one row. Postings are contiguous per term, and ``frequencies`` holds the list lengths.
# They are packed as binary because Spark's Parquet reader uses several times an integer's size per
# array element.
SHARD_SCHEMA = """doc_ids array<bigint>, lengths array<int>, terms array<string>, frequencies array<int>,
    posting_docs binary, posting_counts binary"""

IMPACTS_PER_POINT = 1 << 30

# Documents per block. Posting lists track their maximum impact in each block.
BLOCK_DOCS = 8

# Posting lists covering more than this fraction of a shard's documents are "long" and never scanned.
LONG_LIST_SHARE = 1 / 8

# Impacts are computed for this many postings at a time.
_POSTINGS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (``k1``) and document length normalization (``b``)."""

    k1: float = 1.2
    b: float = 0.75

    def impacts(
        self, idf: np.ndarray, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's score contribution. Lengths are relative to the corpus mean."""
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return np.ceil(
            idf
            * term_freqs
            * (self.k1 + 1)
            / (term_freqs + length_norm)
            * IMPACTS_PER_POINT
        )


def build_shard(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build a ``SHARD_SCHEMA`` row. Sorting documents by length keeps impacts similar within a block."""
    terms, term_ids, lengths = _encode_terms(texts)
    length_order = np.argsort(lengths, kind="stable")
    pair_type = np.min_scalar_type((len(terms) + 1) * len(texts))
    pairs = term_ids.astype(pair_type) * len(texts)
    pairs += np.repeat(np.argsort(length_order).astype(pair_type), lengths)
    pairs, term_freqs = _count_unique_in_place(pairs)
    columns = {
        "doc_ids": doc_ids.take(length_order),
        "lengths": lengths[length_order].astype(np.int32),
        "terms": terms,
        "frequencies": _count_unique_in_place(pairs // len(texts))[1],
    }
    row = {
        name: to_list_array(values, [0, len(values)])
        for name, values in columns.items()
    }
    postings = {
        "posting_docs": _pack_integers(pairs % len(texts)),
        "posting_counts": _pack_integers(term_freqs),
    }
    return pa.record_batch(row | postings)


def _encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the term ID of each word, and the word count of each text."""
    word_chunks = [
        split_words(texts[part], ALPHANUMERIC) for part in iter_slices(texts)
    ]
    terms = (
        pa.chunked_array([chunk.values for chunk in word_chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    lengths = np.concatenate([chunk.counts for chunk in word_chunks])
    return terms.dictionary, terms.indices.to_numpy(), lengths


def _count_unique_in_place(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count unique values like ``np.unique_counts``, sorting ``values`` in place to avoid copies."""
    values.sort()
    is_boundary = np.ones(len(values) + 1, np.bool_)
    is_boundary[1:-1] = values[1:] != values[:-1]
    counts = np.diff(np.flatnonzero(is_boundary).astype(np.int32))
    return values[is_boundary[:-1]], counts


def _pack_integers(values: np.ndarray) -> pa.Array:
    """Pack integers into one binary value using the narrowest unsigned type that fits them all."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return pa.array([values.astype(f"<u{width}").tobytes()], pa.binary())


def _unpack_integers(packed: pa.Array, count: int) -> np.ndarray:
    """Return a zero-copy view of the ``count`` integers packed by ``_pack_integers``."""
    data = packed[0].as_buffer()
    return (
        np.frombuffer(data, f"<u{len(data) // count}")
        if count
        else np.zeros(0, np.uint8)
    )


class TopK:
    """The running top-k documents per query, ranked by score and then ID. Empty slots score 0."""

    def __init__(self, k: int, min_scores: np.ndarray):
        self.k = k
        self.thresholds = np.maximum(min_scores, 1)
        self._scores = np.zeros((len(min_scores), k))
        self._doc_ids = np.zeros((len(min_scores), k), np.int64)

    def offer(self, query_index: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the query's top k and update its score threshold."""
        meets_threshold = scores >= self.thresholds[query_index]
        if meets_threshold.any():
            scores = np.append(self._scores[query_index], scores[meets_threshold])
            doc_ids = np.append(self._doc_ids[query_index], doc_ids[meets_threshold])
            top_indices = np.lexsort((doc_ids, -scores))[: self.k]
            self._scores[query_index], self._doc_ids[query_index] = (
                scores[top_indices],
                doc_ids[top_indices],
            )
            self.thresholds[query_index] = max(
                self.thresholds[query_index], scores[top_indices[-1]]
            )

    def rows(self, query_ids: np.ndarray) -> pa.RecordBatch:
        """Return (query_id, doc_id, impact) for each filled slot."""
        filled_slots = np.nonzero(self._scores)
        columns = [
            query_ids[filled_slots[0]],
            self._doc_ids[filled_slots],
            self._scores[filled_slots],
        ]
        return pa.record_batch(columns, ["query_id", "doc_id", "impact"])


class Shard:
    """A stored shard loaded for the query ``terms`` and scored with corpus-wide statistics."""

    def __init__(
        self,
        row: pa.RecordBatch,
        terms: pa.Array,
        idf: np.ndarray,
        mean_length: float,
        bm25: Bm25Params,
    ):
        def read_column(name: str) -> np.ndarray:
            return row[name].flatten().to_numpy()

        self._doc_ids = read_column("doc_ids")
        term_ids = pc.index_in(row["terms"].flatten(), terms).fill_null(-1).to_numpy()
        is_query_term = term_ids >= 0
        starts, sizes = np.zeros((2, len(terms)), np.int64)
        starts[term_ids[is_query_term]] = sizes_to_offsets(read_column("frequencies"))[
            :-1
        ][is_query_term]
        sizes[term_ids[is_query_term]] = read_column("frequencies")[is_query_term]

        posting_indices = ranges(starts, sizes)
        offsets = sizes_to_offsets(sizes)
        num_postings = read_column("frequencies").sum()
        self._docs = _unpack_integers(row["posting_docs"], num_postings)[
            posting_indices
        ].astype(np.intp)
        term_freqs = _unpack_integers(row["posting_counts"], num_postings)[
            posting_indices
        ]
        del posting_indices
        relative_lengths = read_column("lengths") / mean_length
        self._impacts = np.repeat(idf, sizes)
        for start in range(0, len(term_freqs), _POSTINGS_PER_STEP):
            chunk = slice(start, start + _POSTINGS_PER_STEP)
            weights = self._impacts[chunk]
            weights[:] = bm25.impacts(
                weights, term_freqs[chunk], relative_lengths[self._docs[chunk]]
            )

        is_long = sizes > LONG_LIST_SHARE * len(self._doc_ids)
        self._starts = offsets[:-1]
        self._short_sizes = np.where(is_long, 0, sizes)
        self._long_numbers = np.where(is_long, np.cumsum(is_long) - 1, -1)

        # Store long lists as dense arrays indexed by document, so skipping is a direct lookup.
        num_blocks = -(-len(self._doc_ids) // BLOCK_DOCS)
        self._long_lists = np.zeros((is_long.sum(), num_blocks * BLOCK_DOCS))
        long_postings = ranges(self._starts[is_long], sizes[is_long])
        self._long_lists[
            list_parent_indices(sizes_to_offsets(sizes[is_long])),
            self._docs[long_postings],
        ] = self._impacts[long_postings]
        self._block_maxima = self._long_lists.reshape(-1, num_blocks, BLOCK_DOCS).max(
            axis=2
        )
        self._list_maxima = self._block_maxima.max(axis=1)

    def search(self, query_index: int, terms: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` with every document that could qualify. Return the number fully scored.

        WAND advances the cursors of rare terms first and bounds the lagging terms by their lists'
        maximum impacts. Here the short lists are scanned for all documents in one vectorized pass.
        A document whose upper bound reaches the threshold is a pivot. Its bound is tightened with
        the block maxima, and it is looked up in the long lists only if it still qualifies. Pivots
        are scored in descending bound order, so the threshold rises early and prunes most others.
        """
        short_postings = ranges(self._starts[terms], self._short_sizes[terms])
        partial_scores = np.bincount(
            self._docs[short_postings],
            self._impacts[short_postings],
            len(self._doc_ids),
        )
        long_list_ids = self._long_numbers[terms]
        long_list_ids = long_list_ids[long_list_ids >= 0]

        pivots = np.flatnonzero(
            partial_scores
            >= top_k.thresholds[query_index] - self._list_maxima[long_list_ids].sum()
        )
        upper_bounds = (
            partial_scores[pivots]
            + self._block_maxima[long_list_ids].sum(axis=0)[pivots // BLOCK_DOCS]
        )
        candidates = np.flatnonzero(upper_bounds >= top_k.thresholds[query_index])
        candidates = candidates[np.argsort(-upper_bounds[candidates])]

        num_scored = 0
        while len(candidates):
            doc_indices = pivots[candidates[: 4 * max(top_k.k, num_scored)]]
            scores = partial_scores[doc_indices] + self._long_lists[
                long_list_ids[:, None], doc_indices
            ].sum(axis=0)
            top_k.offer(query_index, self._doc_ids[doc_indices], scores)
            num_scored = num_scored + len(doc_indices)
            candidates = candidates[len(doc_indices) :]
            candidates = candidates[
                upper_bounds[candidates] >= top_k.thresholds[query_index]
            ]
        return num_scored
