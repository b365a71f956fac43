"""Tests for BM25 search against brute-force scoring of every document."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from driftmend.llm import queries
from driftmend.llm.postings import Bm25Params, Shard, TopK, build_shard
from driftmend.llm.search import build_index, search
from tests.llm.corpus import create_documents_df, read_sample_rows
from tests.support import collect_sorted_rows

QUERIES_SCHEMA = "query_id bigint, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xFF]+", (text or "").encode().lower())


def assert_matches_brute_force(
    hits_df, docs: list[tuple], query_rows: list[tuple], k: int
) -> None:
    term_freqs = [(doc_id, Counter(tokenize(text))) for doc_id, text in docs]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.log1p((len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(tf.total() for _, tf in term_freqs) / len(docs)

    def compute_score(terms: set[bytes], tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return math.fsum(
            idf[t] * tf[t] * 2.2 / (tf[t] + length_norm) for t in terms & tf.keys()
        )

    expected = []
    for query_id, text in sorted(query_rows):
        terms = set(tokenize(text))
        top_k = sorted(
            (-compute_score(terms, tf), doc_id) for doc_id, tf in term_freqs
        )[:k]
        expected += [
            (query_id, i + 1, doc_id, -neg_score)
            for i, (neg_score, doc_id) in enumerate(top_k)
            if neg_score
        ]
    hits = collect_sorted_rows(hits_df)
    assert [hit[:3] for hit in hits] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in hits] == pytest.approx([hit[3] for hit in expected])


def generate_zipf_texts(rng: random.Random, count: int, max_words: int) -> list[str]:
    lengths = [rng.randint(1, max_words) for _ in range(count)]
    return [
        " ".join(f"w{int(2000 ** rng.random())}" for _ in range(n)) for n in lengths
    ]


def test_top_k_search_query_matches_brute_force(spark, sample_tables):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_tables / "sf0.01")
    ]
    hits_df = queries.top_k_search(spark, str(sample_tables / "sf0.01"))
    assert_matches_brute_force(
        hits_df, docs, [doc for doc in docs if doc[0] % 50 == 0], 10
    )


def test_sharding_and_batching_preserve_hits_and_tie_breaking(spark):
    rng = random.Random(2)
    texts = generate_zipf_texts(rng, 900, 30) + ["A flood, of copies"] * 400
    texts += [None, "", "w1 " * 50_000 + "needle"]
    rng.shuffle(texts)
    docs = [*enumerate(texts, start=-5), *[(9000, "repeated row")] * 2]
    query_rows = list(
        enumerate(
            [
                *generate_zipf_texts(rng, 30, 9),
                "FLOOD",
                "needle",
                "row",
                "unknown",
                None,
            ]
        )
    )

    num_partitions = 2 * spark.sparkContext.defaultParallelism
    docs_df = create_documents_df(spark, [*docs, (None, "needle")]).repartition(
        num_partitions
    )
    index = build_index(docs_df, shard_bytes=8000)
    assert index.shards.count() > 30
    hits_df = search(
        index,
        create_documents_df(spark, [*query_rows, (None, "w1")], QUERIES_SCHEMA),
        k=5,
        block_terms=200,
    )
    assert_matches_brute_force(hits_df, docs, query_rows, 5)


def test_writes_one_file_per_shard_when_one_task_builds_many(spark):
    docs = list(enumerate(generate_zipf_texts(random.Random(3), 300, 30)))
    index = build_index(create_documents_df(spark, docs).coalesce(1), shard_bytes=8000)
    shards_per_file = Counter(collect_sorted_rows(index.shards, "input_file_name()"))
    assert index.part_count == 1 and shards_per_file.total() > 5
    assert set(shards_per_file.values()) == {1}
    assert_matches_brute_force(
        search(index, create_documents_df(spark, docs[:5], QUERIES_SCHEMA)),
        docs,
        docs[:5],
        10,
    )


def test_shard_build_and_load_use_bounded_memory_per_posting():
    texts = pa.array(
        " ".join(f"word{(31 * doc_id + 7 * i) % 5000}" for i in range(200))
        for doc_id in range(4000)
    )
    tracemalloc.start()
    try:
        row = build_shard(pa.array(range(len(texts))), texts)
        build_peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        Shard(row, row["terms"].flatten(), np.ones(5000), 200, Bm25Params())
        load_peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert max(build_peak_bytes, load_peak_bytes) < 32 * 200 * len(texts)


@pytest.mark.parametrize("size", [255, 256, 257, 65_535, 65_536, 65_537])
def test_preserves_term_frequencies_and_doc_ids_at_integer_width_boundaries(size):
    texts = [*(f"w{doc_id}" for doc_id in range(size - 1)), "needle " * size]
    row = build_shard(pa.array(range(size)), pa.array(texts))
    top_k = TopK(2, np.zeros(1))
    Shard(row, pa.array(["needle"]), np.ones(1), 2, Bm25Params()).search(
        0, np.arange(1), top_k
    )
    expected_hit = {
        "query_id": 0,
        "doc_id": size - 1,
        "impact": Bm25Params().impacts(1, size, size / 2),
    }
    assert top_k.rows(np.arange(1)).to_pylist() == [expected_hit]


def test_search_handles_shards_without_terms(spark):
    docs = list(enumerate([None, "", "?!"] * 20 + ["needle"]))
    index = build_index(create_documents_df(spark, docs), shard_bytes=1000)
    assert_matches_brute_force(
        search(index, create_documents_df(spark, docs[-2:], QUERIES_SCHEMA)),
        docs,
        docs[-2:],
        10,
    )


def test_empty_index_returns_no_hits(spark):
    index = build_index(create_documents_df(spark, []))
    assert (
        search(
            index, create_documents_df(spark, [(1, "word")], QUERIES_SCHEMA)
        ).collect()
        == []
    )


def test_pruning_skips_scoring_most_matching_documents():
    texts = generate_zipf_texts(random.Random(1), 3000, 60)
    row = build_shard(pa.array(range(len(texts))), pa.array(texts))
    terms = pa.array(["w1", "w2", "w3", "w40", "w300"])
    shard = Shard(row, terms, np.array([0.3, 0.5, 0.7, 2.5, 4.5]), 30, Bm25Params())
    scored_count = shard.search(0, np.arange(len(terms)), TopK(10, np.zeros(1)))
    assert 10 <= scored_count < 0.05 * sum("w1" in text.split() for text in texts)
