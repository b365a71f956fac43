"""Tests for near-duplicate clustering against an all-pairs reference, and its underlying algorithms."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from driftmend.llm import queries
from driftmend.llm.components import EDGE_SCHEMA, connected_components
from driftmend.llm.expected import NEAR_DUPLICATES_SQL
from driftmend.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from driftmend.llm.superminhash import ShingleSets
from driftmend.llm.words import GOLDEN_RATIO, mix64
from driftmend.sources.scratch import ScratchDirectory
from tests.llm.corpus import create_documents_df, generate_random_words
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    settings,
)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_near_duplicates_query_matches_reference_sql(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    expected = connect_duckdb(data_dir).sql(NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.near_duplicates(spark, str(data_dir)).toArrow(), expected)


def test_splitting_large_group_into_blocks_preserves_edges(spark):
    rng = random.Random(3)
    texts = [generate_random_words(rng, 150)]
    for _ in range(250):
        words = list(rng.choice(texts[:40]))
        for word in generate_random_words(rng, rng.randint(0, 4)):
            words[rng.randrange(150)] = word
        texts.append(words)
    # Add near-duplicate pairs that share just one passage with the rest, so they match only each other.
    for _ in range(20):
        pair_words = generate_random_words(rng, 30)
        texts += [
            texts[0][:120] + pair_words + generate_random_words(rng, 17)
            for _ in range(2)
        ]
    rng.shuffle(texts)

    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    actual = collect_sorted_rows(
        find_near_duplicates(docs_df, block_weight=20_000), "doc_id", "component_id"
    )
    assert dict(actual) == find_connected_components(range(len(shingle_sets)), edges)


EDGE_CASE_ROWS = [
    *[(1, None), (2, None), (3, " \n"), (4, " \n"), (None, "one two")],
    *[(-5, "One\ttwo"), (6, "one two"), (7, "two one"), (8, "É"), (9, "é"), (9, "é")],
    *[(10, "a b c d e f g h i"), (11, "a b c d e f g h"), (12, "a b c d e f g")],
    *[(13 + i, " ".join(map(str, range(i * 100, 60_000)))) for i in range(2)],
]


def test_clusters_edge_case_rows(spark):
    assert collect_sorted_rows(
        find_near_duplicates(create_documents_df(spark, EDGE_CASE_ROWS))
    ) == [
        *[(None, 1, None, True), (-5, 1, -5, True)],
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)],
        *[
            (6, 1, -5, False),
            (7, 1, 7, True),
            (8, 1, 8, True),
            (9, 1, 9, True),
            (9, 1, 9, True),
        ],
        *[(10, 5, 10, True), (11, 4, 10, False), (12, 3, 12, True)],
        *[(13, 59_996, 13, True), (14, 59_896, 13, False)],
    ]


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    empty_df = create_documents_df(spark, [])
    deduped_df = drop_near_duplicates(empty_df)
    assert (deduped_df.columns, deduped_df.collect()) == (empty_df.columns, [])


def test_connected_components_merges_long_chains_and_star_across_partitions(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 600)
    edges = [pair for pair in zip(nodes[:299], nodes[1:300]) if rng.random() < 0.98]
    edges += [(nodes[300], node) for node in nodes[300:]]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with ScratchDirectory(spark, "components") as scratch:
            actual = collect_sorted_rows(
                connected_components(create_df(spark, EDGE_SCHEMA, edges), scratch)
            )
    roots = find_connected_components(nodes, edges)
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_early_termination_matches_full_permutation_signatures():
    texts = pa.array(["a", "", "b c d", " ".join(map(str, range(99)))])
    length = 16
    shingle_sets = ShingleSets.of(texts, 1)
    expected = np.full((4, length), np.iinfo(np.uint64).max)
    for signature, hashes in zip(
        expected, np.split(shingle_sets.hashes, shingle_sets.bounds[1:-1])
    ):
        for shingle_hash in hashes:
            slots = list(range(length))
            draws = mix64(
                shingle_hash + np.arange(1, length + 1, dtype=np.uint64) * GOLDEN_RATIO
            )
            for rank, draw in enumerate(draws.tolist()):
                swap_index = rank + ((draw >> 32) * (length - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                signature[slots[rank]] = min(
                    signature[slots[rank]], rank << 32 | draw % 2**32
                )
    assert np.array_equal(shingle_sets.signatures(length), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    rng, length = random.Random(2), 128
    word_lists = [generate_random_words(rng, 40) for _ in range(600)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:30], words[10:])
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(length)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / length


def test_lsh_band_count_is_derived_from_miss_rate():
    assert (SimilarityConfig().bands, SimilarityConfig(threshold=1).bands) == (35, 1)
