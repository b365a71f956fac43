"""Tests for source mixing: targets, epochs, and sampling against a sort-based reference."""

import random
from collections import Counter

from pyspark.sql.functions import col

from driftmend.llm import mixing, queries
from tests.llm.corpus import create_documents_df
from tests.support import create_df, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, tokens bigint, quality double"


def run_mix_sources(spark, rows, weights: dict, **options):
    weights_df = create_df(spark, "source string, weight double", weights.items())
    docs_df = create_documents_df(spark, rows, SCHEMA)
    return mixing.mix_sources(
        docs_df, weights_df, col("tokens"), col("quality"), **options
    )


def test_source_mix_query_caps_targets_and_redistributes_excess(spark, tmp_path):
    sizes = {"Z": [1] * 890, "a": [5] * 18, "é": [10], "ü": [0], None: [2] * 5}
    rows = [
        (source, "w \t" * size or None) for source in sizes for size in sizes[source]
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs_df = create_documents_df(
        spark, rows_with_ids, "doc_id bigint, source string, text string"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    actual = queries.source_mix(spark, str(tmp_path)).collect()
    sampled_sizes = Counter()
    for row in actual:
        sampled_sizes[row.source] += row.taken
        assert row.source_size == sum(sizes[row.source])
        assert row.taken <= 3 * row.size
    # Capping the three small sources pushes the share of "a" above its own cap.
    targets = {"Z": 670, "a": 270, "é": 30, "ü": 0, None: 30}
    assert {row.source: row.target for row in actual} == targets == sampled_sizes
    assert len(actual) == len(rows)


def test_sample_is_prefix_of_source_sorted_by_sampling_key(spark):
    rng = random.Random(9)
    rows = [
        (i, "ab"[i % 2], rng.randint(1, 99), rng.choice([1e5, 1e6]))
        for i in range(6000)
    ]
    mixed_df = run_mix_sources(
        spark, rows, {"a": 1.0, "b": 4.0}, budget=400_000, seed=5
    )
    sampling_key = mixing._key("doc_id", col("size"), col("quality"), 5)
    actual = mixed_df.orderBy(sampling_key).collect()

    for source, epochs, target in (("a", 0, 80_000), ("b", 2, 320_000)):
        source_rows = [row for row in actual if row.source == source]
        remaining_budget = target - epochs * sum(row.size for row in source_rows)
        for row in source_rows:
            assert row.copies == epochs + (2 * remaining_budget >= row.size)
            remaining_budget -= row.size
    sampled_by_quality = Counter(row.quality for row in actual if row.copies == 3)
    assert 6 < sampled_by_quality[1e6] / sampled_by_quality[1e5] < 13


def test_edge_case_copy_counts_are_independent_of_partitioning(spark):
    rows = [(None, "a", 10, None), (1, "a", 10, float("nan")), (2, "a", None, 1.0)]
    rows += [(3, "a", 10, 0.0), (4, "unweighted", 10, 1.0), *[(5, None, 10, 1.0)] * 2]
    weights = {"a": 2.0, None: 3.0, "absent": 9.0}
    expected = [(None, 1), (1, 1), (2, 0), (3, 0), (4, 0), (5, 2), (5, 2)]
    for ordered_rows in (rows, rows[::-1]):
        mixed_df = run_mix_sources(spark, ordered_rows, weights, budget=50)
        assert collect_sorted_rows(mixed_df, "doc_id", "copies") == expected
    exploded = collect_sorted_rows(
        mixing.explode_copies(mixed_df), "doc_id", "epoch", "key"
    )
    assert exploded == [
        (None, 1, "own"),
        (1, 1, "own"),
        *[(5, 1, "own")] * 2,
        *[(5, 2, "own")] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(
        spark, [], "doc_id bigint, source string, text string"
    )
    assert queries.mix_by_rotating_weights(empty_df).collect() == []


def test_prose_has_higher_quality_score_than_spam(spark):
    texts = [None, "$$$ BUY!! NOW!!", "Plain words, é. " * 100_000]
    metrics_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "m", mixing.measure_text("text")
    )
    null_text, spam, prose = collect_sorted_rows(metrics_df, "m.size", "m.quality")
    assert (null_text, spam[0], prose[0]) == ((0, 0.0), 3, 300_000)
    assert spam[1] < 0.01 < 0.7 < prose[1]
