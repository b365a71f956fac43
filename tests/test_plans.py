"""Tests for running totals, chain traversal and range lookups against brute-force results."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from driftmend import CompareSpec
from driftmend.frames import sum_columns
from driftmend.plans import chains, ordering
from driftmend.plans.intervals import find_chunk_ends, add_range_totals
from driftmend.plans.ordering import (
    RANGE,
    KeyRanges,
    rank_within_groups,
    add_running_totals,
)
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize("range_count", [2, 37])
def test_running_totals_are_independent_of_range_count(spark, range_count):
    rng = random.Random(range_count)
    names = (None, "", "a", "é")
    rows = [(name, n, rng.choice([None, -3, 5])) for name in names for n in range(6)]
    df = create_df(spark, "name string, n int, weight int", rng.sample(rows, len(rows)))
    ranges = KeyRanges.sample(df, ["name", "n"], count=range_count)
    scan = add_running_totals(df, ["name", "n"], {"so_far": "weight"}, ranges=ranges)
    prefix_sums = list(accumulate(weight or 0 for _, _, weight in rows))
    assert collect_sorted_rows(scan.rows.drop(RANGE)) == [
        (*row, total) for row, total in zip(rows, prefix_sums)
    ]
    assert scan.grand_totals == {"so_far": prefix_sums[-1]}


def test_skewed_leading_key_is_distributed_across_ranges(spark):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, 7, id % 1000) AS owner", "id")
    ranges = KeyRanges.sample(df, df.columns, count=16)
    sizes = [size for _, size in ranges.assign(df).groupBy(RANGE).count().collect()]
    assert len(sizes) == 16
    assert max(sizes) < 1.3 * 90_000 / 16


def test_ranges_stay_near_target_size_when_sample_spans_multiple_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "TARGET_ROWS_PER_RANGE", 1000)
    monkeypatch.setattr(ordering, "SAMPLES_PER_TASK", 1000)
    df = spark.range(40_000)
    ranges = KeyRanges.sample(df, ["id"])
    sizes = [size for _, size in ranges.assign(df).groupBy(RANGE).count().collect()]
    assert 38 <= len(sizes) <= 42
    assert max(sizes) < 1300


def test_ranking_scans_input_three_times(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(0, 5000, numPartitions=2).mapInArrow(count_rows, "id bigint")
    assert len(ordering.rank_rows(df, ["id"], "rank").rows.collect()) == 5000
    assert rows_read.value == 3 * 5000


def test_hot_key_is_aggregated_before_sorting(spark):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, 1, id) AS id", "1 AS size")
    scan = add_running_totals(df, ["id"], {"so_far": "size"}, merge=sum_columns("size"))
    assert (
        scan.ranges.has_hot_key
        and not KeyRanges.sample(df.distinct(), ["id"]).has_hot_key
    )
    assert collect_sorted_rows(scan.rows.filter("id < 3"), "id", "so_far") == [
        (1, 30_001),
        (2, 30_002),
    ]


def test_ranks_restart_in_each_group(spark):
    sizes = {"hot": 9000, "one": 1, "two": 2}
    rows = [(group, -n) for group, size in sizes.items() for n in range(size)]
    ranked_df = rank_within_groups(
        create_df(spark, "team string, n int", rows), ["team"], ["n"], "rank"
    )
    assert collect_sorted_rows(ranked_df) == sorted(
        (group, n, sizes[group] + n) for group, n in rows
    )


@pytest.mark.parametrize(
    "reach", [5, 120], ids=["short links", "links that skip blocks"]
)
def test_follows_chain_across_blocks(spark, monkeypatch, reach):
    monkeypatch.setattr(chains, "BLOCK_SPAN", 50)
    rng, node_count = random.Random(reach), 450
    successors = {
        node: node + rng.randint(1, reach) for node in range(1, node_count + 1)
    }
    expected = [1]
    while successors[expected[-1]] in successors:
        expected.append(successors[expected[-1]])
    links = create_df(spark, "node bigint, successor bigint", successors.items())
    chain = chains.follow_chain(links, node_count, reach, len(expected))
    assert [node for (node,) in collect_sorted_rows(chain)] == expected


def test_range_totals_handle_overlapping_and_reversed_ranges(spark):
    rng = random.Random(2)
    key_counts = Counter(rng.randrange(30) for _ in range(60))
    ranges = [(i, rng.randrange(-2, 32), rng.randrange(-2, 32)) for i in range(80)]
    totals_df = add_range_totals(
        create_df(spark, "k int, size int", key_counts.items()),
        create_df(spark, "id int, lower int, upper int", ranges),
        "k",
        ["size"],
    )
    sizes = [
        sum(key_counts[k] for k in range(low, high + 1)) for _, low, high in ranges
    ]
    assert collect_sorted_rows(totals_df) == [
        (*bounds, size) for bounds, size in zip(ranges, sizes)
    ]


def test_finds_chunk_ends_for_composite_key(spark):
    keys = create_df(spark, "a string, b int", [("x", 1), ("x", 9), ("y", 0), ("z", 5)])
    starts = create_df(
        spark, "a string, b int, size int", [("x", 2, 2), ("y", 0, 9), ("zz", 0, 2)]
    )
    ends = find_chunk_ends(keys, starts, CompareSpec(["a", "b"]))
    expected = [("x", 2, "y", 0), ("y", 2, "z", 5), ("zz", 0, None, None)]
    assert collect_sorted_rows(ends, "a", "row_count", "upper.*") == expected
