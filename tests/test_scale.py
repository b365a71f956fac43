"""Test the physical plan properties that jobs need to scale to large, skewed tables."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from driftmend import CompareSpec, TablePair, row_diff
from driftmend.errors import OptionError
from driftmend.joins import bloom, skew
from driftmend.joins.skew import skew_join
from driftmend.operators import profile
from driftmend.operators.apply import apply_deletes, apply_inserts, apply_updates
from driftmend.operators.cells import cell_diff, changed_columns, column_mismatch_counts
from driftmend.operators.checksums import filter_to_mismatched_ranges, table_checksums
from driftmend.operators.diff import (
    multiset_diff,
    hashed_rows,
    key_comparison_aggregates,
)
from driftmend.plans.chunks import assign_rows_to_chunks
from driftmend.plans.ordering import RANGE
from driftmend.plans.rounds import split_into_rounds
from driftmend.queries import chunking, differences, hashing
from driftmend.sources.workspace import get_shared_root
from tests.support import collect_sorted_rows, settings

ID_KEY_SPEC = CompareSpec(["id"])
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan: str) -> list[set[str]]:
    exchange_inputs = re.findall(r"\d\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_row_diff_shuffles_once_without_value_columns(spark, sample_tables, plan_of):
    plan = plan_of(differences.row_diff(spark, str(sample_tables / "sf0.001")))
    [columns] = get_shuffled_columns(plan)
    assert not columns & {"first_name", "last_name", "notes"}
    assert "SortAggregate" not in plan


def test_key_bounds_are_pushed_down_to_both_scans(spark, sample_tables, plan_of):
    data_dir = str(sample_tables / "sf0.001")
    tuple_bound = (
        "Or(LessThan(dept_no,d128),And(EqualTo(dept_no,d128),LessThanOrEqual(posted_at,"
    )
    assert (
        plan_of(differences.diff_upper_bound(spark, data_dir)).count(tuple_bound) == 2
    )
    assert (
        plan_of(hashing.key_range_scan(spark, data_dir)).count(
            "EqualTo(title,Dispatcher)"
        )
        == 2
    )


def test_chunk_assignment_avoids_joins_and_single_partition(
    spark, sample_tables, plan_of
):
    plan = plan_of(chunking.chunk_assign(spark, str(sample_tables / "sf0.001")))
    assert not re.search("Join|Cartesian|SinglePartition|memo", plan)


def test_chunked_comparison_shuffles_hashes_once_and_balances_skew(spark, plan_of):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 7, id) AS owner", "id", "'v' AS value"
    )
    spec = CompareSpec(["owner", "id"])
    rounds = split_into_rounds(
        hashed_rows(TablePair(df, df), spec), spec, key_comparison_aggregates(spec)
    )
    chunked_df = assign_rows_to_chunks(rounds, spec)
    shuffles = get_shuffled_columns(plan_of(chunked_df))
    assert (
        sum(bool(columns & {"row_hash", "hash_src", "value"}) for columns in shuffles)
        == 1
    )
    range_sizes = [size for _, size in chunked_df.groupBy(RANGE).count().collect()]
    assert max(range_sizes) < 1.3 * 90_000 / rounds.ranges.count


def test_applying_all_changes_shuffles_table_at_most_once(spark, plan_of):
    df = spark.range(1000).withColumn("payload", col("id") * 2)
    changes = [spark.range(n, n + 5) for n in (0, 2000, 10)]
    with settings(spark, NO_BROADCAST_CONF):
        result = apply_inserts(apply_deletes(df, changes[0], ["id"]), changes[1])
        shuffles = get_shuffled_columns(
            plan_of(apply_updates(result, changes[2], ["id"]))
        )
    assert sum("payload" in columns for columns in shuffles) <= 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_distributes_identical_hot_key_rows_across_tasks(spark, how):
    ids = spark.range(0, 400_000, numPartitions=16)
    left = ids.selectExpr("IF(id % 4 = 0, id, id % 2) AS team")
    right = (
        spark.range(0, 1000, 8).union(spark.range(1, 2)).selectExpr("int(id) AS team")
    )
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined = skew_join(left, right, ["team"], how)
        per_task = (
            joined.withColumn("task", spark_partition_id())
            .groupBy("team", "task")
            .count()
        )
        joined_count, max_rows_per_task = per_task.selectExpr(
            "sum(count)", "max(count)"
        ).first()
    assert joined_count == left.join(right, "team", how).count()
    assert max_rows_per_task < 100_000


def test_key_prefilter_splits_off_unmatched_rows_without_shuffling_them(spark, plan_of):
    df = spark.range(100_000).selectExpr("int(id) AS id", "'wide' AS payload")
    keys_df = spark.range(0, 100_000, 20)
    with settings(spark, NO_BROADCAST_CONF):
        candidate_df, unmatched_df = bloom.KeyPrefilter(keys_df, ["id"]).split(df)
        assert not any(
            "payload" in columns
            for columns in get_shuffled_columns(plan_of(unmatched_df))
        )
    assert unmatched_df.join(keys_df, "id").isEmpty()
    assert 5000 <= candidate_df.count() == 100_000 - unmatched_df.count() < 5100


def test_key_prefilter_skips_broadcast_above_key_limit(spark, monkeypatch, plan_of):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_KEYS", 3)
    candidate_df, unmatched_df = bloom.KeyPrefilter(spark.range(4), ["id"]).split(
        spark.range(10)
    )
    assert (candidate_df.count(), unmatched_df.count()) == (10, 0)
    assert "Broadcast" not in plan_of(candidate_df)


def test_tables_bucketed_by_key_are_compared_without_shuffle(spark, plan_of):
    for name, start in (("bucketed_source", 0), ("bucketed_target", 1)):
        df = spark.range(start, 100).selectExpr("id", "id * 2 AS value")
        df.coalesce(1).write.bucketBy(4, "id").saveAsTable(name)
    pair = TablePair(spark.table("bucketed_source"), spark.table("bucketed_target"))
    diff_df = row_diff(pair, ID_KEY_SPEC)
    assert not get_shuffled_columns(plan_of(diff_df))
    assert collect_sorted_rows(diff_df, "id", "op") == [(0, "insert")]


def test_table_checksums_do_not_shuffle_keys(spark, plan_of):
    df = spark.range(0, 1000, numPartitions=4)
    [columns] = get_shuffled_columns(
        plan_of(table_checksums(TablePair(df, df), ID_KEY_SPEC))
    )
    assert "id" not in columns


def test_mismatched_range_filter_prunes_most_matching_rows(spark):
    source = spark.range(50_000).selectExpr("int(id) AS id", "'v' AS value")
    target = source.selectExpr("bigint(id) AS id", "IF(id = 9, NULL, value) AS value")
    duplicates = spark.range(2).selectExpr("-1L AS id", "'v' AS value")
    filtered = filter_to_mismatched_ranges(
        TablePair(source, target.union(duplicates)), ID_KEY_SPEC
    )
    assert filtered.source.count() < 50
    assert collect_sorted_rows(row_diff(filtered, ID_KEY_SPEC), "id", "op") == [
        (-1, "delete"),
        (9, "update"),
    ]


def count_shuffled_wide_rows(df: DataFrame) -> int:
    """Run the query and count the rows written by shuffles that average over 1 KB per row."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        child_total = sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node.nodeName() != "Exchange":
            return child_total
        get_metric = node.metrics().apply
        num_rows = get_metric("shuffleRecordsWritten").value()
        num_bytes = get_metric("dataSize").value()
        return child_total + (num_rows if num_bytes > 1000 * num_rows else 0)

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "operator",
    [
        cell_diff,
        changed_columns,
        column_mismatch_counts,
        lambda pair, _: multiset_diff(pair),
    ],
    ids=["cells", "columns", "counts", "bags"],
)
def test_full_rows_are_shuffled_only_for_mismatches(spark, operator):
    source = spark.range(20_000).selectExpr(
        "id", "rpad(string(id), 2000, 'x') AS value"
    )
    target = source.selectExpr("id", "IF(id % 1000 = 0, upper(value), value) AS value")
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            40
            <= count_shuffled_wide_rows(
                operator(TablePair(source, target), ID_KEY_SPEC)
            )
            < 100
        )


def test_grid_join_distributes_two_sided_skew_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "GRID_ROWS", 50)
    left, right = (
        spark.range(300).selectExpr("0 AS team", f"id AS {name}") for name in "ab"
    )
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined = skew.grid_join(left, right, ["team"]).withColumn(
            "task", spark_partition_id()
        )
        rows = joined.collect()
    assert len(rows) == len({(row.a, row.b) for row in rows}) == 300 * 300
    assert len({row.task for row in rows}) > 2


@pytest.mark.parametrize(("hot_group_rows", "shared_shuffles"), [(2, 1), (1, 0)])
def test_key_sequences_share_shuffle_unless_every_column_is_skewed(
    spark, monkeypatch, plan_of, hot_group_rows, shared_shuffles
):
    monkeypatch.setattr(profile, "HOT_GROUP_ROWS", hot_group_rows)
    df = spark.range(60).selectExpr(
        "nullif(id % 3, 0) a", "id div 2 b", "string(id div 7) c"
    )
    guard_df = profile.chunk_size_guard(df, df.columns, 5)
    assert (
        len(re.findall(r"hashpartitioning\(b#\w+, \d+\)", plan_of(guard_df)))
        == shared_shuffles
    )
    assert (
        sum("b" in columns for columns in get_shuffled_columns(plan_of(guard_df))) == 1
    )

    rows, expected = df.collect(), []
    for name, columns in profile.enumerate_key_subsets(df.columns).items():
        group_sizes = Counter(tuple(row[column] for column in columns) for row in rows)
        expected.append((name, len(group_sizes), max(group_sizes.values())))
    assert collect_sorted_rows(
        guard_df, "key_sequence", "group_count", "max_group_count"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("hot_group_rows", "shuffle", "sequences"),
    [(2, r"hashpartitioning\(b#\w+, ", 2), (1, r"RoundRobinPartitioning\(", 3)],
)
def test_chunk_size_guard_scales_partition_count_with_key_count(
    spark, monkeypatch, plan_of, hot_group_rows, shuffle, sequences
):
    monkeypatch.setattr(profile, "HOT_GROUP_ROWS", hot_group_rows)
    monkeypatch.setattr(profile, "GROUPS_PER_TASK", 30, raising=False)
    parallelism = spark.sparkContext.defaultParallelism
    for num_rows in (30 * parallelism, 60 * parallelism):
        df = spark.range(num_rows).selectExpr(
            "nullif(id % 3, 0) a", "id div 2 b", "id div 7 c"
        )
        guard_df = profile.chunk_size_guard(df, df.columns, 5)
        # AQE coalesces shuffle partitions unless the partition count is set explicitly.
        partition_counts = re.findall(
            shuffle + r"(\d+)\), REPARTITION_BY_NUM", plan_of(guard_df)
        )
        assert partition_counts == [str(num_rows * sequences // 30)]

    rows, expected = df.collect(), []
    for name, columns in profile.enumerate_key_subsets(df.columns).items():
        group_sizes = Counter(tuple(row[column] for column in columns) for row in rows)
        expected.append((name, len(group_sizes), max(group_sizes.values())))
    assert collect_sorted_rows(
        guard_df, "key_sequence", "group_count", "max_group_count"
    ) == sorted(expected)


def test_rejects_cluster_without_shared_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(OptionError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
