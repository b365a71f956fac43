"""Tests for estimates and models against exact results and held-out outcomes."""

import math
from pathlib import Path

import pytest

from driftmend.operators import sketches
from driftmend.operators.profile import enumerate_key_subsets
from driftmend.queries import estimates
from driftmend.queries.reports import mismatch_risk_model
from driftmend.queries.sql import inline_sql_dependencies
from driftmend.queries.staff import PAYROLL_SPEC
from driftmend.sources.workspace import write_table
from tests.awkward_tables import write_edge_case_tables
from tests.support import connect_duckdb, collect_sorted_rows

KEY_COLUMNS_SQL = ", ".join(PAYROLL_SPEC.keys)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty source"])
def data_dir(request, spark, sample_tables, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(sample_tables / "sf0.1")
    empty_suffixes = ("_src",) if request.param == "empty source" else ()
    return str(
        write_edge_case_tables(tmp_path_factory.mktemp("tables"), empty_suffixes)
    )


def run_reference_query(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(Path(data_dir)).sql(inline_sql_dependencies(sql)).fetchall()


def test_approx_chunk_bounds_are_keys_near_ideal_ranks(spark, data_dir):
    keys = run_reference_query(
        data_dir, f"SELECT {KEY_COLUMNS_SQL} FROM payroll_src ORDER BY ALL"
    )
    rank_by_key = {key: rank for rank, key in enumerate(keys, start=1)}
    ranks = [
        rank_by_key[row[1:]]
        for row in collect_sorted_rows(estimates.approx_chunk_bounds(spark, data_dir))
    ]
    assert len(ranks) == (63 if keys else 0)
    assert ranks == sorted(ranks)
    for split_no, rank in enumerate(ranks, start=1):
        assert abs(rank - split_no * len(keys) / 64) <= 0.005 * len(keys) + 1


def test_approx_key_cardinality_is_within_five_percent(spark, data_dir):
    sequences = enumerate_key_subsets(PAYROLL_SPEC.keys)
    actual = collect_sorted_rows(estimates.approx_key_cardinality(spark, data_dir))
    assert [row[0] for row in actual] == sorted(sequences)
    for sequence, row_count, estimate in actual:
        columns = ", ".join(sequences[sequence])
        count_sql = f"SELECT count(*), count(DISTINCT ({columns})) FROM payroll_src"
        [(expected_row_count, distinct_count)] = run_reference_query(
            data_dir, count_sql
        )
        assert row_count == expected_row_count >= estimate
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count + 2


def test_finds_all_heavy_hitters_and_excludes_small_groups(spark, data_dir):
    groups = run_reference_query(
        data_dir,
        """SELECT sequence, name, count(*) FROM (
               SELECT unnest(['1', '2', '1,2']) AS sequence,
                      unnest([dept_no, emp_no::VARCHAR, dept_no || ',' || emp_no]) AS name
               FROM payroll_src)
           GROUP BY ALL""",
    )
    sizes = {group[:2]: group[2] for group in groups}
    row_count = sum(sizes.values()) / 3
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            estimates.approx_heavy_key_groups(spark, data_dir)
        )
    }
    assert {group for group, size in sizes.items() if size >= 0.01 * row_count} <= set(
        actual
    )
    for group, estimate in actual.items():
        assert sizes[group] >= 0.005 * row_count >= abs(estimate - sizes[group])


def test_approx_diff_size_is_within_tolerance(spark, data_dir):
    actual = collect_sorted_rows(estimates.approx_diff_size(spark, data_dir))
    assert [row[0] for row in actual] == ["employees", "titles"]
    for name, source_rows, target_rows, source_only, target_only in actual:
        sides = [
            ("src", "tgt", source_rows, source_only),
            ("tgt", "src", target_rows, target_only),
        ]
        for side, other, row_count, estimate in sides:
            diff_count = len(
                run_reference_query(
                    data_dir, f"FROM {name}_{side} EXCEPT FROM {name}_{other}"
                )
            )
            assert [(row_count,)] == run_reference_query(
                data_dir, f"SELECT count(*) FROM {name}_{side}"
            )
            assert abs(estimate - diff_count) <= 0.15 * diff_count + 0.001 * max(
                source_rows, target_rows
            )


def test_approx_missing_keys_has_high_recall_and_no_false_positives(spark, data_dir):
    missing = set(
        run_reference_query(
            data_dir, f"SELECT {KEY_COLUMNS_SQL} FROM payroll_pairs WHERE op = 'insert'"
        )
    )
    actual = collect_sorted_rows(estimates.approx_missing_keys(spark, data_dir))
    assert len(set(actual) & missing) == len(actual) >= 0.97 * len(missing) - 3


def test_sampled_diff_counts_are_within_tolerance(spark, data_dir):
    exact_counts = dict(
        run_reference_query(
            data_dir, "SELECT op, count(*) FROM title_pairs GROUP BY op"
        )
    )
    actual = collect_sorted_rows(estimates.sampled_diff_counts(spark, data_dir))
    assert [row[0] for row in actual] == ["delete", "insert", "update"]
    for op, sampled, estimate in actual:
        count = exact_counts.get(op, 0)
        assert estimate == 10 * sampled <= 10 * count
        assert abs(estimate - count) <= 15 * math.sqrt(count) + 10


def test_sketches_stay_compact_and_accurate_for_large_tables(spark, output):
    source = spark.range(0, 2_000_000)
    target = spark.range(20_000, 2_100_000)
    row_sketches = [
        write_table(sketches.summarize_rows(df, ["id"]), output, name)
        for name, df in (("source", source), ("target", target))
    ]
    bloom_filter = write_table(
        sketches.build_key_bloom_filter(target, ["id"]), output, "keys"
    )

    def get_size_bytes(name: str) -> int:
        return sum(file.stat().st_size for file in Path(output, name).iterdir())

    assert get_size_bytes("target") < 2_100_000
    assert get_size_bytes("keys") < 4 * 2_080_000
    diff_size = sketches.estimate_diff_size(*row_sketches).first()
    assert diff_size[2:] == pytest.approx((20_000, 100_000), rel=0.15)
    assert (
        19_900
        < sketches.find_missing_keys(source, ["id"], bloom_filter).count()
        <= 20_000
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_model_holdout_auc_is_comparable_to_overlap_baseline(
    spark, sample_tables, scale
):
    sample_dir = str(sample_tables / scale)
    baseline = run_reference_query(
        sample_dir,
        """WITH chunks AS (
               SELECT *, try_cast(lower_text AS BIGINT) AS low,
                      try_cast(upper_text AS BIGINT) AS high
               FROM chunk_lines WHERE table_name = 'employees')
           SELECT c.run_id, c.line_no, NOT c.is_match, coalesce(avg((NOT h.is_match)::INT), 0.5)
           FROM chunks c
           LEFT JOIN chunks h
               ON h.compared_at < '2025-03-10' AND h.low <= c.high AND c.low <= h.high
           WHERE c.compared_at >= '2025-03-10'
           GROUP BY ALL ORDER BY ALL""",
    )
    scored = collect_sorted_rows(mismatch_risk_model(spark, sample_dir))

    def compute_auc(rows: list[tuple]) -> float:
        positives, negatives = (
            [row[3] for row in rows if row[2] == label] for label in (True, False)
        )
        return (
            sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
            / len(positives)
            / len(negatives)
        )

    assert [row[:3] for row in scored] == [row[:3] for row in baseline]
    assert all(0 <= row[3] <= 1 for row in scored)
    assert compute_auc(scored) >= compute_auc(baseline) - 0.05
