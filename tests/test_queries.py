"""Tests for each query against its reference SQL on sample, edge-case and empty-source data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from driftmend.queries import (
    chunking,
    compare_jobs,
    differences,
    hashing,
    keys,
    reports,
    streams,
    sync_jobs,
)
from driftmend.queries.sql import load_reference_queries
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows, get_column_types, connect_duckdb

MODULES = [
    chunking,
    compare_jobs,
    differences,
    hashing,
    keys,
    reports,
    streams,
    sync_jobs,
]
EXPECTED = load_reference_queries()
QUERIES = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if name in EXPECTED and function.__module__ == module.__name__
}

# These queries either rank the source or must return rows even when it is empty.
EMPTY_INPUT_QUERIES = [
    "bucket_drilldown",
    "chunk_assign",
    "chunk_checksum_order_free",
    "chunk_plan_tied_keys",
    "chunk_size_guard",
    "chunk_size_tradeoff",
    "column_mismatch_counts",
    "diff_job_key_sequence",
    "diff_job_row_report",
    "key_profile",
    "minimal_key_search",
    "next_boundary",
    "pair_overview",
    "sync_job_four_column_key",
    "table_checksums",
    "uncovered_target_rows",
]
CASES = [
    *((name, tables) for name in EXPECTED for tables in ("sample", "awkward")),
    *((name, "empty_source") for name in EMPTY_INPUT_QUERIES),
]


@pytest.fixture(scope="module")
def folders(spark, sample_tables, tmp_path_factory):
    return {
        "sample": sample_tables / "sf0.001",
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty_source": write_edge_case_tables(
            tmp_path_factory.mktemp("empty"), emptied=("_src",)
        ),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Submit the selected cases concurrently up front; queries on tiny tables are latency-bound."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, str(folders[tables])).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(name, tables, results, folders):
    expected = connect_duckdb(folders[tables]).sql(EXPECTED[name]).to_arrow_table()
    actual = results[name, tables].result()
    assert_same_rows(actual, expected)
    assert get_column_types(actual) == get_column_types(expected)
