"""Tests for the server-side jobs, using a fake database to execute their SQL."""

import re
from dataclasses import replace

import pytest

from driftmend import CompareSpec
from driftmend.jobs.live import compare_live, sync_live
from driftmend.operators.reports import build_progress_lines
from driftmend.sources import servers
from driftmend.sources.reports import read_report
from driftmend.sources.servers import LiveTable
from tests.stand_in import FakeDatabase
from tests.support import compute_row_crc, collect_sorted_rows, read_output_json

SOURCE = [(f"O'{i:03}", n, "v") for i in range(300) for n in (1, 2**53 + 1)]
OUT_OF_RANGE_ROW = ("A", 0, "below the boundary")
TARGET = [
    OUT_OF_RANGE_ROW,
    *SOURCE[1:-1],
    (*SOURCE[-1][:2], None),
    ("Z", 1, "left over"),
]
SPEC = CompareSpec(["name", "n"], lower=["A", 1], chunk_size=20)


@pytest.fixture
def tables(spark):
    return LiveTable(FakeDatabase(spark, SOURCE), "items"), LiveTable(
        FakeDatabase(spark, TARGET), "items"
    )


def test_fetches_rows_only_for_mismatched_ranges(tables, output):
    comparison = compare_live(*tables, SPEC, output)
    assert collect_sorted_rows(comparison.differences) == [
        (*SOURCE[0][:2], "insert", compute_row_crc(*SOURCE[0]), 1),
        (*SOURCE[-1][:2], "update", compute_row_crc(*SOURCE[-1]), 30),
        ("Z", 1, "delete", compute_row_crc(*TARGET[-1]), 30),
    ]
    assert sum(
        line["rowcntsrc"] for line in read_output_json(f"{output}/chunk")
    ) == len(SOURCE)
    assert sorted(
        line["chunkidx"] for line in read_output_json(f"{output}/rowlevel")
    ) == [1, 30]
    assert all(table.database.fetched < len(SOURCE) / 5 for table in tables)


def test_sync_repairs_target_in_place(tables, output):
    assert sync_live(*tables, SPEC, output).count() == 3
    assert tables[1].database.run("FROM items ORDER BY ALL").fetchall() == [
        OUT_OF_RANGE_ROW,
        *SOURCE,
    ]


def test_update_can_preserve_ignored_target_columns(spark, output):
    sides = [("a", 1, "source")], [("a", 2, "mine")]
    source, target = (LiveTable(FakeDatabase(spark, rows), "items") for rows in sides)
    sync_live(
        source,
        target,
        CompareSpec(["name"], ignore=["value"]),
        output,
        keep_ignored=True,
    )
    assert target.database.run("FROM items").fetchall() == [("a", 1, "mine")]


def test_skewed_leading_key_is_split_into_even_ranges(spark):
    table = LiveTable(
        FakeDatabase(spark, [("hot", n, None) for n in range(70)]), "items"
    )
    spec = replace(SPEC, upper=["hot", 64])
    [ranges] = table.range_turns(table.chunk_plan(spec), spec)
    assert [table.row_count(predicate) for predicate in ranges.values()] == [
        20,
        20,
        20,
        5,
    ]


def test_chunk_size_is_respected_with_many_chunks(spark, output):
    rows = [("a", n, "v") for n in range(8400)]
    source, target = (
        LiveTable(FakeDatabase(spark, side), "items") for side in (rows, rows[1:-1])
    )
    comparison = compare_live(source, target, CompareSpec(["n"], chunk_size=2), output)
    assert collect_sorted_rows(comparison.chunks, "rowcnt_src") == [(2,)] * 4200
    assert collect_sorted_rows(comparison.differences, "n", "chunk_idx") == [
        (0, 1),
        (8399, 4200),
    ]


def test_comparison_can_be_rerun_from_reported_boundaries(spark, tables, output):
    compare_live(*tables, SPEC, output)
    lines = build_progress_lines(read_report(spark, f"{output}/chunk", "chunk"))
    lower, upper = re.search(
        r"-l (\S+) -u (\S+)", collect_sorted_rows(lines)[-1][-1]
    ).groups()
    assert (lower, upper) == ('"O\'290",1', '"Z",1')
    rerun_spec = CompareSpec.from_text(SPEC.keys, lower=lower, upper=upper)
    rerun_result = compare_live(*tables, rerun_spec, output)
    assert collect_sorted_rows(rerun_result.differences, "op") == [
        ("delete",),
        ("update",),
    ]


def test_range_scan_returns_every_row_once(spark, monkeypatch):
    monkeypatch.setattr(servers, "SCAN_RANGE_ROWS", 75)
    rows = [(None, 1, "no name"), ("B", None, "no number"), *SOURCE]
    assert (
        collect_sorted_rows(
            LiveTable(FakeDatabase(spark, rows), "items").scan(SPEC.keys)
        )
        == rows
    )
