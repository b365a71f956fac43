"""Tests for chunked comparisons against a sequential reference, and for their reports."""

import random
import zlib
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import groupby, product

import pytest
from pyspark.sql.functions import left, lit

from driftmend import (
    CompareSpec,
    TablePair,
    compare_database,
    compare_tables,
    report_differences,
    reported_differences,
    resume_comparison,
)
from driftmend.errors import KeyViolation, OptionError
from driftmend.operators import chunk_compare
from driftmend.operators.reports import audit_reports
from driftmend.plans import chains, ordering, ties
from driftmend.plans.chunks import plan_chunks
from driftmend.sources.reports import CHUNK, CHUNK_FIELDS, ROWLEVEL, read_report
from driftmend.sources.workspace import create_output_writer
from tests.support import (
    compute_row_crc,
    create_df,
    create_table_pair,
    collect_sorted_rows,
    read_output_json,
)

SCHEMA = "a int, b string, c int, value string"
KEYS = ["a", "b", "c"]


def generate_drifted_rows(seed: int) -> tuple[list, list]:
    rng = random.Random(seed)
    keys = list(product(range(-2, 4), ["", "x", "y"], range(6)))
    return tuple(
        [(*key, rng.choice(["v"] * 6 + [None])) for key in keys if rng.random() < 0.8]
        for _ in range(2)
    )


def compute_expected_differences(source: list, target: list) -> list[tuple]:
    source_by_key, target_by_key = (
        {row[:3]: row for row in rows} for rows in (source, target)
    )
    return sorted(
        (
            *key,
            (
                "insert"
                if key not in target_by_key
                else "delete" if key not in source_by_key else "update"
            ),
        )
        for key in source_by_key | target_by_key
        if source_by_key.get(key) != target_by_key.get(key)
    )


def compute_expected_chunks(
    source: list, target: list, spec: CompareSpec
) -> list[tuple]:
    """Compute row counts and hashes per chunk, starting each round at the previous end key."""
    positions = [KEYS.index(key) for key in spec.working_key]

    def get_working_key(row):
        return tuple(row[position] for position in positions)

    def checksum(rows, start, end):
        chunk_rows = [
            r
            for r in rows
            if start <= get_working_key(r) <= end
            and get_working_key(r)[:-1] == end[:-1]
        ]
        hashes = [
            str(compute_row_crc(*row))
            for row in sorted(chunk_rows, key=lambda r: (get_working_key(r), r[:3]))
        ]
        return len(chunk_rows), zlib.crc32(",".join(hashes).encode())

    keys = sorted(map(get_working_key, source))
    chunks = []
    start = keys[0]
    while not chunks or start != keys[-1]:
        round_keys = [key for key in keys if key >= start][: spec.chunk_size]
        for _, group in groupby(round_keys, lambda key: key[:-1]):
            end = max(group)
            chunks.append(
                (*checksum(source, start, end), *checksum(target, start, end))
            )
        start = round_keys[-1]
    return [(index, *chunk) for index, chunk in enumerate(chunks, start=1)]


@pytest.fixture
def many_borders(monkeypatch):
    """Shrink ranges and pieces so their boundaries split chunks, key groups and tied keys."""
    monkeypatch.setattr(chunk_compare, "PIECE_ROWS", 4)
    monkeypatch.setattr(ties, "RANK_LOOKUP_SPAN", 5)
    monkeypatch.setattr(chains, "BLOCK_SPAN", 7)
    monkeypatch.setattr(ordering, "TARGET_ROWS_PER_RANGE", 20)


CHUNKING_CASES = [((), 2), ((3, 1, 2), 11), ((2, 3), 8), ((1,), 19)]


@pytest.mark.parametrize(("sequence", "size"), CHUNKING_CASES)
def test_chunks_match_sequential_reference(spark, output, many_borders, sequence, size):
    source, target = generate_drifted_rows(size)
    spec = CompareSpec(
        KEYS, sequence, chunk_size=size, coverage="source", match_on="hash"
    )
    result = compare_tables(
        create_table_pair(spark, SCHEMA, source, target), spec, output
    ).chunks
    actual = collect_sorted_rows(
        result, "chunk_idx", "rowcnt_src", "hash_src", "rowcnt_tgt", "hash_tgt"
    )
    assert actual == compute_expected_chunks(source, target, spec)


@pytest.mark.parametrize(("sequence", "size"), CHUNKING_CASES)
def test_full_coverage_assigns_uncovered_rows_to_preceding_chunk(
    spark, many_borders, sequence, size
):
    source, target = generate_drifted_rows(size)
    source = [
        row for row in source if row[0] not in (-2, 1, 3) and row[1:3] != ("x", 5)
    ]
    pair = create_table_pair(spark, SCHEMA, source, target)
    spec = CompareSpec(KEYS, sequence, chunk_size=size)
    bounds = ["chunk_idx", *spec.working_key[:-1], "lower", "upper"]
    plan = collect_sorted_rows(plan_chunks(pair.source, spec), *bounds)

    def find_chunk_indexes(key: tuple) -> list[int]:
        *group, last = (key[KEYS.index(column)] for column in spec.working_key)
        candidates = [
            (index, chunk_group == group and last <= upper)
            for index, *chunk_group, lower, upper in plan
            if (chunk_group, last if lower is None else lower) <= (group, last)
        ]
        return [index for index, contains_key in candidates if contains_key] or [
            candidates[-1][0] if candidates else 1
        ]

    chunks, mismatches = chunk_compare.compare_chunks(pair, spec)
    assert collect_sorted_rows(chunks, *bounds) == plan
    entries_df = mismatches.selectExpr("chunk_idx", "inline(entries)")
    assert collect_sorted_rows(entries_df, "key.*", "op", "chunk_idx") == [
        (*difference, index)
        for difference in compute_expected_differences(source, target)
        for index in find_chunk_indexes(difference)
    ]


def test_reports_use_expected_format_and_overwrite_previous_output(spark, output):
    large_id = 2**53 + 1
    source = [(1, "a"), (5, "b"), (large_id, "c")]
    target = [(0, "early"), (1, "a"), (5, "b"), (large_id, "C")]
    pair = create_table_pair(spark, "id bigint, value string", source, target)
    spec = CompareSpec(["id"], chunk_size=2, coverage="source", where="id <> 2")
    for report in ("chunk", "rowlevel"):
        stale_df = pair.source.selectExpr("id", "2 AS attempt")
        create_output_writer(stale_df, output, report).partitionBy("attempt").save(
            format="json"
        )
    compare_tables(pair, spec, output)

    first, second = sorted(
        read_output_json(f"{output}/chunk"), key=lambda line: line["chunkidx"]
    )
    assert list(first) == list(CHUNK_FIELDS)
    assert first["match"]
    assert (first["lowerboundary"], first["lastpkfieldupperboundary"]) == ([1], 5)
    assert (first["tablesrc"], first["tabletgt"]) == ("items", "items_copy")
    assert (first["pkcolumnsequence"], first["additionalfilter"]) == ([""], "id <> 2")
    update = [
        {"rowhash": compute_row_crc(large_id, "c"), "allpkcolumnvalues": [large_id]}
    ]
    diff = {"insert": None, "update": update, "delete": None}
    assert read_output_json(f"{output}/rowlevel") == [second | {"diff": diff}]


def test_outer_chunks_extend_to_boundaries_missing_from_source(spark, output):
    pair = create_table_pair(spark, "id int", [(5,)], [(n,) for n in range(10)])
    spec = CompareSpec(["id"], lower=[3], upper=["6"], coverage="source")
    assert collect_sorted_rows(
        compare_tables(pair, spec, output).chunks, "lower", "upper"
    ) == [(3, 6)]
    assert collect_sorted_rows(reported_differences(pair, spec, output), "id") == [
        (3,),
        (4,),
        (6,),
    ]


def test_composite_key_chunks_extend_only_to_boundaries_in_same_group(spark):
    target = list(product((1, 2, 3), (0, 5, 9)))
    pair = create_table_pair(spark, "a int, b int", [(1, 5), (2, 5)], target)

    def get_bounds_and_counts(lower: list, upper: list) -> list[tuple]:
        spec = CompareSpec(["a", "b"], lower=lower, upper=upper, coverage="source")
        chunks = chunk_compare.compare_chunks(pair, spec).chunks
        return collect_sorted_rows(chunks, "a", "lower", "upper", "rowcnt_tgt")

    assert get_bounds_and_counts([1, 0], [2, 9]) == [(1, 0, 5, 2), (2, None, 9, 3)]
    assert get_bounds_and_counts([0, 7], [3, 7]) == [(1, None, 5, 2), (2, None, 5, 2)]


def test_oversized_chunk_is_reported_on_one_line_with_sorted_keys(spark, output):
    source = spark.range(0, 100_002, 100_001)
    result = compare_tables(
        TablePair(source, spark.range(100_002)), CompareSpec(["id"]), output
    )
    expected_crc = zlib.crc32(
        ",".join(str(compute_row_crc(n)) for n in range(100_002)).encode()
    )
    assert collect_sorted_rows(result.chunks, "rowcnt_tgt", "hash_tgt") == [
        (100_002, expected_crc)
    ]
    [line] = read_output_json(f"{output}/rowlevel")
    assert [key["allpkcolumnvalues"][0] for key in line["diff"]["delete"]] == [
        *range(1, 100_001)
    ]


def test_new_report_passes_audit(spark, output):
    pair = create_table_pair(spark, SCHEMA, *generate_drifted_rows(1))
    compare_tables(pair, CompareSpec(KEYS, chunk_size=2), output)
    chunk, rowlevel = (
        read_report(spark, f"{output}/{kind}", kind) for kind in (CHUNK, ROWLEVEL)
    )
    assert 1 < rowlevel.count() < chunk.count()
    assert collect_sorted_rows(audit_reports(chunk.union(rowlevel))) == []


def test_timed_comparison_reports_elapsed_time_per_chunk(spark, output):
    source = spark.range(41).selectExpr(
        "id", "repeat('x', IF(id = 30, 20000000, 1)) AS value"
    )
    pair = TablePair(source, source.withColumn("value", left("value", lit(1))))
    started_at = datetime.now(UTC) - timedelta(milliseconds=1)
    compare_tables(pair, CompareSpec(["id"], chunk_size=21), output, timed=True)

    fast_chunk, slow_chunk = sorted(
        read_output_json(f"{output}/chunk"), key=lambda line: line["chunkidx"]
    )
    assert (fast_chunk["match"], slow_chunk["match"]) == (True, False)
    assert (
        slow_chunk["elapsedmssrc"]
        > max(fast_chunk["elapsedmssrc"], slow_chunk["elapsedmstgt"])
        >= 1
    )
    for field in ("timestampsrc", "timestamptgt"):
        assert (
            started_at <= datetime.fromisoformat(slow_chunk[field]) <= datetime.now(UTC)
        )


def test_resume_rejects_changed_options(spark, output):
    pair = TablePair(spark.range(100), spark.range(100).filter("id <> 3"))
    spec = CompareSpec(["id"], lower=[50], chunk_size=10)
    compare_tables(pair, spec, output, max_rounds=1)
    changes = dict(
        lower=[], upper=[99], chunk_size=9, coverage="source", match_on="hash"
    )
    for option, value in changes.items():
        with pytest.raises(
            OptionError, match='other tables or options.*"chunk_size": 10'
        ):
            resume_comparison(pair, replace(spec, **{option: value}), output)


def test_chunk_size_must_exceed_tied_row_count(spark, output):
    rows = [(1, "x", c, None) for c in range(3)]
    pair = create_table_pair(spark, SCHEMA, rows, rows)
    with pytest.raises(OptionError, match="must exceed the 3 rows"):
        compare_tables(pair, CompareSpec(KEYS, [1], chunk_size=3), output)


@pytest.mark.parametrize("sequence", [(), (2, 3)], ids=["distinct", "tied"])
def test_resumed_comparison_matches_full_comparison(spark, output, sequence):
    source, target = generate_drifted_rows(3)
    pair = create_table_pair(spark, SCHEMA, source, target)
    spec = CompareSpec(KEYS, sequence, chunk_size=20)
    resume_comparison(pair, spec, output, max_rounds=1)
    first_attempt = read_output_json(f"{output}/chunk")
    resume_comparison(pair, spec, output, max_rounds=50)

    assert resume_comparison(pair, spec, output) is None
    assert read_output_json(f"{output}/chunk/attempt=1") == first_attempt
    indexes = sorted(line["chunkidx"] for line in read_output_json(f"{output}/chunk"))
    assert indexes == [
        chunk[0] for chunk in compute_expected_chunks(source, target, spec)
    ]
    reported = collect_sorted_rows(
        reported_differences(pair, spec, output), *KEYS, "op"
    )
    assert reported == compute_expected_differences(source, target)


def test_comparison_resumes_from_mixed_type_composite_key(spark, output):
    keys = {
        "flag": "id % 2 = 0",
        "price": "CAST(id % 3 / 7 AS decimal(9,2))",
        "bytes": "unhex(hex(id % 5 + 250))",
        "moment": "timestamp_micros(id * 86400000123)",
    }
    source = spark.range(60).selectExpr(
        *(f"{keys[key]} AS {key}" for key in keys), "id AS value"
    )
    target = source.filter("value % 20 <> 7").withColumn(
        "price", source.price.cast("decimal(12,3)")
    )
    pair = TablePair(source, target)
    spec = CompareSpec(list(keys), chunk_size=10)
    compare_tables(pair, spec, output, max_rounds=5)
    resume_comparison(pair, spec, output)
    missing_df = source.filter("value % 20 = 7")
    assert collect_sorted_rows(
        reported_differences(pair, spec, output), *keys
    ) == collect_sorted_rows(missing_df, *keys)


def test_final_attempt_covers_target_rows_after_last_source_key(spark, output):
    pair = create_table_pair(spark, "id int", [(1,), (2,)], [(1,), (2,), (3,)])
    spec = CompareSpec(["id"])
    compare_tables(pair, spec, output, max_rounds=1)
    assert collect_sorted_rows(
        reported_differences(pair, spec, output), "id", "op"
    ) == [(3, "delete")]


def test_invalid_target_produces_schema_report_and_quarantine(spark, output):
    source = create_df(spark, "id int, value string", [(1, "a"), (2, "b")])
    target_rows = [
        ("a", 1, 0),
        ("a", 1, 1),
        ("b", 2, 0),
        ("B", 2, 0),
        ("lost", None, 0),
    ]
    pair = TablePair(
        source, create_df(spark, "value string, id bigint, batch int", target_rows)
    )
    assert collect_sorted_rows(
        report_differences(pair, CompareSpec(["id"]), output)
    ) == [(2, "update", 2)]
    assert read_output_json(f"{output}/differences") == [
        {"id": 2, "op": "update", "target_rows": 2}
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine")) == [
        ("lost", None, 0)
    ]
    findings = {
        (line["column_name"], line["kind"])
        for line in read_output_json(f"{output}/schema")
    }
    assert findings >= {
        ("batch", "column_extra"),
        ("id", "type"),
        ("value", "position"),
    }


@pytest.mark.parametrize("ids", [[1, 1], [1, None]], ids=["repeated", "null"])
def test_rejects_duplicate_or_null_source_keys(spark, output, ids):
    rows = [(key,) for key in ids]
    with pytest.raises(KeyViolation):
        report_differences(
            create_table_pair(spark, "id int", rows, rows), CompareSpec(["id"]), output
        )


def test_tables_without_a_usable_key_are_skipped(spark, output):
    pair = create_table_pair(spark, "id int", [(1,)], [(1,)])
    pairs = [
        replace(pair, source_name=name) for name in ("sound", "keyless", "renamed")
    ]
    indexes = create_df(
        spark,
        "table_schema string, table_name string, index_name string, seq_in_index int, "
        "column_name string",
        [("s", "sound", "PRIMARY", 1, "id"), ("s", "renamed", "PRIMARY", 1, "old_id")],
    )
    summary = compare_database(pairs, indexes, "s", output)
    assert collect_sorted_rows(summary) == [("sound", 1, 1, 0, 0, 0, 0, True)]
    skipped = [line["table_name"] for line in read_output_json(f"{output}/skipped")]
    assert skipped == ["keyless", "renamed"]
