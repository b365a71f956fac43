"""Test the outputs of staging, script and sync jobs, and that their checks catch bad data."""

import json
import random
import re
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count
from pyspark.sql.types import StructType

from driftmend import (
    CompareSpec,
    TablePair,
    published_tables,
    repair_copy,
    row_diff,
    sync_database,
    sync_from_reports,
    sync_tables,
    write_scripts,
)
from driftmend.errors import KeyViolation, OptionError, VerificationError
from driftmend.jobs.partitions import PartitionedCopy
from driftmend.jobs.recovery import JOURNAL_FILE, sync_in_phases
from driftmend.jobs.staging import load_dumps, stage_from_reports, transfer_staging
from driftmend.jobs.verify import verify_sync
from driftmend.operators.checksums import table_checksums
from driftmend.operators.profile import adjust_chunk_size_for_ties
from driftmend.queries.sql import inline_sql_dependencies
from driftmend.queries.sync_jobs import sync_script_job
from driftmend.sources.dumps import read_dump
from driftmend.sources.workspace import read_output_metadata, write_table
from driftmend.spec import OPS
from tests.awkward_tables import make_report_line, write_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    create_table_pair,
    collect_sorted_rows,
    settings,
    read_output_json,
    read_output_text,
)

SCHEMA = "id int, value string"
SOURCE = [(1, "same"), (2, "new"), (3, "right")]
TARGET = [(1, "same"), (3, "wrong"), (4, "left over")]
SPEC = CompareSpec(["id"])


def test_sync_is_idempotent_and_overwrites_staging_tables(spark, output):
    pair = create_table_pair(spark, SCHEMA, SOURCE, TARGET)
    synced_rows = collect_sorted_rows(sync_tables(pair, SPEC, output).target)
    assert synced_rows == SOURCE
    assert collect_sorted_rows(spark.read.parquet(f"{output}/items_diff_update")) == [
        (3, "right")
    ]

    rerun = sync_tables(
        pair.with_target(create_df(spark, SCHEMA, synced_rows)), SPEC, output
    )
    assert (
        collect_sorted_rows(rerun.target),
        collect_sorted_rows(rerun.differences),
    ) == (SOURCE, [])
    assert collect_sorted_rows(spark.read.parquet(f"{output}/items_diff_update")) == []


@pytest.mark.parametrize(
    "ops", [*combinations(OPS, 1), *combinations(OPS, 2), OPS], ids="+".join
)
def test_filtered_sync_matches_python_reference_for_all_op_combinations(
    spark, output, ops
):
    rng = random.Random(len("".join(ops)))
    source, target = (
        {
            key: rng.choice([None, "", "a", "hidden"])
            for key in rng.sample(range(80), 60)
        }
        for _ in range(2)
    )
    expected = dict(target)
    for key in range(5, 71):
        in_source_scope, in_target_scope = (
            side.get(key, "hidden") != "hidden" for side in (source, target)
        )
        if in_target_scope and not in_source_scope and "delete" in ops:
            del expected[key]
        if in_source_scope and (
            "update" in ops
            if in_target_scope
            else "insert" in ops and key not in target
        ):
            expected[key] = source[key]

    spec = CompareSpec(["id"], lower=[5], upper=[70], where="NOT value <=> 'hidden'")
    pair = create_table_pair(spark, SCHEMA, source.items(), target.items())
    assert collect_sorted_rows(
        sync_tables(pair, spec, output, ops=ops).target
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    "target", [TARGET, SOURCE, []], ids=["drifted", "sound", "empty"]
)
def test_sync_by_mismatched_ranges_matches_source(spark, output, target):
    pair = create_table_pair(spark, SCHEMA, SOURCE, target)
    assert (
        collect_sorted_rows(sync_tables(pair, SPEC, output, find_by="ranges").target)
        == SOURCE
    )


def test_write_table_does_not_overwrite_unmanaged_or_input_directory(spark, output):
    target = create_df(spark, SCHEMA, TARGET)
    target.write.parquet(f"{output}/foreign")
    written_df = write_table(target, output, "own one")
    for df, name in ((target, "foreign"), (written_df.filter("id > 1"), "own one")):
        with pytest.raises(OptionError, match="choose another folder"):
            write_table(df, output, name)
        assert collect_sorted_rows(spark.read.parquet(f"{output}/{name}")) == TARGET


def test_updates_preserve_target_only_columns(spark, output):
    target = create_df(
        spark, "note string, value string, id int", [("mine", "wrong", 3)]
    )
    result = sync_tables(
        TablePair(create_df(spark, SCHEMA, SOURCE[1:]), target), SPEC, output
    )
    assert collect_sorted_rows(result.target) == [
        (None, "new", 2),
        ("mine", "right", 3),
    ]


MISMATCHED_TARGETS = {
    "differs": TARGET,
    "repeats": SOURCE + SOURCE[:1],
    "repeats twice": SOURCE + SOURCE[:1] * 2,
    "swaps values": [(1, "new"), (2, "same"), (3, "right")],
    "is empty": [],
    "has a null key": [*SOURCE, (None, "junk")],
}


@pytest.mark.parametrize("target", MISMATCHED_TARGETS.values(), ids=MISMATCHED_TARGETS)
def test_verification_fails_on_mismatched_target(spark, target):
    with pytest.raises(VerificationError):
        verify_sync(create_table_pair(spark, SCHEMA, SOURCE, target), SPEC)


def test_verification_excludes_only_specified_keys(spark):
    pair = create_table_pair(spark, SCHEMA, SOURCE, TARGET)
    verify_sync(pair, SPEC, excused=spark.range(2, 5))
    with pytest.raises(VerificationError, match="'id': 4, 'op': 'delete'"):
        verify_sync(pair, SPEC, excused=spark.range(2, 4))


def test_sync_fails_when_staged_key_is_duplicated_in_source(spark, output):
    with pytest.raises(KeyViolation, match="items holds 2 row"):
        sync_tables(
            create_table_pair(spark, SCHEMA, [*SOURCE, (2, "again")], TARGET),
            SPEC,
            output,
        )


def test_repair_copy_preserves_schema_and_deduplicates(spark, output):
    target_rows = [
        (5, "same", 1),
        (6, "same", 1),
        (5, "right", 3),
        (5, "wrong", 3),
        (5, "lost", None),
    ]
    target = create_df(spark, "load int, value string, id int", target_rows)
    pair = TablePair(create_df(spark, SCHEMA, SOURCE), target)
    result = repair_copy(pair, ["id"], output, {"load": lit(9)})
    assert collect_sorted_rows(result.target) == [
        (6, "same", 1),
        (9, "new", 2),
        (9, "right", 3),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine")) == [
        (5, "lost", None)
    ]


def test_interrupted_sync_resumes_from_saved_state(spark, output):
    pair = create_table_pair(spark, SCHEMA, SOURCE, TARGET)
    expected_by_phase = {
        "delete": TARGET[:2],
        "insert": [(1, "same"), (2, "new"), (3, "wrong")],
    }
    for phase, expected in expected_by_phase.items():
        assert sync_in_phases(pair, ["id"], output, interrupt_after=phase) is None
        assert (
            collect_sorted_rows(spark.read.parquet(f"{output}/target"), "id", "value")
            == expected
        )
    assert [
        *json.loads(read_output_metadata(spark, output, JOURNAL_FILE)).values()
    ] == [["stage", "delete"]]
    part_files = Path(output).rglob("part-*")
    committed_files = {
        file for file in part_files if not re.search("phase=(insert|update)", str(file))
    }

    assert collect_sorted_rows(sync_in_phases(pair, ["id"], output).target) == SOURCE
    assert committed_files <= set(Path(output).rglob("part-*"))


def test_phased_sync_reuses_output_directory_and_preserves_target_only_columns(
    spark, output
):
    sync_in_phases(create_table_pair(spark, SCHEMA, SOURCE, TARGET), ["id"], output)
    non_nullable_df = spark.range(3, 5).selectExpr(
        "'mine' AS note", "id", "'wrong' AS value"
    )
    result = sync_in_phases(
        TablePair(create_df(spark, SCHEMA, SOURCE[1:]), non_nullable_df), ["id"], output
    )
    assert collect_sorted_rows(result.target) == [
        (None, 2, "new"),
        ("mine", 3, "right"),
    ]


def test_detects_mismatch_despite_xxhash64_collision(spark, output):
    # These rows are crafted to collide under xxhash64 for several seeds.
    padding = "-" * 24
    source = [(16, f"Qh6QDdcY{padding}KQ00WxnS{padding}")]
    target = [(16, f"U@[1e2v^{padding}P7DOLePo{padding}")]
    pair = create_table_pair(spark, "id bigint, notes string", source, target)
    assert collect_sorted_rows(row_diff(pair, SPEC), "op") == [("update",)]
    with pytest.raises(VerificationError):
        verify_sync(pair, SPEC)
    assert collect_sorted_rows(sync_tables(pair, SPEC, output).target) == source


def test_null_key_row_causes_checksum_mismatch(spark):
    pair = create_table_pair(spark, SCHEMA, [(1, "a")], [(1, "a"), (None, "junk")])
    assert collect_sorted_rows(table_checksums(pair, SPEC)) == [(1, 2, 1, False)]
    assert collect_sorted_rows(
        table_checksums(pair, CompareSpec(["id"], lower=[0]))
    ) == [(1, 1, 0, True)]


def test_insert_conflicting_with_filtered_out_row_is_quarantined(spark, output):
    pair = create_table_pair(
        spark, SCHEMA, [(1, "shown"), (2, "shown")], [(1, "hidden")]
    )
    result = sync_tables(pair, CompareSpec(["id"], where="value = 'shown'"), output)
    assert collect_sorted_rows(result.target) == [(1, "hidden"), (2, "shown")]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine")) == [
        (1, "shown")
    ]


@pytest.mark.parametrize(
    "job",
    [
        lambda lines_df, pair, output: stage_from_reports(
            lines_df, pair.source, "items", ["id"], output
        ),
        lambda lines_df, pair, output: sync_from_reports(
            lines_df, pair, ["id"], output
        ),
    ],
    ids=["staging", "sync"],
)
def test_report_based_jobs_quarantine_malformed_lines(spark, output, job):
    # The second line simulates a truncated record.
    lines = [make_report_line("items", 1, [1], 3, insert=[[2]]), "{"]
    rows = [
        (1, "rowlevel", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    lines_df = create_df(
        spark, "run_id int, report string, line_no int, line string", rows
    )
    job(lines_df, create_table_pair(spark, SCHEMA, SOURCE, TARGET), output)
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine")) == rows[1:]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/items_diff_insert")) == [
        (2, "new")
    ]


def test_sync_database_publishes_tables_atomically(spark, output):
    def create_named_pair(name: str, source: list) -> TablePair:
        return replace(
            create_table_pair(spark, SCHEMA, source, TARGET), source_name=name
        )

    def collect_published_rows() -> dict:
        return {
            name: collect_sorted_rows(df)
            for name, df in published_tables(spark, output).items()
        }

    indexes_df = create_df(
        spark,
        "table_schema string, table_name string, index_name string, seq_in_index int, "
        "column_name string",
        [("s", name, "PRIMARY", 1, "id") for name in ("one", "two")],
    )
    pairs = [create_named_pair(name, SOURCE) for name in ("one", "two", "keyless")]
    summaries = collect_sorted_rows(sync_database(pairs, indexes_df, "s", output))
    assert summaries == [(name, 3, 0, 0, 1, 1, 1, 3) for name in ("one", "two")]
    assert [
        record["table_name"] for record in read_output_json(f"{output}/skipped")
    ] == ["keyless"]

    with pytest.raises(KeyViolation):
        sync_database(
            [
                create_named_pair("one", SOURCE[:1]),
                create_named_pair("two", SOURCE * 2),
            ],
            indexes_df,
            "s",
            output,
        )
    assert collect_published_rows() == {"one": SOURCE, "two": SOURCE}


def test_partition_sync_modifies_only_changed_partitions(spark):
    source = [(1, ""), (2, "a"), (3, "A"), (4, "new/ ")]
    target = PartitionedCopy(
        create_df(spark, SCHEMA, [*source[:2], (9, "A"), (5, "gone")]), "value"
    )

    def get_file_mtimes() -> set:
        return {
            (file, file.stat().st_mtime_ns)
            for file in Path(target.folder).rglob("part-*")
        }

    before = get_file_mtimes()
    plan = target.sync(create_df(spark, SCHEMA, source), ["id", "value"])
    expected_actions = {
        "": "kept",
        "a": "kept",
        "A": "rewritten",
        "new/ ": "added",
        "gone": "dropped",
    }
    assert dict(collect_sorted_rows(plan, "value", "action")) == expected_actions
    assert (
        collect_sorted_rows(spark.read.parquet(target.folder), "id", "value") == source
    )
    assert len(before & (after := get_file_mtimes())) == 2

    rerun_plan = target.sync(create_df(spark, SCHEMA, source), ["id", "value"])
    assert (set(collect_sorted_rows(rerun_plan, "action")), get_file_mtimes()) == (
        {("kept",)},
        after,
    )


def test_transfer_fails_on_row_count_mismatch(spark, output, monkeypatch):
    def read_dump_with_missing_row(*args):
        return read_dump(*args).filter("id <> 3")

    monkeypatch.setattr("driftmend.jobs.staging.read_dump", read_dump_with_missing_row)
    with pytest.raises(VerificationError, match="dumped 10 rows but loaded 9"):
        transfer_staging(
            {"insert": spark.range(10)}, "items", f"{output}/dumps", output
        )


def test_empty_staging_tables_are_transferred(spark, output):
    statically_empty_df = spark.range(5).limit(0)
    runtime_empty_df = spark.range(5).join(spark.range(5).filter("id * id < 0"), "id")
    staging = {"insert": statically_empty_df, "update": runtime_empty_df}
    loaded = transfer_staging(staging, "items", f"{output}/dumps", output)
    assert [df.count() for df in loaded.values()] == [0, 0]


def test_csv_round_trip_preserves_all_values(spark, output):
    strings = [None, "", "NULL", " ", '"', '""', ",", "\\", '\\"', "#"]
    strings += ["\n", "\r", "a\r\nb", "\0", "﻿é"]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    typed_values = (
        Decimal("-0.10"),
        0.1 + 0.2,
        False,
        date(1, 1, 1),
        timestamp,
        timestamp.replace(tzinfo=UTC),
        b"",
        [None, "", 'a,"b'],
        (None, b"\xff"),
    )
    rows = [
        (text, 2**53 + i, *typed_values)
        for i, text in enumerate([*strings, "long " * 50_000])
    ]
    df = create_df(
        spark,
        "text string, id bigint, a decimal(9,2), b double, c boolean, d date, e timestamp_ntz, "
        "f timestamp, g binary, h array<string>, i struct<x: int, y: binary>",
        [*rows, ("#", -1, *[None] * len(typed_values))],
    )
    loaded = transfer_staging({"insert": df}, "items", f"{output}/dumps", output)
    assert_same_rows(loaded["insert"].toArrow(), df.toArrow())
    assert read_output_text(f"{output}/dumps/items_diff_insert").startswith(
        "text,id,a,"
    )


def test_load_dumps_writes_staging_tables_quarantine_and_counts(spark, output):
    csv_lines = ["id,value", "1,a", "1,b", "x,c"]
    records_df = create_df(
        spark,
        "dump_id int, record_no int, op string, record string",
        [(7, record_no, "update", line) for record_no, line in enumerate(csv_lines)],
    )
    load_dumps(records_df, "items", StructType.fromDDL(SCHEMA), ["id"], output)
    expected = {
        "items_diff_insert": [],
        "items_diff_update": [(1, "a")],
        "quarantine": [
            (7, 2, "update", "duplicate_key", "1,b"),
            (7, 3, "update", "bad_key", "x,c"),
        ],
        "load_counts": [(7, "update", 1, 2)],
    }
    assert {
        name: collect_sorted_rows(spark.read.parquet(f"{output}/{name}"))
        for name in expected
    } == expected


def test_scripts_batch_keys_in_first_seen_order(spark, output):
    keys = [[n] for n in range(2300, 0, -1)]
    lines = [
        make_report_line("items", 1, [1], 2, insert=keys[:1500], delete=[[0]]),
        make_report_line("items", 2, [2], 3, insert=keys[1400:]),
        # Simulate a truncated line.
        '{"match":fal',
    ]
    lines_df = create_df(
        spark,
        "run_id int, report string, line_no int, line string",
        [(1, "rowlevel", line_no, line) for line_no, line in enumerate(lines)],
    )
    schema = "table_name string, columns array<string>, primary_key array<string>"
    definitions_df = create_df(spark, schema, [("items", ["id", "value"], ["id"])])
    batches = collect_sorted_rows(
        write_scripts(lines_df, definitions_df, output), "op", "batch_no", "key_rows"
    )

    literals = [f"ROW({n})" for (n,) in keys]
    inserts = [
        ("insert", i + 1, ",".join(literals[1000 * i : 1000 * (i + 1)]))
        for i in range(3)
    ]
    assert batches == [("delete", 1, "ROW(0)"), *inserts, ("update", 1, "<empty>")]
    script = read_output_text(f"{output}/scripts/run_id=1")
    staging_insert = "INSERT INTO `items_diff_insert`"
    target_insert = ["-- target", "INSERT INTO `items_copy`"]
    assert re.findall(r"(?m)^(?:--.*|(?!SELECT)[A-Z].*?`\w+`)", script) == [
        *["-- target", "DELETE t FROM `items_copy`"],
        *["-- source", "DROP TABLE IF EXISTS `items_diff_insert`"],
        *["CREATE TABLE `items_diff_insert`", staging_insert, *target_insert],
        *["-- source", staging_insert, *target_insert] * 2,
        "-- update: <empty>",
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "line_no"
    ) == [(2,)]
    with pytest.raises(OptionError):
        write_scripts(lines_df, definitions_df, output, ops=[])


def test_scripts_include_each_reported_key_once(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    batches_df = sync_script_job(spark, str(data_dir)).filter("key_count > 0")
    literal_count = F.sum(regexp_count("key_rows", lit(r"ROW\("))).alias("keys")
    count_sql = (
        "SELECT run_id, table_name, op, count(DISTINCT key_text) AS keys FROM listings"
    )
    assert_same_rows(
        batches_df.groupBy("run_id", "table_name", "op").agg(literal_count).toArrow(),
        connect_duckdb(data_dir)
        .sql(inline_sql_dependencies(f"{count_sql} GROUP BY ALL"))
        .to_arrow_table(),
    )


def test_scripts_quote_string_keys_and_update_only_non_key_columns(spark, tmp_path):
    batches_df = sync_script_job(spark, str(write_edge_case_tables(tmp_path))).filter(
        "run_id = 2"
    )
    _, inserts, updates = batches_df.orderBy("op_order").collect()
    escaped_key = """ROW(4,'Keeper, "A\\\\B" O''Hara','1965-02-03')"""
    assert inserts.key_rows == f"{escaped_key},ROW(9007199254740993,'123','1965-02-03')"
    assert (updates.key_count, updates.key_rows) == (1, escaped_key)
    assert updates.sql_text.endswith("SET t.`to_date` = s.`to_date`;")


def test_common_column_names_do_not_collide_with_internal_columns(spark, output):
    keys = ["size", "node", "count", "order no"]
    value_columns = ["key", "lower", "status", "rank"]
    schema = ", ".join(f"`{name}` int" for name in keys + value_columns)
    source = [(n % 2, n % 3, n % 5, n, 0, 0, 0, 0) for n in range(20)]
    pair = create_table_pair(
        spark, schema, source, [*source[2:], (*source[1][:4], 1, 1, 1, 1), (9,) * 8]
    )
    spec = adjust_chunk_size_for_ties(
        CompareSpec(keys, [1, 2, 3], chunk_size=4), pair.source
    )
    assert collect_sorted_rows(
        sync_tables(pair, spec, output, find_by="chunks").target
    ) == sorted(source)


@pytest.mark.parametrize(
    "sync",
    [
        lambda pair, output: sync_tables(pair, SPEC, output, action_column="action"),
        lambda pair, output: repair_copy(pair, SPEC.keys, output),
        lambda pair, output: sync_in_phases(pair, SPEC.keys, output),
    ],
    ids=["sync", "repair", "phases"],
)
def test_saturated_bloom_filter_does_not_drop_rows(spark, output, monkeypatch, sync):
    monkeypatch.setattr("driftmend.joins.bloom.MAX_BROADCAST_BLOCKS", 1)
    source = [(n, "right") for n in range(300)]
    target = [(n, "right" if n % 9 else None) for n in range(10, 310)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = sync(create_table_pair(spark, SCHEMA, source, target), output)
    assert collect_sorted_rows(result.target, "id", "value") == source
