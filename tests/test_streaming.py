"""Test streaming tables and jobs with late-arriving rows, replayed batches and crashes."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from driftmend.queries import streams
from driftmend.queries.sql import load_reference_queries
from driftmend.streaming.changes import ApplyChanges, MergeDumps
from driftmend.streaming.job import StreamJob, read_feed, replay
from driftmend.streaming.loads import RangeChecksums
from driftmend.streaming.reports import ConsolidateReports, RunProgress
from driftmend.streaming.tables import CompactedLog, KeyedSnapshot
from tests.awkward_tables import make_report_line, write_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)


def test_compacted_log_appends_idempotently_and_reads_from_latest_snapshot(
    spark, output
):
    log = CompactedLog(
        spark, output, lambda df: df.agg(F.sum("id").alias("id")), compact_every=2
    )
    for batch_id in (0, 1, 1, 2, 2):
        log.append(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    assert collect_sorted_rows(log.read()) == [(111,)]
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 2


def test_late_changes_do_not_undo_newer_updates_or_deletes(spark, output):
    target = create_df(
        spark, "id int, value string", [(1, "old"), (2, "old"), (3, "untouched")]
    )
    schema = "change_id int, op string, id int, value string"
    newer_changes = create_df(
        spark, schema, [(8, "update", 1, None), (9, "delete", 2, None)]
    )
    late_changes = create_df(
        spark, schema, [(5, "update", 1, "late"), (6, "insert", 2, "late")]
    )
    ApplyChanges(target, ["id"], output).write_batch(newer_changes, 0)
    restarted_job = ApplyChanges(target, ["id"], output)
    restarted_job.write_batch(late_changes, 1)
    assert collect_sorted_rows(restarted_job.result()) == [
        (1, None, 8),
        (3, "untouched", None),
    ]


def test_crash_between_write_and_commit_does_not_double_count(spark, output):
    class CrashingRangeChecksums(RangeChecksums):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            raise RuntimeError("lost the machine")

    source = spark.range(0, 100, numPartitions=2)
    source.write.parquet(f"{output}/feed")
    stream = read_feed(spark, f"{output}/feed", source.schema, files_per_batch=1)
    group_columns = [(col("id") % 2).alias("parity")]
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        CrashingRangeChecksums(source, group_columns, output).start(
            stream
        ).awaitTermination()
    job = RangeChecksums(source, group_columns, output)
    job.start(stream).awaitTermination()
    assert collect_sorted_rows(job.result(), "rowcnt_tgt", "is_match") == [
        (50, True),
        (50, True),
    ]


def test_replay_runs_multiple_batches_and_quarantines_malformed_lines(spark, output):
    def make_line(op: str) -> str:
        return make_report_line("items", 1, [1], 2, **{op: [[7]]})

    rows = [
        (2, "rowlevel", 1, make_line("update")),
        (1, "rowlevel", 1, make_line("delete")),
        (2, "rowlevel", 2, make_line("insert")),
        # Simulate a truncated line.
        (3, "rowlevel", 1, make_line("update")[:40]),
    ]
    lines_df = create_df(
        spark, "run_id int, report string, line_no int, line string", rows
    )
    latest_df = replay(ConsolidateReports(spark, output), lines_df)
    assert collect_sorted_rows(latest_df) == [("items", "7", 2, "insert")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "run_id"
    ) == [(3,)]
    assert len(list(Path(output, "checkpoint", "commits").glob("[0-9]*"))) == 3


def test_merge_dumps_publishes_target_and_quarantine_as_parquet(spark, output):
    target = create_df(spark, "id int, value string", [(1, "old"), (2, "untouched")])
    rows = [
        (7, record_no, "update", text)
        for record_no, text in enumerate(["id,value", "1,new", "x,y"])
    ]
    records_df = create_df(
        spark, "dump_id int, record_no int, op string, record string", rows
    )
    replay(MergeDumps(target, ["id"], output), records_df)
    published_df = spark.read.parquet(f"{output}/target")
    assert collect_sorted_rows(published_df) == [(1, "new", 7), (2, "untouched", None)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "status"
    ) == [("bad_key",)]


def test_progress_is_published_after_every_batch(spark, output):
    job = RunProgress(spark, output)
    for batch_id, (line_no, complete_through) in enumerate([(1, 1), (3, 1), (2, 3)]):
        row = (1, "chunk", line_no, make_report_line("items", line_no, [1], 2))
        lines_df = create_df(
            spark, "run_id int, report string, line_no bigint, line string", [row]
        )
        job.write_batch(job.transform(lines_df), batch_id)
        published_df = spark.read.parquet(f"{output}/progress")
        assert collect_sorted_rows(published_df, "complete_through") == [
            (complete_through,)
        ]


def test_snapshot_lookup_prunes_unrelated_key_ranges(spark, output):
    snapshot = KeyedSnapshot(spark.range(50_000), ["id"], output, "rows")
    for file in Path(output, "rows").glob("*=[1-9]*/part-*"):
        file.write_text("made unreadable for the test")
    assert (5,) in collect_sorted_rows(snapshot.near(spark.range(5, 6)))


def test_every_stream_recovers_from_crash_before_commit(spark, tmp_path, monkeypatch):
    original_start = StreamJob.start

    def crash_once_and_resume(job, *inputs):
        def write_then_crash(batch_df, batch_id):
            type(job).write_batch(job, batch_df, batch_id)
            raise RuntimeError("lost the machine")

        job.write_batch = write_then_crash
        with pytest.raises(StreamingQueryException, match="lost the machine"):
            original_start(job, *inputs).awaitTermination()
        del job.write_batch
        return original_start(job, *inputs)

    monkeypatch.setattr(StreamJob, "start", crash_once_and_resume)
    data_dir = write_edge_case_tables(tmp_path)
    reference_sql = {
        name: sql
        for name, sql in load_reference_queries().items()
        if name.startswith("stream")
    }
    queries = [getattr(streams, name) for name in reference_sql]
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(lambda query: query(spark, str(data_dir)).toArrow(), queries)
    for actual, sql in zip(results, reference_sql.values(), strict=True):
        assert_same_rows(actual, connect_duckdb(data_dir).sql(sql).to_arrow_table())
