"""Sync jobs that can be resumed after an interruption or rolled back."""

import json
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from driftmend.jobs.staging import staging_name, write_staging
from driftmend.jobs.sync import SyncResult, split_affected_rows, sync_tables
from driftmend.jobs.verify import verify_sync
from driftmend.operators.apply import apply_deletes, apply_inserts, apply_ops
from driftmend.operators.diff import row_diff
from driftmend.sources.workspace import (
    run_concurrently,
    read_output_metadata,
    write_output_metadata,
    write_table,
)
from driftmend.spec import DELETE, INSERT, OPS, UPDATE, CompareSpec, TablePair

STAGE = "stage"
JOURNAL_FILE = "journal.json"


def sync_in_phases(
    pair: TablePair,
    keys: Sequence[str],
    output: str,
    interrupt_after: str | None = None,
) -> SyncResult | None:
    """Run a full sync, recording each completed phase in a journal. Call again to resume.

    The differences and staging tables are written first. ``target`` has one partition per phase.
    The delete phase initializes all of them: the unchanged rows, an empty insert partition, and the
    old rows pending update. Each later phase overwrites its own partition, so ``target`` is a
    complete table after every phase and rerunning an unrecorded phase is idempotent.

    The journal is scoped to one run over these tables and input files. If that run has finished or
    the inputs differ, the job restarts from scratch in the same directory.

    ``interrupt_after`` simulates the worst-case failure: the job returns ``None`` after writing
    that phase but before recording it in the journal.
    """
    spark = pair.source.sparkSession
    spec = CompareSpec(keys)
    spec.check(pair)
    diff_df = row_diff(pair, spec).select(*keys, "op")
    empty_df = apply_inserts(pair.target, pair.source).limit(0)

    def read_output(name: str, template_df: DataFrame) -> DataFrame:
        return spark.read.schema(template_df.schema).parquet(f"{output}/{name}")

    def write_partition(phase: str, df: DataFrame) -> None:
        write_table(apply_inserts(empty_df, df), f"{output}/target", f"phase={phase}")

    def run_phase(phase: str) -> None:
        if phase == STAGE:
            write_table(diff_df, output, "differences")
        differences = read_output("differences", diff_df)
        candidates, unaffected = split_affected_rows(pair, differences, keys)
        rows_to_update = candidates.target.join(
            differences.filter(f"op = '{UPDATE}'"), list(keys), "left_semi"
        )
        if phase == STAGE:
            write_staging(
                candidates.source, pair.source_name, differences, keys, output
            )
        elif phase == DELETE:
            unchanged_rows = unaffected.unionByName(
                apply_deletes(candidates.target, differences, keys)
            )
            run_concurrently(
                spark,
                lambda: write_partition(DELETE, unchanged_rows),
                lambda: write_partition(INSERT, empty_df),
                lambda: write_partition(UPDATE, rows_to_update),
            )
        else:
            staged = read_output(staging_name(pair.source_name, phase), pair.source)
            existing_rows = rows_to_update if phase == UPDATE else empty_df
            write_partition(phase, apply_ops(existing_rows, {phase: staged}, keys))

    input_files = [sorted(side.inputFiles()) for side in (pair.source, pair.target)]
    run_hash = sha256(
        json.dumps([spec.describe(pair), input_files]).encode()
    ).hexdigest()
    completed_phases = json.loads(
        read_output_metadata(spark, output, JOURNAL_FILE) or "{}"
    ).get(run_hash, [])
    for phase in (STAGE, *OPS)[len(completed_phases) :]:
        write_output_metadata(
            spark, output, JOURNAL_FILE, json.dumps({run_hash: completed_phases})
        )
        run_phase(phase)
        if phase == interrupt_after:
            return None
        completed_phases.append(phase)
    write_output_metadata(
        spark, output, JOURNAL_FILE, json.dumps({"finished": completed_phases})
    )

    target = read_output("target", empty_df).select(*pair.target.columns)
    verify_sync(pair.with_target(target), spec)
    return SyncResult(target, read_output("differences", diff_df))


def sync_with_undo(pair: TablePair, keys: Sequence[str], output: str) -> DataFrame:
    """Run a full sync, write the ``undo`` log, and verify that it restores the original target.

    The undo log has one row per changed key: the key, ``undo_op`` and the target's old values,
    which are null for keys inserted by the sync.
    """
    spec = CompareSpec(keys)
    sync_result = sync_tables(pair, spec, output)
    undo_op = expr(
        f"decode(op, '{INSERT}', '{DELETE}', '{DELETE}', '{INSERT}', '{UPDATE}')"
    )
    changed_keys = sync_result.differences.select(*keys, undo_op.alias("undo_op"))
    old_rows = pair.target.join(changed_keys, list(keys), "left_semi")
    undo_log = write_table(
        changed_keys.join(old_rows, list(keys), "left"), output, "undo"
    )
    restored = apply_undo(sync_result.target, undo_log, keys)
    verify_sync(
        TablePair(pair.target, restored, pair.target_name, "the restored target"), spec
    )
    return undo_log


def apply_undo(
    synced: DataFrame, undo_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a synced table rolled back to its pre-sync state."""
    return apply_inserts(
        apply_deletes(synced, undo_log, keys), undo_log.filter(col("undo_op") != DELETE)
    )
