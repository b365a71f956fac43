"""Incrementally sync a target with a source that is still changing, e.g. before a cutover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftmend.frames import union_by_name
from driftmend.jobs.verify import verify_sync
from driftmend.operators.apply import apply_deletes, apply_inserts, stage_rows
from driftmend.operators.changes import apply_changes, compute_daily_diffs
from driftmend.operators.diff import op_counts, row_diff
from driftmend.plans.ordering import add_running_totals
from driftmend.sources.workspace import run_concurrently, materialize, write_table
from driftmend.spec import CompareSpec, TablePair


def sync_incrementally(
    pair: TablePair, keys: Sequence[str], changes: DataFrame, output: str
) -> DataFrame:
    """Run a full sync, then one incremental round per ``change_date`` in the change feed.

    Only round 0 compares the full tables; later rounds check only the keys changed that day. The
    changes from all rounds are applied in order, and the target is written once. It is then
    verified against the source with the entire feed applied.

    Returns ``round_no``, ``change_date``, ``inserts``, ``updates``, ``deletes`` and ``rows_after``.
    """
    spark = pair.source.sparkSession
    spec = CompareSpec(keys)
    initial_diff, daily_diffs, source_count = run_concurrently(
        spark,
        lambda: write_table(
            row_diff(pair, spec).select(*keys, "op"), output, "differences"
        ),
        lambda: write_table(
            compute_daily_diffs(pair.source, changes, keys), output, "daily"
        ),
        pair.source.count,
    )

    def write_and_verify() -> None:
        staged = stage_rows(pair.source, initial_diff, keys)
        synced = apply_inserts(apply_deletes(pair.target, initial_diff, keys), staged)
        updated = apply_changes(
            synced, daily_diffs.filter("op IS NOT NULL"), keys, ["change_date"]
        )
        target = write_table(updated, output, "target")
        source = apply_changes(pair.source, changes, keys, ["change_date", "change_id"])
        verify_sync(TablePair(source, target, pair.source_name, pair.target_name), spec)

    round_metrics, _ = run_concurrently(
        spark,
        lambda: _compute_round_metrics(initial_diff, daily_diffs, source_count),
        write_and_verify,
    )
    return round_metrics


def _compute_round_metrics(
    initial_diff: DataFrame, daily_diffs: DataFrame, source_count: int
) -> DataFrame:
    daily_counts = daily_diffs.groupBy("change_date").agg(*op_counts())
    rounds = union_by_name(
        initial_diff.agg(*op_counts()),
        daily_counts.selectExpr("*", "1 AS days", "inserts - deletes AS growth"),
    )
    total_columns = {"round_no": "days", "grown": "growth"}
    return add_running_totals(
        materialize(rounds), ["change_date"], total_columns
    ).rows.selectExpr(
        "int(round_no) AS round_no",
        "change_date",
        "inserts",
        "updates",
        "deletes",
        f"{source_count} + grown AS rows_after",
    )
