"""Sync two keyed tables: compare, stage, apply and verify.

The target is not changed in place. The job writes the repaired table to ``target`` in its output
folder, and compares what it wrote with the source before it returns.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from driftmend.errors import OptionError
from driftmend.frames import union_with_label
from driftmend.jobs.compare import compare_tables, reported_differences
from driftmend.jobs.staging import STAGED_OPS, write_staging
from driftmend.jobs.verify import verify_deletes, verify_sync
from driftmend.joins.bloom import KeyPrefilter
from driftmend.operators.apply import apply_ops, stage_rows
from driftmend.operators.checksums import filter_to_mismatched_ranges
from driftmend.operators.diff import flag_hidden_by_filter, row_diff
from driftmend.operators.profile import require_key
from driftmend.sources.workspace import run_concurrently, write_table
from driftmend.spec import (
    DELETE,
    INSERT,
    OPS,
    UPDATE,
    CompareSpec,
    TablePair,
    normalize_ops,
)

# An insert whose key already exists in a target row excluded by the filter.
CONFLICT = "conflict"

# Action column labels for inserted, updated and unchanged rows.
_ACTIONS = {INSERT: "inserted", UPDATE: "updated"}
KEPT = "kept"


class SyncResult(NamedTuple):
    """The target and differences tables written by a sync."""

    target: DataFrame
    differences: DataFrame


def split_affected_rows(
    pair: TablePair, differences: DataFrame, keys: Sequence[str]
) -> tuple[TablePair, DataFrame]:
    """Return the pair prefiltered to rows that may be affected, and the remaining target rows.

    The remaining rows are copied unchanged, so even a repair too large to broadcast shuffles few
    full rows.
    """
    prefilter = KeyPrefilter(differences, keys, before_join=True)
    return (
        pair.map(lambda df: prefilter.split(df).near),
        prefilter.split(pair.target).far,
    )


def sync_tables(
    pair: TablePair,
    spec: CompareSpec,
    output: str,
    *,
    ops: Iterable[str] = OPS,
    keep_ignored: bool = False,
    find_by: Literal["keys", "ranges", "chunks"] = "keys",
    action_column: str | None = None,
) -> SyncResult:
    """Sync a copy of the target with the source, within the spec's bounds and filter.

    Writes ``differences``, the staging tables and ``target``. An insert that would conflict with
    a row excluded by the filter is skipped; its source row goes to ``quarantine``.

    Args:
        ops: Which of deletes, inserts and updates to apply.
        keep_ignored: Whether updated rows keep the target's values in the ignored columns. By
            default they take all source values. Target-only columns are preserved.
        find_by: How to find the differences: ``"keys"`` compares all keys, ``"ranges"`` compares
            only ranges whose checksums differ, and ``"chunks"`` compares in chunks and also
            writes reports.
        action_column: Name of an optional column that labels each row 'inserted', 'updated',
            'conflict' or 'kept'.
    """
    ops, keys = normalize_ops(ops), list(spec.keys)
    spec.check(pair)
    if UPDATE not in ops and find_by != "chunks":
        # Inserts and deletes depend only on the keys, so no other column needs to be compared.
        spec = replace(spec, ignore=pair.source.columns)
    diff_df = _find_differences(pair, spec, output, find_by)
    differences = write_table(diff_df, output, "differences")
    candidates, unaffected_df = split_affected_rows(pair, differences, keys)
    staged_ops = [op for op in STAGED_OPS if op in ops]
    staging = write_staging(
        candidates.source, pair.source_name, differences, keys, output, staged_ops
    )

    target_df = candidates.target
    changes = dict(staging)
    if DELETE in ops:
        changes[DELETE] = differences.filter(col("op") == DELETE)
    if keep_ignored and UPDATE in ops:
        changes[UPDATE] = changes[UPDATE].select(*keys, *spec.value_columns(pair))
    if action_column:
        unaffected_df = unaffected_df.withColumn(action_column, lit(KEPT))
        target_df = _label_target(target_df, differences, spec, action_column)
        for op in staged_ops:
            changes[op] = changes[op].withColumn(action_column, lit(_ACTIONS[op]))
    # Duplicate target keys are allowed only in a delete-only sync.
    synced_df = unaffected_df.unionByName(
        apply_ops(target_df, changes, keys, may_repeat=not staged_ops)
    )
    synced_pair = pair.with_target(write_table(synced_df, output, "target"))

    if staged_ops:
        _verify_and_quarantine(synced_pair, spec, ops, differences, staging, output)
    else:
        verify_deletes(synced_pair, spec)
    return SyncResult(synced_pair.target, differences)


def _find_differences(
    pair: TablePair, spec: CompareSpec, output: str, find_by: str
) -> DataFrame:
    match find_by:
        case "keys":
            differences = row_diff(pair, spec)
        case "ranges":
            differences = row_diff(filter_to_mismatched_ranges(pair, spec), spec)
        case "chunks":
            compare_tables(pair, replace(spec, coverage="full"), output)
            differences = reported_differences(pair, spec, output)
        case _:
            raise OptionError(
                f"find_by is 'keys', 'ranges' or 'chunks', not {find_by!r}"
            )
    if spec.where:
        op = expr(f"IF(op = '{INSERT}' AND hidden_by_filter, '{CONFLICT}', op)")
        differences = flag_hidden_by_filter(differences, pair, spec).withColumn(
            "op", op
        )
    return differences.select(*spec.keys, "op")


def _filter_conflicts(differences: DataFrame) -> DataFrame:
    return differences.filter(col("op") == CONFLICT)


def _label_target(
    target: DataFrame, differences: DataFrame, spec: CompareSpec, action_column: str
) -> DataFrame:
    """Label each existing target row 'conflict' or 'kept'."""
    if not spec.where:
        return target.withColumn(action_column, lit(KEPT))
    joined_df = target.join(_filter_conflicts(differences), list(spec.keys), "left")
    return joined_df.select(
        *target.columns, coalesce("op", lit(KEPT)).alias(action_column)
    )


def _verify_and_quarantine(
    synced_pair: TablePair,
    spec: CompareSpec,
    ops: list[str],
    differences: DataFrame,
    staging: Mapping[str, DataFrame],
    output: str,
) -> None:
    """Verify that only unapplied differences remain, and quarantine any conflicts."""
    may_conflict = bool(spec.where) and INSERT in ops
    is_partial = may_conflict or len(ops) < len(OPS)
    unapplied_df = differences.filter(~col("op").isin(ops)) if is_partial else None
    tasks = [
        partial(
            require_key,
            union_with_label("op", staging),
            spec.keys,
            synced_pair.source_name,
        ),
        partial(verify_sync, synced_pair, spec, unapplied_df),
    ]
    if may_conflict:
        conflicts = stage_rows(
            synced_pair.source, _filter_conflicts(differences), spec.keys
        )
        tasks.append(partial(write_table, conflicts.drop("op"), output, "quarantine"))
        tasks.append(
            partial(require_key, synced_pair.target, spec.keys, synced_pair.target_name)
        )
    run_concurrently(synced_pair.source.sparkSession, *tasks)
