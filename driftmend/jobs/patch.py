"""Patch a target from existing comparison reports, without rerunning the full comparison."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from driftmend.frames import sum_columns
from driftmend.jobs.staging import parse_reported_keys, write_staging
from driftmend.jobs.sync import SyncResult, split_affected_rows
from driftmend.joins.bloom import KeyPrefilter
from driftmend.operators.apply import apply_ops
from driftmend.operators.diff import union_sides, row_diff
from driftmend.operators.reports import get_latest_listings
from driftmend.sources.reports import quarantine_unreadable
from driftmend.sources.workspace import run_concurrently, materialize, write_table
from driftmend.spec import DELETE, INSERT, OPS, CompareSpec, TablePair, normalize_ops


def sync_from_reports(
    report_lines: DataFrame,
    pair: TablePair,
    keys: Sequence[str],
    output: str,
    ops: Iterable[str] = OPS,
) -> SyncResult:
    """Apply stored row-level reports to the current target, skipping stale entries.

    Uses the latest run's entry for each key and ignores keys whose operation is not in ``ops``.
    The returned differences include ``run_id``, ``op``, ``outcome``, and whether the key
    ``still_differs`` in the written target.
    """
    keys, spec = list(keys), CompareSpec(keys)
    spec.check(pair)
    classified = _classify_reported_keys(report_lines, pair, keys).filter(
        col("op").isin(normalize_ops(ops))
    )
    outcomes, _ = run_concurrently(
        pair.source.sparkSession,
        lambda: write_table(classified, output, "differences"),
        lambda: quarantine_unreadable(report_lines, output),
    )
    applied = outcomes.filter("outcome = 'applied'")
    candidates, unaffected = split_affected_rows(pair, outcomes, keys)
    staging = write_staging(candidates.source, pair.source_name, applied, keys, output)
    changes = {DELETE: applied.filter(col("op") == DELETE), **staging}
    synced = apply_ops(candidates.target, changes, keys)
    target = write_table(unaffected.unionByName(synced), output, "target")

    candidates, _ = split_affected_rows(pair.with_target(target), outcomes, keys)
    reported_rows = candidates.map(lambda side: side.join(outcomes, keys, "left_semi"))
    remaining = row_diff(reported_rows, spec).select(
        *keys, lit(True).alias("still_differs")
    )
    verified_outcomes = outcomes.join(remaining, keys, "left").fillna(
        {"still_differs": False}
    )
    return SyncResult(target, verified_outcomes)


def _classify_reported_keys(
    report_lines: DataFrame, pair: TablePair, keys: list[str]
) -> DataFrame:
    outcome = expr(f"""
        CASE WHEN op <> '{DELETE}' AND zeroifnull(source_rows) = 0 THEN 'no_source_row'
             WHEN op <> '{INSERT}' AND zeroifnull(target_rows) = 0 THEN 'no_target_row'
             WHEN op = '{INSERT}' AND target_rows > 0 THEN 'key_exists'
             ELSE 'applied' END AS outcome
    """)
    reported_keys = get_latest_listings(
        parse_reported_keys(report_lines, pair.source_name, pair.source.schema, keys),
        keys,
    )
    reported_keys = materialize(reported_keys)
    candidates = (
        KeyPrefilter(reported_keys, keys)
        .split(union_sides(pair.source, pair.target, keys))
        .near
    )
    key_counts = candidates.groupBy(*keys).agg(
        *sum_columns("source_rows", "target_rows")
    )
    return reported_keys.join(key_counts, keys, "left").select(
        *keys, "run_id", "op", outcome
    )
