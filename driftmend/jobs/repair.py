"""Repair a replica that lost its primary key constraint and may have null or duplicate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import struct

from driftmend.frames import latest
from driftmend.jobs.database import quarantine_null_keys, find_keys_to_repair
from driftmend.jobs.staging import write_staging
from driftmend.jobs.sync import SyncResult, split_affected_rows
from driftmend.jobs.verify import verify_sync
from driftmend.joins.skew import skew_join
from driftmend.operators.apply import apply_deletes, apply_inserts
from driftmend.operators.profile import require_key
from driftmend.sources.workspace import run_concurrently, write_table
from driftmend.spec import CompareSpec, TablePair


def repair_copy(
    pair: TablePair,
    keys: Sequence[str],
    output: str,
    stamps: Mapping[str, Column] | None = None,
) -> SyncResult:
    """Rewrite the replica to ``target`` so that it contains each source row exactly once.

    Rows with a null key column go to ``quarantine``. Otherwise correct rows are deduplicated.
    ``stamps`` populates target-only audit columns, such as a load time, in inserted and updated
    rows. The differences include ``source_rows`` and ``target_rows``; keys whose only problem is
    duplication are listed with a null ``op``.
    """
    spark = pair.source.sparkSession
    spec = CompareSpec(keys)
    differences, _ = run_concurrently(
        spark,
        lambda: write_table(find_keys_to_repair(pair, spec), output, "differences"),
        lambda: quarantine_null_keys(pair.target, keys, output),
    )
    candidates, unaffected_df = split_affected_rows(
        pair.map(spec.restrict), differences, keys
    )
    staging = write_staging(
        candidates.source, pair.source_name, differences, keys, output
    )

    tiebreaker = struct(*pair.target.drop(*spec.value_columns(pair)).columns)
    duplicate_keys = differences.filter("op IS NULL").select(*keys)
    deduped_df = latest(
        skew_join(candidates.target, duplicate_keys, keys, "left_semi"),
        keys,
        tiebreaker,
    )
    repaired_df = apply_inserts(
        apply_deletes(candidates.target, differences, keys, may_repeat=True), deduped_df
    )
    for staged_df in staging.values():
        repaired_df = apply_inserts(
            repaired_df, staged_df.withColumns(dict(stamps or {}))
        )

    target = write_table(unaffected_df.unionByName(repaired_df), output, "target")
    run_concurrently(
        spark,
        lambda: require_key(target, keys, f"the repaired {pair.target_name}"),
        lambda: verify_sync(pair.with_target(target), spec),
    )
    return SyncResult(target, differences)
