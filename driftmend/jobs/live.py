"""Compare and repair tables on two live MySQL-compatible servers.

Checksums are computed server-side over batches of key ranges. Spark fetches keys and row hashes
only for mismatched ranges, and full rows only during a sync. In this module, the spec's ``where``
is a MySQL predicate and rows are compared by CRC-32. Each reported chunk spans from its first
working key through the next chunk's, so its boundaries can be reused in another comparison.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    coalesce,
    col,
    expr,
    lit,
    sort_array,
    struct,
)

from driftmend.errors import VerificationError
from driftmend.frames import find_min_row
from driftmend.functions.literals import key_values, parse_key_columns
from driftmend.jobs.staging import STAGED_OPS, staging_name, write_staging
from driftmend.operators.diff import union_sides, key_comparison_aggregates
from driftmend.sources.jdbc import format_column_list, quote_name
from driftmend.sources.reports import write_reports
from driftmend.sources.scratch import store_sequentially
from driftmend.sources.servers import LiveTable
from driftmend.spec import (
    DELETE,
    INSERT,
    OPS,
    UPDATE,
    CompareSpec,
    TablePair,
    normalize_ops,
)


class LiveComparison(NamedTuple):
    """The planned chunks with their checksums, and the differing keys."""

    chunks: DataFrame
    differences: DataFrame


def compare_live(
    source: LiveTable, target: LiveTable, spec: CompareSpec, output: str
) -> LiveComparison:
    """Compare two tables server-side and write the ``chunk`` and ``rowlevel`` reports."""
    pair = TablePair(source.layout, target.layout, source.name, target.name)
    row_hash = (
        f"CRC32(CONCAT_WS('#', {format_column_list(spec.compared_columns(pair))}))"
    )
    plan = source.chunk_plan(spec)
    batches = source.range_turns(plan, spec)
    batch_checksums = (
        _compare_chunk_checksums(source, target, row_hash, batch) for batch in batches
    )
    chunks = plan.join(
        store_sequentially(batch_checksums, "live-checksums"), "chunk_idx"
    )

    # Prepend an empty range so the differences have a schema even if all chunks match.
    batches = chain(
        [{0: "FALSE"}], source.range_turns(chunks.filter("NOT is_match"), spec)
    )
    batch_diffs = (
        _find_row_differences(source, target, spec, row_hash, batch)
        for batch in batches
    )
    differences = store_sequentially(batch_diffs, "live-differences")

    bounded_chunks = _add_chunk_boundaries(
        chunks, pair, spec, target.outer_keys(spec, source.outer_keys(spec))
    )
    entry = struct(struct(*spec.keys).alias("key"), "op", "row_hash")
    chunk_entries = differences.groupBy("chunk_idx").agg(
        sort_array(array_agg(entry)).alias("entries")
    )
    mismatches = bounded_chunks.filter("NOT is_match").join(
        chunk_entries, "chunk_idx", "left"
    )
    write_reports(bounded_chunks, mismatches, pair, spec, output)
    return LiveComparison(chunks, differences)


def sync_live(
    source: LiveTable,
    target: LiveTable,
    spec: CompareSpec,
    output: str,
    *,
    ops: Iterable[str] = OPS,
    keep_ignored: bool = False,
) -> DataFrame:
    """Repair the target table in place and return the applied differences.

    The changes are loaded into staging tables in the target database and applied in a single
    transaction: deletes, then inserts, then updates. The pre-sync and post-sync comparison
    reports are written to ``before`` and ``after`` in ``output``. See ``sync_tables`` for
    ``ops`` and ``keep_ignored``.
    """
    ops = normalize_ops(ops)
    comparison = compare_live(source, target, spec, f"{output}/before")
    differences = comparison.differences.filter(col("op").isin(ops))
    if differences.isEmpty():
        return differences

    batches = source.range_turns(comparison.chunks.filter("NOT is_match"), spec)
    source_rows = store_sequentially(
        (source.rows(list(batch.values())) for batch in batches), "fetched-rows"
    )
    staged_ops = [op for op in STAGED_OPS if op in ops]
    staging = write_staging(
        source_rows, source.name, differences, spec.keys, output, staged_ops
    )
    staging[DELETE] = differences.filter(col("op") == DELETE).select(*spec.keys)
    if keep_ignored and UPDATE in ops:
        update_columns = [
            name
            for name in source_rows.columns
            if name in spec.keys or name not in spec.ignore
        ]
        staging[UPDATE] = staging[UPDATE].select(*update_columns)
    statements = []
    for op in ops:
        name, staged = staging_name(source.name, op), staging[op]
        if load_staging(target, name, staged, spec.keys):
            statements.append(
                _build_apply_statement(op, target.name, name, staged.columns, spec.keys)
            )
    target.database.execute(*statements)

    remaining = compare_live(source, target, spec, f"{output}/after").differences
    if example := find_min_row(remaining.filter(col("op").isin(ops))):
        raise VerificationError(
            f"{target.name} still differs, as in {example.asDict()}"
        )
    return differences


def _compare_chunk_checksums(
    source: LiveTable, target: LiveTable, row_hash: str, ranges: dict[int, str]
) -> DataFrame:
    """Compare chunks by order-independent checksums, which avoid GROUP_CONCAT truncation."""
    columns = (
        f"COUNT(*) AS rowcnt, COALESCE(BIT_XOR({row_hash}), 0) AS hash, "
        f"COALESCE(SUM({row_hash}), 0) AS total"
    )
    return (
        source.per_range(columns, ranges)
        .alias("src")
        .join(target.per_range(columns, ranges).alias("tgt"), "chunk_idx")
        .selectExpr(
            "bigint(chunk_idx) AS chunk_idx",
            "src.rowcnt AS rowcnt_src",
            "tgt.rowcnt AS rowcnt_tgt",
            "bigint(src.hash) AS hash_src",
            "bigint(tgt.hash) AS hash_tgt",
            "(src.rowcnt, src.hash, src.total) = (tgt.rowcnt, tgt.hash, tgt.total) AS is_match",
        )
    )


def _find_row_differences(
    source: LiveTable,
    target: LiveTable,
    spec: CompareSpec,
    row_hash: str,
    ranges: dict[int, str],
) -> DataFrame:
    columns = f"{format_column_list(spec.keys)}, {row_hash} AS row_hash"
    src, tgt = (side.per_range(columns, ranges) for side in (source, target))
    reported_hash = expr("bigint(coalesce(hash_src, hash_tgt)) AS row_hash")
    return (
        union_sides(src, tgt, src.columns)
        .groupBy(*spec.keys)
        .agg(
            *key_comparison_aggregates(replace(spec, match_on="hash")),
            F.min("chunk_idx").alias("chunk_idx"),
        )
        .filter("op IS NOT NULL")
        .select(*spec.keys, "op", reported_hash, col("chunk_idx").cast("bigint"))
    )


def _add_chunk_boundaries(
    chunks: DataFrame,
    pair: TablePair,
    spec: CompareSpec,
    key_bounds: Sequence[Sequence[str]],
) -> DataFrame:
    """Add chunk boundaries in report format, using the min and max keys for unbounded ends."""
    min_key, max_key = (lit(list(key)).cast("array<string>") for key in key_bounds)
    schema = pair.source.schema
    columns = spec.working_key
    *prefix, lower = parse_key_columns(coalesce("start", min_key), schema, columns)
    upper = parse_key_columns(coalesce("stop", max_key), schema, columns)
    chunk_struct = struct(
        *chunks.drop("start", "stop").columns, *prefix, lower.alias("lower")
    )
    return chunks.select(chunk_struct.alias("_chunk"), *upper).select(
        "_chunk.*",
        col(columns[-1]).alias("upper"),
        key_values(schema, columns).alias("upperboundary"),
    )


def load_staging(
    target: LiveTable, name: str, df: DataFrame, keys: Sequence[str]
) -> int:
    """Overwrite a staging table in the target database with ``df`` and return its row count.

    A task retried after committing inserts its rows twice, so rows are first loaded into a
    landing table with no primary key and then deduplicated server-side.
    """
    database = target.database
    columns = format_column_list(df.columns)
    staging = quote_name(name)
    landing = quote_name(f"{name}_load")
    database.execute(
        f"DROP TABLE IF EXISTS {landing}",
        f"CREATE TABLE {landing} AS SELECT {columns} FROM {quote_name(target.name)} LIMIT 0",
    )
    database.append(df, f"{name}_load")
    database.execute(
        f"DROP TABLE IF EXISTS {staging}",
        f"CREATE TABLE {staging} AS SELECT DISTINCT {columns} FROM {landing}",
        f"ALTER TABLE {staging} ADD PRIMARY KEY ({format_column_list(keys)})",
        f"DROP TABLE {landing}",
    )
    expected_count = df.count()
    loaded_count = LiveTable(database, name).row_count()
    if loaded_count != expected_count:
        raise VerificationError(
            f"{name}: staged {expected_count} rows but loaded {loaded_count}"
        )
    return loaded_count


def _build_apply_statement(
    op: str, table: str, staging: str, columns: Sequence[str], keys: Sequence[str]
) -> str:
    table = quote_name(table)
    staging = quote_name(staging)
    keys_sql = format_column_list(keys)
    columns_sql = format_column_list(columns)
    value_columns = [quote_name(column) for column in columns if column not in keys]
    assignments = ", ".join(f"t.{column} = s.{column}" for column in value_columns)
    return {
        DELETE: f"DELETE t FROM {table} AS t JOIN {staging} AS s USING ({keys_sql})",
        INSERT: f"INSERT INTO {table} ({columns_sql}) SELECT {columns_sql} FROM {staging}",
        UPDATE: f"UPDATE {table} AS t JOIN {staging} AS s USING ({keys_sql}) SET {assignments}",
    }[op]
