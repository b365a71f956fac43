"""Column-level diffs: changed columns and values, row hash collisions, and rekeyed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    crc32,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from driftmend.frames import create_literal_df, union_by_name, sum_columns
from driftmend.functions.hashes import strict_digest
from driftmend.functions.text import value_text
from driftmend.joins.skew import grid_join, skew_join
from driftmend.operators.diff import prefilter_to_differences, derive_sync_op
from driftmend.sources.workspace import materialize
from driftmend.spec import DELETE, INSERT, UPDATE, CompareSpec, TablePair


def _as_structs(pair: TablePair, spec: CompareSpec) -> tuple[DataFrame, DataFrame]:
    """Select each side's key and pack its compared columns into a ``src`` or ``tgt`` struct."""
    row_struct = struct(*spec.compared_columns(pair))
    source = pair.source.select(*spec.keys, row_struct.alias("src"))
    return source, pair.target.select(*spec.keys, row_struct.alias("tgt"))


def _join_changed_rows(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Return the key, ``src`` and ``tgt`` for each target row that differs from its source row."""
    source, target = _as_structs(prefilter_to_differences(pair, spec, [UPDATE]), spec)
    return skew_join(target, source, spec.keys, "inner").filter("src <> tgt")


def _differs(column: str) -> Column:
    return expr(f"NOT src.`{column}` <=> tgt.`{column}`")


def _changed_column_names(columns: Sequence[str]) -> Column:
    return array_compact(array(*(when(_differs(column), column) for column in columns)))


def changed_columns(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Return each differing key with its ``op`` and, for updates, the ``changed`` column names."""
    in_both = isnotnull("src") & isnotnull("tgt")
    changed = when(in_both, _changed_column_names(spec.value_columns(pair))).alias(
        "changed"
    )
    source, target = _as_structs(prefilter_to_differences(pair, spec), spec)
    diff_df = source.join(target, list(spec.keys), "full").filter("NOT src <=> tgt")
    return diff_df.select(*spec.keys, derive_sync_op("src", "tgt"), changed)


def cell_diff(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Return one row per cell that an update would change, with both values formatted as text."""
    changed_df = _join_changed_rows(pair, spec)

    def format_value(side: str, column: str) -> Column:
        return value_text(
            col(side)[column], changed_df.schema[side].dataType[column].dataType
        )

    cells = [
        struct(
            _differs(column).alias("differs"),
            lit(column).alias("column_name"),
            format_value("src", column).alias("source_value"),
            format_value("tgt", column).alias("target_value"),
        )
        for column in spec.value_columns(pair)
    ]
    return (
        changed_df.select(*spec.keys, inline(array(*cells)))
        .filter("differs")
        .drop("differs")
    )


def column_mismatch_counts(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Count mismatches per column: total, involving a null, and where no other column differs."""
    columns = spec.value_columns(pair)
    cells = [
        struct(
            lit(column).alias("column_name"),
            _differs(column).cast("int").alias("mismatches"),
            expr(
                f"int(src.`{column}` IS NULL OR tgt.`{column}` IS NULL) AS null_mismatches"
            ),
        )
        for column in columns
    ]
    mismatches_df = (
        _join_changed_rows(pair, spec)
        .withColumn(
            "sole_mismatches", (size(_changed_column_names(columns)) == 1).cast("int")
        )
        .select(inline(array(*cells)), "sole_mismatches")
        .filter("mismatches = 1")
    )
    name_rows = [{"column_name": column} for column in columns]
    all_columns_df = create_literal_df(
        mismatches_df.sparkSession, name_rows, "column_name: string"
    )
    return (
        union_by_name(mismatches_df, all_columns_df)
        .groupBy("column_name")
        .agg(*sum_columns("mismatches", "null_mismatches", "sole_mismatches"))
    )


def find_hash_collisions(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Find keys whose rows differ but have the same CRC-32 row hash.

    ``cause`` is 'same_text' when skipped nulls or a separator in the data make the hash
    inputs identical, and 'collision' otherwise.
    """
    changed_df = _join_changed_rows(pair, spec)
    text_columns = {
        f"_{s}_text": value_text(col(s), changed_df.schema[s].dataType)
        for s in ("src", "tgt")
    }
    return (
        changed_df.withColumns(text_columns)
        .filter("crc32(_src_text) = crc32(_tgt_text)")
        .select(
            *spec.keys,
            crc32("_src_text").alias("row_hash"),
            expr("IF(_src_text = _tgt_text, 'same_text', 'collision') AS cause"),
            _changed_column_names(spec.value_columns(pair)).alias("changed_columns"),
        )
    )


def find_rekeyed_rows(
    pair: TablePair, spec: CompareSpec, min_agreeing: int
) -> DataFrame:
    """Match inserts with deletes that represent the same record under a different key.

    Two rows match if they differ in at most one value column (``differing_column``) and share
    at least ``min_agreeing`` non-null values. The keys are returned as the structs ``source_key``
    and ``target_key``.

    Each row gets several blocking keys: a digest of all its values, plus one digest per column
    with that column excluded. Rows that share a blocking key are a match, so the join cost scales
    with the result size. Rows with too few non-null values are filtered out before the join.
    """
    columns = spec.value_columns(pair)
    candidates = prefilter_to_differences(pair, spec, [INSERT, DELETE])

    def build_blocking_keys(df: DataFrame, other_df: DataFrame, side: str) -> DataFrame:
        cell_digests = [
            when(isnotnull(c), strict_digest(df.schema, [c])) for c in columns
        ]
        return materialize(
            df.join(other_df, list(spec.keys), "left_anti")
            .select(
                struct(*spec.keys).alias("key"), array(*cell_digests).alias("cells")
            )
            .withColumn("left_out", expr(f"explode(sequence(-1, {len(columns) - 1}))"))
            .withColumn("others", expr("filter(cells, (cell, i) -> i <> left_out)"))
            .filter(f"size(array_compact(others)) >= {min_agreeing}")
            .selectExpr(
                "left_out",
                "unhex(sha2(array_join(others, ',', ''), 256)) AS others",
                f"key AS {side}_key",
                f"get(cells, left_out) AS {side}_cell",
            )
        )

    differing_column = get(lit(columns), "left_out").alias("differing_column")
    inserts_df = build_blocking_keys(candidates.source, candidates.target, "source")
    return (
        grid_join(
            inserts_df,
            build_blocking_keys(candidates.target, candidates.source, "target"),
            ["left_out", "others"],
        )
        .filter("left_out = -1 OR NOT source_cell <=> target_cell")
        .select("source_key", "target_key", differing_column)
    )
