"""Key profiling: uniqueness checks and group size statistics for subsets of the key columns.

Files declare no primary key and a copied table may have lost its constraint, so keys are
validated against the data.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    arrays_overlap,
    bool_or,
    col,
    concat_ws,
    count,
    expr,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from driftmend.errors import KeyViolation
from driftmend.frames import (
    find_min_row,
    create_literal_df,
    union_by_name,
    total,
    sum_columns,
)
from driftmend.functions.hashes import fingerprint
from driftmend.functions.keys import key_is_not_null
from driftmend.functions.text import value_text
from driftmend.joins.bloom import KeyPrefilter
from driftmend.sources.workspace import materialize
from driftmend.spec import MIN_CHUNK_SIZE, CompareSpec

# Sample size for ruling out candidate keys before a full scan. Does not affect results.
COUNTEREXAMPLE_ROWS = 20_000

# Skew limit: never repartition by a column with more rows for one value. Does not affect results.
HOT_GROUP_ROWS = 1_000_000

# Approximate maximum number of groups per task, used to choose the shuffle partition count.
GROUPS_PER_TASK = 1_000_000

_GROUP_STATS_SCHEMA = (
    "key_sequence string, group_count bigint, max_group_count bigint, row_count bigint"
)


def _count_rows_per_key(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return table.groupBy(*keys).agg(count("*").alias("_rows"))


def require_key(table: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raise ``KeyViolation`` unless ``keys`` are unique and non-null."""
    key_counts = _count_rows_per_key(table, keys)
    if violation := find_min_row(
        key_counts.filter((col("_rows") > 1) | ~key_is_not_null(keys))
    ):
        *key, row_count = violation
        raise KeyViolation(
            f"{name} holds {row_count} row(s) with ({', '.join(keys)}) = {tuple(key)}"
        )


def get_max_group_size(table: DataFrame, columns: Sequence[str]) -> int:
    """Return the largest group size when grouping by ``columns``, or 0 for an empty table."""
    return (
        _count_rows_per_key(table, columns).agg(zeroifnull(F.max("_rows"))).first()[0]
    )


def adjust_chunk_size_for_ties(spec: CompareSpec, source: DataFrame) -> CompareSpec:
    """Return the spec with its chunk size raised, if needed, above the largest working key group."""
    max_group_size = get_max_group_size(spec.restrict(source), spec.working_key)
    return replace(spec, chunk_size=max(spec.chunk_size, max_group_size + 1))


def key_span(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count`` and the ``first_key`` and ``last_key`` boundary strings."""
    key = when(key_is_not_null(keys), struct(*keys))

    def format_boundary(bound: str) -> Column:
        values = [
            value_text(col(bound)[name], table.schema[name].dataType) for name in keys
        ]
        return when(isnotnull(bound), concat_ws(",", *values)).alias(bound)

    bounds = table.agg(
        count("*").alias("row_count"),
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
    )
    return bounds.select(
        "row_count", format_boundary("first_key"), format_boundary("last_key")
    )


def enumerate_key_subsets(keys: Sequence[str]) -> dict[str, list[str]]:
    """Return all non-empty proper subsets of ``keys``, indexed by key sequence (e.g. '1,3')."""
    positions = range(1, len(keys) + 1)
    return {
        ",".join(map(str, subset)): [keys[position - 1] for position in subset]
        for length in range(1, len(keys))
        for subset in combinations(positions, length)
    }


def _count_by_grouping_sets(
    table: DataFrame,
    columns: Sequence[str],
    choices: Sequence[Iterable[str]],
    *measures: Column,
) -> DataFrame:
    """Count rows per group for every grouping set in ``choices`` in a single pass.

    In the result, ``choice`` is the grouping set's index and ``size`` is the group's row count.
    """
    choices = [[column for column in columns if column in choice] for choice in choices]
    grouping_ids = [
        sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in choice
        )
        for choice in choices
    ]
    set_index = (
        array_position(lit(grouping_ids).cast("array<bigint>"), grouping_id()) - 1
    )
    return table.groupingSets(choices, *columns).agg(
        set_index.cast("int").alias("choice"), count("*").alias("size"), *measures
    )


def _summarize_grouping_sets(
    groups: DataFrame, choices: int, *aggregates: Column
) -> DataFrame:
    """Aggregate ``_count_by_grouping_sets`` output to one row per set, even for an empty table."""
    set_indices = groups.sparkSession.range(0, choices, numPartitions=1).selectExpr(
        "int(id) AS choice"
    )
    return union_by_name(groups, set_indices).groupBy("choice").agg(*aggregates)


def key_profile(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report whether each key prefix, identified by ``key_length``, is unique and non-null."""
    non_null_count = sum(isnotnull(key).cast("int") for key in keys)
    prefixes = [keys[: length + 1] for length in range(len(keys))]
    groups = _count_by_grouping_sets(table, keys, prefixes).withColumn(
        "complete", non_null_count > col("choice")
    )
    return _summarize_grouping_sets(
        groups,
        len(keys),
        total("size").alias("row_count"),
        total(expr("IF(complete, 0, size)")).alias("null_key_rows"),
        expr("count_if(complete) AS distinct_keys"),
        expr("count_if(complete AND size > 1) AS repeated_keys"),
    ).selectExpr(
        "choice + 1 AS key_length",
        "* EXCEPT (choice)",
        "null_key_rows = 0 AND repeated_keys = 0 AS is_key",
    )


def chunk_size_guard(
    table: DataFrame, keys: Sequence[str], chunk_size: int
) -> DataFrame:
    """Return each proper key subset's largest group size and whether ``chunk_size`` exceeds it.

    Single columns are counted first to find the least skewed one. Key sequences containing that
    column have the most groups and gain little from map-side aggregation, so the keys are
    repartitioned once by that column and those sequences are counted within each partition. If
    even that column has a hot value, they use map-side aggregation like the other sequences,
    after a round-robin repartition if the table is large.

    The partition count is derived from the row count. Spark would derive it from the shuffle
    size, which is far less than the memory needed to hold a group for each key in each sequence.
    """
    sequences = enumerate_key_subsets(keys)
    single_keys = {
        name: columns for name, columns in sequences.items() if len(columns) == 1
    }
    composite_keys = {
        name: columns for name, columns in sequences.items() if len(columns) > 1
    }
    column_stats = (
        [row.asDict() for row in _compute_group_stats(table, single_keys).collect()]
        if single_keys
        else []
    )
    # Add a placeholder row per sequence so that it appears in the result even for an empty table.
    seed_rows = [*column_stats, *({"key_sequence": name} for name in sequences)]
    stats_dfs = [create_literal_df(table.sparkSession, seed_rows, _GROUP_STATS_SCHEMA)]

    least_skewed = min(
        column_stats, key=lambda stats: stats["max_group_count"], default=None
    )
    parallelism = max(2, table.sparkSession.sparkContext.defaultParallelism)
    if (
        composite_keys
        and least_skewed
        and least_skewed["max_group_count"] <= HOT_GROUP_ROWS
    ):
        [column] = single_keys[least_skewed["key_sequence"]]
        colocated_keys = {
            name: composite_keys.pop(name)
            for name in list(composite_keys)
            if column in composite_keys[name]
        }
        num_tasks = max(
            parallelism,
            _estimate_task_count(least_skewed["row_count"], len(colocated_keys)),
        )
        stats_dfs.append(
            _compute_group_stats(
                table.select(*keys).repartition(num_tasks, column), colocated_keys
            )
        )
    elif (
        least_skewed
        and (
            num_tasks := _estimate_task_count(
                least_skewed["row_count"], len(composite_keys)
            )
        )
        > parallelism
    ):
        table = table.select(*keys).repartition(num_tasks)
    if composite_keys:
        stats_dfs.append(_compute_group_stats(table, composite_keys))
    return (
        union_by_name(*stats_dfs)
        .groupBy("key_sequence")
        .agg(*sum_columns("group_count", "max_group_count"))
        .selectExpr(
            "*",
            f"{chunk_size} > max_group_count AS allowed",
            f"greatest(max_group_count + 1, {MIN_CHUNK_SIZE}) AS min_chunk_size",
        )
    )


def _estimate_task_count(rows: int, num_sequences: int) -> int:
    """Estimate the worst-case task count, where each row is its own group in every sequence."""
    return math.ceil(rows * num_sequences / GROUPS_PER_TASK)


def _compute_group_stats(
    table: DataFrame, sequences: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute group statistics (``_GROUP_STATS_SCHEMA``) for each key sequence.

    Unlike grouping sets, this preserves partitioning by a column that all the sequences share.
    """
    key_columns = [
        column
        for column in table.columns
        if any(column in s for s in sequences.values())
    ]
    shared_columns = [
        column for column in key_columns if all(column in s for s in sequences.values())
    ]

    def build_masked_key(name: str) -> Column:
        subset = sequences[name]
        values = [
            when(lit(c in subset), col(c)).alias(c)
            for c in key_columns
            if c not in shared_columns
        ]
        return struct(lit(name).alias("_sequence"), *values)

    exploded = table.select(
        *shared_columns, inline(array(*map(build_masked_key, sequences)))
    )
    return (
        _count_rows_per_key(exploded, ["_sequence", *key_columns])
        .groupBy(col("_sequence").alias("key_sequence"))
        .agg(
            count("*").alias("group_count"),
            F.max("_rows").alias("max_group_count"),
            F.sum("_rows").alias("row_count"),
        )
    )


def find_duplicate_keys(
    table: DataFrame, keys: Sequence[str], load_time_column: str
) -> DataFrame:
    """Return duplicate keys with ``copies``, distinct ``versions`` and first and last load times.

    One version indicates a harmless reload; more indicate a conflict. ``load_time_column`` is
    ignored when comparing versions. Keys are counted first so that very few non-duplicate rows
    are hashed or shuffled.
    """
    table = table.filter(key_is_not_null(keys))
    duplicate_keys = materialize(_count_rows_per_key(table, keys).filter("_rows > 1"))
    candidate_rows = KeyPrefilter(duplicate_keys, keys).split(table).near
    value_columns = [
        column for column in table.columns if column not in (*keys, load_time_column)
    ]
    versions = candidate_rows.groupBy(
        *keys, *fingerprint(table.schema, value_columns)
    ).agg(
        count("*").alias("copies"),
        F.min(load_time_column).alias("first_loaded"),
        F.max(load_time_column).alias("last_loaded"),
    )
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
        .filter("copies > 1")
    )


def find_minimal_keys(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the minimal unique combinations of ``columns``, treating nulls as equal.

    Rows that are duplicates on a candidate yield an agree set: all the columns on which they
    match. No subset of an agree set can be a key, so a few passes resolve all 2^n combinations.
    One counterexample rules out a candidate, so these passes run on the table's first rows. The
    remaining candidates are validated on the full table, and only those that fail are refined.
    """
    candidates = {frozenset([column]) for column in columns}
    sample = materialize(table.select(*columns).limit(COUNTEREXAMPLE_ROWS))
    for df in (sample, table):
        validated = set()
        while untested := sorted(candidates - validated, key=sorted):
            to_refine = (
                untested
                if df is sample
                else _find_non_unique_sets(table, columns, untested)
            )
            for agree_set in (
                _find_agree_sets(df, columns, to_refine) if to_refine else ()
            ):
                candidates = _extend_candidates(candidates, agree_set, columns)
            validated |= candidates.intersection(untested)

    minimal_keys = [
        {"names": [column for column in columns if column in key]} for key in validated
    ]
    null_markers = array(*(when(bool_or(isnull(column)), column) for column in columns))
    columns_with_nulls = table.agg(array_compact(null_markers)).scalar()
    return create_literal_df(
        table.sparkSession, minimal_keys, "names: array<string>"
    ).select(
        array_join("names", ",").alias("key_columns"),
        size("names").alias("column_count"),
        arrays_overlap("names", columns_with_nulls).alias("has_nulls"),
    )


def _find_non_unique_sets(
    table: DataFrame, columns: Sequence[str], choices: Sequence[frozenset[str]]
) -> list[frozenset[str]]:
    """Return the column sets in ``choices`` that have duplicate values."""
    key_columns = [
        column for column in columns if any(column in choice for choice in choices)
    ]
    non_unique = (
        _count_by_grouping_sets(table, key_columns, choices)
        .filter("size > 1")
        .select("choice")
        .distinct()
    )
    return [choices[row.choice] for row in non_unique.collect()]


def _find_agree_sets(
    table: DataFrame, columns: Sequence[str], choices: Sequence[frozenset[str]]
) -> list[frozenset[str]]:
    """Return the distinct sets of columns that are constant within a group of duplicates."""
    hashes = {f"_hash_{i}": xxhash64(isnull(c), c) for i, c in enumerate(columns)}
    constant_columns = [
        when(F.min(name) == F.max(name), c) for name, c in zip(hashes, columns)
    ]
    agree_set = array(*constant_columns).alias("agreeing")
    groups = _count_by_grouping_sets(
        table.withColumns(hashes), columns, choices, agree_set
    )
    agree_set_rows = groups.filter("size > 1").select("agreeing").distinct().collect()
    return [frozenset(row.agreeing) - {None} for row in agree_set_rows]


def _extend_candidates(
    candidates: set[frozenset[str]], agree_set: frozenset[str], columns: Sequence[str]
) -> set[frozenset[str]]:
    """Extend candidates contained in ``agree_set`` by one column outside it; keep minimal sets."""
    other_columns = [column for column in columns if column not in agree_set]
    extended = {key for key in candidates if not key <= agree_set}
    extended |= {
        key | {column}
        for key in candidates
        if key <= agree_set
        for column in other_columns
    }
    return {key for key in extended if not any(other < key for other in extended)}
