"""Bulk validation, resolution and evaluation of a table of comparison requests.

A request holds the raw options for one comparison: ``request_id``,
``table_name`` or ``source_table`` and ``target_table``, ``chunk_size``, ``lower_boundary``,
``upper_boundary``, ``key_sequence`` and ``ignore_fields``. Null and empty both mean unset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    size,
    split,
    when,
)

from driftmend.frames import union_by_name, sum_columns
from driftmend.functions.keys import key_is_not_null
from driftmend.functions.literals import parse_key_columns
from driftmend.functions.parsing import parse_int, parse_time, parse_wall_clock
from driftmend.joins.skew import skew_join
from driftmend.operators.cells import changed_columns
from driftmend.plans.intervals import find_chunk_ends, add_range_totals
from driftmend.sources.workspace import materialize
from driftmend.spec import (
    DEFAULT_CHUNK_SIZE,
    DELETE,
    INSERT,
    MIN_CHUNK_SIZE,
    UPDATE,
    CompareSpec,
    TablePair,
)

# Maximum number of working key columns in a request; the operators themselves have no limit.
MAX_WORKING_KEY_COLUMNS = 4

_TEXT_OPTIONS = (
    "table_name",
    "source_table",
    "target_table",
    "lower_boundary",
    "upper_boundary",
    "key_sequence",
    "ignore_fields",
)
_CHUNK_SIZE = f"greatest(coalesce(chunk_size, {DEFAULT_CHUNK_SIZE}), {MIN_CHUNK_SIZE})"


def _normalize_missing_options(requests: DataFrame) -> DataFrame:
    """Replace empty strings with null in the text options."""
    return requests.withColumns(
        {name: expr(f"nullif({name}, '')") for name in _TEXT_OPTIONS}
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's ``status`` and, if it is 'ok', its table names and chunk size."""
    status = expr("""
        CASE WHEN regexp_count(lower_boundary, ',') <> regexp_count(upper_boundary, ',')
                  THEN 'bounds_length'
             WHEN regexp_count(lower_boundary, ',') <> regexp_count(key_sequence, ',')
                  THEN 'lower_length'
             WHEN regexp_count(upper_boundary, ',') <> regexp_count(key_sequence, ',')
                  THEN 'upper_length'
             WHEN coalesce(table_name, source_table, target_table) IS NULL THEN 'table_missing'
             WHEN isnull(table_name) IN (isnull(source_table), isnull(target_table))
                  THEN 'table_conflict'
             ELSE 'ok' END
    """)
    return (
        _normalize_missing_options(requests)
        .withColumn("status", status)
        .selectExpr(
            "request_id",
            "status",
            "IF(status = 'ok', coalesce(table_name, source_table), NULL) AS source_name",
            "IF(status = 'ok', coalesce(table_name, target_table), NULL) AS target_name",
            f"IF(status = 'ok', {_CHUNK_SIZE}, NULL) AS effective_chunk_size",
        )
    )


def resolve_columns(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """Resolve ``working_key`` and ``compared_columns`` per request from ``get_table_definitions``."""
    positions = expr(r"""
        IF(key_sequence IS NULL,
           sequence(1, array_size(primary_key)),
           transform(split(key_sequence, ','),
                     entry -> IF(entry RLIKE r'\A[0-9]+\z', try_cast(entry AS int), NULL)))
    """)
    status = expr(f"""
        CASE WHEN columns IS NULL THEN 'unknown_table'
             WHEN primary_key IS NULL THEN 'no_primary_key'
             WHEN size(array_intersect(positions, sequence(1, size(primary_key)))) < size(positions)
                  THEN 'bad_sequence'
             WHEN size(positions) > {MAX_WORKING_KEY_COLUMNS} THEN 'too_many_columns'
             ELSE 'ok' END
    """)
    requests_with_table = (
        _normalize_missing_options(requests)
        .withColumn("table_name", coalesce("table_name", "source_table"))
        .filter("table_name IS NOT NULL")
    )
    return (
        skew_join(requests_with_table, definitions, ["table_name"])
        .withColumns({"positions": positions, "ignored": _ignored_column_names()})
        .withColumn("status", status)
        .selectExpr(
            "request_id",
            "status",
            "IF(status = 'ok', transform(positions, p -> primary_key[p - 1]), NULL) AS working_key",
            "IF(status = 'ok', array_except(columns, ignored), NULL) AS compared_columns",
        )
    )


def _ignored_column_names() -> Column:
    return expr("coalesce(split(ignore_fields, ','), array())")


def parse_boundaries(requests: DataFrame) -> DataFrame:
    """Return one row per boundary value, parsed as an integer, UTC timestamp and wall-clock date."""
    raw_value = col("raw_value")
    return (
        _normalize_missing_options(requests)
        .selectExpr(
            "request_id",
            "stack(2, 'lower', lower_boundary, 'upper', upper_boundary) AS (bound, text)",
        )
        .selectExpr(
            "request_id",
            "bound",
            "posexplode(split(text, ',')) AS (position, raw_value)",
        )
        .select(
            "request_id",
            "bound",
            expr("position + 1 AS value_no"),
            raw_value,
            parse_int(raw_value).alias("as_int"),
            parse_time(raw_value).alias("as_time"),
            parse_wall_clock(raw_value).cast("date").alias("as_date"),
        )
    )


def find_first_chunks(
    requests: DataFrame, table: DataFrame, spec: CompareSpec
) -> DataFrame:
    """Find the first chunk of each request whose lower boundary parses as the table's working key.

    Returns ``request_id``, the working key, and ``row_count`` and ``upper`` from
    ``find_chunk_ends``.
    """
    boundary_values = split("lower_boundary", ",")
    lower_key = parse_key_columns(boundary_values, table.schema, spec.working_key)
    chunk_starts = (
        requests.filter(size(boundary_values) == len(lower_key))
        .select("request_id", *lower_key, expr(f"{_CHUNK_SIZE} AS size"))
        .filter(key_is_not_null(spec.working_key))
    )
    return find_chunk_ends(table, chunk_starts, spec).drop("size")


def count_diffs_per_request(
    requests: DataFrame, pair: TablePair, key: str
) -> DataFrame:
    """Count ``inserts``, ``updates`` and ``deletes`` per request on one integer-keyed table pair.

    The tables are compared once. Each request counts the differences in its range, then subtracts
    the updates that only change columns it ignores. To do this, each update is also emitted with
    weight -1 in a group (``lane``) keyed by its changed columns, and a request sums the groups
    that are subsets of its ignore list. Requests for other tables or with invalid or unsupported
    options are omitted.
    """
    spec = CompareSpec([key])
    op_counts = {
        f"{op}s": (col("op") == op).cast("int") for op in (INSERT, UPDATE, DELETE)
    }
    base_group = array().cast("array<string>").alias("lane")
    differences = materialize(changed_columns(pair, spec))
    updates = differences.filter(col("op") == UPDATE).withColumnRenamed(
        "changed", "lane"
    )
    weighted_diffs = union_by_name(
        differences.withColumns(op_counts).select(key, base_group, *op_counts),
        updates.select(key, "lane", lit(-1).alias("updates")),
    )

    parsed_requests = _parse_integer_ranges(
        requests, pair.source_name, spec.value_columns(pair)
    )
    ignored_groups = _covered_lanes(
        parsed_requests.select("ignored").distinct(), updates.select("lane").distinct()
    )
    exploded_groups = expr(
        "explode(array_prepend(coalesce(lanes, array()), array())) AS lane"
    )
    ranges = skew_join(parsed_requests, ignored_groups, ["ignored"]).select(
        "request_id", "lower", "upper", exploded_groups
    )
    range_totals = add_range_totals(
        weighted_diffs, materialize(ranges), key, list(op_counts), ["lane"]
    )
    return range_totals.groupBy("request_id").agg(*sum_columns(*op_counts))


def _parse_integer_ranges(
    requests: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Parse a table's requests into ``lower``, ``upper`` and the ``ignored`` subset of ``columns``.

    Skips requests with invalid bounds or a ``source_table``, ``target_table`` or ``key_sequence``.
    """

    def parse_bound(name: str, default: int) -> Column:
        text = col(f"{name}_boundary")
        return when(text.isNull(), default).otherwise(parse_int(text)).alias(name)

    return (
        _normalize_missing_options(requests)
        .filter(col("table_name") == table_name)
        .filter("coalesce(source_table, target_table, key_sequence) IS NULL")
        .select(
            "request_id",
            parse_bound("lower", -(2**63)),
            parse_bound("upper", 2**63 - 1),
            array_intersect(lit(list(columns)), _ignored_column_names()).alias(
                "ignored"
            ),
        )
        .filter("lower IS NOT NULL AND upper IS NOT NULL")
    )


def _covered_lanes(
    ignore_lists: DataFrame, changed_column_sets: DataFrame
) -> DataFrame:
    """Collect the changed-column sets (``lanes``) that are subsets of each ignore list.

    The first column of each set is used as the join key.
    """
    return (
        ignore_lists.withColumn("column", explode("ignored"))
        .join(changed_column_sets, expr("column = get(lane, 0)"))
        .filter("size(array_except(lane, ignored)) = 0")
        .groupBy("ignored")
        .agg(collect_list("lane").alias("lanes"))
    )
