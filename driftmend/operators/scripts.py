"""Generate SQL scripts that repair a MySQL-compatible target from row-level reports.

Deletes run only on the target. For inserts and updates, statements marked ``-- source`` populate
a staging table, which is copied to the target and applied by the statements marked ``-- target``.
Each statement lists its own batch of keys, so batches can run sequentially or in parallel.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    count,
    expr,
    format_string,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from driftmend.frames import union_by_name
from driftmend.functions.literals import sql_name, format_sql_row
from driftmend.plans.ordering import rank_within_groups
from driftmend.sources.reports import explode_listed_keys
from driftmend.sources.workspace import materialize
from driftmend.spec import DELETE, INSERT, OPS, UPDATE, normalize_ops

BATCH_SIZE = 1000
NO_KEYS = "<empty>"

# Fail the script if keys cannot be applied; emitting only a SQL comment would look like success.
_NO_PRIMARY_KEY_SQL = """\
-- target
SIGNAL SQLSTATE '45000' SET MESSAGE_TEXT = '%s: the catalog has no primary key for this table';"""

_CREATE_STAGING_SQL = """\
DROP TABLE IF EXISTS {staging};
CREATE TABLE {staging} (PRIMARY KEY ({key})) SELECT {columns} FROM {source} LIMIT 0;
"""
_STAGE_ROWS_SQL = """\
-- source
{create_staging}INSERT INTO {staging} ({columns})
SELECT {columns} FROM {source} JOIN (VALUES {key_rows}) AS listed ({key}) USING ({key});
"""
_SQL_TEMPLATES = {
    DELETE: """\
-- target
DELETE t FROM {target} AS t JOIN (VALUES {key_rows}) AS listed ({key}) USING ({key});""",
    INSERT: _STAGE_ROWS_SQL
    + """\
-- target
INSERT INTO {target} ({columns})
SELECT {columns} FROM {staging} JOIN (VALUES {key_rows}) AS listed ({key}) USING ({key});""",
    UPDATE: _STAGE_ROWS_SQL
    + """\
-- target
UPDATE {target} AS t JOIN {staging} AS s USING ({key})
JOIN (VALUES {key_rows}) AS listed ({key}) USING ({key})
SET {assignments};""",
}


def build_script_batches(
    lines: DataFrame,
    definitions: DataFrame,
    ops: Iterable[str] = OPS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return one row with the generated ``sql_text`` per run, table, op and batch of listed keys.

    ``definitions`` is the output of ``get_table_definitions`` for the source. Keys are ordered by
    first occurrence. An op with no keys produces one row whose ``key_rows`` is '<empty>'.
    """
    batches = materialize(_batch_keys(lines, normalize_ops(ops), batch_size))
    return batches.join(definitions, "table_name", "left").select(
        "run_id",
        "table_name",
        "target_name",
        "op",
        "batch_no",
        array_position(lit(list(OPS)), col("op")).cast("int").alias("op_order"),
        "key_count",
        "key_rows",
        _build_sql_text().alias("sql_text"),
    )


def _batch_keys(lines: DataFrame, ops: list[str], batch_size: int) -> DataFrame:
    group_columns = ["run_id", "table_name", "op"]
    listings = materialize(
        explode_listed_keys(lines, keep_empty_lists=True)
        .filter(col("op").isin(ops))
        .groupBy(*group_columns, format_sql_row(col("key")).alias("literal"))
        .agg(
            F.min(struct("line_no", "position")).alias("first_listed"),
            F.min("target_name").alias("target_name"),
        )
    )
    keys = listings.filter("literal IS NOT NULL")
    ranked_keys = rank_within_groups(
        keys, group_columns, ["first_listed", "literal"], "rank"
    )
    # Assign empty lists to batch 1 without adding a key, so every op has at least one batch.
    placeholders = listings.filter("literal IS NULL").withColumn("rank", lit(1))
    key_rows_sql = (
        "array_join(sort_array(collect_list(struct(rank, literal))).literal, ',')"
    )
    return (
        union_by_name(ranked_keys, placeholders)
        .groupBy(*group_columns, expr(f"(rank - 1) div {batch_size} + 1 AS batch_no"))
        .agg(
            F.min("target_name").alias("target_name"),
            count("literal").alias("key_count"),
            expr(f"IF(count(literal) = 0, '{NO_KEYS}', {key_rows_sql}) AS key_rows"),
        )
    )


def _build_sql_text() -> Column:
    def format_column_list(array_column: str) -> Column:
        return array_join(transform(array_column, sql_name), ", ")

    assignments = transform(
        array_except("columns", "primary_key"),
        lambda name: format_string("t.%1$s = s.%1$s", sql_name(name)),
    )
    params = {
        "source": sql_name(col("table_name")),
        "target": sql_name(col("target_name")),
        "staging": sql_name(expr("table_name || '_diff_' || op")),
        "key": format_column_list("primary_key"),
        "columns": format_column_list("columns"),
        "assignments": array_join(assignments, ", "),
        "key_rows": col("key_rows"),
    }
    create_staging_sql = _render_template(_CREATE_STAGING_SQL, params)
    params["create_staging"] = when(col("batch_no") == 1, create_staging_sql).otherwise(
        ""
    )
    empty_batch_sql = format_string(f"-- %s: {NO_KEYS}", "op")
    no_primary_key_sql = format_string(_NO_PRIMARY_KEY_SQL, "op")
    sql_text = when(col("key_count") == 0, empty_batch_sql).when(
        isnull("primary_key"), no_primary_key_sql
    )
    for op, template in _SQL_TEMPLATES.items():
        sql_text = sql_text.when(col("op") == op, _render_template(template, params))
    return sql_text


def _render_template(template: str, params: dict[str, Column]) -> Column:
    """Replace each ``{name}`` placeholder with the matching column expression from ``params``."""
    used_names = [name for name in params if f"{{{name}}}" in template]
    pattern = template.format(
        **{name: f"%{i}$s" for i, name in enumerate(used_names, start=1)}
    )
    return format_string(pattern, *(params[name] for name in used_names))
