"""Database catalog utilities: primary key discovery, column lists and schema diffs.

The inputs follow MySQL's information schema. ``columns`` has ``table_schema``,
``table_name``, ``table_type``, ``column_name``, ``ordinal_position`` and ``data_type``;
``indexes`` has ``table_schema``, ``table_name``, ``index_name``, ``seq_in_index`` and
``column_name``. Arrays collected per table are bounded by the database's column limit.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from driftmend.frames import create_literal_df

PRIMARY_INDEX = "PRIMARY"
BASE_TABLE = "BASE TABLE"

# A key column's class is the first of these substrings found in its type name. The value
# indicates whether SQL literals of that class are quoted.
KEY_CLASSES = {"char": True, "int": False, "time": True, "date": True}

_TABLE = ["table_schema", "table_name"]


def describe_tables(schema: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build catalog ``columns`` rows for DataFrames with no catalog entry, such as file sources."""
    rows = [
        {
            "table_schema": schema,
            "table_name": name,
            "table_type": BASE_TABLE,
            "column_name": column,
            "ordinal_position": position,
            "data_type": data_type,
        }
        for name, table in tables.items()
        for position, (column, data_type) in enumerate(table.dtypes, start=1)
    ]
    return create_literal_df(
        next(iter(tables.values())).sparkSession,
        rows,
        "table_schema: string, table_name: string, table_type: string, column_name: string, "
        "ordinal_position: bigint, data_type: string",
    )


def _primary_indexes(indexes: DataFrame) -> DataFrame:
    return indexes.filter(col("index_name") == PRIMARY_INDEX)


def discover_primary_keys(columns: DataFrame, indexes: DataFrame) -> DataFrame:
    """Return the primary key columns of each base table, with their ``key_class``.

    A table without a primary key produces one row with position 0 and class 'none'.
    """
    base_columns = columns.filter(col("table_type") == BASE_TABLE)
    key_columns = _primary_indexes(indexes).join(base_columns, [*_TABLE, "column_name"])
    conditions = {name: col("data_type").contains(name) for name in KEY_CLASSES}
    key_class = coalesce(
        *(when(cond, name) for name, cond in conditions.items()),
        expr("IF(data_type IS NULL, 'none', 'unsupported')"),
    )
    is_quoted = coalesce(
        *(when(cond, KEY_CLASSES[name]) for name, cond in conditions.items())
    )
    return (
        base_columns.select(*_TABLE)
        .distinct()
        .join(key_columns, _TABLE, "left")
        .select(
            *_TABLE,
            zeroifnull("seq_in_index").alias("key_position"),
            "column_name",
            "data_type",
            key_class.alias("key_class"),
            is_quoted.alias("quoted"),
        )
    )


def _collect_ordered_column_names(position_col: str) -> Column:
    return sort_array(collect_list(struct(position_col, "column_name")))["column_name"]


def get_primary_keys(indexes: DataFrame, schema: str) -> DataFrame:
    """Return ``table_name`` and the ``primary_key`` array for tables in a schema that have one."""
    return (
        _primary_indexes(indexes)
        .filter(col("table_schema") == schema)
        .groupBy("table_name")
        .agg(_collect_ordered_column_names("seq_in_index").alias("primary_key"))
    )


def get_table_definitions(
    columns: DataFrame, indexes: DataFrame, schema: str
) -> DataFrame:
    """Return the ``columns`` and nullable ``primary_key`` arrays per ``table_name`` in a schema."""
    return (
        columns.filter(col("table_schema") == schema)
        .groupBy("table_name")
        .agg(_collect_ordered_column_names("ordinal_position").alias("columns"))
        .join(get_primary_keys(indexes, schema), "table_name", "left")
    )


def build_table_definition(
    table: DataFrame, name: str, keys: Sequence[str]
) -> DataFrame:
    """Build a row in the ``get_table_definitions`` format for a table with no catalog entry."""
    definition = {"table_name": name, "columns": table.columns, "primary_key": keys}
    schema = "table_name: string, columns: array<string>, primary_key: array<string>"
    return create_literal_df(table.sparkSession, [definition], schema)


def diff_schemas(
    columns: DataFrame, source_schema: str, target_schema: str
) -> DataFrame:
    """Report missing or extra tables and columns, and column type or position mismatches."""

    def get_schema_columns(schema: str, alias: str) -> DataFrame:
        definition = expr("struct(data_type, string(ordinal_position) AS position)")
        schema_columns = columns.filter(col("table_schema") == schema)
        return schema_columns.select(
            "table_name", "column_name", definition.alias(alias)
        )

    table_window = Window.partitionBy("table_name")
    diff_expr = """
        stack(6,
            NOT in_target, '', 'table_missing', NULL, NULL,
            NOT in_source, '', 'table_extra', NULL, NULL,
            in_target AND tgt IS NULL, column_name, 'column_missing', src.data_type, NULL,
            in_source AND src IS NULL, column_name, 'column_extra', NULL, tgt.data_type,
            src.data_type <> tgt.data_type, column_name, 'type', src.data_type, tgt.data_type,
            src.position <> tgt.position, column_name, 'position', src.position, tgt.position
        ) AS (applies, column_name, kind, source_value, target_value)
    """
    return (
        get_schema_columns(source_schema, "src")
        .join(
            get_schema_columns(target_schema, "tgt"),
            ["table_name", "column_name"],
            "full",
        )
        .withColumn("in_source", count("src").over(table_window) > 0)
        .withColumn("in_target", count("tgt").over(table_window) > 0)
        .selectExpr("table_name", diff_expr)
        .filter("applies")
        .drop("applies")
        .distinct()
    )
