"""Helpers for building small test inputs and comparing results."""

import json
import math
import zlib
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from driftmend import TablePair


def create_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_table_pair(spark, schema: str, source_rows, target_rows) -> TablePair:
    source_df = create_df(spark, schema, source_rows)
    target_df = create_df(spark, schema, target_rows)
    return TablePair(source_df, target_df, "items", "items_copy")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = map(tuple, df.selectExpr(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def compute_row_crc(*values) -> int:
    """Compute the CRC32 row hash of integer, date and string values without Spark."""
    return zlib.crc32(
        "#".join(str(value) for value in values if value is not None).encode()
    )


def read_output_text(output_dir: str) -> str:
    """Read and concatenate all part files under a directory, sorted by path."""
    return "".join(
        file.read_text() for file in sorted(Path(output_dir).rglob("part-*"))
    )


def read_output_json(output_dir: str) -> list[dict]:
    return [
        json.loads(line) for line in read_output_text(output_dir).split("\n") if line
    ]


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for file in data_dir.glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names and row multisets, comparing floats to nine significant digits."""
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, table.to_pylist())) for table in (actual, expected)
    )
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        {},
        {},
    )


def get_column_types(table: pa.Table) -> dict[str, str]:
    """Return the Spark SQL type name of each column."""
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return {field.name: field.dataType.simpleString() for field in schema}


def _to_hashable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in value.items())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
