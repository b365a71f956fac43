"""DataFrame helpers shared by the operators."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    from_json,
    inline,
    lit,
    max_by,
    struct,
    zeroifnull,
)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_by_name``, adding each DataFrame's label as a leading ``label_column``."""
    return union_by_name(
        *(df.select(lit(label).alias(label_column), "*") for label, df in dfs.items())
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small literal DataFrame that, unlike ``createDataFrame``, needs no Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def find_min_row(rows: DataFrame) -> Row | None:
    """Return the minimum row, ordering by all columns, or None if the DataFrame is empty.

    Intended for checks that expect no rows, where a plain ``first`` would scan the partitions
    a few at a time.
    """
    return rows.orderBy(*rows.columns).first()


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(value))


def sum_columns(*columns: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to the original column name."""
    return [expr(f"zeroifnull(sum(`{column}`)) AS `{column}`") for column in columns]


def latest(rows: DataFrame, keys: Sequence[str], version: Column | str) -> DataFrame:
    """Return the row with the highest ``version`` for each key.

    Uses an aggregate rather than a ranking window so hot keys are reduced before the shuffle.
    """
    values = struct(*(column for column in rows.columns if column not in keys))
    latest_df = rows.groupBy(*keys).agg(max_by(values, version).alias("_row"))
    return latest_df.select(*keys, "_row.*")
