"""Intermediate Parquet tables in shared storage.

Like checkpoints, these tables truncate lineage and survive executor loss. Unlike checkpoints, they
support column pruning and have accurate size statistics. Joins therefore broadcast them when they
are small, and otherwise use a shuffle in which adaptive query execution can split skewed keys.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from driftmend.sources.workspace import resolve_hadoop_path, new_shared_path


def store(rows: DataFrame, label: str, *, file_rows: int | None = None) -> DataFrame:
    """Write rows to a new table and read it back. The files are retained for lazy evaluation.

    ``file_rows`` caps the rows per file, limiting how many a writer or reader buffers at once.
    """
    options = {"maxRecordsPerFile": file_rows} if file_rows else {}
    return _write_and_read(rows, new_shared_path(rows.sparkSession, label), **options)


def store_sequentially(dfs: Iterator[DataFrame], label: str) -> DataFrame:
    """Like ``store``, but append one or more DataFrames with the same schema, one at a time."""
    first_df = next(dfs)
    path = new_shared_path(first_df.sparkSession, label)
    for df in chain([first_df], dfs):
        df.write.mode("append").parquet(path)
    return first_df.sparkSession.read.schema(first_df.schema).parquet(path)


class ScratchDirectory(AbstractContextManager):
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_shared_path(spark, label)
        self._numbers = count()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write rows to a new table in this directory and read it back."""
        return _write_and_read(rows, f"{self._folder}/{next(self._numbers)}")

    def __exit__(self, *_) -> None:
        file_system, path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)


def _write_and_read(rows: DataFrame, path: str, **options: int) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
