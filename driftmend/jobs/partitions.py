"""Sync a partitioned copy in place, rewriting only the partitions that differ."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from driftmend.errors import OptionError
from driftmend.functions.hashes import strict_digest
from driftmend.jobs.verify import verify_sync
from driftmend.joins.bloom import KeyPrefilter
from driftmend.joins.skew import skew_join
from driftmend.operators.checksums import compare_checksums_by
from driftmend.sources.scratch import store
from driftmend.sources.workspace import resolve_hadoop_path, new_shared_path
from driftmend.spec import CompareSpec, TablePair

ADDED = "added"
DROPPED = "dropped"
REWRITTEN = "rewritten"
KEPT = "kept"

_PARTITION_COLUMN = "_partition"


class PartitionedCopy:
    """A Parquet copy of a table, with one partition directory per value of ``column``.

    Directories are named by digest, and the value is stored in the data files. Spark's default
    naming would convert empty strings to null, and names could collide on case-insensitive file
    systems. The copy is written to a new ``folder`` on shared storage; nothing outside it is deleted.
    """

    def __init__(self, rows: DataFrame, column: str) -> None:
        self.folder = new_shared_path(rows.sparkSession, "partitioned-copy")
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._column = column
        self._write(rows)

    def read(self) -> DataFrame:
        """Read the current contents of the copy."""
        return (
            self._spark.read.schema(self._schema)
            .parquet(self.folder)
            .drop(_PARTITION_COLUMN)
        )

    def sync(self, source: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sync the copy with a source that has the same schema, and verify the result.

        Checksums all partitions in one scan per side, without shuffling keys. Returns each
        partition's value, the ``action`` taken, and its ``rows_before``.
        """
        if self._column not in keys or source.dtypes != self.read().dtypes:
            raise OptionError(
                f"the source needs the copy's columns, and {self._column} in its key"
            )
        pair = TablePair(source, self.read())
        spec = CompareSpec(keys)
        partition_by = [self._column]
        spec.check(pair)
        action = expr(f"""
            CASE WHEN target_rows = 0 THEN '{ADDED}' WHEN source_rows = 0 THEN '{DROPPED}'
                 WHEN is_match THEN '{KEPT}' ELSE '{REWRITTEN}' END AS action
        """)
        plan = compare_checksums_by(pair, spec, partition_by).select(
            *partition_by, action, expr("target_rows rows_before")
        )
        plan = store(plan, "partition-plan")

        partitions_to_write = plan.filter(col("action").isin(ADDED, REWRITTEN)).select(
            *partition_by
        )
        candidates = (
            KeyPrefilter(partitions_to_write, partition_by, before_join=True)
            .split(source)
            .near
        )
        self._write(
            skew_join(
                candidates, partitions_to_write, partition_by, "left_semi"
            ).select(*source.columns)
        )
        partitions_to_drop = self._named(plan.filter(col("action") == DROPPED)).select(
            _PARTITION_COLUMN
        )
        for (digest,) in partitions_to_drop.toLocalIterator():
            file_system, path = resolve_hadoop_path(
                self._spark, f"{self.folder}/{_PARTITION_COLUMN}={digest}"
            )
            file_system.delete(path, True)
        verify_sync(pair.with_target(self.read()), spec)
        return plan

    def _named(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _PARTITION_COLUMN, strict_digest(self._schema, [self._column])
        )

    def _write(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        writer = (
            self._named(rows).write.mode("overwrite").partitionBy(_PARTITION_COLUMN)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder)
