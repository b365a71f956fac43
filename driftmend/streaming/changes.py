"""Streaming jobs that incrementally update a target table or its diff against the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from driftmend.frames import latest
from driftmend.operators.diff import derive_sync_op, row_diff
from driftmend.sources.dumps import LOADED, parse_records
from driftmend.sources.workspace import run_concurrently, write_table
from driftmend.spec import DELETE, CompareSpec, TablePair
from driftmend.streaming.job import StreamJob, cached
from driftmend.streaming.tables import KeyedSnapshot, UpsertTable


class TargetJob(StreamJob):
    """Base class for jobs that merge micro-batches into a copy of the target.

    Batches are merged into ``merges`` at a cost that scales with batch size. Publishing rewrites
    the full copy as ``target``, a plain Parquet table.
    """

    def publish(self) -> DataFrame:
        return write_table(self.result(), self.output, "target")


class ApplyChanges(TargetJob):
    """Merges a change feed into a copy of the target.

    The result contains the target rows plus ``last_change_id``, which is null for unchanged rows.
    """

    def __init__(self, target: DataFrame, keys: Sequence[str], output: str) -> None:
        super().__init__(target.sparkSession, output)
        self._columns = target.columns
        self._table = UpsertTable(self.spark, f"{output}/merges", keys, "change_id")
        self._table.seed(target)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df.select(*self._columns, "change_id", "op"), batch_id)

    def result(self) -> DataFrame:
        active_df = self._table.read().filter(f"NOT op <=> '{DELETE}'")
        return active_df.select(
            *self._columns, col("change_id").alias("last_change_id")
        )


class LiveDiff(StreamJob):
    """Computes an initial diff, then updates it only for keys in the source's change feed.

    The result contains the differing keys with ``op`` and ``last_change_id``.
    """

    def __init__(self, pair: TablePair, keys: Sequence[str], output: str) -> None:
        super().__init__(pair.source.sparkSession, output)
        spec = CompareSpec(keys)
        self._keys = list(keys)
        self._values = struct(*spec.value_columns(pair))
        target_df = pair.target.select(*keys, self._values.alias("held"))
        self._target = KeyedSnapshot(target_df, keys, output, "target_rows")
        self._table = UpsertTable(
            self.spark, f"{output}/differences", keys, "last_change_id"
        )
        self._table.seed(row_diff(pair, spec).select(*keys, "op"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        new_values = when(col("op") != DELETE, self._values).alias("written")
        return stream_df.select(
            *self._keys, col("change_id").alias("last_change_id"), new_values
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            target_df = self._target.near(batch_df)
            changes_df = latest(batch_df, self._keys, "last_change_id")
            # A null op is a tombstone: the key is now in sync, and older changes must not undo it.
            diff_df = changes_df.join(target_df, self._keys, "left").select(
                *self._keys, derive_sync_op("written", "held"), "last_change_id"
            )
            self._table.merge(diff_df, batch_id)

    def result(self) -> DataFrame:
        return self._table.read().filter("op IS NOT NULL")


class MergeDumps(TargetJob):
    """Validates CSV dump records and upserts them into a copy of the target.

    For each key, the first valid record from the latest dump is kept. Invalid records are written
    to ``quarantine``. The result contains the target rows plus the ``dump_id`` each came from,
    which is null for unchanged rows.
    """

    def __init__(self, target: DataFrame, keys: Sequence[str], output: str) -> None:
        super().__init__(target.sparkSession, output)
        self._schema = target.schema
        self._keys = keys
        version = expr("struct(dump_id, ~record_no AS earliness)")
        self._table = UpsertTable(self.spark, f"{output}/merges", keys, version)
        self._table.seed(target)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_records(stream_df, self._schema, self._keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("status") == LOADED
        valid_df = batch_df.filter(is_valid).select(
            *self._schema.names, "dump_id", "record_no"
        )
        invalid_df = batch_df.filter(~is_valid).select(
            "dump_id", "record_no", "status", "record"
        )
        with cached(batch_df):
            run_concurrently(
                self.spark,
                lambda: self._table.merge(valid_df, batch_id),
                lambda: write_table(
                    invalid_df, f"{self.output}/quarantine", f"batch={batch_id}"
                ),
            )

    def result(self) -> DataFrame:
        return self._table.read().select(*self._schema.names, "dump_id")
