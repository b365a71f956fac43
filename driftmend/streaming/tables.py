"""Merge-on-read Parquet tables whose write cost scales with batch size, not table size.

Parquet files cannot be updated in place, and a batch's keys are spread across the table, so
copy-on-write would rewrite every file. Instead, each batch is written separately and merged
with earlier batches at read time.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructField, StructType

from driftmend.errors import DriftmendError
from driftmend.frames import latest, union_by_name
from driftmend.joins.bloom import KeyPrefilter
from driftmend.operators.apply import apply_deletes
from driftmend.plans.ordering import RANGE, KeyRanges
from driftmend.sources.workspace import (
    list_child_names,
    exists,
    create_output_writer,
    read_output_metadata,
    touch,
    write_output_metadata,
    write_table,
)

COMPACTION_INTERVAL = 16


class CompactedLog:
    """An append-only log that is read by applying ``merge_fn`` to all appended rows.

    ``merge_fn`` must preserve the columns and return the same result regardless of how rows are
    batched. Every ``compact_every`` batches, the log is compacted into a snapshot, so readers scan
    only the latest snapshot and later batches. A part is visible once its commit marker exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self._spark = spark
        self._folder = table_dir
        self._fold = merge_fn
        self._compact_every = compact_every

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping the write if ``batch_id`` is already committed."""
        is_snapshot = (batch_id + 1) % self._compact_every == 0
        part_name = f"{batch_id:012d}-{'snapshot' if is_snapshot else 'batch'}"
        live_parts = self._live_parts()
        if part_name in live_parts:
            # Force evaluation: stateful operators commit state only when the batch is computed.
            rows.write.format("noop").mode("append").save()
            return
        if is_snapshot and live_parts:
            rows = union_by_name(rows, self._read_parts(live_parts))
        write_table(self._fold(rows), self._folder, part_name)
        touch(self._spark, f"{self._folder}/committed/{part_name}")

    def is_empty(self) -> bool:
        """Return True if no batch has been committed."""
        return not self._live_parts()

    def read(self) -> DataFrame:
        """Return the table as of the latest committed batch."""
        live_parts = self._live_parts()
        if not live_parts:
            raise DriftmendError(f"no batch has reached {self._folder} yet")
        df = self._read_parts(live_parts)
        return self._fold(df) if len(live_parts) > 1 else df

    def _live_parts(self) -> list[str]:
        parts = list_child_names(self._spark, f"{self._folder}/committed")
        snapshot_indices = [
            i for i, part in enumerate(parts) if part.endswith("snapshot")
        ]
        return parts[max(snapshot_indices, default=0) :]

    def _read_parts(self, parts: Sequence[str]) -> DataFrame:
        return self._spark.read.parquet(*(f"{self._folder}/{part}" for part in parts))


class UpsertTable:
    """A keyed table that keeps the upserted row with the highest ``version`` for each key.

    Deletes are upserted as tombstone rows, which the caller filters out on read. A tombstone keeps
    its version so that an older, late-arriving row cannot restore the deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        version: Column | str,
    ) -> None:
        self._folder = table_dir
        self._keys = keys
        self._base: DataFrame | None = None
        keep_latest = partial(latest, keys=keys, version=version)
        self._merged = CompactedLog(spark, f"{table_dir}/merged", keep_latest)

    def seed(self, rows: DataFrame) -> None:
        """Write the initial rows, unless a previous run already wrote them."""
        self._base = write_if_absent(rows, self._folder, "base")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert rows by key."""
        self._merged.append(rows, batch_id)

    def read(self) -> DataFrame:
        """Return the current rows. Columns found only in upserted rows are null in seed rows."""
        merged_df = self._merged.read()
        if self._base is None:
            return merged_df
        return union_by_name(
            apply_deletes(self._base, merged_df, self._keys), merged_df
        )


class KeyedSnapshot:
    """A static table, written once and partitioned by key range for per-batch partition pruning."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], output_dir: str, name: str
    ) -> None:
        spark = rows.sparkSession
        splits_file = f"{name}-splits.json"
        if not read_output_metadata(spark, output_dir, splits_file):
            ranges = KeyRanges.sample(rows, keys)
            partitioned_df = ranges.assign(rows).repartitionById(ranges.count, RANGE)
            sorted_df = partitioned_df.sortWithinPartitions(RANGE, *keys)
            create_output_writer(sorted_df, output_dir, name).partitionBy(RANGE).save(
                format="parquet"
            )
            write_output_metadata(
                spark, output_dir, splits_file, json.dumps(ranges.splits)
            )
        key_schema = StructType(
            [StructField(key, rows.schema[key].dataType) for key in keys]
        )
        self._ranges = KeyRanges(
            key_schema, json.loads(read_output_metadata(spark, output_dir, splits_file))
        )
        self._rows = spark.read.schema(self._ranges.assign(rows).schema).parquet(
            f"{output_dir}/{name}"
        )

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in the batch, possibly with some false positives."""
        keys = self._ranges.key_type.names
        range_ids = (
            self._ranges.assign(batch_df.select(*keys))
            .agg(collect_set(RANGE))
            .first()[0]
        )
        pruned_df = self._rows.filter(col(RANGE).isin(range_ids)).drop(RANGE)
        return KeyPrefilter(batch_df, keys).split(pruned_df).near


def write_if_absent(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write the table unless a previous run already committed it, then read it back."""
    spark = rows.sparkSession
    if not exists(spark, f"{output_dir}/committed/{name}"):
        write_table(rows, output_dir, name)
        touch(spark, f"{output_dir}/committed/{name}")
    return spark.read.schema(rows.schema).parquet(f"{output_dir}/{name}")
