"""Streaming jobs that validate a target table against its source during a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, first, isnull, lit, struct, when

from driftmend.functions.hashes import fingerprint
from driftmend.functions.keys import key_is_not_null
from driftmend.joins.skew import skew_join
from driftmend.operators.checksums import (
    compare_group_checksums,
    compute_group_checksums,
)
from driftmend.operators.diff import union_sides, derive_sync_op
from driftmend.sources.workspace import write_table
from driftmend.streaming.job import StreamJob, cached
from driftmend.streaming.tables import CompactedLog, KeyedSnapshot, UpsertTable


class ValidateIncomingRows(StreamJob):
    """Flags incoming rows as 'null_key', 'unknown_key' or 'changed' in the ``flagged`` table.

    Source keys and fingerprints are computed once, and each batch reads only the key ranges it
    overlaps. Flagged rows include their key and the ``passthrough_columns``.
    """

    def __init__(
        self,
        source: DataFrame,
        keys: Sequence[str],
        output: str,
        passthrough_columns: Sequence[str] = (),
    ) -> None:
        super().__init__(source.sparkSession, output)
        self._keys = list(keys)
        self._carried = passthrough_columns
        value_columns = [column for column in source.columns if column not in keys]
        self._print = fingerprint(source.schema, value_columns)
        expected_df = source.select(*keys, *self._print).toDF(
            *keys, "expected_a", "expected_b"
        )
        self._expected = KeyedSnapshot(expected_df, keys, output, "fingerprints")

    def transform(self, stream: DataFrame) -> DataFrame:
        output_columns = [*self._keys, *self._carried]
        return stream.select(*output_columns, *self._print).toDF(
            *output_columns, "arrived_a", "arrived_b"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        verdict = (
            when(~key_is_not_null(self._keys), "null_key")
            .when(isnull("expected_a"), "unknown_key")
            .when(expr("arrived_a <> expected_a OR arrived_b <> expected_b"), "changed")
        )
        with cached(batch_df):
            expected_df = self._expected.near(batch_df)
            flagged_df = (
                skew_join(batch_df, expected_df, self._keys)
                .select(*self._keys, *self._carried, verdict.alias("verdict"))
                .filter("verdict IS NOT NULL")
            )
            write_table(flagged_df, f"{self.output}/flagged", f"batch={batch_id}")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/flagged").drop("batch")


class RangeChecksums(StreamJob):
    """Maintains a running row count and checksum per target group in the ``checksums`` table.

    The state holds one row per group. The result compares these with the source checksums.
    """

    def __init__(
        self, source: DataFrame, group_columns: Sequence[Column], output: str
    ) -> None:
        super().__init__(source.sparkSession, output)
        self._columns = source.columns
        self._groups = group_columns
        self._expected = compute_group_checksums(source, group_columns)
        group_names = self._expected.columns[: len(group_columns)]
        self._table = UpsertTable(
            self.spark, f"{output}/checksums", group_names, "batch_id"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return compute_group_checksums(stream.select(*self._columns), self._groups)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df.withColumn("batch_id", lit(batch_id)), batch_id)

    def result(self) -> DataFrame:
        return compare_group_checksums(
            self._expected, self._table.read().drop("batch_id")
        )


class StreamStreamDiff(StreamJob):
    """Diffs a source stream against a target stream by key, allowing arbitrarily late rows.

    Keys must be unique within each stream. A watermark would drop late matches, so rows are
    buffered in the ``unsettled`` table and removed once both sides are equal. The result contains
    the key, ``op``, and each side's non-key columns as the structs ``src`` and ``tgt``. Inserts
    and deletes are final only after both streams have ended.
    """

    def __init__(self, spark: SparkSession, keys: Sequence[str], output: str) -> None:
        super().__init__(spark, output)
        self._keys = keys
        self._unsettled = CompactedLog(spark, f"{output}/unsettled", self._settle)

    def transform(self, source: DataFrame, target: DataFrame) -> DataFrame:
        value_struct = struct(
            *(column for column in source.columns if column not in self._keys)
        )
        return union_sides(source, target, source.columns).select(
            *self._keys,
            when(col("source_rows") > 0, value_struct).alias("src"),
            when(col("target_rows") > 0, value_struct).alias("tgt"),
        )

    def _settle(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            first(side, ignorenulls=True).alias(side) for side in ("src", "tgt")
        ]
        return df.groupBy(*self._keys).agg(*agg_exprs).filter("NOT src <=> tgt")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._unsettled.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._unsettled.read().select(
            *self._keys, derive_sync_op("src", "tgt"), "src", "tgt"
        )
