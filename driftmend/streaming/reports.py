"""Streaming jobs that monitor comparison runs from their report lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr

from driftmend.frames import union_by_name, sum_columns
from driftmend.operators.reports import get_listed_key_texts, listing_precedence
from driftmend.sources.reports import (
    ROWLEVEL,
    parse_chunk_records,
    find_unreadable_lines,
)
from driftmend.sources.workspace import run_concurrently, write_table
from driftmend.streaming.job import StreamJob
from driftmend.streaming.tables import CompactedLog, UpsertTable

# Each run's line numbers are tracked in a bitmap of 64-bit words.
_BITMAP_WORD_INDEX = "shiftright(line_no - 1, 6)"
_BIT_MASK = "shiftleft(1L, int((line_no - 1) & 63))"


class ConsolidateReports(StreamJob):
    """Upserts the latest reported ``run_id`` and ``op`` per table and key into the ``keys`` table.

    Malformed lines are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        keys = ["table_name", "key_text"]
        self._table = UpsertTable(spark, f"{output}/keys", keys, listing_precedence())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        listed_keys_df = get_listed_key_texts(batch_df).select(
            "table_name", "key_text", "run_id", "op"
        )
        malformed_df = find_unreadable_lines(batch_df, ROWLEVEL)
        run_concurrently(
            self.spark,
            lambda: self._table.merge(listed_keys_df, batch_id),
            lambda: write_table(
                malformed_df, f"{self.output}/quarantine", f"batch={batch_id}"
            ),
        )

    def result(self) -> DataFrame:
        return self._table.read()


class MismatchRates(StreamJob):
    """Counts chunks, mismatches and compared rows per table and comparison hour in ``hours``.

    Late lines must always be counted, so deduplication cannot use a watermark. Instead, each row
    aggregates up to 64 consecutive lines of a run and stores one bit per line to detect duplicates.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._counted = CompactedLog(spark, f"{output}/hours", _merge_counts)

    def transform(self, stream: DataFrame) -> DataFrame:
        # Avoid date_trunc, which converts the timestamp through the session time zone.
        hour_expr = "CAST(date(compared_at) AS timestamp_ntz) + make_dt_interval(0, hour(compared_at))"
        return parse_chunk_records(stream).selectExpr(
            "run_id",
            f"{_BITMAP_WORD_INDEX} AS word",
            "table_name",
            f"{hour_expr} AS hour_start",
            f"{_BIT_MASK} AS seen",
            "IF(is_match, 0L, 1L) AS mismatches",
            "rowcnt_src AS rows_src",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df.distinct()
        if not self._counted.is_empty():
            bitmap_df = (
                self._counted.read()
                .select("run_id", "word", "seen")
                .toDF("run", "at", "bits")
            )
            is_duplicate = expr("run_id = run AND word = at AND seen & bits <> 0")
            lines_df = lines_df.join(bitmap_df, is_duplicate, "left_anti")
        self._counted.append(lines_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self._counted.read()
            .groupBy("table_name", "hour_start")
            .agg(
                expr("sum(bit_count(seen)) AS chunks"),
                *sum_columns("mismatches", "rows_src"),
            )
            .withColumn("mismatch_rate", col("mismatches") / col("chunks"))
        )


def _merge_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("run_id", "word", "table_name", "hour_start").agg(
        bit_or("seen").alias("seen"), *sum_columns("mismatches", "rows_src")
    )


class RunProgress(StreamJob):
    """Writes the completeness of each run's chunk report to ``progress`` after every batch.

    Lines are tracked in a bitmap with 64 bits per row. Setting a bit is idempotent, so duplicates
    need no extra state, and a long run is stored as many small rows instead of one unbounded set.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._lines = CompactedLog(spark, f"{output}/lines", _merge_bitmap_words)

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_chunk_records(stream).selectExpr(
            "run_id",
            f"{_BITMAP_WORD_INDEX} AS word",
            f"{_BIT_MASK} AS seen",
            f"IF(is_match, 0, {_BIT_MASK}) AS mismatched",
            "line_no AS highest_line",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._lines.append(batch_df, batch_id)
        write_table(_compute_progress(self._lines.read()), self.output, "progress")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/progress")


def _merge_bitmap_words(words: DataFrame) -> DataFrame:
    return words.groupBy("run_id", "word").agg(
        bit_or("seen").alias("seen"),
        bit_or("mismatched").alias("mismatched"),
        F.max("highest_line").alias("highest_line"),
    )


def _compute_progress(words: DataFrame) -> DataFrame:
    """Aggregate bitmap words into progress metrics for each run.

    A run is complete up to its first unset bit, which may be in a word that has no stored row.
    """
    candidates_df = words.selectExpr(
        "run_id", "explode(array(0, word + 1)) AS word", "0L AS seen"
    )
    # Adding 1 clears exactly the trailing ones, and overflows only when there are 63 of them.
    first_gap_expr = (
        "try_multiply(word, 64) + coalesce(bit_count(seen & ~try_add(seen, 1)), 63)"
    )
    return (
        _merge_bitmap_words(union_by_name(words, candidates_df))
        .groupBy("run_id")
        .agg(
            expr("sum(bit_count(seen)) AS chunks_seen"),
            expr("sum(bit_count(mismatched)) AS mismatches"),
            expr("max(highest_line) AS highest_line"),
            expr(
                f"min(IF(word >= 0 AND seen <> -1, {first_gap_expr}, NULL)) AS complete_through"
            ),
        )
    )
