"""Chunked comparison of two keyed tables, in a single run or in resumable batches."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from driftmend.errors import OptionError, VerificationError
from driftmend.functions.keys import key_between
from driftmend.functions.literals import key_texts, parse_key_columns
from driftmend.operators.chunk_compare import ChunkComparison, compare_chunks
from driftmend.plans.rounds import split_source_into_rounds
from driftmend.sources.reports import (
    CHUNK,
    ROWLEVEL,
    parse_chunk_records,
    explode_listed_keys,
    read_report_by_chunk,
    write_reports,
)
from driftmend.sources.workspace import (
    exists,
    read_output_metadata,
    write_output_metadata,
)
from driftmend.spec import CompareSpec, TablePair

# Metadata file recording the tables and options that produced a directory's reports.
OPTIONS_FILE = "options.json"


def compare_tables(
    pair: TablePair,
    spec: CompareSpec,
    output: str,
    max_rounds: int | None = None,
    timed: bool = False,
) -> ChunkComparison:
    """Compare chunk by chunk and write the ``chunk`` and ``rowlevel`` reports to ``output``.

    Existing reports are overwritten. Keys must be unique on both sides; if the target may contain
    duplicates, use ``report_differences``. With ``max_rounds``, the job stops after that many
    rounds of ``chunk_size`` source rows and can be continued with ``resume_comparison``. With
    ``timed``, the reports include each side's hashing start time and duration per chunk.
    """
    spark = pair.source.sparkSession
    comparison = _compare_next_chunks(pair, spec, max_rounds, timed, chunks_done=0)
    # Clear the stored options first so that partially overwritten reports cannot be resumed.
    write_output_metadata(spark, output, OPTIONS_FILE, "")
    write_reports(*comparison, pair, spec, output)
    write_output_metadata(spark, output, OPTIONS_FILE, spec.describe(pair))
    return comparison


def resume_comparison(
    pair: TablePair,
    spec: CompareSpec,
    output: str,
    max_rounds: int | None = None,
    timed: bool = False,
) -> ChunkComparison | None:
    """Resume from the last boundary in ``output``'s chunk report, or return ``None`` if complete.

    The boundary is pushed down as a filter, so completed chunks are not read or reported again.
    Rejects a report that has gaps or was produced with different tables or options.
    """
    spark = pair.source.sparkSession
    if not exists(spark, f"{output}/{CHUNK}"):
        return compare_tables(pair, spec, output, max_rounds, timed)
    if (options := read_output_metadata(spark, output, OPTIONS_FILE)) != spec.describe(
        pair
    ):
        raise OptionError(
            f"the reports in {output} are of other tables or options: {options}"
        )
    progress = _read_reported_progress(spark, output)
    if progress.boundary:
        is_processed = key_between(
            pair.source.schema, spec.working_key, upper=progress.boundary
        )
        if spec.restrict(pair.source).filter(~is_processed).isEmpty():
            return None
        spec = replace(spec, lower=progress.boundary)
    elif progress.chunks:
        # Only an empty source produces a chunk with no boundary, and that chunk covers all keys.
        return None
    comparison = _compare_next_chunks(pair, spec, max_rounds, timed, progress.chunks)
    write_reports(*comparison, pair, spec, output, progress.attempt + 1)
    return comparison


def _read_reported_progress(spark: SparkSession, output: str) -> Row:
    """Return the number of reported ``chunks``, last ``attempt`` and last upper ``boundary``."""
    progress = (
        parse_chunk_records(read_report_by_chunk(spark, f"{output}/{CHUNK}", CHUNK))
        .selectExpr(
            "count(*) AS chunks",
            "zeroifnull(max(chunk_idx)) AS last_chunk",
            "coalesce(max(attempt), 1) AS attempt",
            "max_by(array_compact(CAST(upper AS array<string>)), chunk_idx) AS boundary",
        )
        .first()
    )
    if progress.chunks != progress.last_chunk:
        raise VerificationError(
            f"the chunk report holds {progress.chunks} lines for {progress.last_chunk} chunks; "
            "compare afresh"
        )
    return progress


def reported_differences(pair: TablePair, spec: CompareSpec, output: str) -> DataFrame:
    """Read the differing keys from the row-level report, deduplicated and cast to source types.

    Returns the key, ``op``, ``row_hash``, and the first ``chunk_idx`` and ``attempt`` listing it.
    """
    entries = explode_listed_keys(
        read_report_by_chunk(pair.source.sparkSession, f"{output}/{ROWLEVEL}", ROWLEVEL)
    )
    return entries.groupBy(
        *parse_key_columns(col("key"), pair.source.schema, spec.keys), "op"
    ).agg(
        *(
            F.min(column).alias(column)
            for column in ("row_hash", "chunk_idx", "attempt")
        )
    )


def _compare_next_chunks(
    pair: TablePair,
    spec: CompareSpec,
    max_rounds: int | None,
    timed: bool,
    chunks_done: int,
) -> ChunkComparison:
    spec.check(pair)
    if max_rounds is not None:
        pair = _limit_to_first_rounds(pair, spec, max_rounds)
    return ChunkComparison._make(
        df.withColumn("chunk_idx", col("chunk_idx") + chunks_done)
        for df in compare_chunks(pair, spec, timed)
    )


def _limit_to_first_rounds(
    pair: TablePair, spec: CompareSpec, max_rounds: int
) -> TablePair:
    """Filter out rows on both sides that fall after the source's first ``max_rounds`` rounds."""
    if max_rounds < 1:
        return pair.map(lambda df: df.limit(0))
    rounds = split_source_into_rounds(pair.source, spec)
    if max_rounds >= rounds.last_round:
        return pair
    boundary = rounds.rows_at_end_of(max_rounds)
    [(upper_bound,)] = (
        boundary.select(key_texts(boundary.schema, spec.working_key))
        .distinct()
        .collect()
    )
    return pair.map(replace(spec, upper=upper_bound).restrict)
