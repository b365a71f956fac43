"""Compare tables at two sites with no direct connectivity by exchanging files.

1. ``write_summary`` (source site) writes each chunk's first key, row count and checksum.
2. ``write_reply`` (target site) lists the mismatched chunks with their target keys and digests.
3. ``resolve_reply`` (source site) derives the differing keys from the reply.

The steps share only a directory, which is transferred between the sites. Non-key values never leave
either site. Keys must be unique on both sides, and all steps must use the same spec.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, struct, zeroifnull

from driftmend.errors import OptionError, SchemaError
from driftmend.frames import union_by_name, total
from driftmend.functions.hashes import fingerprint
from driftmend.operators.diff import union_sides, diff_op_aggregate
from driftmend.plans.chunks import gap_free_chunk_index
from driftmend.plans.intervals import AMONG, BEFORE, EDGE
from driftmend.plans.ordering import rank_rows, add_running_totals
from driftmend.sources.workspace import (
    materialize,
    read_output_metadata,
    write_output_metadata,
    write_table,
)
from driftmend.spec import CompareSpec, TablePair

SUMMARY = "summary"
MISMATCHING_CHUNKS = "mismatching_chunks"
REPLY = "reply"

# Metadata file recording the options and the compared columns with their types.
_OPTIONS_FILE = "terms.json"
_DIGEST_COLUMNS = ["print_a", "print_b"]


def write_summary(source: DataFrame, spec: CompareSpec, folder: str) -> DataFrame:
    """Write ``summary`` with the ``start`` key, ``row_count`` and checksum per ``chunk_idx``."""
    pair = TablePair(source, source)
    spec.check(pair)
    column_types = {
        column: dict(source.dtypes)[column] for column in spec.compared_columns(pair)
    }
    write_output_metadata(
        source.sparkSession,
        folder,
        _OPTIONS_FILE,
        json.dumps([spec.describe(pair), column_types]),
    )
    ranked = rank_rows(
        _compute_row_digests(source, spec, folder), spec.key_order, "_rank"
    ).rows
    summary = ranked.groupBy(
        gap_free_chunk_index("_rank", spec.chunk_size).alias("chunk_idx")
    ).agg(
        F.min(struct(*spec.key_order)).alias("start"),
        count("*").alias("row_count"),
        *_build_xor_aggregates(),
    )
    return write_table(summary, folder, SUMMARY)


def write_reply(target: DataFrame, spec: CompareSpec, folder: str) -> DataFrame:
    """Write ``mismatching_chunks``, and ``reply`` with those chunks' target keys and digests."""
    digests = materialize(_assign_chunks(target, spec, folder))
    source_summary = _read_parquet(target, folder, SUMMARY).withColumn(
        "row_count", -col("row_count")
    )
    target_rows = digests.select(
        "chunk_idx", *_DIGEST_COLUMNS, lit(1).alias("row_count")
    )
    mismatched_chunks = (
        union_by_name(target_rows, source_summary.select(*target_rows.columns))
        .groupBy("chunk_idx")
        .agg(total("row_count").alias("surplus"), *_build_xor_aggregates())
        .filter("surplus <> 0 OR print_a <> 0 OR print_b <> 0")
    )
    mismatched_chunks = write_table(
        mismatched_chunks.select("chunk_idx"), folder, MISMATCHING_CHUNKS
    )
    return write_table(
        digests.join(mismatched_chunks, "chunk_idx", "left_semi"), folder, REPLY
    )


def resolve_reply(source: DataFrame, spec: CompareSpec, folder: str) -> DataFrame:
    """Write ``differences``: key, ``op``, ``chunk_idx``, and the chunk's ``reply_rows``."""
    reply = _read_parquet(source, folder, REPLY)
    mismatched_chunks = _read_parquet(source, folder, MISMATCHING_CHUNKS)
    source_digests = _assign_chunks(source, spec, folder).join(
        mismatched_chunks, "chunk_idx", "left_semi"
    )
    differences = (
        union_sides(source_digests, reply, reply.columns)
        .groupBy(*spec.keys, "chunk_idx")
        .agg(diff_op_aggregate("values"))
        .filter("op IS NOT NULL")
        .join(
            reply.groupBy("chunk_idx").agg(count("*").alias("_rows")),
            "chunk_idx",
            "left",
        )
        .select(*spec.keys, "op", "chunk_idx", zeroifnull("_rows").alias("reply_rows"))
    )
    return write_table(differences, folder, "differences")


def _read_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _build_xor_aggregates() -> list[Column]:
    return [bit_xor(column).alias(column) for column in _DIGEST_COLUMNS]


def _compute_row_digests(df: DataFrame, spec: CompareSpec, folder: str) -> DataFrame:
    """Return keys and row digests.

    Raises if the options or column types differ from the summary's, since no digest would match.
    """
    options, column_types = json.loads(
        read_output_metadata(df.sparkSession, folder, _OPTIONS_FILE) or "[null, null]"
    )
    if options != spec.describe(TablePair(df, df)):
        raise OptionError(f"{folder} holds no summary that was made with these options")
    if mismatched_columns := column_types.items() - set(df.dtypes):
        raise SchemaError(
            f"the summary needs the columns {dict(sorted(mismatched_columns))}"
        )
    digest = fingerprint(df.schema, list(dict.fromkeys([*spec.keys, *column_types])))
    return (
        spec.restrict(df).select(*spec.keys, *digest).toDF(*spec.keys, *_DIGEST_COLUMNS)
    )


def _assign_chunks(df: DataFrame, spec: CompareSpec, folder: str) -> DataFrame:
    """Return keys and digests with their ``chunk_idx``.

    Each row is assigned to the last chunk starting at or before its key, defaulting to chunk 1.
    """
    chunk_starts = _read_parquet(df, folder, SUMMARY).selectExpr(
        "start.*", f"{BEFORE} {EDGE}", "1 _starts"
    )
    combined = union_by_name(
        _compute_row_digests(df, spec, folder).withColumn(EDGE, lit(AMONG)),
        chunk_starts,
    )
    running_totals = add_running_totals(
        combined, [*spec.key_order, EDGE], {"_started": "_starts"}
    )
    chunk_idx = expr("greatest(_started, 1) AS chunk_idx")
    return running_totals.rows.filter(col(EDGE) == AMONG).select(
        chunk_idx, *spec.keys, *_DIGEST_COLUMNS
    )
