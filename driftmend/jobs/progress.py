"""Compare tables with progress reporting, and rerun mismatched rounds from the log.

The source is split into rounds, which are grouped into a few batches. Each batch is compared
separately, with its bounds pushed down to both scans, and published immediately. Its *progress
lines* record each round's boundaries in a format that can be passed to a new comparison.
"""

import math
from collections.abc import Callable
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, expr, lit, regexp_extract
from pyspark.sql.types import DataType

from driftmend.errors import OptionError, VerificationError
from driftmend.frames import find_min_row, create_literal_df, union_by_name, sum_columns
from driftmend.functions.boundaries import LOGGED_BOUNDARY, parse_boundary_values
from driftmend.functions.literals import (
    key_texts,
    key_value,
    format_shell_key,
    parse_key_columns,
)
from driftmend.functions.text import value_text
from driftmend.operators.checksums import compare_round_checksums
from driftmend.operators.diff import hashed_rows, key_comparison_aggregates
from driftmend.operators.reports import progress_line
from driftmend.plans.intervals import AFTER, AMONG, BEFORE, EDGE
from driftmend.plans.ordering import RANGE, rank_rows, add_running_totals
from driftmend.plans.rounds import split_source_into_rounds
from driftmend.sources.workspace import materialize, create_output_writer, write_table
from driftmend.spec import CompareSpec, TablePair

PROGRESS_DIR = "progress"

_PROGRESS_SCHEMA = """round_no bigint, lower_boundary string, upper_boundary string, rowcnt_src bigint,
    rowcnt_tgt bigint, is_match boolean, progress_line string, publication_no bigint"""
_MISMATCH_LINE = (
    rf"(?s)^\[false\] \[ *(\d+)\] -l ({LOGGED_BOUNDARY}) -u ({LOGGED_BOUNDARY}) "
    r"\[RowcntSrc: (\d+), RowcntTgt: (\d+)\]$"
)


def compare_with_progress(
    pair: TablePair,
    spec: CompareSpec,
    output: str,
    publications: int = 4,
    on_publication: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Compare in up to ``publications`` batches and return the final ``read_progress`` result.

    Rounds are written to ``progress``, which is cleared first. ``on_publication`` is called with
    each batch's rounds as soon as they are visible to readers. Each batch rescans the tables
    unless their files are sorted by key. The target may contain duplicate keys.
    """
    if publications < 1:
        raise OptionError("there must be at least one publication")
    spec.check(pair)
    spark = pair.source.sparkSession

    def publish(df: DataFrame, overwrite_mode: str) -> None:
        writer = create_output_writer(df, output, PROGRESS_DIR).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy("publication_no").save(format="parquet")

    publish(create_literal_df(spark, [], _PROGRESS_SCHEMA), "static")
    rounds = split_source_into_rounds(pair.source, spec)
    batch_size = max(1, math.ceil(rounds.last_round / publications))
    is_batch_end = col("_passed").isin(
        list(range(batch_size, rounds.last_round, batch_size))
    )
    boundary_rows = rounds.rows.filter(
        is_batch_end & (col("_reached") > col("_passed"))
    )
    split_points = boundary_rows.select(
        "_passed", key_texts(boundary_rows.schema, spec.working_key)
    ).distinct()
    bounds = [
        spec.lower,
        *(key for _, key in sorted(split_points.collect())),
        spec.upper,
    ]
    for batch_idx, (lower, upper) in enumerate(pairwise(bounds)):
        compared = compare_round_checksums(
            pair, replace(spec, lower=lower, upper=upper)
        )
        publish(
            _format_progress_rows(compared, batch_idx * batch_size, batch_idx + 1),
            "dynamic",
        )
        if on_publication:
            on_publication(
                read_progress(spark, output).filter(
                    col("publication_no") == batch_idx + 1
                )
            )
    return read_progress(spark, output)


def read_progress(spark: SparkSession, output: str) -> DataFrame:
    """Read the rounds published so far, each with its ``progress_line``."""
    return spark.read.schema(_PROGRESS_SCHEMA).parquet(f"{output}/{PROGRESS_DIR}")


def _format_progress_rows(
    compared: DataFrame, round_offset: int, publication_no: int
) -> DataFrame:
    key_type = compared.schema["lower"].dataType

    def format_bound(
        bound: str, formatter: Callable[[Column, DataType], Column]
    ) -> Column:
        return array(
            *(formatter(col(bound)[field.name], field.dataType) for field in key_type)
        )

    bounds = ("lower", "upper")
    return compared.withColumn("round_no", col("round_no") + round_offset).select(
        "round_no",
        *(
            array_join(format_bound(bound, value_text), ",").alias(f"{bound}_boundary")
            for bound in bounds
        ),
        "rowcnt_src",
        "rowcnt_tgt",
        "is_match",
        progress_line(
            "round_no",
            *(format_shell_key(format_bound(bound, key_value)) for bound in bounds),
        ),
        lit(publication_no).cast("bigint").alias("publication_no"),
    )


def rerun_from_log(
    log: DataFrame, pair: TablePair, spec: CompareSpec, output: str
) -> DataFrame:
    """Rerun the mismatched rounds in ``log``, a single column of progress lines from one run.

    Writes and returns ``differences``: ``round_no``, its logged boundaries, the key and ``op``.
    A differing key on a shared boundary appears in both rounds. Raises ``VerificationError`` if a
    round's row counts no longer match the log, which means the source or target has changed.
    """
    logged_rounds = materialize(_parse_mismatched_rounds(log).distinct())
    logged_rounds = materialize(
        rank_rows(logged_rounds, ["round_no"], "_place").rows.drop(RANGE)
    )
    round_keys = materialize(_assign_keys_to_rounds(logged_rounds, pair, spec))

    counts = round_keys.groupBy("_place").agg(
        *sum_columns("source_rows", "target_rows")
    )
    changed_rounds = logged_rounds.join(counts, "_place", "left").filter(
        "NOT (rowcnt_src <=> source_rows AND rowcnt_tgt <=> target_rows)"
    )
    if example := find_min_row(changed_rounds.drop("_place")):
        raise VerificationError(
            f"a round has other rows than were logged: {example.asDict()}"
        )
    differences = round_keys.filter("op IS NOT NULL").join(logged_rounds, "_place")
    columns = ["round_no", "lower_boundary", "upper_boundary", *spec.keys, "op"]
    return write_table(differences.select(*columns), output, "differences")


def _parse_mismatched_rounds(log: DataFrame) -> DataFrame:
    """Parse mismatch lines. Malformed ones yield nulls and so fail the row count check."""
    field_names = [
        "round_no",
        "lower_boundary",
        "upper_boundary",
        "rowcnt_src",
        "rowcnt_tgt",
    ]
    fields = [
        regexp_extract("line", _MISMATCH_LINE, group)
        .try_cast("string" if name.endswith("boundary") else "bigint")
        .alias(name)
        for group, name in enumerate(field_names, start=1)
    ]
    return log.toDF("line").filter(col("line").startswith("[false]")).select(*fields)


def _assign_keys_to_rounds(
    logged_rounds: DataFrame, pair: TablePair, spec: CompareSpec
) -> DataFrame:
    """Return each compared key once per round containing it, with the round's rank as ``_place``.

    Boundary markers are sorted together with the data rows. Rounds end in the order they start, so
    running counts of start and end markers identify a row's rounds without a range join.
    """

    def build_markers(
        boundary_column: str, edge: int, counter_column: str
    ) -> DataFrame:
        key = parse_key_columns(
            parse_boundary_values(col(boundary_column)),
            pair.source.schema,
            spec.working_key,
        )
        return logged_rounds.select(
            *key, lit(edge).alias(EDGE), lit(1).alias(counter_column)
        )

    combined = union_by_name(
        hashed_rows(pair, spec).withColumn(EDGE, lit(AMONG)),
        build_markers("lower_boundary", BEFORE, "_opens"),
        build_markers("upper_boundary", AFTER, "_closes"),
    )
    running_totals = add_running_totals(
        combined,
        [*spec.working_key, EDGE, *spec.tie_breakers],
        {"_opened": "_opens", "_closed": "_closes"},
        merge=[*key_comparison_aggregates(spec), *sum_columns("_opens", "_closes")],
    )
    round_ranks = expr("explode(sequence(_closed + 1, _opened)) AS _place")
    rows_in_range = running_totals.rows.filter(
        f"{EDGE} = {AMONG} AND _opened > _closed"
    )
    return rows_in_range.select(
        *spec.keys, "op", "source_rows", "target_rows", round_ranks
    )
