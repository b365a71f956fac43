"""Analysis of archived reports: consolidated keys, run summaries, audits and rerun ranges.

All functions take report lines as described in ``driftmend.sources.reports``. Duplicate lines
count once and malformed lines are skipped. Lines are parsed first so that only the required
fields are shuffled. Nothing is partitioned by run alone, since run sizes can be heavily skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    count_distinct,
    expr,
    format_string,
    lit,
    max_by,
    min_by,
    struct,
)

from driftmend.frames import latest, union_with_label
from driftmend.functions.literals import format_plain_key, format_shell_key
from driftmend.plans.ordering import rank_rows
from driftmend.sources.reports import (
    CHUNK,
    DIFF_LISTS,
    ROWLEVEL,
    parse_chunk_records,
    explode_listed_keys,
    with_parsed_record,
)
from driftmend.sources.workspace import materialize
from driftmend.spec import OPS

KEY_SEPARATOR = "|"


def deduplicate_chunks(lines: DataFrame, *fields: Column | str) -> DataFrame:
    """Select distinct ``run_id``, ``line_no`` and ``fields`` from ``parse_chunk_records``."""
    return parse_chunk_records(lines).select("run_id", "line_no", *fields).distinct()


def get_integer_key_chunks(
    lines: DataFrame, table_name: str, *fields: Column | str
) -> DataFrame:
    """Return an integer-keyed table's deduplicated chunks with ``lower`` and ``upper`` bounds."""
    bounds = [
        expr(f"try_cast(get({bound}, 0) AS bigint) AS {bound}")
        for bound in ("lower", "upper")
    ]
    chunks = deduplicate_chunks(lines, "table_name", *bounds, *fields)
    return chunks.filter(col("table_name") == table_name).drop("table_name")


def get_listed_key_texts(lines: DataFrame) -> DataFrame:
    """Return ``explode_listed_keys`` plus ``key_text``, a schema-independent key identifier."""
    return explode_listed_keys(lines).withColumn(
        "key_text", format_plain_key(col("key"), KEY_SEPARATOR)
    )


def listing_precedence() -> Column:
    """Return a sort key that prioritizes the latest run, then the alphabetically first op."""
    op_rank = -array_position(lit(sorted(OPS)), col("op"))
    return struct("run_id", op_rank.alias("op_rank"))


def get_latest_listings(listings: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``run_id`` and ``op`` of the highest-precedence listing for each key."""
    return latest(listings.select(*keys, "run_id", "op"), keys, listing_precedence())


def consolidate_listed_keys(lines: DataFrame) -> DataFrame:
    """Deduplicate keys per run, table and op. A key on a chunk boundary has two ``listings``."""
    group_columns = ["run_id", "table_name", "op", "key_text"]
    return (
        get_listed_key_texts(lines)
        .select(*group_columns, "line_no", "position", "chunk_idx")
        .distinct()
        .groupBy(*group_columns)
        .agg(count("*").alias("listings"), F.min("chunk_idx").alias("first_chunk"))
    )


def find_recurring_keys(lines: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find keys listed in at least ``min_runs`` runs, a sign of a faulty writer or failing sync."""
    ops = [expr(f"IF(bool_or(op = '{op}'), '{op}', NULL)") for op in sorted(OPS)]
    return (
        get_listed_key_texts(lines)
        .groupBy("table_name", "key_text")
        .agg(
            count_distinct("run_id").alias("runs"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
            array_compact(array(*ops)).alias("ops"),
        )
        .filter(col("runs") >= min_runs)
    )


def summarize_runs(lines: DataFrame) -> DataFrame:
    """Return totals per run and table, with the ``resume_boundary`` for an interrupted run."""
    return (
        deduplicate_chunks(
            lines,
            "table_name",
            "is_match",
            "rowcnt_src",
            "rowcnt_tgt",
            "elapsed_ms_src",
            "elapsed_ms_tgt",
            "compared_at",
            format_plain_key(col("upper"), ",").alias("upper"),
        )
        .groupBy("run_id", "table_name")
        .agg(
            count("*").alias("chunks"),
            expr("count_if(NOT is_match) AS mismatches"),
            F.sum("rowcnt_src").alias("rows_src"),
            F.sum("rowcnt_tgt").alias("rows_tgt"),
            F.sum("elapsed_ms_src").alias("elapsed_ms_src"),
            F.sum("elapsed_ms_tgt").alias("elapsed_ms_tgt"),
            F.min("compared_at").alias("started_at"),
            F.max("compared_at").alias("last_at"),
            max_by("upper", "line_no").alias("resume_boundary"),
        )
    )


def progress_line(index_column: str, lower: Column, upper: Column) -> Column:
    """Format a log line from ``is_match``, both row counts and ``format_shell_key`` bounds."""
    template = "[%-5s] [%5d] -l %s -u %s [RowcntSrc: %d, RowcntTgt: %d]"
    text = format_string(
        template, "is_match", index_column, lower, upper, "rowcnt_src", "rowcnt_tgt"
    )
    return text.alias("progress_line")


def build_progress_lines(lines: DataFrame) -> DataFrame:
    """Format each chunk as a log line whose ``-l`` and ``-u`` can be pasted into a new run."""
    lower = format_shell_key(col("lower"))
    upper = format_shell_key(col("upper"))
    return deduplicate_chunks(lines, progress_line("chunk_idx", lower, upper))


def build_rerun_ranges(lines: DataFrame) -> DataFrame:
    """Merge each run's consecutive mismatched chunks into key ranges to compare again.

    Uses gaps and islands: line number minus rank is constant across consecutive mismatched lines.
    """
    boundaries = [
        format_plain_key(col(bound), ",").alias(bound) for bound in ("lower", "upper")
    ]
    chunks = deduplicate_chunks(lines, "is_match", "rowcnt_src", *boundaries)
    return (
        rank_rows(
            materialize(chunks.filter("NOT is_match")), ["run_id", "line_no"], "rank"
        )
        .rows.groupBy("run_id", expr("line_no - rank AS stretch"))
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            min_by("lower", "line_no").alias("lower_boundary"),
            max_by("upper", "line_no").alias("upper_boundary"),
            F.sum("rowcnt_src").alias("rows_src"),
        )
        .drop("stretch")
    )


def audit_reports(lines: DataFrame) -> DataFrame:
    """Return one row per line and ``finding`` that makes a report unsafe to sync from.

    'unreadable', 'repeated' and 'gap' (the previous line is missing) are delivery problems.
    'no_rowlevel' and 'no_chunk' mark lines with no match in the run's other report, and
    'empty_diff' marks a row-level line that lists no keys.
    """
    line_key = ["run_id", "report", "line_no"]
    key_count_sql = " + ".join(
        f"zeroifnull(array_size(record.diff.{op}))" for op in DIFF_LISTS
    )
    line_stats = materialize(
        with_parsed_record(lines)
        .groupBy(*line_key)
        .agg(
            expr("count(*) AS deliveries"),
            expr("count(record) > 0 AS readable"),
            expr("min(record.match) AS is_match"),
            expr("min(record.chunkidx) AS chunk_idx"),
            expr(f"min({key_count_sql}) AS listed"),
        )
    )
    chunk_lines = line_stats.filter(f"readable AND report = '{CHUNK}'")
    row_lines = line_stats.filter(f"readable AND report = '{ROWLEVEL}'")
    join_keys = ["run_id", "chunk_idx"]
    subsequent_lines = line_stats.filter("line_no > 1").withColumn(
        "previous", col("line_no") - 1
    )
    previous_lines = line_stats.selectExpr("run_id", "report", "line_no AS previous")
    findings = {
        "unreadable": line_stats.filter("NOT readable"),
        "repeated": line_stats.filter("deliveries > 1"),
        "gap": subsequent_lines.join(
            previous_lines, previous_lines.columns, "left_anti"
        ),
        "no_rowlevel": chunk_lines.filter("NOT is_match").join(
            row_lines, join_keys, "left_anti"
        ),
        "no_chunk": row_lines.join(chunk_lines, join_keys, "left_anti"),
        "empty_diff": row_lines.filter("listed = 0"),
    }
    lines_by_finding = {name: df.select(*line_key) for name, df in findings.items()}
    return union_with_label("finding", lines_by_finding).select(*line_key, "finding")
