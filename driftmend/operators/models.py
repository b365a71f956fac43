"""Models fitted on historical reports to predict comparison runtime and mismatch risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from driftmend.frames import union_by_name
from driftmend.operators.reports import deduplicate_chunks, get_integer_key_chunks
from driftmend.plans.intervals import add_cumulative_totals_at_bounds
from driftmend.sources.workspace import materialize

# Weight of the table-wide mismatch rate in each range's estimate, as a pseudo-count of chunks.
PRIOR_WEIGHT = 0.5


def fit_chunk_times(lines: DataFrame, chunk_size: int) -> DataFrame:
    """Fit a linear regression of chunk runtime (ms) on row count for each table and side.

    The intercept is the fixed cost per chunk and the slope is the cost per row. Both, along with
    the prediction ``ms_at_<chunk_size>``, are null if all chunks have the same row count.
    """
    stack_sql = (
        "stack(2, 'src', rowcnt_src, elapsed_ms_src, 'tgt', rowcnt_tgt, elapsed_ms_tgt)"
    )
    fields = [
        "table_name",
        "rowcnt_src",
        "rowcnt_tgt",
        "elapsed_ms_src",
        "elapsed_ms_tgt",
    ]
    return (
        deduplicate_chunks(lines, *fields)
        .selectExpr("table_name", f"{stack_sql} AS (side, size, ms)")
        .groupBy("table_name", "side")
        .agg(
            expr("count(*) AS chunks"),
            expr(
                "IF(min(size) < max(size), regr_intercept(ms, size), NULL) AS ms_per_chunk"
            ),
            expr("IF(min(size) < max(size), regr_slope(ms, size), NULL) AS ms_per_row"),
        )
        .withColumn(
            f"ms_at_{chunk_size}", expr(f"ms_per_chunk + {chunk_size} * ms_per_row")
        )
    )


def score_ranges(history: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add a mismatch ``risk`` score between 0 and 1 to each key range.

    ``history`` holds historical chunks: ``lower``, ``upper``, ``rowcnt_src`` and ``mismatched``.
    The mismatch rate of the chunks overlapping a range is smoothed towards the table-wide rate.
    More rows make a mismatch more likely, so the rate is then compounded by the ratio of the
    range's size to the average size of those chunks.

    Overlapping chunks are those that start at or before the range's end, minus those that end
    before its start. Both are computed from cumulative totals, however many chunks overlap.
    """
    history = history.filter("lower <= upper")
    measures = {"chunks": "1", "mismatches": "int(mismatched)", "rows": "rowcnt_src"}

    def build_events(bound: str, suffix: str) -> DataFrame:
        weights = [
            f"{value} AS {measure}_{suffix}" for measure, value in measures.items()
        ]
        return history.selectExpr(f"{bound} AS position", *weights)

    events = union_by_name(
        build_events("lower", "begun"), build_events("upper", "ended")
    )
    overlap_totals = {
        m: expr(f"greatest({m}_begun_through - {m}_ended_below, 0)") for m in measures
    }
    prior = history.agg(expr("(count_if(mismatched) + 1) / (count(*) + 2)")).scalar()
    rate = (col("mismatches") + prior * PRIOR_WEIGHT) / (col("chunks") + PRIOR_WEIGHT)
    size_ratio = expr("IF(rows > 0, greatest(rowcnt_src, 1) / (rows / chunks), 1)")
    return (
        add_cumulative_totals_at_bounds(events, ranges, "position", events.columns[1:])
        .withColumns(overlap_totals)
        .select(*ranges.columns, (1 - F.pow(1 - rate, size_ratio)).alias("risk"))
    )


def backtest_risk(lines: DataFrame, table_name: str, cutoff: Column) -> DataFrame:
    """Score an integer-keyed table's chunks from ``cutoff`` on, using earlier chunks as history."""
    mismatched = expr("NOT is_match AS mismatched")
    is_history = (col("compared_at") < cutoff).alias("is_history")
    chunks = materialize(
        get_integer_key_chunks(lines, table_name, "rowcnt_src", mismatched, is_history)
    )
    holdout = chunks.filter("is_history IS NOT TRUE").drop("is_history")
    return score_ranges(chunks.filter("is_history"), holdout)
