"""Generate SQL repair scripts from row-level reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from driftmend.operators.scripts import build_script_batches
from driftmend.sources.reports import ROWLEVEL, parse_for_reuse, quarantine_unreadable
from driftmend.sources.workspace import run_concurrently, create_output_writer
from driftmend.spec import OPS, normalize_ops


def write_scripts(
    lines: DataFrame, definitions: DataFrame, output: str, ops: Iterable[str] = OPS
) -> DataFrame:
    """Write each run's SQL to ``scripts/run_id=<n>`` and return ``build_script_batches``'s result.

    Sorted by name, a run's files contain its deletes, then its inserts, then its updates.
    Malformed lines go to ``quarantine``.
    """
    ops, lines = normalize_ops(ops), parse_for_reuse(lines, ROWLEVEL)
    batches, _ = run_concurrently(
        lines.sparkSession,
        lambda: build_script_batches(lines, definitions, ops),
        lambda: quarantine_unreadable(lines, output),
    )
    sorted_batches = batches.orderBy("run_id", "op_order", "table_name", "batch_no")
    writer = create_output_writer(
        sorted_batches.select("run_id", "sql_text"), output, "scripts"
    )
    writer.partitionBy("run_id").save(format="text")
    return batches
