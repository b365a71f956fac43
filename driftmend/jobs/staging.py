"""Staging tables for the source rows that a sync will insert or update in the target.

They are named ``<table>_diff_insert`` and ``<table>_diff_update`` and have the source's schema,
including the columns that a comparison ignored.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when
from pyspark.sql.types import StructType

from driftmend.errors import VerificationError
from driftmend.frames import union_with_label
from driftmend.functions.literals import parse_key_columns
from driftmend.joins.bloom import KeyPrefilter
from driftmend.operators.apply import stage_rows
from driftmend.operators.profile import require_key
from driftmend.sources.dumps import LOADED, parse_records, read_dump, write_dump
from driftmend.sources.reports import explode_listed_keys, quarantine_unreadable
from driftmend.sources.workspace import run_concurrently, materialize, write_table
from driftmend.spec import INSERT, UPDATE

STAGED_OPS = (INSERT, UPDATE)


def staging_name(table_name: str, op: str) -> str:
    """Return the staging table name for a table and operation."""
    return f"{table_name}_diff_{op}"


def write_staging(
    source: DataFrame,
    table_name: str,
    differences: DataFrame,
    keys: Sequence[str],
    output: str,
    ops: Sequence[str] = STAGED_OPS,
) -> dict[str, DataFrame]:
    """Overwrite the staging tables with the source rows whose keys are in ``differences``.

    ``differences`` must be unique on key and ``op``. All staging tables share one join with the
    source. Returns the tables by op.
    """
    staged_df = stage_rows(source, differences.filter(col("op").isin(list(ops))), keys)
    return _write_per_op(
        materialize(staged_df) if len(ops) > 1 else staged_df, table_name, output, ops
    )


def _write_per_op(
    staged_df: DataFrame, table_name: str, output: str, ops: Sequence[str]
) -> dict[str, DataFrame]:
    def write(op: str) -> DataFrame:
        op_df = staged_df.filter(col("op") == op).drop("op")
        return write_table(op_df, output, staging_name(table_name, op))

    return dict(
        zip(
            ops,
            run_concurrently(
                staged_df.sparkSession, *(partial(write, op) for op in ops)
            ),
        )
    )


def stage_differences(
    source: DataFrame,
    table_name: str,
    diff_df: DataFrame,
    keys: Sequence[str],
    output: str,
) -> dict[str, DataFrame]:
    """Write the keys in ``diff_df`` to ``differences``, so their size is known, and stage them."""
    differences = write_table(diff_df.select(*keys, "op"), output, "differences")
    candidates = KeyPrefilter(differences, keys, before_join=True).split(source).near
    return write_staging(candidates, table_name, differences, keys, output)


def parse_reported_keys(
    lines: DataFrame, table_name: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Return the typed key, ``run_id`` and ``op`` of each row-level report entry for a table."""
    entries = explode_listed_keys(lines).filter(col("table_name") == table_name)
    return entries.select(*parse_key_columns(col("key"), schema, keys), "run_id", "op")


def stage_from_reports(
    lines: DataFrame,
    source: DataFrame,
    table_name: str,
    keys: Sequence[str],
    output: str,
) -> dict[str, DataFrame]:
    """Stage the rows reported by any run, quarantine malformed lines and validate the keys."""
    reported_keys = (
        parse_reported_keys(lines, table_name, source.schema, keys)
        .drop("run_id")
        .distinct()
    )
    staging, _ = run_concurrently(
        source.sparkSession,
        lambda: stage_differences(source, table_name, reported_keys, keys, output),
        lambda: quarantine_unreadable(lines, output),
    )
    require_key(
        union_with_label("op", staging), ["op", *keys], f"the staging of {table_name}"
    )
    return staging


def transfer_staging(
    staging: Mapping[str, DataFrame], table_name: str, dump_folder: str, output: str
) -> dict[str, DataFrame]:
    """Dump staging tables as CSV and load them into ``output``, overwriting existing tables.

    Raises ``VerificationError`` if a table's loaded and dumped row counts differ.
    Rows are counted as they are written, so the check needs no extra scan.
    """
    spark = next(iter(staging.values())).sparkSession

    def transfer(op: str) -> DataFrame:
        name = staging_name(table_name, op)
        staged_df = staging[op]
        dump_metrics = Observation()
        load_metrics = Observation()
        row_count = count("*").alias("rows")
        write_dump(staged_df.observe(dump_metrics, row_count), dump_folder, name)
        dump_df = read_dump(spark, f"{dump_folder}/{name}", staged_df.schema)
        loaded_df = write_table(dump_df.observe(load_metrics, row_count), output, name)
        dumped_rows = dump_metrics.get["rows"]
        loaded_rows = load_metrics.get["rows"]
        if dumped_rows != loaded_rows:
            raise VerificationError(
                f"{name}: dumped {dumped_rows} rows but loaded {loaded_rows}"
            )
        return loaded_df

    return dict(
        zip(
            staging, run_concurrently(spark, *(partial(transfer, op) for op in staging))
        )
    )


def load_dumps(
    records: DataFrame,
    table_name: str,
    schema: StructType,
    keys: Sequence[str],
    output: str,
) -> DataFrame:
    """Load raw CSV records (``dump_id``, ``record_no``, ``op``, ``record``) into staging tables.

    A record is rejected if it fails ``parse_records``, or as 'duplicate_key' if an earlier record
    in the same dump loaded its key. Rejected records go to ``quarantine`` with their raw text,
    and ``load_counts`` holds the row counts per dump. Returns each record's ``status``, and its
    values if it was loaded.
    """
    id_columns = ["dump_id", "record_no"]
    deduped_df = records.select(*id_columns, "op", "record").distinct()
    parsed_df = materialize(parse_records(deduped_df, schema, keys))
    is_loaded = col("status") == LOADED
    # Join on the record ID rather than the key, so duplicate keys in a dump cannot skew the join.
    first_record_no = F.min("record_no").alias("record_no")
    first_records = (
        parsed_df.filter(is_loaded).groupBy("dump_id", *keys).agg(first_record_no)
    )
    status = when(is_loaded & isnull("_first"), "duplicate_key").otherwise(
        col("status")
    )
    classified_df = materialize(
        parsed_df.join(
            first_records.selectExpr(*id_columns, "true AS _first"), id_columns, "left"
        )
        .withColumn("status", status)
        .withColumn("record", when(~is_loaded, col("record")))
    )

    loaded_df = classified_df.filter(is_loaded).select("op", *schema.names)
    rejected_df = classified_df.filter(~is_loaded).select(
        *id_columns, "op", "status", "record"
    )
    load_counts = classified_df.groupBy("dump_id", "op").agg(
        count_if(is_loaded).alias("loaded_rows"),
        count_if(~is_loaded).alias("rejected_rows"),
    )
    run_concurrently(
        records.sparkSession,
        lambda: _write_per_op(loaded_df, table_name, output, STAGED_OPS),
        lambda: write_table(rejected_df, output, "quarantine"),
        lambda: write_table(load_counts, output, "load_counts"),
    )
    values = [when(is_loaded, col(name)).alias(name) for name in schema.names]
    return classified_df.select(*id_columns, "op", "status", *values)
