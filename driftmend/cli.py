"""The command line: ``python -m driftmend check|compare|watch|sync|apply|script|transfer``.

A side is a folder of Parquet tables, ``catalog:<database>`` in Spark's catalog, or the JDBC URL
of a MySQL-compatible schema. Two servers are compared by checksums that they compute themselves.
Their credentials come from ``DRIFTMEND_SOURCE_USER``, ``DRIFTMEND_SOURCE_PASSWORD`` and the same
for ``TARGET``.

The exit status is 0 on success, 1 if ``check``, ``compare`` or ``watch`` found differences, and 2
if a job was refused or failed.
"""

import argparse
import logging
import os
import sys
import traceback
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftmend.errors import DriftmendError, OptionError
from driftmend.jobs.compare import compare_tables, resume_comparison
from driftmend.jobs.live import compare_live, load_staging, sync_live
from driftmend.jobs.patch import sync_from_reports
from driftmend.jobs.progress import compare_with_progress
from driftmend.jobs.scripts import write_scripts
from driftmend.jobs.staging import STAGED_OPS, staging_name, transfer_staging
from driftmend.jobs.sync import sync_tables
from driftmend.operators.catalog import build_table_definition
from driftmend.operators.checksums import table_checksums
from driftmend.operators.diff import op_counts
from driftmend.operators.reports import build_progress_lines
from driftmend.session import build_session
from driftmend.sources.jdbc import Database
from driftmend.sources.reports import (
    CHUNK,
    ROWLEVEL,
    parse_chunk_records,
    read_report_by_chunk,
)
from driftmend.sources.servers import LiveTable
from driftmend.sources.workspace import exists, materialize, create_output_writer
from driftmend.spec import (
    DEFAULT_CHUNK_SIZE,
    OPS,
    CompareSpec,
    TablePair,
    normalize_ops,
)

CATALOG_PREFIX = "catalog:"
JDBC_PREFIX = "jdbc:"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(
        _join_boundary_args(sys.argv[1:] if argv is None else argv)
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("driftmend").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        return args.command(spark or build_session("driftmend"), args)
    except DriftmendError as error:
        print(f"driftmend: {error}", file=sys.stderr)
    except AnalysisException as error:
        print(f"driftmend: {str(error).splitlines()[0]}", file=sys.stderr)
    except Exception:
        # An uncaught exception would exit with 1, which is reserved for "differences found".
        traceback.print_exc()
    return 2


def _join_boundary_args(argv: Sequence[str]) -> list[str]:
    """Join ``-l`` and ``-u`` to their values so a leading minus sign is not parsed as a flag."""
    tokens = iter(argv)
    return [
        f"{token}={next(tokens, '')}" if token in ("-l", "-u") else token
        for token in tokens
    ]


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Tell in one scan whether two tables hold the same rows."""
    spec = _build_spec(spark, args)
    result = table_checksums(_load_table_pair(spark, args, spec), spec).first()
    status = "match" if result.is_match else "differ from"
    print(f"{result.target_rows} target rows {status} {result.source_rows} source rows")
    if result.null_key_rows:
        print(f"{result.null_key_rows} rows have a null key column")
    return 0 if result.is_match else 1


def _compare(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare two tables chunk by chunk and write the chunk and row-level reports."""
    spec = _build_spec(spark, args)
    if _is_live(args):
        if args.resume or args.max_rounds is not None:
            raise OptionError(
                "on servers, use -l and -u in place of --resume and --max-rounds"
            )
        if args.timed:
            raise OptionError(
                "servers checksum many chunks per statement, so --timed has no times"
            )
        compare_live(*_open_live_tables(spark, args), spec, args.output)
    else:
        job = resume_comparison if args.resume else compare_tables
        job(
            _load_table_pair(spark, args, spec),
            spec,
            args.output,
            args.max_rounds,
            args.timed,
        )

    # Read the result from the report so that it includes earlier runs of a resumed comparison.
    report_df = read_report_by_chunk(spark, f"{args.output}/{CHUNK}", CHUNK)
    if args.progress:
        progress_df = (
            build_progress_lines(report_df).orderBy("line_no").select("progress_line")
        )
        create_output_writer(progress_df, args.output, "progress").save(format="text")
    counts_df = parse_chunk_records(report_df).selectExpr(
        "count(*)", "count_if(NOT is_match)"
    )
    chunk_count, mismatch_count = counts_df.first()
    print(
        f"{mismatch_count} of {chunk_count} chunks mismatch; the reports are in {args.output}"
    )
    return 1 if mismatch_count else 0


def _watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare two tables and print a line per key range as soon as it has been compared."""

    def print_progress(rounds_df: DataFrame) -> None:
        for (line,) in (
            rounds_df.orderBy("round_no").select("progress_line").toLocalIterator()
        ):
            print(line, flush=True)

    spec = _build_spec(spark, args)
    pair = _load_table_pair(spark, args, spec)
    rounds_df = compare_with_progress(
        pair, spec, args.output, args.publications, print_progress
    )
    return 0 if rounds_df.filter("NOT is_match").isEmpty() else 1


def _sync(spark: SparkSession, args: argparse.Namespace) -> int:
    """Repair the target: on a server in place, otherwise as a new table in the output folder."""
    spec = _build_spec(spark, args)
    ops = normalize_ops(args.ops)
    options = {"ops": ops, "keep_ignored": args.keep_ignored}
    if _is_live(args):
        diff_df = sync_live(
            *_open_live_tables(spark, args), spec, args.output, **options
        )
    else:
        pair = _load_table_pair(spark, args, spec)
        _, diff_df = sync_tables(
            pair, spec, args.output, find_by=args.find_by, **options
        )
    _print_counts(diff_df.filter(col("op").isin(ops)))
    return 0


def _apply(spark: SparkSession, args: argparse.Namespace) -> int:
    """Repair the keys that a row-level report lists, as a new table in the output folder."""
    source_name, _ = _resolve_table_names(args)
    spec = CompareSpec(_keys(spark, args, source_name))
    report_df = read_report_by_chunk(spark, args.rowlevel_file, ROWLEVEL)
    result = sync_from_reports(
        report_df, _load_table_pair(spark, args, spec), spec.keys, args.output, args.ops
    )
    _print_counts(result.differences.filter("outcome = 'applied'"))
    return 0


def _print_counts(applied_df: DataFrame) -> None:
    counts = applied_df.agg(*op_counts()).first()
    print(", ".join(f"{count} {name}" for name, count in counts.asDict().items()))


def _script(spark: SparkSession, args: argparse.Namespace) -> int:
    """Turn a row-level report into SQL that repairs a MySQL-compatible target."""
    keys = _keys(spark, args, args.table)
    definition = build_table_definition(
        _load_source_for_schema(spark, args, args.table), args.table, keys
    )
    report_df = read_report_by_chunk(spark, args.rowlevel_file, ROWLEVEL)
    write_scripts(report_df, definition, args.output, args.ops)
    print(f"the script is in {args.output}/scripts")
    return 0


def _transfer(spark: SparkSession, args: argparse.Namespace) -> int:
    """Carry a table's staging tables through CSV dumps to another folder, and on to a server."""
    if args.target and not args.target.startswith(JDBC_PREFIX):
        raise OptionError(
            "--target takes a JDBC URL; without it the tables stay in the output"
        )
    staging_tables = {
        op: _open(spark, args.source, staging_name(args.table, op), "SOURCE")
        for op in normalize_ops(args.ops)
    }
    loaded_tables = transfer_staging(
        staging_tables, args.table, f"{args.output}/dumps", args.output
    )
    if args.target:
        target = _open_live_table(
            spark, args.target, args.target_table or args.table, "TARGET"
        )
        keys = _keys(spark, args, args.table)
        for op, df in loaded_tables.items():
            load_staging(target, staging_name(args.table, op), df, keys)
    print(f"the staging tables are in {'the target' if args.target else args.output}")
    return 0


def _resolve_table_names(args: argparse.Namespace) -> tuple[str, str]:
    if args.table and not (args.source_table or args.target_table):
        return args.table, args.table
    if args.source_table and args.target_table and not args.table:
        return args.source_table, args.target_table
    raise OptionError("give either --table, or both --source-table and --target-table")


def _build_spec(spark: SparkSession, args: argparse.Namespace) -> CompareSpec:
    source_name, _ = _resolve_table_names(args)
    return CompareSpec.from_text(
        _keys(spark, args, source_name),
        key_sequence=args.key_sequence,
        lower=args.lower_boundary,
        upper=args.upper_boundary,
        ignore=args.ignore_fields,
        layout=lambda: _load_source_for_schema(spark, args, source_name).schema,
        where=args.filter,
        chunk_size=args.chunk_size,
        coverage=args.coverage,
        match_on=args.match_on,
    )


def _keys(spark: SparkSession, args: argparse.Namespace, table: str) -> list[str]:
    if args.keys:
        return args.keys
    if not args.source.startswith(JDBC_PREFIX):
        raise OptionError("only a server knows its primary keys; give --keys")
    return _open_live_table(spark, args.source, table, "SOURCE").primary_key()


def _is_live(args: argparse.Namespace) -> bool:
    return args.source.startswith(JDBC_PREFIX) and args.target.startswith(JDBC_PREFIX)


def _load_table_pair(
    spark: SparkSession, args: argparse.Namespace, spec: CompareSpec
) -> TablePair:
    """Load the source and target, materializing JDBC tables because jobs read them repeatedly."""
    source_name, target_name = _resolve_table_names(args)
    source_df = _open(spark, args.source, source_name, "SOURCE", spec.keys)
    target_df = _open(spark, args.target, target_name, "TARGET", spec.keys)
    if args.source.startswith(JDBC_PREFIX):
        source_df = materialize(spec.restrict(source_df))
    if args.target.startswith(JDBC_PREFIX):
        rewrites_target = args.command in (_sync, _apply)
        target_df = materialize(
            target_df if rewrites_target else spec.restrict(target_df)
        )
    return TablePair(source_df, target_df, source_name, target_name)


def _open_live_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[LiveTable, LiveTable]:
    source_name, target_name = _resolve_table_names(args)
    return (
        _open_live_table(spark, args.source, source_name, "SOURCE"),
        _open_live_table(spark, args.target, target_name, "TARGET"),
    )


def _open(
    spark: SparkSession, location: str, table: str, side: str, keys: Sequence[str] = ()
) -> DataFrame:
    if location.startswith(JDBC_PREFIX):
        live_table = _open_live_table(spark, location, table, side)
        return live_table.scan(keys or live_table.primary_key())
    if location.startswith(CATALOG_PREFIX):
        return spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{table}")
    suffix = "" if exists(spark, f"{location}/{table}") else ".parquet"
    return spark.read.parquet(f"{location}/{table}{suffix}")


def _load_source_for_schema(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> DataFrame:
    if args.source.startswith(JDBC_PREFIX):
        return _open_live_table(spark, args.source, table, "SOURCE").layout
    return _open(spark, args.source, table, "SOURCE")


def _open_live_table(spark: SparkSession, url: str, table: str, side: str) -> LiveTable:
    env_vars = {
        name: f"DRIFTMEND_{side}_{name.upper()}" for name in ("user", "password")
    }
    credentials = {
        name: os.environ[key] for name, key in env_vars.items() if key in os.environ
    }
    return LiveTable(Database(spark, url, credentials), table)


def _names(text: str) -> list[str]:
    return text.split(",")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "driftmend",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(required=True)
    for handler in (_check, _compare, _watch, _sync, _apply, _script, _transfer):
        name = handler.__name__.lstrip("_")
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        command.add_argument(
            "--source", required=True, help="where the source's tables are"
        )
        command.add_argument(
            "-k", "--keys", type=_names, help="the primary key's columns"
        )
        command.add_argument(
            "-v", "--verbose", action="store_true", help="log each output"
        )
    check, compare, watch, sync, apply, script, transfer = commands.choices.values()

    for command in (check, compare, watch, sync, apply):
        _add_pair_options(command)
    for command in (check, compare, watch, sync):
        _add_scope_options(command)
    for command in (compare, watch, sync, apply, script, transfer):
        command.add_argument(
            "-o", "--output", required=True, help="the folder to write to"
        )
    for command in (apply, script):
        command.add_argument(
            "-f", "--rowlevel-file", required=True, help="the row-level report"
        )
    for command in (script, transfer):
        command.add_argument("--table", required=True, help="the source's table")
    for command, ops in (
        (sync, OPS),
        (apply, OPS),
        (script, OPS),
        (transfer, STAGED_OPS),
    ):
        command.add_argument(
            "--ops", type=_names, default=ops, help=f"any of {','.join(ops)}"
        )

    compare.add_argument(
        "--max-rounds", type=int, help="stop after this many chunk sizes of rows"
    )
    compare.add_argument(
        "--resume", action="store_true", help="go on where the reports end"
    )
    compare.add_argument(
        "--progress", action="store_true", help="also write a log line per chunk"
    )
    compare.add_argument(
        "--timed", action="store_true", help="measure each chunk's hashing"
    )
    watch.add_argument(
        "--publications", type=int, default=4, help="how often to report progress"
    )
    sync.add_argument(
        "--keep-ignored", action="store_true", help="never update ignored fields"
    )
    sync.add_argument(
        "--find-by",
        choices=["keys", "ranges", "chunks"],
        default="keys",
        help="pair all keys, only those in mismatching ranges, or chunk by chunk with reports",
    )
    transfer.add_argument("--target", help="a server to load the staging tables into")
    transfer.add_argument(
        "-t", "--target-table", help="the target's table, if the names differ"
    )
    return parser


def _add_pair_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("--target", required=True, help="where the target's tables are")
    add("--table", help="the table's name on both sides")
    add("-s", "--source-table", help="the source's table, if the names differ")
    add("-t", "--target-table", help="the target's table, if the names differ")


def _add_scope_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add(
        "-c",
        "--chunk-size",
        type=int,
        default=DEFAULT_CHUNK_SIZE,
        help="source rows per chunk",
    )
    add(
        "-S",
        "--key-sequence",
        default="",
        help="key positions to order and cut by, such as 2,3",
    )
    add(
        "-l",
        "--lower-boundary",
        default="",
        help="the first working key, comma-separated",
    )
    add(
        "-u",
        "--upper-boundary",
        default="",
        help="the last working key, comma-separated",
    )
    add(
        "-I",
        "--ignore-fields",
        default="",
        help="columns that do not count, comma-separated",
    )
    add("-F", "--filter", default="", help="an SQL predicate that rows must pass")
    add(
        "--coverage",
        choices=["full", "source"],
        default="full",
        help="whose keys chunks cover",
    )
    add(
        "--match-on",
        choices=["values", "hash"],
        default="values",
        help="what makes rows equal",
    )
