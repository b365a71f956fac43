"""Write and parse the JSON Lines reports of a comparison.

A comparison writes two reports to its output directory: ``chunk``, with one line per chunk, and
``rowlevel``, with one line per mismatched chunk listing its differing keys. Both are partitioned
by attempt, so each attempt of a resumed comparison has its own subdirectory.

The parsers take *report lines*: ``run_id``, ``report``, ``line_no`` and the raw ``line``, the
format used to archive multiple runs. Lines may be truncated or duplicated.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    nvl,
    regexp_extract,
    struct,
    timestamp_millis,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from driftmend.functions.literals import key_value, key_values
from driftmend.functions.parsing import lowest_value, parse_time
from driftmend.plans.ordering import rank_rows
from driftmend.sources.workspace import materialize, create_output_writer, write_table
from driftmend.spec import DELETE, INSERT, UPDATE, CompareSpec, TablePair

CHUNK = "chunk"
ROWLEVEL = "rowlevel"

# Report fields and their types, in output order.
CHUNK_FIELDS = {
    "match": "boolean",
    "chunkidx": "bigint",
    "timestampsrc": "string",
    "timestamptgt": "string",
    "elapsedmssrc": "bigint",
    "elapsedmstgt": "bigint",
    "tablesrc": "string",
    "tabletgt": "string",
    "pkcolumnnames": "array<string>",
    "pkcolumnsequence": "array<string>",
    "rowcntsrc": "bigint",
    "rowcnttgt": "bigint",
    "hashsrc": "bigint",
    "hashtgt": "bigint",
    "ignorefields": "array<string>",
    "additionalfilter": "string",
    "lastpkfieldupperboundary": "variant",
    "lowerboundary": "array<variant>",
    "upperboundaryquery": "string",
    "hashquerysrc": "string",
    "hashquerytgt": "string",
}
DIFF_LISTS = (INSERT, UPDATE, DELETE)
_ENTRIES_SCHEMA = "array<struct<rowhash: bigint, allpkcolumnvalues: array<variant>>>"
_DIFF_SCHEMA = f"struct<{', '.join(f'{op}: {_ENTRIES_SCHEMA}' for op in DIFF_LISTS)}>"
_CHUNK_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in CHUNK_FIELDS.items()
)
_RECORD_SCHEMA = (
    f"struct<{_CHUNK_FIELDS_DDL}, upperboundary: array<variant>, diff: {_DIFF_SCHEMA}>"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def write_reports(
    chunks_df: DataFrame,
    mismatches_df: DataFrame,
    pair: TablePair,
    spec: CompareSpec,
    output: str,
    attempt: int = 1,
) -> None:
    """Write both reports of a ``ChunkComparison``. Attempt 1 overwrites any previous run.

    The chunk report is written last, so every reported mismatch already has its row-level line.
    """
    fields = _chunk_fields(chunks_df, pair, spec)
    report_dfs = {
        ROWLEVEL: mismatches_df.select(
            *fields, _diff_field(mismatches_df).alias("diff")
        ),
        CHUNK: chunks_df.select(*fields),
    }
    for report, df in report_dfs.items():
        (
            create_output_writer(df.withColumn("attempt", lit(attempt)), output, report)
            .option("partitionOverwriteMode", "static" if attempt == 1 else "dynamic")
            .partitionBy("attempt")
            .save(format="json", ignoreNullFields=False)
        )


def _chunk_fields(
    chunks_df: DataFrame, pair: TablePair, spec: CompareSpec
) -> list[Column]:
    """Build the column expressions for a chunk's report line.

    Untimed chunks default to the write timestamp and 0 ms elapsed. The SQL query fields are empty.
    A missing lower bound is written as the type's minimum value, which is a valid boundary.
    Chunks that can span multiple key prefixes have an ``upperboundary``, which is passed through.
    """
    now = lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
    last_key_type = chunks_df.schema["upper"].dataType
    lower = key_value(coalesce("lower", lowest_value(last_key_type)), last_key_type)
    values = {
        "match": col("is_match"),
        "chunkidx": col("chunk_idx"),
        "tablesrc": lit(pair.source_name),
        "tabletgt": lit(pair.target_name),
        "pkcolumnnames": lit(spec.working_key),
        "pkcolumnsequence": lit(
            [str(position) for position in spec.key_sequence] or [""]
        ),
        "rowcntsrc": col("rowcnt_src"),
        "rowcnttgt": col("rowcnt_tgt"),
        "hashsrc": col("hash_src"),
        "hashtgt": col("hash_tgt"),
        "ignorefields": lit(list(spec.ignore) or [""]),
        "additionalfilter": lit(spec.where),
        "lastpkfieldupperboundary": key_value(col("upper"), last_key_type),
        "lowerboundary": array_append(
            key_values(chunks_df.schema, spec.working_key[:-1]), lower
        ),
    }
    for side in ("src", "tgt"):
        started, elapsed = now, lit(0)
        if f"started_{side}" in chunks_df.columns:
            start_ts = key_value(timestamp_millis(f"started_{side}"), TimestampType())
            started = nvl(start_ts, now)
            elapsed = expr(f"ceil(zeroifnull(nanos_{side}) / 1e6)")
        values |= {f"timestamp{side}": started, f"elapsedms{side}": elapsed}
    fields = [values.get(name, lit("")).alias(name) for name in CHUNK_FIELDS]
    return (
        [*fields, col("upperboundary")]
        if "upperboundary" in chunks_df.columns
        else fields
    )


def _diff_field(mismatches_df: DataFrame) -> Column:
    """Build the ``diff`` struct with one array of entries per operation, or null if it has none."""
    key_type = mismatches_df.schema["entries"].dataType.elementType["key"].dataType

    def format_entry(entry: Column) -> Column:
        values = [
            key_value(entry["key"][field.name], field.dataType) for field in key_type
        ]
        key = array(*values).alias("allpkcolumnvalues")
        return struct(entry["row_hash"].alias("rowhash"), key)

    def build_op_entries(op: str) -> Column:
        entries = transform(
            expr(f"filter(entries, entry -> entry.op = '{op}')"), format_entry
        )
        return when(array_contains("entries.op", op), entries).alias(op)

    return struct(*map(build_op_entries, DIFF_LISTS))


def read_report(
    spark: SparkSession, path: str, report: str, run_id: int = 1
) -> DataFrame:
    """Read a report directory or file as report lines, with the ``attempt`` that wrote each.

    Lines written in parallel are unordered, so ``line_no`` is derived from the chunk index. The
    chunk report covers every chunk. The row-level report omits matching chunks, so its lines are
    ranked to close the gaps.
    """
    lines_df = read_report_by_chunk(spark, path, report, run_id)
    if report == CHUNK:
        return lines_df
    indexes_df = materialize(
        lines_df.select("line_no").filter("line_no > 0").distinct()
    )
    ranked_df = lines_df.join(
        rank_rows(indexes_df, ["line_no"], "rank").rows, "line_no", "left"
    )
    return ranked_df.withColumn("line_no", zeroifnull("rank")).select(*lines_df.columns)


def read_report_by_chunk(
    spark: SparkSession, path: str, report: str, run_id: int = 1
) -> DataFrame:
    """Like ``read_report``, but without ranking: ``line_no`` preserves order but may have gaps."""
    lines_df = spark.read.text(path)
    chunk_idx = regexp_extract("value", r'"chunkidx"\s*:\s*([0-9]+)', 1).try_cast(
        "bigint"
    )
    return lines_df.select(
        lit(run_id).cast("bigint").alias("run_id"),
        lit(report).alias("report"),
        zeroifnull(chunk_idx).alias("line_no"),
        col("value").alias("line"),
        (col("attempt") if "attempt" in lines_df.columns else lit(1)).alias("attempt"),
    )


def with_parsed_record(lines_df: DataFrame) -> DataFrame:
    """Add a parsed ``record`` column, null unless the line is exactly one complete JSON object.

    Spark's parser stops after the first value, so each line is wrapped in an object whose last
    field is only reached if the line has no leading or trailing content. Unpacking the result with
    a generator blocks predicate pushdown, which would cause the JSON to be parsed repeatedly.
    The input is returned unchanged if it already has a ``record`` column.
    """
    if "record" in lines_df.columns:
        return lines_df
    wrapped_json = concat(lit('{"records":['), "line", lit('],"whole":true}'))
    schema = f"records array<{_RECORD_SCHEMA}>, whole boolean, corrupt string"
    is_valid = "_parsed.whole AND _parsed.corrupt IS NULL AND size(_parsed.records) = 1"
    return (
        lines_df.withColumn(
            "_parsed", from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "record", expr(f"explode_outer(IF({is_valid}, _parsed.records, NULL))")
        )
        .drop("_parsed")
    )


def parse_for_reuse(lines_df: DataFrame, report: str) -> DataFrame:
    """Parse and checkpoint one report type, keeping the raw text only for malformed lines."""
    parsed_df = with_parsed_record(lines_df.filter(col("report") == report))
    return materialize(
        parsed_df.withColumn("line", when(isnull("record"), col("line")))
    )


def _parse_valid_records(lines_df: DataFrame, report: str) -> DataFrame:
    """Return the valid records of one report type, without their raw text."""
    parsed_df = with_parsed_record(lines_df.filter(col("report") == report))
    return parsed_df.filter("record IS NOT NULL").drop("report", "line")


def find_unreadable_lines(lines_df: DataFrame, report: str) -> DataFrame:
    """Return the distinct malformed lines of one report type."""
    parsed_df = with_parsed_record(lines_df.filter(col("report") == report))
    return parsed_df.filter("record IS NULL").drop("record").distinct()


def quarantine_unreadable(lines_df: DataFrame, output: str) -> DataFrame:
    """Write the malformed row-level lines, which a sync must skip, to ``quarantine``."""
    return write_table(find_unreadable_lines(lines_df, ROWLEVEL), output, "quarantine")


def parse_chunk_records(lines_df: DataFrame) -> DataFrame:
    """Parse valid chunk lines into typed columns with full boundaries. Duplicates are kept."""
    compared_at = parse_time(col("record.timestampsrc"))
    records_df = _parse_valid_records(lines_df, CHUNK).withColumn(
        "compared_at", compared_at
    )
    return records_df.selectExpr(
        "* EXCEPT (record)",
        "record.tablesrc AS table_name",
        "record.chunkidx AS chunk_idx",
        "record.match AS is_match",
        "record.rowcntsrc AS rowcnt_src",
        "record.rowcnttgt AS rowcnt_tgt",
        "record.elapsedmssrc AS elapsed_ms_src",
        "record.elapsedmstgt AS elapsed_ms_tgt",
        "record.lowerboundary AS lower",
        """coalesce(record.upperboundary, transform(record.lowerboundary, (value, i) ->
               IF(i + 1 < size(record.lowerboundary), value, record.lastpkfieldupperboundary)
           )) AS upper""",
    )


def explode_listed_keys(
    lines_df: DataFrame, keep_empty_lists: bool = False
) -> DataFrame:
    """Explode valid row-level lines into one row per diff entry. Duplicates are kept.

    Adds ``table_name``, ``target_name``, ``chunk_idx``, the chunk's ``lower`` boundary and
    ``last_upper`` value, and the entry's ``op``, ``position`` in its list, ``row_hash`` and
    ``key``. With ``keep_empty_lists``, an empty list produces one row with a null key.
    """
    explode_func = "posexplode_outer" if keep_empty_lists else "posexplode"
    stack_args = ", ".join(f"'{op}', record.diff.{op}" for op in DIFF_LISTS)
    return (
        _parse_valid_records(lines_df, ROWLEVEL)
        .selectExpr(
            "* EXCEPT (record)",
            "record.tablesrc AS table_name",
            "record.tabletgt AS target_name",
            "record.chunkidx AS chunk_idx",
            "record.lowerboundary AS lower",
            "record.lastpkfieldupperboundary AS last_upper",
            f"stack({len(DIFF_LISTS)}, {stack_args}) AS (op, entries)",
        )
        .selectExpr(
            "* EXCEPT (entries)", f"{explode_func}(entries) AS (position, entry)"
        )
        .selectExpr("*", "entry.rowhash AS row_hash", "entry.allpkcolumnvalues AS key")
        .drop("entry")
    )
