"""CSV dumps of staging tables, used to transfer rows when source and target share no storage.

CSV dialect: fields are comma-separated; double-quoted fields may contain commas, line breaks and
quotes escaped by doubling; backslashes are literal; an empty field is null and ``""`` is an empty
string; whitespace is not trimmed.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from driftmend.functions.keys import key_is_not_null
from driftmend.functions.parsing import (
    split_csv_record,
    csv_value,
    parse_date,
    parse_int,
    parse_time,
)
from driftmend.functions.text import JSON_TIMES, TIME_TYPES, format_timestamp
from driftmend.sources.workspace import create_output_writer

HEADER_RECORD = 0

LOADED = "loaded"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_NESTED_TYPES = (ArrayType, MapType, StructType)


def _serialize_field(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string that round-trips losslessly through ``_deserialize_field``."""
    if isinstance(data_type, _NESTED_TYPES):
        return to_json(value, JSON_TIMES)
    if isinstance(data_type, TIME_TYPES):
        return format_timestamp(value, data_type)
    return F.hex(value) if isinstance(data_type, BinaryType) else value.cast("string")


def _deserialize_field(text: Column, data_type: DataType) -> Column:
    """Parse a string field as ``data_type``, returning null if it is invalid for that type."""
    match data_type:
        case ArrayType() | MapType() | StructType():
            return from_json(text, data_type, JSON_TIMES)
        case BinaryType():
            return unhex(text)
        case IntegralType():
            return parse_int(text).try_cast(data_type)
        case DateType():
            return parse_date(text)
        case TimestampNTZType():
            return parse_time(text)
        case TimestampType():
            return concat(parse_time(text).cast("string"), lit("Z")).cast(data_type)
        case _:
            return text.try_cast(data_type)


def write_dump(df: DataFrame, output_dir: str, name: str) -> None:
    """Write a DataFrame as the CSV dump ``name`` in ``output_dir``, overwriting it if it exists."""
    serialized_columns = [
        _serialize_field(col(f.name), f.dataType).alias(f.name) for f in df.schema
    ]
    create_output_writer(df.select(*serialized_columns), output_dir, name).save(
        format="csv", **_CSV_OPTIONS
    )


def read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dump written by ``write_dump``, failing on a header mismatch or malformed record.

    Spark reads both empty fields and the ``nullValue`` string, which is empty by default, as null.
    Setting ``nullValue`` to a sentinel that appears in no dump keeps ``""`` distinct from null.
    """
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    reader = spark.read.schema(string_schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
    parsed_columns = [
        _deserialize_field(col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return reader.csv(path).select(*parsed_columns)


def parse_records(
    records_df: DataFrame, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Parse and validate raw dump records, given as ``record_no`` and the CSV string ``record``.

    Drops header records and adds the schema's columns and a ``status``: 'malformed' (invalid
    quoting or field count), 'bad_key', 'bad_<type>' such as 'bad_date', or 'loaded'.
    """
    raw_columns = {f.name: get("_texts", position) for position, f in enumerate(schema)}
    parsed_columns = {
        f.name: _deserialize_field(raw_columns[f.name], f.dataType) for f in schema
    }
    conditions_by_status: dict[str, list[Column]] = {}
    for field in schema:
        if field.name not in keys and not isinstance(field.dataType, StringType):
            parse_failed = raw_columns[field.name].isNotNull() & isnull(field.name)
            conditions_by_status.setdefault(
                f"bad_{field.dataType.typeName()}", []
            ).append(parse_failed)
    status = when(isnull("_texts"), "malformed").when(~key_is_not_null(keys), "bad_key")
    for error_status, conditions in conditions_by_status.items():
        status = status.when(reduce(or_, conditions), error_status)

    # Explode a single-element array so a filter on status doesn't re-evaluate the split per column.
    csv_fields = transform(split_csv_record(col("record"), len(schema)), csv_value)
    return (
        records_df.filter(col("record_no") != HEADER_RECORD)
        .withColumn("_texts", explode(array(csv_fields)))
        .withColumns(parsed_columns)
        .withColumn("status", status.otherwise(LOADED))
        .drop("_texts")
    )
