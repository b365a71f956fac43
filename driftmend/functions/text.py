"""Canonical string serialization of values for row hashing.

The format is independent of the machine, session time zone and ANSI mode, so hashes are
comparable across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collate,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    map_keys,
    overlay,
    pmod,
    rtrim,
    sort_array,
    struct,
    timestamp_diff,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

COLUMN_SEPARATOR = "#"

# Floats are serialized with four decimal places; out-of-range or non-finite values become null.
FLOAT_LIMIT = 1e14
FLOAT_DECIMAL = "decimal(19,4)"

TIME_TYPES = (TimestampType, TimestampNTZType)

# Options that preserve microsecond precision in Spark's JSON functions.
JSON_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def format_timestamp(value: Column, data_type: DataType) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

    Avoids ``date_format``, which converts through the session time zone and shifts timestamps
    that fall in a daylight-saving gap.
    """
    if isinstance(data_type, TimestampType):
        value = expr(_EPOCH) + unix_micros(value) * expr(_MICROSECOND)
    # The cast drops trailing zeros, so overlay it on a zero-padded template.
    return overlay(lit("0000-00-00 00:00:00.000000"), value.cast("string"), 1)


def value_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to its canonical string. Null input returns null.

    Struct fields are serialized like top-level columns, and arrays as ``[a,b]`` with nulls omitted.
    """
    match data_type:
        case StringType():
            return value
        case TimestampType() | TimestampNTZType():
            return format_timestamp(value, data_type)
        case FloatType() | DoubleType():
            return when(
                F.abs(value) < FLOAT_LIMIT, value.try_cast(FLOAT_DECIMAL).cast("string")
            )
        case BooleanType():
            return value.cast("int").cast("string")
        case BinaryType():
            return F.hex(value)
        case ArrayType(elementType=element_type):
            if not isinstance(element_type, StringType):
                value = transform(
                    value, lambda element: value_text(element, element_type)
                )
            return concat(lit("["), array_join(value, ","), lit("]"))
        case MapType():
            return value_text(*sorted_map_entries(value, data_type))
        case StructType():
            fields = [
                value_text(value[field.name], field.dataType) for field in data_type
            ]
            return when(
                coalesce(*fields).isNotNull(), concat_ws(COLUMN_SEPARATOR, *fields)
            )
        case _:
            # Unlike cast, try_cast formats decimals without scientific notation in every SQL mode.
            return value.try_cast("string")


def serialize_row(
    schema: StructType, columns: Sequence[str], separator: str = COLUMN_SEPARATOR
) -> Column:
    """Serialize a row's non-null ``columns`` in the given order, joined by ``separator``."""
    return concat_ws(
        separator, *(value_text(col(c), schema[c].dataType) for c in columns)
    )


def normalize_for_collation(text: Column) -> Column:
    """Normalize text to emulate a case-insensitive PAD SPACE collation, in any JVM locale."""
    return collate(lower(collate(rtrim(text), "UNICODE")), "UTF8_BINARY")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to seconds; ``date_trunc`` would depend on the session time zone."""
    epoch_micros = timestamp_diff("MICROSECOND", expr(_EPOCH), timestamp)
    return timestamp - pmod(epoch_micros, 1_000_000) * expr(_MICROSECOND)


def sorted_map_entries(value: Column, data_type: MapType) -> tuple[Column, ArrayType]:
    """Return map entries sorted by key, with their type, so equal maps serialize identically."""
    entries = transform(
        sort_array(map_keys(value)),
        lambda key: struct(key.alias("key"), value[key].alias("value")),
    )
    entry_type = (
        StructType().add("key", data_type.keyType).add("value", data_type.valueType)
    )
    return entries, ArrayType(entry_type)
