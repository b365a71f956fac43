"""Format and parse key values for JSON reports, SQL scripts and log lines.

Reports store a key's values in one array regardless of type, so keys are represented as
``ARRAY<VARIANT>``: integers stay numeric at full precision, and everything else becomes a string.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from driftmend.functions.parsing import parse_int, parse_time, parse_wall_clock
from driftmend.functions.text import TIME_TYPES, value_text


def key_value(value: Column, data_type: DataType) -> Column:
    """Convert a key value to a variant. Timestamps use ``2024-01-31T08:30:00.000000+00:00``."""
    if isinstance(data_type, IntegralType):
        return value.cast("variant")
    if isinstance(data_type, NumericType):
        return value.try_cast("string").cast("variant")
    text = value_text(value, data_type)
    if isinstance(data_type, TIME_TYPES):
        text = concat(translate(text, " ", "T"), lit("+00:00"))
    return text.cast("variant")


def key_values(schema: StructType, keys: Sequence[str]) -> Column:
    """Return a row's key columns as an array of variants."""
    return array(*(key_value(col(key), schema[key].dataType) for key in keys))


def key_texts(schema: StructType, keys: Sequence[str]) -> Column:
    """Return a row's key columns as a string array that a spec accepts as a boundary."""
    return key_values(schema, keys).cast("array<string>")


def parse_key_columns(
    values: Column, schema: StructType, keys: Sequence[str]
) -> list[Column]:
    """Parse ``key_values`` output back into typed key columns. Invalid values become null."""
    strings = values.cast("array<string>")
    return [
        _parse_as_type(get(strings, i), schema[key].dataType).alias(key)
        for i, key in enumerate(keys)
    ]


def _parse_as_type(text: Column, data_type: DataType) -> Column:
    match data_type:
        case IntegralType():
            return parse_int(text).try_cast(data_type)
        case BinaryType():
            return unhex(text)
        case DateType():
            return parse_wall_clock(text).cast("date")
        case TimestampNTZType():
            return parse_time(text)
        case _:
            return text.try_cast(data_type)


def format_plain_key(values: Column, separator: str) -> Column:
    """Join key values with ``separator``, without quoting."""
    return array_join(values.cast("array<string>"), separator)


def format_sql_row(values: Column) -> Column:
    """Format key values as a MySQL row literal, such as ``ROW(7,'O''Hara')``."""
    return concat(lit("ROW("), _format_quoted_key(values, sql_string), lit(")"))


def format_shell_key(values: Column) -> Column:
    """Format key values as a command-line boundary, such as ``"Buyer","2020-01-31"``."""
    return _format_quoted_key(
        values, lambda text: _quote_and_escape(text, '"', r"\\$0")
    )


def sql_string(text: Column) -> Column:
    """Quote text as a MySQL string literal, doubling quotes and backslashes."""
    return _quote_and_escape(text, "'", "$0$0")


def sql_name(name: Column) -> Column:
    """Quote a table or column name as a MySQL identifier."""
    return concat(lit("`"), regexp_replace(name, "`", "``"), lit("`"))


def _quote_and_escape(text: Column, quote: str, replacement: str) -> Column:
    return concat(
        lit(quote), regexp_replace(text, rf"[{quote}\\]", replacement), lit(quote)
    )


def _format_quoted_key(values: Column, quote: Callable[[Column], Column]) -> Column:
    def format_value(value: Column) -> Column:
        text = value.cast("string")
        return when(schema_of_variant(value) == "STRING", quote(text)).otherwise(text)

    return array_join(transform(values, format_value), ",", "NULL")
