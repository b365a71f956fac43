"""Strict parsers for user input and text exported by other tools.

Spark's casts accept whitespace, fractions and partial dates. Parsing a boundary or key too
leniently would compare the wrong rows, so each parser validates the format first.
"""

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from driftmend.errors import OptionError

INTEGER = "[+-]?[0-9]+"

# Supported timestamp formats; seconds may have up to nine fractional digits:
#   2020-01-31
#   2020-01-31 08:30:00
#   2020-01-31T08:30:00Z
#   2020-01-31T08:30:00-05:00
#   2020-01-31 08:30:00 -0500 EST
DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
_TIME_OF_DAY = rf"{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}(?:\.[0-9]{{1,9}})?"
TIME = "|".join(
    [
        DATE,
        f"{DATE} {_TIME_OF_DAY}",
        f"{DATE}T{_TIME_OF_DAY}Z",
        f"{DATE}T{_TIME_OF_DAY}[+-]{_HOUR}:{_MINUTE_OR_SECOND}",
        f"{DATE} {_TIME_OF_DAY} [+-]{_HOUR}{_MINUTE_OR_SECOND} [A-Z]{{3}}",
    ]
)

# Captures a valid timestamp's wall-clock time, then its UTC offset's sign, hours and minutes.
_TIME_PARTS = "^(.{10}(?:.[0-9:.]+)?)(?: ?([+-])([0-9]{2}):?([0-9]{2}))?"

# A CSV field. Possessive quantifiers keep matching linear and avoid stack overflow on long fields.
_CSV_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}


def _if_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_int(text: Column) -> Column:
    """Parse an optionally signed integer as BIGINT, returning null on invalid input or overflow."""
    return _if_matches(text, INTEGER).try_cast("bigint")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return _if_matches(text, DATE).try_cast("date")


def parse_wall_clock(text: Column) -> Column:
    """Parse a timestamp in any supported format, ignoring its UTC offset."""
    return regexp_extract(_if_matches(text, TIME), _TIME_PARTS, 1).try_cast(
        "timestamp_ntz"
    )


def parse_time(text: Column) -> Column:
    """Parse any supported format into a UTC TIMESTAMP_NTZ, assuming UTC if there is no offset."""
    sign, hours, minutes = (
        regexp_extract(text, _TIME_PARTS, group) for group in (2, 3, 4)
    )
    offset = concat(sign, hours).try_cast("int") * 60 + concat(sign, minutes).try_cast(
        "int"
    )
    offset_minutes = when(sign != "", offset).otherwise(0)
    return parse_wall_clock(text) - offset_minutes * expr("INTERVAL 1 MINUTE")


def split_csv_record(record: Column, num_fields: int) -> Column:
    """Split a CSV record, preserving quotes. Return null unless it has ``num_fields`` valid fields."""
    valid_record = _if_matches(
        concat(lit(","), record), f"(?:,{_CSV_FIELD}){{{num_fields}}}+"
    )
    return regexp_extract_all(valid_record, lit(f",({_CSV_FIELD})"))


def csv_value(field: Column) -> Column:
    """Unquote a CSV field. An empty field becomes null; a quoted empty field, an empty string."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def lowest_value(data_type: DataType) -> Column:
    """Return the sentinel for an unbounded lower boundary, or null if the type has none."""
    match data_type:
        case IntegralType():
            text = str(-(2 ** (_INTEGER_BITS[type(data_type)] - 1)))
        case DecimalType(precision=digits, scale=decimals):
            text = f"-{'9' * (digits - decimals)}.{'9' * decimals}"
        case StringType() | BinaryType():
            text = ""
        case DateType() | TimestampType() | TimestampNTZType():
            text = "0001-01-01 00:00:00Z"
        case _:
            text = None
    return lit(text).cast(data_type)


def boundary_literal(value: object, field: StructField) -> Column:
    """Convert a boundary value to a literal of its key column's type."""
    if isinstance(field.dataType, BinaryType):
        return lit(bytes.fromhex(value) if isinstance(value, str) else value)
    tz_suffix = "Z" if isinstance(field.dataType, TimestampType) else ""
    return lit(format_boundary_value(value, field) + tz_suffix).cast(field.dataType)


def format_boundary_value(value: object, field: StructField) -> str:
    """Validate a boundary value (a string or Python value) and format it for its column's type.

    Timestamps are converted to UTC. Raises ``OptionError`` if the value is invalid for the column.
    """
    text = value.isoformat() if isinstance(value, date) else str(value)
    try:
        match field.dataType:
            case IntegralType():
                limit = 2 ** (_INTEGER_BITS[type(field.dataType)] - 1)
                if not re.fullmatch(INTEGER, text) or not -limit <= int(text) < limit:
                    raise ValueError(f"not a {field.dataType.simpleString()}")
            case NumericType():
                float(text)
            case DateType():
                return _parse_datetime(text).date().isoformat()
            case TimestampType() | TimestampNTZType():
                return (
                    _parse_datetime(text)
                    .astimezone(UTC)
                    .replace(tzinfo=None)
                    .isoformat(" ")
                )
    except (ValueError, OverflowError) as error:
        raise OptionError(
            f"boundary {text!r} does not fit {field.name}: {error}"
        ) from error
    return text


def _parse_datetime(text: str) -> datetime:
    if not re.fullmatch(TIME, text):
        raise ValueError("not an accepted date or time layout")
    wall_clock, sign, hours, minutes = re.match(_TIME_PARTS, text).groups()
    if sign:
        return datetime.fromisoformat(f"{wall_clock}{sign}{hours}:{minutes}")
    return datetime.fromisoformat(wall_clock).replace(tzinfo=UTC)
