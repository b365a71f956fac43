"""Parse key range boundaries from user input and progress lines."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from driftmend.errors import OptionError

# A value is unquoted or double-quoted. Embedded quotes are doubled or backslash-escaped.
_VALUE = r'(?:"(?:[^"\\]++|\\.|"")*+"|[^,"]*+)'
_ESCAPED = r'["\\](["\\])'

# Matches a boundary in a progress line, where only numbers are unquoted.
LOGGED_BOUNDARY = r'(?:"(?:[^"\\]++|\\.)*+"|[-0-9,]++)++'


def split_boundary(
    text: str,
    columns: Sequence[str],
    get_schema: Callable[[], StructType] | None = None,
) -> list[str]:
    """Split a boundary into values for ``columns``. An empty string yields an empty list.

    If splitting does not yield one value per column and ``get_schema`` is provided, commas and
    quotes are treated as part of the string columns' values. Raises ``OptionError`` if they could
    belong to more than one column.
    """
    values = []
    if text and re.fullmatch(f"(?:,{_VALUE})+", f",{text}"):
        values = [_unquote(value) for value in re.findall(f",({_VALUE})", f",{text}")]
    if not text or len(values) == len(columns):
        return values
    if get_schema is None or text.count(",") < len(columns) - 1:
        return values or text.split(",")

    schema = get_schema()
    string_flags = [
        isinstance(schema[column].dataType, StringType) for column in columns
    ]
    lazy_match, greedy_match = (
        re.fullmatch(
            ",".join(
                wildcard if is_string else "([^,]+)" for is_string in string_flags
            ),
            text,
            re.DOTALL,
        )
        for wildcard in ("(.*?)", "(.*)")
    )
    if lazy_match and lazy_match.groups() != greedy_match.groups():
        raise OptionError(
            f"the commas of {text!r} are ambiguous; keep its quotes from the shell"
        )
    return list(lazy_match.groups()) if lazy_match else text.split(",")


def _unquote(value: str) -> str:
    return re.sub(_ESCAPED, r"\1", value[1:-1]) if value.startswith('"') else value


def parse_boundary_values(boundary: Column) -> Column:
    """Parse a ``LOGGED_BOUNDARY`` into an array of strings."""

    def unquote(value: Column) -> Column:
        content = substring(value, 2, length(value) - 2)
        return when(value.startswith('"'), regexp_replace(content, _ESCAPED, "$1"))

    values = regexp_extract_all(concat(lit(","), boundary), lit(f",({_VALUE})"))
    return transform(values, lambda value: coalesce(unquote(value), value))
