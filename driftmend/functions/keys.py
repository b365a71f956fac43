"""Key predicates that can be pushed down to Parquet and JDBC sources."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from driftmend.functions.parsing import boundary_literal

Comparison = Callable[[Column, Column], Column]


def key_is_not_null(keys: Sequence[str]) -> Column:
    """Return true where all key columns are non-null. Other rows cannot be looked up by key."""
    return reduce(operator.and_, map(isnotnull, keys))


def key_between(
    schema: StructType, keys: Sequence[str], lower: Sequence = (), upper: Sequence = ()
) -> Column:
    """Return true where the key is lexicographically between ``lower`` and ``upper``, inclusive.

    An empty boundary means unbounded. A prefix common to both boundaries becomes equality
    predicates, which give the best pruning.
    """
    columns = [col(key) for key in keys]
    lower_bounds = [
        boundary_literal(value, schema[key]) for key, value in zip(keys, lower)
    ]
    upper_bounds = [
        boundary_literal(value, schema[key]) for key, value in zip(keys, upper)
    ]
    prefix_len = 0
    while (
        prefix_len < min(len(lower), len(upper))
        and lower[prefix_len] == upper[prefix_len]
    ):
        prefix_len += 1

    conditions = [
        column == value for column, value in zip(columns, lower_bounds[:prefix_len])
    ]
    if lower_bounds[prefix_len:]:
        conditions.append(
            _compare_lexicographic(
                columns[prefix_len:],
                lower_bounds[prefix_len:],
                operator.gt,
                operator.ge,
            )
        )
    if upper_bounds[prefix_len:]:
        conditions.append(
            _compare_lexicographic(
                columns[prefix_len:],
                upper_bounds[prefix_len:],
                operator.lt,
                operator.le,
            )
        )
    return reduce(operator.and_, conditions, lit(True))


def _compare_lexicographic(
    columns: Sequence[Column],
    values: Sequence[Column],
    strict_op: Comparison,
    inclusive_op: Comparison,
) -> Column:
    """Expand a tuple comparison into nested ORs, since struct comparisons are not pushed down."""
    if len(values) == 1:
        return inclusive_op(columns[0], values[0])
    tail_condition = _compare_lexicographic(
        columns[1:], values[1:], strict_op, inclusive_op
    )
    return strict_op(columns[0], values[0]) | (
        (columns[0] == values[0]) & tail_condition
    )
