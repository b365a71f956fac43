"""Apply changes to a table. Each function returns a new DataFrame and has no side effects.

Chaining deletes, inserts and updates shuffles the table at most once because they share a join
key. The table is not shuffled at all when the changes are small enough to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from driftmend.joins.skew import skew_join
from driftmend.spec import DELETE, INSERT, UPDATE


def stage_rows(source: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full source rows for the keys in ``changes``, once per ``op`` entry."""
    return source.join(changes.select(*keys, "op"), list(keys)).select(
        "op", *source.columns
    )


def apply_deletes(
    table: DataFrame,
    deletes: DataFrame,
    keys: Sequence[str],
    *,
    may_repeat: bool = False,
) -> DataFrame:
    """Remove all rows whose key is in ``deletes``. Rows with a null key column are retained.

    Set ``may_repeat`` if the table may contain duplicate keys, to sample it for hot keys first.
    """
    if may_repeat:
        return skew_join(table, deletes.select(*keys), keys, "left_anti").select(
            *table.columns
        )
    return table.join(deletes.select(*keys), list(keys), "left_anti").select(
        *table.columns
    )


def apply_inserts(table: DataFrame, inserts: DataFrame) -> DataFrame:
    """Append ``inserts``, filling missing columns with nulls. Their keys are assumed to be new."""
    return table.unionByName(inserts, allowMissingColumns=True).select(*table.columns)


def apply_updates(
    table: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace matching rows with ``updates``, preserving the table's values for ``keep_cols``.

    The ``keep_cols`` columns must be absent from ``updates``.
    """
    merged_df = (
        table.select(*keys, *keep_cols).join(updates, list(keys))
        if keep_cols
        else updates
    )
    return apply_inserts(apply_deletes(table, updates, keys), merged_df)


def apply_ops(
    table: DataFrame,
    changes: Mapping[str, DataFrame],
    keys: Sequence[str],
    *,
    may_repeat: bool = False,
) -> DataFrame:
    """Apply any deletes, inserts and updates in ``changes``, in that order.

    Columns missing from the update rows keep their existing values.
    """
    if DELETE in changes:
        table = apply_deletes(table, changes[DELETE], keys, may_repeat=may_repeat)
    if INSERT in changes:
        table = apply_inserts(table, changes[INSERT])
    if UPDATE in changes:
        keep_cols = [
            column for column in table.columns if column not in changes[UPDATE].columns
        ]
        table = apply_updates(table, changes[UPDATE], keys, keep_cols)
    return table
