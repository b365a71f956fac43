"""Change data capture (CDC) feeds: rows with the key, ``change_id``, ``op`` and the after-image.

For each key, the change with the highest ``change_id`` wins. ``op`` 'delete' removes the key and
any other op is an upsert, so duplicate and out-of-order changes are safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, struct, when

from driftmend.frames import latest, union_by_name
from driftmend.operators.apply import apply_deletes, apply_inserts
from driftmend.operators.diff import derive_sync_op
from driftmend.spec import DELETE


def apply_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply the latest change for each key, as determined by the ``order_by`` columns."""
    latest_df = latest(changes, keys, struct(*order_by))
    return apply_inserts(
        apply_deletes(table, latest_df, keys), latest_df.filter(col("op") != DELETE)
    )


def compute_daily_diffs(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the diff a sync would find after each ``change_date``, starting from ``table``.

    Returns ``change_date``, ``op`` and the table's columns for each key written that day; ``op``
    is null if the writes had no net effect. A synced target holds the source's state from the
    previous day, so each key's last change of the day is compared with its previous state. All
    days are processed in one pass, and each key's window partition holds one row per day.
    """
    value_struct = struct(*(column for column in table.columns if column not in keys))
    changed_keys = changes.select(*keys).distinct()
    daily_latest_df = latest(changes, [*keys, "change_date"], "change_id")
    states_df = union_by_name(
        table.join(changed_keys, list(keys), "left_semi").select(
            *keys, value_struct.alias("state")
        ),
        daily_latest_df.select(
            *keys, "change_date", when(col("op") != DELETE, value_struct).alias("state")
        ),
    )
    history_window = Window.partitionBy(*keys).orderBy("change_date")
    return (
        states_df.withColumn("before", lag("state").over(history_window))
        .filter("change_date IS NOT NULL")
        .select("change_date", derive_sync_op("state", "before"), *keys, "state.*")
    )
