"""Utilities for spans: rows that represent half-open intervals ``[start, end)``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)


def merge_spans(spans: DataFrame, doc_id_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per document."""
    window = Window.partitionBy(doc_id_col).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("stretch", count_if("opens").over(window))
        .groupBy(doc_id_col, "stretch")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(doc_id_col)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
