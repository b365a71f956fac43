"""Update a small subset of documents without shuffling the rest of the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from driftmend.joins.bloom import KeyPrefilter, PrefilterResult


def split_affected_docs(
    docs: DataFrame, key: Column, affected_keys: DataFrame
) -> PrefilterResult:
    """Split ``docs`` into rows whose ``key`` may be in ``affected_keys`` and all other rows.

    ``affected_keys`` must have a single column and may contain null. Both splits preserve the
    input columns, regardless of their names.
    """
    keyed_df = docs.select(key.alias("key"), struct("*").alias("row"))
    splits = KeyPrefilter(affected_keys.toDF("key"), ["key"]).split(keyed_df)
    return PrefilterResult._make(df.select("row.*") for df in splits)
