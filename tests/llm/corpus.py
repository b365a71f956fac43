"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row doc count size key weight bucket spans score sketch shingle host page draw template "
    "n_tokens lang_pred lines_removed component_id kept copies target text_hash original"
).split()


def create_documents_df(
    spark, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = create_df(spark, schema, rows).repartition(3)
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random alphabetic words with a low probability of duplicates."""
    return ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(count)]


def read_sample_rows(data_dir: Path, table_name: str = "documents") -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
