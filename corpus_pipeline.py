"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is persisted to shared storage and read back as the next stage's ``docs``, so executor loss
never recomputes an earlier stage. All stages except the last preserve their input columns.
See each operator for how it handles nulls, long texts, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from driftmend.llm.decontamination import drop_contaminated
from driftmend.llm.language import filter_by_language, train_language_model
from driftmend.llm.line_dedup import dedup_lines
from driftmend.llm.mixing import explode_copies
from driftmend.llm.near_duplicates import drop_near_duplicates
from driftmend.llm.queries import load, mix_by_rotating_weights
from driftmend.sources.scratch import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match a labelled language.

    If the corpus has no labelled text to train on, it is returned unchanged.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and drop documents that become empty as a result."""
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    has_removed_lines = col("lines_removed") > 0
    columns = {name: col("original")[name] for name in docs.columns}
    columns["text"] = col("text")
    columns["n_chars"] = when(has_removed_lines, length("text")).otherwise(
        columns["n_chars"]
    )
    filtered_df = deduped_df.filter(~has_removed_lines | (col("text") != ""))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with benchmark passages."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per sampled copy of a document, with its size, target and ``epoch``."""
    return explode_copies(mix_by_rotating_weights(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
