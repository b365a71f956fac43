"""Predefined ``(spark, data_dir)`` queries that run each operator on a full corpus.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text).
"""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from driftmend.llm import credentials, language, mentions, mixing, tokens
from driftmend.llm.batches import as_text
from driftmend.llm.decontamination import find_contamination
from driftmend.llm.line_dedup import dedup_lines
from driftmend.llm.main_text import extract_main_text
from driftmend.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from driftmend.llm.personal_data import find_personal_data
from driftmend.llm.search import build_index, search
from driftmend.plans.ordering import rank_rows
from driftmend.sources.workspace import materialize

NUM_FOLDS = 5
QUERY_SAMPLE_INTERVAL = 50
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (20%) from training."""
    held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    docs = load(spark, data_dir).withColumn("held_out", held_out)
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hits per query, using the full text of every 50th document as a query."""
    docs = load(spark, data_dir)
    queries = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search(build_index(docs), queries, query_id="doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicates(
        load(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.count_tokens(load(spark, data_dir), tokenizer_file).select(
        "doc_id",
        octet_length(as_text("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_main_text(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. The counts and digest cover standalone rules only."""
    kinds = [rule.kind for rule in credentials.RULES if rule.stands_alone]
    return _summarize_spans(
        credentials.scan_secrets(load(spark, data_dir)), "stands_alone", kinds
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and a digest of matched items."""
    overlap_df = find_contamination(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. The counts and digest cover rule-based matches only."""
    return _summarize_spans(
        find_personal_data(load(spark, data_dir)), "by_rule", mentions.RULES
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate line sequences from the documents, keeping the first occurrence."""
    return dedup_lines(load(spark, data_dir).select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a data mix the same size as the corpus."""
    mixed_df = mix_by_rotating_weights(
        load(spark, data_dir).select("doc_id", "source", "text")
    )
    n_sampled = (col("size") * col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def mix_by_rotating_weights(docs: DataFrame) -> DataFrame:
    """Mix sources by word count, cycling weights 1, 2, 3 in code point order (nulls last)."""
    sources = docs.select(
        isnull("source").alias("unnamed"), col("source").cast("string")
    )
    ranked_df = rank_rows(
        materialize(sources.distinct()), ["unnamed", "source"], "place"
    ).rows
    weights = ranked_df.selectExpr("source", "(place - 1) % 3 + 1 AS weight")
    metrics = mixing.measure_text("text")
    return mixing.mix_sources(docs, weights, metrics["size"], metrics["quality"])


def _summarize_spans(
    scanned_df: DataFrame, flag_field: str, kinds: Iterable[str]
) -> DataFrame:
    """Count and hash the spans where ``flag_field`` is true, and serialize all spans as text."""
    base_spans = F.filter("spans", lambda span: span[flag_field])

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def serialize_spans(spans: Column | str) -> Column:
        texts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(texts, ",")

    return scanned_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
