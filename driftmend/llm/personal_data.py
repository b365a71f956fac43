"""Detect personal data (PII) by bootstrapping from rule-based matches.

Validated emails, IP addresses, card numbers and phone numbers are the seeds. Their context phrases,
such as "call me on", become patterns. Patterns and identifiers form a bipartite graph that Spark
scores iteratively: a pattern's confidence comes from its adjacent identifiers, and an identifier
takes the confidence of its best pattern. A local phone number or obfuscated address is detected
because it appears in the same contexts as known identifiers, and can then support more patterns.

A phrase that mostly appears next to ordinary words is not evidence of PII, however many seeds it
matches. A second scan therefore counts phrases across the whole corpus. No text is shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from driftmend.llm.batches import as_text, make_text_udf
from driftmend.llm.mentions import (
    CONTEXT_WORDS,
    RULES,
    PII_HINT_PATTERN,
    find_mentions,
    normal_form,
)
from driftmend.llm.shingle_filter import build_shingle_filter, count_shingles
from driftmend.llm.words import ALPHANUMERIC, hash_shingles, split_words
from driftmend.sources.scratch import ScratchDirectory, store

_PATTERN_TYPE = pa.struct(
    {"shape": pa.string(), "side": pa.string(), "phrase": pa.string()}
)
_MENTION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "value": pa.string(),
        "patterns": pa.list_(_PATTERN_TYPE),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting a context pattern.

    Attributes:
        min_support: Minimum number of distinct known identifiers of one kind next to the pattern.
        min_confidence: Minimum mean confidence of the pattern's identifiers. Unknown identifiers
            count as 0, and one extra is added as smoothing to penalize patterns with low support.
        min_selectivity: Minimum fraction of the phrase's occurrences that are next to identifiers.
        max_iterations: Maximum number of propagation steps from the seeds.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    min_selectivity: float = 0.25
    max_iterations: int = 5


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Detect personal data and return (doc_id, spans) for each input row.

    A span is (kind, start, end, by_rule, confidence), with 0-based, end-exclusive code point
    offsets. Spans are sorted by start, then by ``RULES`` order. Every occurrence of a discovered
    identifier is reported. ``seeds`` can add known identifiers (kind, value), including new kinds.

    Null and empty texts have no spans, and texts are scanned in full regardless of length. IDs may
    be null or duplicated, and duplicate texts do not increase pattern support. Confidence ties go
    to the kind that sorts last. Seeds containing a null are ignored, as are other columns.
    """
    texts = docs.select(col(doc_id).alias("doc_id"), as_text(text).alias("text"))
    mentions_col = make_text_udf(
        _scan_mentions, from_arrow_type(pa.list_(_MENTION_TYPE))
    )("text").alias("mentions")
    row_id = monotonically_increasing_id().alias("row")
    with ScratchDirectory(docs.sparkSession, "personal-data") as scratch:
        scanned = scratch.store(texts.select(row_id, "doc_id", mentions_col))
        mentions = scanned.select("row", inline("mentions"))
        identifiers = mentions.select("value", "kind")
        if seeds is not None:
            normalized_value = make_text_udf(_normalize_values, "string")(
                as_text("value")
            )
            identifiers = identifiers.union(seeds.select(normalized_value, "kind"))
        identifiers = identifiers.dropna().withColumn("confidence", lit(1.0))

        graph = scratch.store(_build_pattern_graph(mentions, texts, config, scratch))
        spans = _collect_spans(
            mentions, _bootstrap_identifiers(graph, identifiers, config, scratch)
        )
        spans_col = coalesce("spans", array()).alias("spans")
        return store(
            scanned.join(spans, "row", "left").select("doc_id", spans_col),
            "personal-data",
        )


def _scan_mentions(texts: pa.Array) -> pa.Array:
    candidate_texts = pc.if_else(
        pc.match_substring_regex(texts, PII_HINT_PATTERN.pattern), texts, ""
    ).to_pylist()
    return pa.array(
        [find_mentions(text) if text else [] for text in candidate_texts],
        pa.list_(_MENTION_TYPE),
    )


def _normalize_values(values: pa.Array) -> pa.Array:
    return pa.array(map(normal_form, values.to_pylist()), pa.string())


def _hash_phrases(phrases: pa.Array) -> pa.Array:
    hashes, _ = hash_shingles(split_words(phrases, ALPHANUMERIC), CONTEXT_WORDS)
    return pa.array(hashes.view(np.int64))


def _build_pattern_graph(
    mentions: DataFrame,
    texts: DataFrame,
    config: BootstrapConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return (pattern, value, degree) edges for patterns with sufficient degree and selectivity."""
    edges = mentions.select(explode("patterns").alias("pattern"), "value")
    edges = scratch.store(edges.groupBy("pattern", "value").count())
    patterns = (
        edges.groupBy("pattern")
        .agg(F.count("*").alias("degree"), F.sum("count").alias("mentions"))
        .where(col("degree") >= config.min_support)
        .withColumn("shingle", make_text_udf(_hash_phrases, "bigint")("pattern.phrase"))
        .withColumn("width", size(split("pattern.phrase", " ")))
    )
    patterns = scratch.store(patterns)
    pattern_counts = patterns.join(
        count_shingles(texts, build_shingle_filter(patterns)), "shingle"
    )
    selective_patterns = pattern_counts.where(
        col("mentions") >= config.min_selectivity * col("occurrences")
    )
    return edges.drop("count").join(
        scratch.store(selective_patterns.select("pattern", "degree")), "pattern"
    )


def _bootstrap_identifiers(
    graph: DataFrame,
    seeds: DataFrame,
    config: BootstrapConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return (value, kind, confidence) for the seeds and identifiers found by accepted patterns."""

    def keep_highest_confidence(df: DataFrame) -> DataFrame:
        best = F.max(struct("confidence", "kind")).alias("best")
        return scratch.store(df.groupBy("value").agg(best).select("value", "best.*"))

    identifiers = keep_highest_confidence(seeds)
    count = identifiers.count()
    for _ in range(config.max_iterations):
        accepted_patterns = (
            graph.join(identifiers, "value")
            .groupBy("pattern", "degree", "kind")
            .agg(
                expr("count(*) AS support"),
                expr("sum(confidence) / (degree + 1) confidence"),
            )
            .where(col("support") >= config.min_support)
            .where(col("confidence") >= config.min_confidence)
        )
        discovered = graph.join(scratch.store(accepted_patterns), "pattern").select(
            *identifiers.columns
        )
        identifiers = keep_highest_confidence(identifiers.union(discovered))
        prev_count = count
        if (count := identifiers.count()) == prev_count:
            break
    return identifiers


def _collect_spans(mentions: DataFrame, identifiers: DataFrame) -> DataFrame:
    rule_matches = mentions.where("kind IS NOT NULL").selectExpr(
        "*", "1D confidence", "true by_rule"
    )
    candidates = (
        mentions.where("kind IS NULL").drop("kind").withColumn("by_rule", lit(False))
    )
    rule_order = array_position(lit(list(RULES)), col("kind")).alias("rule")
    span = struct("kind", "start", "end", "by_rule", "confidence").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", rule_order, span)))
    spans = rule_matches.unionByName(candidates.join(identifiers, "value"))
    return spans.groupBy("row").agg(sorted_spans["span"].alias("spans"))
