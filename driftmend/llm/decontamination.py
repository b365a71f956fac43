"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, and each window is a set of (shingle, offset)
pairs. A document span that meets the containment threshold must contain at least one of the
window's rarest shingles, its *prefix*; for exact matching the prefix is a single shingle. Shingle
frequencies are computed over the whole corpus. Only occurrences of prefix shingles are joined.
Length and positional filters then prune candidates where the window cannot fit, and the rest are
verified word by word over a window-sized span.

Document texts are scanned twice and never shuffled. Only a bounded-size Bloom filter is broadcast,
so the benchmark can be arbitrarily large.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from driftmend.errors import OptionError
from driftmend.llm.affected import split_affected_docs
from driftmend.llm.batches import (
    as_text,
    sizes_to_offsets,
    to_list_array,
    list_parent_indices,
    ranges,
    to_struct_array,
    make_text_udf,
)
from driftmend.llm.shingle_filter import (
    ShingleFilter,
    build_shingle_filter,
    count_shingles,
)
from driftmend.llm.spans import merge_spans
from driftmend.llm.words import ALPHANUMERIC, hash_shingles, split_words
from driftmend.sources.scratch import ScratchDirectory, store

# ``nearby`` holds the document's words around the shingle, starting at word index ``nearby_start``.
_PROBE_SCHEMA = """n_words bigint, probes array<struct<
    shingle: bigint, position: int, nearby_start: int, nearby: array<string>
>>"""


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching parameters and thresholds for flagging a document as contaminated.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.

    Attributes:
        window_words: Words per sliding window. A shorter benchmark item forms a single window.
        shingle_words: Words per shingle. Only affects performance when ``min_containment`` is 1.
        min_containment: Minimum fraction of a window's shingles that a span must contain at the
            same offsets to match. Values below 1 also match copies with substituted words.
        min_share: Minimum fraction of a document's words that must be covered by matches.
    """

    window_words: int = 13
    shingle_words: int = 5
    min_containment: float = 1.0
    min_share: float = 0.05

    @property
    def width(self) -> int:
        """Number of words per shingle in a full-length window."""
        return min(self.shingle_words, self.window_words)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Match ``benchmark`` items (item_id, text) against ``docs``, returning one row per input row.

    The output columns are doc_id, text_hash, n_words, spans (matched word ranges, zero-based and
    end-exclusive), n_hit (matched word count), item_ids (sorted ascending) and contaminated.

    Null texts on either side have no words and never match. Texts are never truncated. Rows are
    evaluated independently, so ids may be null or duplicated. Duplicate items count once, and items
    with a null id can match but are omitted from item_ids. Other input columns are ignored.
    """
    if config.width < 1 or not 0 < config.min_containment <= 1:
        raise OptionError(
            f"windows and shingles need words, and containment a share; got {config}"
        )
    texts = docs.select(
        col(doc_id).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        as_text(text).alias("text"),
    )
    with ScratchDirectory(docs.sparkSession, "decontamination") as scratch:
        windows = scratch.store(_build_benchmark_windows(benchmark, config))
        prefixes = scratch.store(
            _select_prefix_shingles(windows, texts, config, scratch)
        )
        probed = texts.withColumn(
            "probed", _probe_prefixes(build_shingle_filter(prefixes), config)
        )
        row_id = monotonically_increasing_id().alias("row")
        doc_probes = scratch.store(
            probed.select(row_id, "doc_id", "text_hash", "probed.*")
        )
        occurrences = scratch.store(_find_occurrences(doc_probes, prefixes))
        return store(
            _summarize_contamination(doc_probes, occurrences, windows, config),
            "contamination",
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    report = find_contamination(docs, benchmark, config, doc_id=doc_id, text=text)
    flagged = store(
        report.filter("contaminated").select("doc_id", "text_hash"), "contaminated"
    )
    candidates, unaffected = split_affected_docs(
        docs, xxhash64(text), flagged.select("text_hash")
    )
    join_condition = candidates[doc_id].eqNullSafe(flagged["doc_id"]) & (
        xxhash64(candidates[text]) == flagged["text_hash"]
    )
    return unaffected.union(candidates.join(flagged, join_condition, "left_anti"))


def _ceil_fraction(fraction: float, total: Column) -> Column:
    """Compute ``ceil(fraction * total)`` in integer arithmetic to avoid floating-point error."""
    ratio = Fraction(fraction).limit_denominator()
    dividend = total.cast("bigint") * ratio.numerator + ratio.denominator - 1
    return call_function("div", dividend, lit(ratio.denominator))


def _build_benchmark_windows(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return one (item_id, words, shingles) row per distinct window of each benchmark item."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        hashes, offsets = hash_shingles(words, config.width)
        return to_struct_array(
            words=words.as_lists(),
            shingles=to_list_array(hashes.view(np.int64), offsets),
        )

    tokenized_item = make_text_udf(
        tokenize, "words array<string>, shingles array<bigint>"
    )(as_text("text"))
    window_starts_sql = (
        f"sequence(1, greatest(size(item.words) - {config.window_words - 1}, 1))"
    )
    return (
        benchmark.select("item_id", tokenized_item.alias("item"))
        .selectExpr(
            "*",
            f"explode(IF(size(item.words) > 0, {window_starts_sql}, NULL)) AS start",
        )
        .selectExpr(
            "item_id",
            f"slice(item.words, start, {config.window_words}) AS words",
            f"slice(item.shingles, start, {config.window_words - config.width + 1}) AS shingles",
        )
        .distinct()
    )


def _select_prefix_shingles(
    windows: DataFrame,
    texts: DataFrame,
    config: ContaminationConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of mismatches allowed."""
    num_shingles = size("shingles")
    shingles = (
        windows.select("words", "shingles")
        .distinct()
        .select(
            "words",
            num_shingles.alias("size"),
            _ceil_fraction(config.min_containment, num_shingles).alias("needed"),
            (size("words") - num_shingles + 1).alias("width"),
            posexplode("shingles").alias("offset", "shingle"),
        )
    )
    shingles = scratch.store(shingles)
    shingle_counts = scratch.store(
        count_shingles(texts, build_shingle_filter(shingles))
    )
    frequency = zeroifnull("occurrences")
    by_frequency = Window.partitionBy("words").orderBy(frequency, "shingle", "offset")
    return (
        shingles.join(shingle_counts, "shingle", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= size - needed + 1")
    )


def _probe_prefixes(
    prefix_filter: ShingleFilter, config: ContaminationConfig
) -> Column:
    """Return a struct column with each text's word count and candidate prefix shingle matches."""

    def probe(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        positions, shingles = prefix_filter.find(words)
        offsets = np.searchsorted(positions, words.bounds)
        text_starts = words.bounds[list_parent_indices(offsets)]
        text_ends = words.bounds[list_parent_indices(offsets) + 1]
        context_starts = np.maximum(
            positions - (config.window_words - config.width), text_starts
        )
        context_sizes = (
            np.minimum(positions + config.window_words, text_ends) - context_starts
        )
        probes = to_struct_array(
            shingle=shingles,
            position=positions - text_starts,
            nearby_start=context_starts - text_starts,
            nearby=to_list_array(
                words.values.take(ranges(context_starts, context_sizes)),
                sizes_to_offsets(context_sizes),
            ),
        )
        return to_struct_array(
            n_words=words.counts, probes=to_list_array(probes, offsets)
        )

    return make_text_udf(probe, _PROBE_SCHEMA)("text")


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return (row, start, end, words) for every document span that matches a benchmark window."""
    overlap_sql = """size(filter(
        sequence(1, size), i -> slice(stretch, i, width) = slice(words, i, width)
    ))"""
    return (
        doc_probes.select("row", "n_words", inline("probes"))
        .join(prefixes, "shingle")
        .filter("size(words) <= n_words")
        .withColumn("start", col("position") - col("offset"))
        .filter("start BETWEEN 0 AND n_words - size(words)")
        .withColumn(
            "stretch", expr("slice(nearby, start - nearby_start + 1, size(words))")
        )
        .filter(f"IF(start >= nearby_start, {overlap_sql} >= needed, false)")
        .selectExpr("row", "start", "start + size(words) AS end", "words")
    )


def _summarize_contamination(
    doc_probes: DataFrame,
    occurrences: DataFrame,
    windows: DataFrame,
    config: ContaminationConfig,
) -> DataFrame:
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    matched_items = occurrences.join(windows, "words").groupBy("row").agg(item_ids)
    min_matched_words = greatest(
        _ceil_fraction(config.min_share, col("n_words")), lit(1)
    )
    return (
        doc_probes.join(merge_spans(occurrences, "row"), "row", "left")
        .join(matched_items, "row", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .withColumn(
            "n_hit", expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
        )
        .withColumn("contaminated", col("n_hit") >= min_matched_words)
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            "spans",
            "n_hit",
            "item_ids",
            "contaminated",
        )
    )
