"""Deduplicate runs of consecutive lines across a corpus using winnowing.

A *window* is the shortest run starting or ending at a given line that is long enough to be removed.
Each window's fingerprint is its minimum line hash (Schleimer, Wilkerson and Aiken, 2003). Identical
windows select the same line, so all copies of a run have fingerprints at the same offsets.

Each occurrence of a fingerprint is joined to its first occurrence, and the match is extended in
both directions. A frequent line appears in many contexts, so windows not covered by the extended
match are joined again, this time to the first occurrence of the same window. Both joins are
many-to-one, so even a line that appears in every document causes no join explosion. Only the texts
that change are shuffled.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from driftmend.errors import OptionError
from driftmend.llm.affected import split_affected_docs
from driftmend.llm.batches import (
    as_text,
    sizes_to_offsets,
    list_sums,
    to_list_array,
    list_parent_indices,
    ranges,
    iter_slices,
    to_struct_array,
    make_text_udf,
)
from driftmend.llm.spans import merge_spans
from driftmend.llm.words import NON_SPACE, count_words
from driftmend.sources.scratch import ScratchDirectory, store

_WHITE_SPACE = " \t\n\v\f\r"

# ``before`` and ``after`` hold the hashes of neighboring lines, nearest first. ``left`` and
# ``right`` are the number of lines a window extends on each side of the fingerprint line.
_FINGERPRINTS_SCHEMA = """array<struct<
    fingerprint: bigint, line: int, before: array<bigint>, after: array<bigint>,
    windows: array<struct<left: int, right: int>>
>>"""


def dedup_lines(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    min_lines: int = 3,
    min_words: int = 50,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and add or overwrite ``lines_removed``.

    A run of ``min_lines`` lines, or of fewer lines with at least ``min_words`` words, is removed if
    an identical run starts earlier in the same text or in a document with a lower id. The first
    occurrence of every line is therefore kept. Matching ignores leading and trailing whitespace.
    Blank lines are also ignored, and are removed only if they fall inside a removed range.

    Returns one row per input row, with other columns unchanged. Null texts stay null, a text whose
    lines are all removed becomes empty, and long texts are processed in full. Null ids sort first,
    and different texts with the same id are ordered by hash. Rows with the same id and text are
    treated as one document and get the same result.
    """
    if min_lines < 1 or min_words < 1:
        raise OptionError("min_lines and min_words must be at least 1")
    doc_key = struct(col(doc_id).alias("id"), xxhash64(text).alias("hash")).alias("doc")
    winnow_udf = make_text_udf(
        lambda texts: _winnow(texts, min_lines, min_words), _FINGERPRINTS_SCHEMA
    )
    with ScratchDirectory(docs.sparkSession, "line-dedup") as scratch:
        fingerprints = scratch.store(
            docs.select(doc_key, inline(winnow_udf(as_text(text))))
        )
        runs = store(
            merge_spans(_find_duplicate_windows(fingerprints, scratch), "doc"),
            "repeated-runs",
        )

    docs = docs.drop("lines_removed").withColumn(text, col(text).cast("string"))
    candidates, unaffected = split_affected_docs(docs, doc_key, runs.select("doc"))
    joined = candidates.select(doc_key, struct("*").alias("row")).join(
        runs, "doc", "left"
    )
    has_runs = col("spans").isNotNull()
    original_text = col("row")[text]
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream text filter.
    deduped_text = arrow_udf(_delete_runs, "string").asNondeterministic()(
        when(has_runs, make_valid_utf8(original_text)).otherwise(""),
        coalesce("spans", array()),
    )
    columns = {name: col("row")[name] for name in docs.columns}
    columns[text] = when(has_runs, deduped_text).otherwise(original_text)
    columns["lines_removed"] = expr(
        "nvl(aggregate(spans, 0L, (n, s) -> n + s.end - s.start), 0)"
    )
    deduped_docs = joined.select(
        *(column.alias(name) for name, column in columns.items())
    )
    return deduped_docs.union(unaffected.withColumn("lines_removed", lit(0)))


def _find_duplicate_windows(
    fingerprints: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return (doc, start, end) for every window that duplicates an earlier one."""
    first_occurrences = _find_first_occurrences(
        fingerprints, "fingerprint", scratch, "before", "after"
    )
    extended_matches = fingerprints.join(first_occurrences, "fingerprint").withColumns(
        {
            "same_before": _count_matching_lines("before"),
            "same_after": _count_matching_lines("after"),
        }
    )
    windows = extended_matches.select("*", inline("windows")).selectExpr(
        "doc",
        "line",
        "line - left AS start",
        "line + right + 1 AS end",
        "left <= same_before AND right <= same_after AS is_reached",
        f"{_IS_LATER_OCCURRENCE} AS is_later",
        "xxhash64(fingerprint, left, slice(before, 1, left), slice(after, 1, right)) AS content",
    )
    windows = scratch.store(windows.filter("is_later"))

    unmatched = windows.filter("NOT is_reached")
    content_matches = unmatched.join(
        _find_first_occurrences(unmatched, "content", scratch), "content"
    ).filter(_IS_LATER_OCCURRENCE)
    span_columns = "doc", "start", "end"
    return (
        windows.filter("is_reached")
        .select(*span_columns)
        .union(content_matches.select(*span_columns))
    )


_IS_LATER_OCCURRENCE = "NOT (doc = origin.doc AND line = origin.line)"


def _find_first_occurrences(
    occurrences: DataFrame, key: str, scratch: ScratchDirectory, *extra_columns: str
) -> DataFrame:
    """Return the first occurrence of each duplicated key as an ``origin`` struct."""
    first_occurrence = F.min(struct("doc", "line", *extra_columns)).alias("origin")
    key_stats = occurrences.groupBy(key).agg(
        first_occurrence, count("*").alias("copies")
    )
    return scratch.store(key_stats.filter("copies > 1").drop("copies"))


def _count_matching_lines(side: str) -> Column:
    """Count the consecutive lines on one side of a fingerprint that match its first occurrence."""
    matches = zip_with(
        side,
        f"origin.{side}",
        lambda line_hash, origin_hash: line_hash.eqNullSafe(origin_hash),
    )
    return array_position(array_append(matches, False), False) - 1


class _LineBatch(NamedTuple):
    """A batch of texts split into lines. ``filled`` indexes the non-blank lines, grouped by text."""

    raw: pa.ListArray
    trimmed: pa.Array
    filled: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        raw = pc.split_pattern(texts, "\n")
        trimmed = pc.ascii_trim(raw.flatten(), _WHITE_SPACE)
        nonblank_indices = np.flatnonzero(pc.binary_length(trimmed))
        return cls(
            raw,
            trimmed.take(nonblank_indices),
            nonblank_indices,
            np.searchsorted(nonblank_indices, raw.offsets),
        )


def _compute_window_bounds(
    lines: _LineBatch, min_lines: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last line index (inclusive) of every window."""
    word_offsets = sizes_to_offsets(count_words(lines.trimmed, NON_SPACE))
    line_indices = np.arange(len(lines.trimmed))
    min_words_ends = np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - 1
    min_words_starts = (
        np.searchsorted(word_offsets, word_offsets[1:] - min_words, side="right") - 1
    )
    forward_ends = np.minimum(line_indices + min_lines - 1, min_words_ends)
    backward_starts = np.maximum(line_indices - min_lines + 1, min_words_starts)

    text_indices = list_parent_indices(lines.bounds)
    forward_mask = forward_ends < lines.bounds[text_indices + 1]
    backward_mask = (backward_starts >= lines.bounds[text_indices]) & (
        forward_ends[backward_starts] != line_indices
    )
    return np.append(
        line_indices[forward_mask], backward_starts[backward_mask]
    ), np.append(forward_ends[forward_mask], line_indices[backward_mask])


def _winnow(texts: pa.Array, min_lines: int, min_words: int) -> pa.Array:
    lines = _LineBatch.of(texts)
    line_bytes = lines.trimmed.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, line_bytes), np.uint64).view(np.int64)
    first_lines, last_lines = _compute_window_bounds(lines, min_lines, min_words)
    min_indices = first_lines
    for step in range(1, (last_lines - first_lines).max(initial=0) + 1):
        candidates = np.minimum(first_lines + step, last_lines)
        min_indices = np.where(
            hashes[candidates] <= hashes[min_indices], candidates, min_indices
        )

    sort_order = np.argsort(min_indices, kind="stable")
    left = (min_indices - first_lines)[sort_order]
    right = (last_lines - min_indices)[sort_order]
    selected_lines, window_counts = np.unique(min_indices, return_counts=True)
    window_offsets = sizes_to_offsets(window_counts)
    max_left, max_right = (
        np.maximum.reduceat(x, window_offsets[:-1]) for x in (left, right)
    )
    fingerprints = to_struct_array(
        fingerprint=hashes[selected_lines],
        line=selected_lines
        - lines.bounds[list_parent_indices(lines.bounds)[selected_lines]],
        before=to_list_array(
            hashes[-ranges(1 - selected_lines, max_left)], sizes_to_offsets(max_left)
        ),
        after=to_list_array(
            hashes[ranges(selected_lines + 1, max_right)], sizes_to_offsets(max_right)
        ),
        windows=to_list_array(to_struct_array(left=left, right=right), window_offsets),
    )
    return to_list_array(fingerprints, np.searchsorted(selected_lines, lines.bounds))


def _delete_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _delete_runs_in_slice(texts[chunk], runs[chunk])
            for chunk in iter_slices(texts)
        ]
    )


def _delete_runs_in_slice(texts: pa.Array, runs: pa.ListArray) -> pa.Array:
    lines = _LineBatch.of(texts)
    base_offsets = lines.bounds[pc.list_parent_indices(runs).to_numpy()]
    starts, ends = (
        base_offsets + runs.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    first_lines = lines.filled[starts]
    last_lines = lines.filled[ends - 1]

    raw_offsets = lines.raw.offsets.to_numpy()
    keep_mask = np.ones(raw_offsets[-1], np.bool_)
    keep_mask[ranges(first_lines, last_lines - first_lines + 1)] = False
    keep_mask &= (list_sums(keep_mask[lines.filled], lines.bounds) > 0)[
        list_parent_indices(raw_offsets)
    ]
    remaining_lines = to_list_array(
        lines.raw.flatten().filter(keep_mask),
        sizes_to_offsets(list_sums(keep_mask, raw_offsets)),
    )
    return pc.binary_join(remaining_lines, "\n")
