"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in a single scan; each task emits partial counts for Spark to
sum. Model size depends only on the number of languages and hash buckets, so the model can be
broadcast and prediction is a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from driftmend.errors import OptionError
from driftmend.llm.batches import (
    as_text,
    sizes_to_offsets,
    map_texts,
    iter_slices,
    to_struct_array,
    make_text_udf,
    to_utf8_bytes,
)
from driftmend.llm.words import GOLDEN_RATIO, LETTERS, split_words

UNDETERMINED = "und"

# Limit on languages * buckets. Caps the broadcast weight matrix at 128 MB.
MAX_WEIGHTS = 1 << 25

_LETTER = r"\p{L}"
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class NgramHasher:
    """Maps character n-grams of length 1 to ``longest`` to hash buckets."""

    longest: int = 4
    bucket_bits: int = 18

    @property
    def columns(self) -> int:
        """Number of hash buckets, plus a final sentinel for n-grams that cross a text boundary."""
        return (1 << self.bucket_bits) + 1

    def count_matrix(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and row offsets of a texts-by-buckets CSR matrix.

        Every stored entry has an implicit value of 1. Texts are lowercased, and each run of digits,
        punctuation and whitespace is collapsed to a single space.
        """
        normalized = pc.binary_join(
            split_words(pc.utf8_lower(texts), LETTERS).as_lists(), " "
        )
        padded = pc.binary_join_element_wise("", normalized, "", " ")
        offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        code_points = np.frombuffer(
            str(to_utf8_bytes(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
        )

        buckets = np.empty((len(code_points), self.longest), np.intp)
        hashes = np.zeros_like(code_points)
        cross_boundary_indices = np.empty(0, np.intp)
        for shift in range(self.longest):
            shifted = code_points[shift:]
            hashes[: len(shifted)] += shifted
            hashes *= GOLDEN_RATIO >> 32
            buckets[:, shift] = hashes >> (32 - self.bucket_bits)
            buckets[cross_boundary_indices, shift] = self.columns - 1
            cross_boundary_indices = np.append(
                cross_boundary_indices,
                np.maximum(offsets[1:] - shift - 1, offsets[:-1]),
            )
        return buckets.ravel(), offsets * self.longest


@dataclass(frozen=True)
class LanguageModel:
    """Trained naive Bayes model. ``log_likelihoods`` has shape (languages, ``hasher.columns``)."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on all labeled rows whose text contains a letter, without deduplicating them.

    If no rows qualify, the model has no languages. Raises ``OptionError`` if the number of distinct
    labels would make the model exceed ``MAX_WEIGHTS``.
    """
    examples = docs.select(
        col(label).cast("string").alias("label"), as_text(text).alias("text")
    )
    examples = examples.filter(col("label").isNotNull() & col("text").rlike(_LETTER))
    max_languages = MAX_WEIGHTS // hasher.columns
    label_counts = dict(
        examples.groupBy("label").count().orderBy("label").take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise OptionError(
            f"{label} has more than {max_languages} values; use fewer bucket bits"
        )
    languages = list(label_counts)
    ngram_counts = _count_ngrams(examples, languages, hasher)

    # Buckets unseen in training carry no signal, so their weight stays 0 for every language.
    seen_mask = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, seen_mask] + smoothing
    log_likelihoods = np.zeros(ngram_counts.shape, np.float32)
    log_likelihoods[:, seen_mask] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    log_priors = np.log(
        [count / sum(label_counts.values()) for count in label_counts.values()]
    )
    return LanguageModel(hasher, languages, log_priors, log_likelihoods)


def _count_ngrams(
    examples: DataFrame, languages: list[str], hasher: NgramHasher
) -> np.ndarray:
    shape = len(languages), hasher.columns

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64).ravel()
        for batch in batches:
            label_indices = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                buckets, offsets = hasher.count_matrix(batch["text"][chunk])
                np.add.at(
                    totals,
                    np.repeat(label_indices[chunk] * shape[1], np.diff(offsets))
                    + buckets,
                    1,
                )
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "n": totals[nonzero_cells]})

    partial_counts = map_texts(examples, count_partition, "cell bigint, n bigint")
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    counts[:, -1] = 0
    return counts


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add or overwrite ``lang_pred`` (the predicted language) and ``score`` (its probability).

    Predicts ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the first language in code point order. Texts are never truncated, and
    rows are classified independently.
    """
    predictions = docs.withColumn("lang_pred", _predict_language(docs, model, text))
    return predictions.withColumns(
        {"score": col("lang_pred.score"), "lang_pred": col("lang_pred.language")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    *,
    text: str = "text",
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. Rows are returned unchanged.
    """
    prediction = _predict_language(docs, model, text)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["language"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    hasher = model.hasher
    languages = model.languages
    log_priors = model.log_priors
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def predict(texts: pa.Array) -> pa.Array:
        buckets, offsets = hasher.count_matrix(texts)
        log_likelihoods = [
            np.add.reduceat(row[buckets], offsets[:-1], dtype=float)
            for row in broadcast_weights.value
        ]
        # All n-gram lengths cover the same characters, so average them to avoid overcounting.
        logits = np.column_stack(log_likelihoods) / hasher.longest + log_priors
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        predicted_languages = pa.array(languages).take(logits.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, _LETTER)
        return to_struct_array(
            language=pc.if_else(has_letter, predicted_languages, UNDETERMINED),
            score=pc.if_else(has_letter, scores, 0.0),
        )

    return make_text_udf(predict, "language string, score double", _SLICE_BYTES)(
        as_text(text)
    )
