"""Tests for language identification: held-out accuracy, scoring and edge cases."""

import math
import zlib
from collections import Counter

import pytest

from driftmend.errors import OptionError
from driftmend.llm import queries
from driftmend.llm.language import (
    NgramHasher,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import create_documents_df, read_sample_rows
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string"
LABELLED_ROWS = [
    (1, "the thing", "en"),
    (2, "that, then", "en"),
    (3, "été à eau", "fr"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(4, None, "xx"), (5, "123", "xx"), (None, "zzz", None)]
    return train_language_model(
        create_documents_df(spark, LABELLED_ROWS + invalid_rows, SCHEMA),
        hasher=NgramHasher(2),
    )


def test_held_out_accuracy_exceeds_threshold(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir)}
    predictions = queries.language_id(spark, str(data_dir)).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels)
    assert {row.doc_id for row in held_out} == {
        i for i in labels if zlib.crc32(b"%d" % i) % 5 == 0
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.98 * len(
        held_out
    )


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark, model):
    def extract_ngrams(text: str) -> list[str]:
        padded = f" {text.replace(',', '').lower()} "
        return [padded[i : i + n] for n in (1, 2) for i in range(len(padded) - n + 1)]

    counts = {"en": Counter(), "fr": Counter()}
    for _, text, language in LABELLED_ROWS:
        counts[language].update(extract_ngrams(text))
    vocabulary = counts["en"] | counts["fr"]

    def compute_weight(language: str, prior: int) -> float:
        total = counts[language].total() + 0.1 * len(vocabulary)
        likelihoods = [
            (counts[language][g] + 0.1) / total
            for g in extract_ngrams("Thé, QÉ")
            if g in vocabulary
        ]
        return prior * math.sqrt(math.prod(likelihoods))

    weights = {"en": compute_weight("en", 2), "fr": compute_weight("fr", 1)}
    prediction = identify_languages(
        create_documents_df(spark, [(1, "Thé, QÉ")]), model
    ).first()
    assert prediction.lang_pred == max(weights, key=weights.get)
    assert prediction.score == pytest.approx(
        max(weights.values()) / sum(weights.values()), rel=1e-5
    )


def test_identifies_and_filters_edge_case_rows(spark, model):
    mostly_french = "the " * 1000 + "été " * 100_000
    rows = [
        (None, "THE"),
        (1, None),
        (2, ""),
        (3, "12 € …"),
        (4, mostly_french),
        *[(5, "eau")] * 2,
    ]
    docs_df = create_documents_df(spark, rows)
    actual = collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score > 0"
    )
    undetermined = [(doc_id, "und", False) for doc_id in (1, 2, 3)]
    assert actual == [
        (None, "en", True),
        *undetermined,
        (4, "fr", True),
        *[(5, "fr", True)] * 2,
    ]
    french_df = filter_by_language(docs_df, model, ["fr"])
    assert (french_df.columns, collect_sorted_rows(french_df, "doc_id")) == (
        docs_df.columns,
        [(4,), (5,), (5,)],
    )


def test_ties_resolve_alphabetically_and_fail_confidence_filter(spark):
    docs_df = create_documents_df(spark, [(1, "same", "zu"), (2, "same", "af")], SCHEMA)
    tied_model = train_language_model(docs_df)
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, tied_model), "lang_pred", "score"
        )
        == [("af", 0.5)] * 2
    )
    assert filter_by_language(docs_df, tied_model).isEmpty()


def test_handles_empty_training_and_inference_inputs(spark, model):
    empty_df = create_documents_df(spark, [], SCHEMA)
    result_df = identify_languages(
        create_documents_df(spark, [(1, "the")]), train_language_model(empty_df)
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_languages(empty_df, model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(OptionError, match="more than 1 values"):
        train_language_model(
            create_documents_df(spark, LABELLED_ROWS, SCHEMA),
            hasher=NgramHasher(bucket_bits=24),
        )
