"""Tests that each corpus pipeline stage removes its injected bad records and keeps clean documents."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from driftmend.sources.scratch import store
from tests.llm.corpus import create_documents_df, generate_random_words
from tests.support import create_arrow_table, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEMS_SCHEMA = "item_id bigint, text string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)

    def generate_line(word_count: int) -> str:
        return " ".join(generate_random_words(rng, word_count))

    clean_texts = {
        doc_id: "\n".join(generate_line(30) for _ in range(4)) for doc_id in range(30)
    }
    clean_texts |= {
        None: generate_line(20),
        30: generate_line(200),
        31: generate_line(50_000),
    }
    benchmark_text = generate_line(20)
    unique_line = generate_line(9)
    bad_texts_by_stage = {
        "language_id": {40: None, 41: "1234 5678"},
        "line_dedup": {50: clean_texts[0]},
        "near_duplicates": {60: clean_texts[30] + " more"},
        "decontamination": {70: f"{generate_line(40)} {benchmark_text.upper()}"},
    }
    texts = clean_texts | {51: f"{unique_line}\n{clean_texts[1]}"}
    texts |= {
        doc_id: text
        for cases in bad_texts_by_stage.values()
        for doc_id, text in cases.items()
    }
    labels = {
        doc_id: ("xx", "ab"[doc_id % 2]) if doc_id else (None, None) for doc_id in texts
    }
    rows = [(doc_id, text, *labels[doc_id], None) for doc_id, text in texts.items()]
    pq.write_table(
        create_arrow_table(ITEMS_SCHEMA, [(1, benchmark_text)]),
        tmp_path / "benchmark.parquet",
    )

    docs_df = create_documents_df(spark, [*rows, rows[2]], DOCUMENTS_SCHEMA)
    dtypes, remaining_ids = docs_df.dtypes, set(texts)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = store(stage(spark, docs_df, str(tmp_path)), name)
        remaining_ids -= set(bad_texts_by_stage[name])
        assert (
            docs_df.dtypes,
            {doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")},
        ) == (dtypes, remaining_ids)
    actual = collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")
    assert actual[-1] == (51, unique_line, len(unique_line))
    assert (len(actual[:-1]), {doc_id: text for doc_id, text, _ in actual[:-1]}) == (
        len(clean_texts),
        clean_texts,
    )

    mixed_df = mix_stage(spark, docs_df, str(tmp_path)).filter("source = 'a'")
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch") == [
        (doc_id, epoch) for doc_id in range(2, 31, 2) for epoch in (1, 2, 3)
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("benchmark", ITEMS_SCHEMA)):
        pq.write_table(create_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
