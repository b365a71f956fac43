"""Tests for benchmark decontamination, checked against a brute-force SQL reference."""

import random

import pyarrow.parquet as pq
import pytest

from driftmend.llm import queries
from driftmend.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from driftmend.llm.expected import CONTAMINATION_SQL
from tests.llm.corpus import create_documents_df, generate_random_words
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_tables, tmp_path):
    if request.param == "sample":
        return sample_tables / "sf0.01"
    rng = random.Random(7)

    def generate_tokens(count: int) -> list[str]:
        return rng.choices(["a", "A", "é", "É", "7"], k=count)

    items = [
        generate_tokens(count) for count in (4, 5, 6, 12, 13, 14, 30, 30, 30, 40, 40)
    ]
    item_texts = [
        *map(" ".join, items),
        " ".join(items[7]),
        "rare",
        "two words",
        "...",
        None,
    ]
    doc_texts = [
        None,
        "",
        "Rare!",
        "two",
        "words two words",
        "rare" + " x" * 19,
        "rare" + " x" * 20,
    ]
    for _ in range(200):
        item = rng.choice(items)
        excerpt = item[rng.randrange(4) : rng.randint(4, len(item))]
        words = [
            *generate_tokens(rng.randrange(3)),
            *excerpt,
            *generate_tokens(rng.randrange(3)),
        ]
        doc_texts.append(rng.choice([" ", ",\n", "_"]).join(words))
    doc_texts.append("x " * 3000 + " ".join(items[8]))
    tables = {
        "documents": ("doc_id bigint, text string", doc_texts),
        "benchmark": (ITEMS_SCHEMA, item_texts),
    }
    for name, (schema, values) in tables.items():
        pq.write_table(
            create_arrow_table(schema, enumerate(values)), tmp_path / f"{name}.parquet"
        )
    return tmp_path


def test_query_matches_reference_sql(spark, folder):
    expected = connect_duckdb(folder).sql(CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.decontamination(spark, str(folder)).toArrow(), expected)


def test_partial_containment_detects_near_duplicates(spark):
    rng = random.Random(1)
    item = generate_random_words(rng, 10)
    variants = [
        [word if rng.random() < 0.75 else "other" for word in item] for _ in range(60)
    ]
    docs_df = create_documents_df(
        spark, enumerate(" ".join(["before", *words]) for words in variants)
    )
    config = ContaminationConfig(window_words=10, shingle_words=1, min_containment=0.8)
    result_df = find_contamination(
        docs_df, create_documents_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA), config
    )
    expected = [[(1, 11)] if words.count("other") <= 2 else [] for words in variants]
    assert collect_sorted_rows(result_df, "doc_id", "spans") == list(
        enumerate(expected)
    )


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    long_clean_text = "leaked item " + "filler " * 200_000
    rows = [(None, "leaked item"), (None, "clean"), (1, "Leaked, item"), (1, None)]
    docs_df = create_documents_df(spark, [*rows, *[(2, long_clean_text)] * 2])
    clean_df = drop_contaminated(
        docs_df, create_documents_df(spark, [(None, "leaked item")] * 2, ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        rows[1],
        rows[3],
        *[(2, long_clean_text)] * 2,
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a b")]], ids=["no documents", "no items"])
def test_finds_no_contamination_for_empty_inputs(spark, rows):
    benchmark_df = create_documents_df(
        spark, [] if rows else [(1, "a b")], ITEMS_SCHEMA
    )
    result_df = find_contamination(create_documents_df(spark, rows), benchmark_df)
    assert collect_sorted_rows(result_df, "n_words", "item_ids", "contaminated") == [
        (2, [], False)
    ] * len(rows)
