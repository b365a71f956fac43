"""Tests for line deduplication against a brute-force reference implementation."""

import random

import pytest

from driftmend.llm import queries
from driftmend.llm.line_dedup import dedup_lines
from tests.llm.corpus import create_documents_df, read_sample_rows
from tests.support import collect_sorted_rows


def dedup_lines_reference(
    texts: list[str], min_lines: int, min_words: int
) -> list[tuple[str, int]]:
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, min(start + min_lines, len(lines)) + 1):
                window = tuple(lines[start:end])
                if (
                    len(window) >= min_lines
                    or len(" ".join(window).split()) >= min_words
                ):
                    removed.update(range(start, end) if window in seen else ())
                    seen.add(window)
        results.append(
            (
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 50), (6, 9)])
def test_removes_repeated_sequences_when_all_lines_are_frequent(
    spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "d", "e f", "g h i", "é " * 8 + "j"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(150)]
    docs_df = create_documents_df(spark, enumerate(texts))
    deduped_df = dedup_lines(docs_df, min_lines=min_lines, min_words=min_words)
    actual = [
        row[1:]
        for row in collect_sorted_rows(deduped_df, "doc_id", "text", "lines_removed")
    ]
    assert actual == dedup_lines_reference(texts, min_lines, min_words)


def test_line_dedup_query_matches_reference(spark, sample_tables):
    rows = sorted(
        read_sample_rows(sample_tables / "sf0.01"), key=lambda row: row["doc_id"]
    )
    actual = collect_sorted_rows(
        queries.line_dedup(spark, str(sample_tables / "sf0.01"))
    )
    assert [row[1:] for row in actual] == dedup_lines_reference(
        [row["text"] for row in rows], 3, 50
    )


def test_handles_edge_case_rows(spark):
    passage = "word " * 50
    cases = [
        (None, "x\ny\nz", "x\ny\nz", 0),
        (1, None, None, 0),
        (2, "\n\n\n\n\n", "\n\n\n\n\n", 0),
        (3, "\nx\ny\nz\n", "", 3),
        (4, "own\n\n x\r\n\ny\nz\nend\n", "own\n\nend\n", 3),
        (5, "x\ny", "x\ny", 0),
        *[(6, f"{passage}\nk", f"{passage}\nk", 0)] * 2,
        (7, f"m\n{passage}", "m", 1),
        (8, "again\n" * 20_000, "again\n", 19_999),
    ]
    docs_df = create_documents_df(spark, [case[:2] for case in cases])
    actual = collect_sorted_rows(
        dedup_lines(docs_df), "doc_id", "text", "lines_removed", "doc"
    )
    assert actual == [
        (doc_id, text, removed, "own") for doc_id, _, text, removed in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
