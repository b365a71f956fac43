"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from driftmend.llm import queries
from driftmend.llm.credentials import scan_secrets
from tests.llm.corpus import create_documents_df
from tests.support import collect_sorted_rows

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
SECRET_KEY = "MadeUp/ForThisTest+" + "x" * 21
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_standalone_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "\n\n",
    ]
    fragments += [
        "AKIA",
        "ABC123",
        "0123456789abcdef",
        "abcd",
        "é",
        "\U0001f600",
        "user=me",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [None, "", "token:token:abcdefgh", "a" * 300_000, f"{'f' * 32} é " * 3000]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    actual = collect_sorted_rows(queries.secret_scan(spark, str(tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, actual, strict=True):
        expected = find_reference_spans(text or "")
        serialized_spans = [":".join(map(str, span)) for span in expected]
        kinds = [span[0] for span in expected]
        assert counts == list(map(kinds.count, ["assign", "access", "hex"]))
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))


CASES = {
    "a short password alone": ("pwd=hunter2", []),
    "a user and a host alone": ("user=bob host=db.example.com", []),
    "a key-like string alone": (SECRET_KEY, []),
    "a password with its user": (
        "DB_USER=bob é\nDB_PASS=hunter2",
        ["USER=bob", "PASS=hunter2"],
    ),
    "a key with its access id": (
        f"{ACCESS_KEY_ID} and {SECRET_KEY}",
        [ACCESS_KEY_ID, SECRET_KEY],
    ),
    "a password in a URL": (
        "see db://bob:pw@example.com",
        ["db://bob:pw@example.com", "bob:pw"],
    ),
    "a sure secret is listed once": (
        "login: bob token=abcdefgh",
        ["login: bob", "token=abcdefgh"],
    ),
    "parts just within reach": (
        f"user=bob{' ' * 200}pwd=hunter2",
        ["user=bob", "pwd=hunter2"],
    ),
    "parts just out of reach": (f"user=bob{' ' * 201}pwd=hunter2", []),
    "parts in two paragraphs": ("user=bob\r\n \r\npwd=hunter2", []),
    "parts in two sections": ("[one]\nuser=bob\n[two]\npwd=hunter2", []),
}


@pytest.fixture(scope="module")
def linked(spark):
    rows = [(name, text) for name, (text, _) in CASES.items()]
    return dict(
        scan_secrets(
            create_documents_df(spark, rows, "doc_id string, text string")
        ).collect()
    )


@pytest.mark.parametrize("name", CASES)
def test_reports_low_confidence_matches_only_when_linked(linked, name):
    text, expected = CASES[name]
    assert [text[span.start : span.end] for span in linked[name]] == expected
    assert all(span.linked for span in linked[name])


def test_scans_rows_independently_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "user=bob"),
        (None, "pwd=hunter2"),
        (1, ACCESS_KEY_ID),
        (1, ACCESS_KEY_ID),
    ]
    actual = collect_sorted_rows(
        scan_secrets(create_documents_df(spark, rows)), "doc_id", "spans.kind"
    )
    assert actual == [(None, []), (None, []), (1, ["access"]), (1, ["access"])]
    assert scan_secrets(create_documents_df(spark, [])).collect() == []
