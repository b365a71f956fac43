"""Tests for personal data (PII) detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from driftmend.llm import queries
from driftmend.llm.personal_data import find_personal_data
from tests.llm.corpus import create_documents_df
from tests.support import create_df, collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        "4111",
        "1111 ",
        "0",
        "12",
        "255.",
        "256",
        "007.",
        ".",
        ".",
        "-",
        " ",
        "+1",
        "(",
        ")",
    ]
    fragments += [
        "@",
        "a",
        "b.c",
        "_",
        "x@y.z",
        "é",
        "\U0001f600",
        "\n",
        "٣",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    texts.append("a" * 3000 + " word" * 50_000 + " 1.1.1.1")
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    actual = collect_sorted_rows(queries.personal_data(spark, str(tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, actual, strict=True):
        expected = find_reference_spans(text or "")
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))


BACKGROUND_TEXTS = [
    *(f"Call me on +1 202 555 01{n:02}" for n in range(60)),
    *(f"call me on 555-01{n:02}. Pager: 555 01{n:02}" for n in range(9)),
    *(f"write to person{n}@example.com" for n in range(9)),
    *(
        f"the 192.0.2.{n} and the cat and the dog and the hen and the fox"
        for n in range(9)
    ),
    *(f"badge EMP-100{n}" for n in range(5)),
    *["hotline +1 202 555 0100"] * 9,
]
CASES = {
    "a number where phones stand": (
        "Or call me on (202) 555-0199.",
        [("phone", "(202) 555-0199")],
    ),
    "that number elsewhere": ("é 202-555-0199", [("phone", "202-555-0199")]),
    "a pattern learnt from discoveries": ("pager 555-0177", [("phone", "555-0177")]),
    "a disguised address": (
        "Write to jo [at] b [dot] test",
        [("email", "jo [at] b [dot] test")],
    ),
    "a kind that only seeds know": ("Badge EMP-7777", [("staff", "EMP-7777")]),
    "another shape in a trusted place": ("write to 1234567", []),
    "a phrase that stands before anything": ("the 10.20.2024", []),
    "a phrase with one repeated seed": ("hotline 555-0166", []),
    "a number on its own": ("order 555-0188", []),
}


@pytest.fixture(scope="module")
def discovered(spark):
    rows = [(None, text) for text in BACKGROUND_TEXTS] + [
        (name, CASES[name][0]) for name in CASES
    ]
    seeds = [(None, "555-0188"), *(("staff", f"emp-100{n}") for n in range(5))]
    docs_df = create_documents_df(spark, rows, "doc_id string, text string")
    results = find_personal_data(
        docs_df, create_df(spark, "kind string, value string", seeds)
    ).collect()
    assert len(results) == len(rows)
    return dict(results)


@pytest.mark.parametrize("name", CASES)
def test_only_high_confidence_patterns_discover_identifiers(discovered, name):
    text, expected = CASES[name]
    assert [
        (span.kind, text[span.start : span.end]) for span in discovered[name]
    ] == expected
    assert all(
        not span.by_rule and 0.6 <= span.confidence < 1 for span in discovered[name]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
