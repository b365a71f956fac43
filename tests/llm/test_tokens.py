"""Tests for token counting against the reference tokenizer libraries."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from driftmend.errors import OptionError
from driftmend.llm import queries
from driftmend.llm.tokens import (
    count_tokens,
    find_verified_single_token_pieces,
    find_single_token_strings,
)
from tests.llm.corpus import create_documents_df, read_sample_rows
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *[
        "the",
        "Word",
        "ération",
        "Привет",
        "漢字",
        "\U0001f600",
        "é",
        "�",
        "42",
        "٣",
        "\0",
    ],
    *[
        "'s",
        "'ll",
        "'",
        "!!",
        ".",
        "<|endoftext|>",
        "<|",
        "|>",
        "<s>",
        "<0x41>",
        "\u2581",
    ],
    *[" ", " ", " ", "  ", "\n", "\r\n", "\t", "\x1f", "\x85", "\xa0", " ", "　"],
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_reference_token_counts(
    tokenizer_path: str, texts: list[str | None]
) -> list[int]:
    if tokenizer_path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=tokenizer_path).encode
        return [len(encode(text or "")) for text in texts]
    encode = Tokenizer.from_file(tokenizer_path).encode
    return [len(encode(text or "", add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_reference(spark, name):
    rng = random.Random(4)
    tokenizer_path = get_tokenizer_path(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)
    ]
    texts += [None, "", "a" * 50_000, "long text\n" * 20_000]
    counts_df = count_tokens(
        create_documents_df(spark, enumerate(texts)), tokenizer_path
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(get_reference_token_counts(tokenizer_path, texts))
    )


def test_token_counts_query_counts_full_documents(spark, sample_tables):
    rows = read_sample_rows(sample_tables / "sf0.001")
    counts = get_reference_token_counts(
        get_tokenizer_path(queries.TOKENIZER_FILE), [row["text"] for row in rows]
    )
    assert collect_sorted_rows(
        queries.token_counts(spark, str(sample_tables / "sf0.001"))
    ) == sorted(
        (row["doc_id"], len(row["text"].encode()), n, n > 512)
        for row, n in zip(rows, counts)
    )


def test_vocabulary_entry_unreachable_by_merges_is_not_single_token(spark, tmp_path):
    vocabulary = {
        token: i for i, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert find_single_token_strings(tokenizer) == {"a", "b", "c", "ab", "bc"}

    tokenizer.save(tokenizer_path := str(tmp_path / "tiny.json"))
    counts_df = count_tokens(
        create_documents_df(spark, [(None, "ab"), (1, "abc"), (1, "abc")]),
        tokenizer_path,
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert count_tokens(create_documents_df(spark, []), tokenizer_path).collect() == []


def test_control_and_byte_piece_names_are_not_single_tokens():
    single_tokens = set(
        find_verified_single_token_pieces(
            Path(get_tokenizer_path("piece_bpe_32k.model")).read_bytes()
        )
    )
    assert single_tokens & {"\u2581the", "<s>", "<unk>", "<0x41>"} == {"\u2581the"}


def test_sentencepiece_counts_zero_tokens_when_all_texts_are_empty(spark):
    docs_df = create_documents_df(spark, [(1, None), (2, "")])
    counts_df = count_tokens(docs_df, get_tokenizer_path("piece_bpe_32k.model"))
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [(1, 0), (2, 0)]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(OptionError, match="neither"):
        count_tokens(
            create_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken")
        )
