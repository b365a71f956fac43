"""Exact BPE token counting that skips merges wherever possible.

A string in the vocabulary does not always encode to one token, since merge order may produce a
different split. Each vocabulary string is therefore encoded once before the job starts. Pre-tokens
verified as single tokens count as 1; the rest go through BPE, deduplicated within each text slice.
The job is a single scan with no shuffle, and the broadcast tokenizer does not grow with the corpus.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from driftmend.errors import OptionError
from driftmend.llm.batches import (
    as_text,
    list_sums,
    to_string_array,
    make_text_udf,
    to_utf8_bytes,
)
from driftmend.llm.words import build_byte_class, byte_class_mask

# Larger slices contain more repeated words, so deduplication saves more work.
_SLICE_BYTES = 1 << 23

_SPACE = build_byte_class(rb"[\x20\x09-\x0D]")
_ASCII_LETTER = build_byte_class(rb"[A-Za-z]")
_OTHER_ASCII = build_byte_class(rb"[^A-Za-z\x80-\xFF]")
# In UTF-8, all non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
_NON_SPACE_LEAD_BYTE = build_byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")

# SentencePiece's whitespace marker.
_SPACE_MARK = "\u2581"

# Protobuf fields that, appended to a SentencePiece model, override its normalizer (field 3) with
# one that has no character map (2), adds no leading space (3) and removes no whitespace (4).
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, text: str = "text"
) -> DataFrame:
    """Add or replace the ``n_tokens`` column with each row's token count.

    ``tokenizer_file`` is a ``tokenizers`` BPE tokenizer (``.json``) or a ``sentencepiece`` model
    (``.model``). Counts match the corresponding library with no truncation, padding or BOS/EOS
    tokens. A special token inside a text therefore counts as 1 with ``tokenizers`` and as ordinary
    text with ``sentencepiece``. Null and empty texts have 0 tokens. Each row is counted
    independently and in full, regardless of length.
    """
    counter_cls = {".json": _TokenCounter, ".model": _SentencePieceCounter}.get(
        Path(tokenizer_file).suffix
    )
    if counter_cls is None:
        raise OptionError(f"{tokenizer_file} is neither a .json nor a .model tokenizer")
    counter = counter_cls.load(tokenizer_file, docs.sparkSession.sparkContext)
    count_udf = make_text_udf(counter.count, "bigint", _SLICE_BYTES)
    return docs.withColumn("n_tokens", count_udf(as_text(text)))


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token as standalone pre-tokens."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    pre_tokens = {
        token.removesuffix(model.end_of_word_suffix or "") for token in vocabulary
    }
    return frozenset(token for token in pre_tokens if len(model.tokenize(token)) == 1)


def find_verified_single_token_pieces(model: bytes) -> list[str]:
    """Return the SentencePiece pieces that encode to exactly one token.

    This is the counterpart of ``find_single_token_strings``; here a pre-token is a word with its
    leading spaces. Raises ``OptionError`` if a piece extends from a word into the following space,
    since words could then not be counted independently.
    """
    encoder = SentencePieceProcessor(model_proto=model + _IDENTITY_NORMALIZER_SPEC)
    pieces = [encoder.id_to_piece(piece_id) for piece_id in range(len(encoder))]
    if cross_word := [
        piece for piece in pieces if _SPACE_MARK in piece.lstrip(_SPACE_MARK)
    ]:
        raise OptionError(f"the piece {cross_word[0]} reaches past the end of a word")
    return [piece for piece in pieces if len(encoder.encode(piece)) == 1]


def _read_tokenizer_definition(tokenizer_file: str) -> str:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    if config["model"].get("type") != "BPE" or config["model"].get("dropout"):
        raise OptionError(f"{tokenizer_file} is not a BPE tokenizer without dropout")
    for token in config["added_tokens"]:
        if any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise OptionError(
                f"the added token {token['content']} is not matched literally"
            )
    return definition


@dataclass
class _TokenCounter:
    """Executor-side token counter with a lazily initialized tokenizer."""

    definition: Broadcast
    whole: Broadcast

    @classmethod
    def load(cls, tokenizer_file: str, sc: SparkContext) -> Self:
        definition = _read_tokenizer_definition(tokenizer_file)
        single_tokens = find_single_token_strings(Tokenizer.from_str(definition))
        return cls(sc.broadcast(definition), sc.broadcast(single_tokens))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition.value)

    @cached_property
    def splits_plain_bytes(self) -> bool:
        """Whether raw text is passed unmodified to the standard byte-level pre-tokenizer."""
        splitter = self.tokenizer.pre_tokenizer
        is_standard = (
            getattr(splitter, "use_regex", False) and not splitter.add_prefix_space
        )
        return is_standard and self.tokenizer.normalizer is None

    @cached_property
    def whole_texts(self) -> pa.Array:
        """The raw strings that form one pre-token verified to encode to a single token."""
        decode = decoders.ByteLevel().decode
        decoded_pairs = ((decode([token]), token) for token in self.whole.value)
        texts = [
            text for text, token in decoded_pairs if self._pre_tokens(text) == [token]
        ]
        return pa.array(texts, pa.string())

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text: one per added token, plus the tokens between them."""
        added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        if not added:
            return pa.array(self._count_ordinary(texts))
        longest_first = sorted(added, key=len, reverse=True)
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, longest_first))
        )
        counts = self._count_ordinary(segments.flatten())
        return pa.array(list_sums(counts + 1, segments.offsets.to_numpy()) - 1)

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        if not self.splits_plain_bytes:
            return self._count_each(texts)
        pieces, offsets = _split_at_pre_token_boundaries(texts)
        return list_sums(
            _count_tokens_with_fast_path(pieces, self.whole_texts, self._count_each),
            offsets,
        )

    def _count_each(self, texts: pa.Array) -> np.ndarray:
        single_tokens = self.whole.value
        encode = self.tokenizer.model.tokenize
        counts = (
            sum(
                1 if tok in single_tokens else len(encode(tok))
                for tok in self._pre_tokens(text)
            )
            for text in texts.to_pylist()
        )
        return np.fromiter(counts, np.int64, len(texts))

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if splitter is None:
            return [text]
        return [token for token, _ in splitter.pre_tokenize_str(text)]


@dataclass
class _SentencePieceCounter:
    """Executor-side SentencePiece token counter. Text is normalized before it is split."""

    model: Broadcast
    whole: Broadcast

    @classmethod
    def load(cls, tokenizer_file: str, sc: SparkContext) -> Self:
        model = Path(tokenizer_file).read_bytes()
        return cls(
            sc.broadcast(model),
            sc.broadcast(pa.array(find_verified_single_token_pieces(model))),
        )

    @cached_property
    def normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.value)

    @cached_property
    def merger(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self.model.value + _IDENTITY_NORMALIZER_SPEC
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text."""
        normalized = pa.array(
            map(self.normalizer.normalize, texts.to_pylist()), pa.string()
        )
        words, offsets = _split_before_spaces(normalized)
        return pa.array(
            list_sums(
                _count_tokens_with_fast_path(words, self.whole.value, self._merge),
                offsets,
            )
        )

    def _merge(self, words: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(len, map(self.merger.encode, words.to_pylist())), np.int64
        )


def _count_tokens_with_fast_path(
    pieces: pa.Array,
    single_tokens: pa.Array,
    count_fallback: Callable[[pa.Array], np.ndarray],
) -> np.ndarray:
    """Count the tokens in each piece.

    Pieces in ``single_tokens`` count as 1. The rest are deduplicated and passed to the fallback.
    """
    encoded = pieces.dictionary_encode()
    needs_fallback = pc.invert(pc.is_in(encoded.dictionary, single_tokens))
    counts = np.ones(len(encoded.dictionary), np.int64)
    counts[np.asarray(needs_fallback)] = count_fallback(
        encoded.dictionary.filter(needs_fallback)
    )
    return counts[encoded.indices.to_numpy()]


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split normalized texts before each run of ``_SPACE_MARK``."""
    data, offsets = to_utf8_bytes(texts)
    first, second, third = _SPACE_MARK.encode()
    is_marker = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    splits = np.zeros(len(data) + 1, np.bool_)
    splits[:-3] = is_marker
    splits[3:] &= ~is_marker
    splits[offsets] = True
    starts = np.flatnonzero(splits)
    return to_string_array(data, starts), np.searchsorted(starts, offsets)


def _split_at_pre_token_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where the byte-level pre-tokenizer always splits, regardless of context.

    These boundaries fall after the last ASCII letter of a word and before the last character of a
    whitespace run. Most of the resulting pieces are single pre-tokens.
    """
    data, offsets = to_utf8_bytes(texts)
    before, after = data[:-1], data[1:]
    splits = np.zeros(len(data) + 1, np.bool_)
    splits[offsets] = True
    in_same_text = ~splits[1:-1]
    splits[1:-1] |= byte_class_mask(before, _ASCII_LETTER) & byte_class_mask(
        after, _OTHER_ASCII
    )
    splits[:-2] |= (
        byte_class_mask(before, _SPACE)
        & byte_class_mask(after, _NON_SPACE_LEAD_BYTE)
        & in_same_text
    )
    starts = np.flatnonzero(splits)
    return to_string_array(data, starts), np.searchsorted(starts, offsets)
