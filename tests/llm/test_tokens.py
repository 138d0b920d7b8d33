"""Test word splitting against regular expressions and token IDs against the tokenizer library."""

from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    tokenizer_path,
    words_of,
)
from vialflow.llm import tokens
from vialflow.llm.arrays import SLICE_BYTES, slice_text_batches
from vialflow.llm.tokens import DEFAULT_TOKENIZER, FragmentEncoder
from vialflow.llm.words import split_words

# Fragments that exercise the split pattern's lookahead, contractions and added tokens.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.,'!<aB7é😀",
    "\n\n",
    "  ",
    "'s",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join), max_size=5
)


@cache
def encoder(name: str) -> FragmentEncoder:
    return FragmentEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def encode(fragment_encoder: FragmentEncoder, texts: list) -> list[list[int]]:
    ids, offsets = fragment_encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=600)
@given(edge_case_texts)
def test_token_ids_match_reference_on_edge_cases(name, texts):
    assert encode(encoder(name), texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_token_ids_match_reference_when_cache_is_full(sample, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_FRAGMENTS", 50)
    texts = [
        *pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist()[:150],
        *EDGE_CASE_TEXTS,
    ]
    small_cache_encoder = FragmentEncoder(
        Path(tokenizer_path()).read_text(encoding="utf-8")
    )
    expected = [reference_token_ids(text) for text in texts]
    assert (
        encode(small_cache_encoder, texts)
        == encode(small_cache_encoder, texts)
        == expected
    )


@settings(max_examples=300)
@given(edge_case_texts)
def test_splits_words_on_ascii_whitespace(texts):
    texts = [*texts, *EDGE_CASE_TEXTS]
    words = split_words(pa.array(["skipped", *texts])[1:])
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [decoded[start:end] for start, end in pairwise(words.offsets)] == list(
        map(words_of, texts)
    )


def test_slices_are_size_bounded_without_splitting_texts():
    texts = ["x" * (SLICE_BYTES // 3)] * 7 + [None, "y" * (2 * SLICE_BYTES), ""]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})])
    ]
    assert [len(batch) for batch in slices] == [4, 5, 1]
    assert sum(slices, []) == texts
