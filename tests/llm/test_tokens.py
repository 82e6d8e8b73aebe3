"""Test chunked encoding and token counts against full-text encoding by the tokenizer libraries."""

from __future__ import annotations

import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from duelrank.llm.tokens import count_tokens
from duelrank.llm.tokens.encoders import CachedWordEncoder, load_encoder
from duelrank.llm.tokens.splicing import encode_in_chunks
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    make_documents_df,
    random_text,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]

# Fragments that tokenize differently when split or concatenated.
EDGE_CASE_FRAGMENTS = [
    *[
        "the",
        "Word",
        "a" * 45,
        " ",
        " ",
        "  ",
        " " * 40,
        "\n",
        " ",
        "'",
        "'re",
        "s",
        "1",
        "!",
    ],
    *["<|endoftext|>", "<|start", "oftext|>", "</s>", "e", "́", "̣" * 25, "İ", "Σ"],
    *["ᄀ", "ᅡ", "ᆨ", "中文", "😀", "=", "̸", "क़", "ཱི"],
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder_of(name: str):
    return load_encoder(Path(name).suffix, Path(get_tokenizer_path(name)).read_bytes())


@cache
def library_of(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True), st.integers(50, 200), st.integers(1, 49))
def test_chunked_encoding_matches_full_text_encoding(name, rng, chunk_size, overlap):
    text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=300))
    token_ids = np.concatenate(
        list(encode_in_chunks(encoder_of(name), text, chunk_size, overlap))
    )
    assert token_ids.tolist() == library_of(name)(text)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True), st.integers(50, 600), st.integers(1, 49))
def test_cached_word_encoder_matches_full_text_encoding(rng, chunk_size, overlap):
    text = "".join(rng.choices([*EDGE_CASE_FRAGMENTS, "xy" * 130], k=200))
    encoder = encoder_of(TOKENIZER_FILES[0])
    token_ids = np.concatenate(
        list(encode_in_chunks(CachedWordEncoder(encoder), text, chunk_size, overlap))
    )
    assert token_ids.tolist() == library_of(TOKENIZER_FILES[0])(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_overlap_expands_only_around_oversized_word(name):
    text = f"{random_text(0, 3000)} {'xy' * 1500} {random_text(1, 3000)}"
    chunks = list(encode_in_chunks(encoder_of(name), text, 500, 100))
    assert np.concatenate(chunks).tolist() == library_of(name)(text)
    assert len(chunks) > 50 and np.median([len(chunk) for chunk in chunks]) < 300


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = [
        (1, random_text(1, 30_000)),
        (2, " ".join(EDGE_CASE_FRAGMENTS)),
        (3, "".join(EDGE_CASE_FRAGMENTS)),
        *EDGE_CASE_DOCS,
    ]
    docs_df = make_documents_df(spark, rows)
    counts_df = count_tokens(
        docs_df, get_tokenizer_path(name), drops_white_space=name == TOKENIZER_FILES[0]
    )
    texts = ((doc_id, text or "") for doc_id, text in rows)
    assert to_multiset(counts_df) == Counter(
        (doc_id, len(text.encode()), len(library_of(name)(text)))
        for doc_id, text in texts
    )


def test_incorrect_drops_white_space_flag_raises(spark):
    with pytest.raises(ValueError, match="does not drop white space"):
        count_tokens(
            make_documents_df(spark, []),
            get_tokenizer_path(TOKENIZER_FILES[1]),
            drops_white_space=True,
        )


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), get_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )
