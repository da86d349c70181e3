"""Tests for token counting against the tokenizer libraries' output on unsplit texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm.batches import balanced_ranges
from tillhouse.llm.queries import TOKENIZER, token_counts
from tillhouse.llm.tokens import (
    count_tokens,
    load_encoder,
    split_long_text,
    tokenizer_path,
)

FRAGMENTS = [
    *"a7  \n\t.é\u0301\xa0Σ語。+-か\u3099",
    "Be",
    "  ",
    "'s",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()


@pytest.fixture(
    scope="module", params=[TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def library(request):
    """Return a vocabulary path and a reference function that encodes a full text with the underlying library."""
    path = tokenizer_path(request.param)
    if path.endswith(".model"):
        return path, SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return path, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
@settings(max_examples=150, deadline=None)
def test_chunking_preserves_token_ids(library, texts):
    path, encode = library
    ids, offsets = load_encoder(path, 1).ids(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_counts_tokens_for_edge_cases_long_texts_and_duplicate_ids(spark, library):
    path, encode = library
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 20_000), "x" * 40_000]),
        (3, "one"),
        (None, "no id"),
    ]
    counts = count_tokens(with_conflicting_columns(corpus(spark, rows)), path).collect()
    assert counts == [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


def test_sample_counts_match_reference_tokenizer(spark, corpus_dir, sample_rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    counts = {
        row["doc_id"]: len(
            tokenizer.encode(row["text"] or "", add_special_tokens=False)
        )
        for row in sample_rows
    }
    expected = sorted((doc_id, count, count > 2048) for doc_id, count in counts.items())
    assert (
        collect_tuples(
            token_counts(spark, corpus_dir), "doc_id", "n_tokens", "over_limit"
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert count_tokens(corpus(spark, []), tokenizer_path(TOKENIZER)).collect() == []


def test_long_texts_are_split_only_at_spaces_between_letters():
    assert list(split_long_text("aaaa bb  cc, dd ee f", 3, keep_space=True)) == [
        "aaaa",
        " bb  cc, dd",
        " ee",
        " f",
    ]


def test_long_text_without_whitespace_is_tokenized_in_small_chunks(monkeypatch):
    path = tokenizer_path(TOKENIZER)
    text = random_text(1, 5_000, "日本語かカaZ7").replace(" ", "。")
    encoder, chunks = load_encoder(path), []
    original_encode = encoder._encode
    monkeypatch.setattr(
        encoder, "_encode", lambda batch: chunks.extend(batch) or original_encode(batch)
    )
    assert encoder.lengths(pa.array([text])) == [
        len(Tokenizer.from_file(path).encode(text, add_special_tokens=False))
    ]
    assert max(map(len, chunks)) <= 8


@given(weights=st.lists(st.integers(0, 50), max_size=40), limit=st.integers(1, 100))
def test_batches_cover_all_rows_with_bounded_weight(weights, limit):
    ranges = list(balanced_ranges(np.array(weights, int), limit))
    assert [row for start, stop in ranges for row in range(start, stop)] == list(
        range(len(weights))
    )
    assert all(
        sum(weights[start:stop]) <= limit + max(weights) for start, stop in ranges
    )
