"""Tests that bin completion matches exhaustive search and that sequence packing round-trips."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from tillhouse.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from tillhouse.llm.queries import TOKENIZER, packed_segments
from tillhouse.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def pieces_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))

    def chunk_text(text: str | None, capacity: int) -> list[tuple[int, ...]]:
        token_ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        return [
            token_ids[start : start + capacity]
            for start in range(0, len(token_ids), capacity)
        ]

    return chunk_text


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count by dynamic programming over subsets, tracking (bins used, last bin's load)."""
    dp = [(1, 0)]
    for mask in range(1, 1 << len(lengths)):
        transitions = [
            (dp[mask ^ 1 << index], length)
            for index, length in enumerate(lengths)
            if mask >> index & 1
        ]
        dp.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in transitions
            )
        )
    return dp[-1][0]


def count_gapless_sequences(packed_chunks: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk["length"] for chunk in chunks), initial=0)
        assert [chunk["offset"] for chunk in chunks] == offsets and total <= capacity
    return len(sequences)


@given(
    st.lists(st.integers(1, 40), min_size=1, max_size=10)
    | st.lists(st.integers(8, 19), min_size=6, max_size=11)
)
@settings(max_examples=300, deadline=None)
def test_bin_completion_finds_optimal_packing(lengths):
    bins = complete_bins(lengths, 40, max_steps=10**7)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert max(map(sum, bins)) <= 40
    assert (
        bin_count_lower_bound(lengths, 40)
        <= len(bins)
        == optimal_bin_count(lengths, 40)
    )


def test_bin_completion_improves_on_best_fit_and_falls_back_with_zero_steps():
    lengths = [6, 12, 15, 40, 43, 82, 51, 27, 22, 34, 33, 33, 44, 32, 24]
    assert len(complete_bins(lengths, 100, max_steps=10_000)) == 5
    assert complete_bins(lengths, 100, max_steps=0) == best_fit_decreasing(lengths, 100)
    assert len(best_fit_decreasing(lengths, 100)) == 6


@pytest.mark.parametrize("steps", [10, 3000, 200_000])
def test_packs_all_items_regardless_of_step_limit(steps):
    lengths = random.Random(1).choices(range(300, 1100), k=600)
    bins = complete_bins(lengths, 2048, steps)
    assert Counter(length for bin_items in bins for length in bin_items) == Counter(
        lengths
    )
    assert max(map(sum, bins)) <= 2048 and len(bins) <= len(
        best_fit_decreasing(lengths, 2048)
    )


def test_packing_round_trips_all_documents(spark, pieces_of):
    boundary_texts = ["a " * 30, "a " * 31, "a " * 32]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(random_text(seed, seed) for seed in range(60)),
    ]
    rows = [*enumerate(texts), *[(3, "one")] * 40, (None, "no id")]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(corpus(spark, rows)),
        tokenizer_path(TOKENIZER),
        capacity=32,
    )
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "'own' AS pool", "7 AS offset"),
        capacity=32,
        pool_pieces=25,
    )
    count_gapless_sequences(collect_dicts(packed_df), 32)
    unpacked = Counter()
    for sequence in collect_dicts(assemble_sequences(packed_df)):
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        for doc_id, (start, stop) in zip(
            sequence["doc_ids"],
            pairwise([*sequence["offsets"], len(token_ids)]),
            strict=True,
        ):
            unpacked[doc_id, tuple(token_ids[start:stop])] += 1
    assert unpacked == Counter(
        (doc_id, chunk) for doc_id, text in rows for chunk in pieces_of(text, 32)
    )


def test_packs_sample_into_near_optimal_sequence_count(
    spark, corpus_dir, sample_rows, pieces_of
):
    expected = {
        (row["doc_id"], index): (
            index * 2048,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        for row in sample_rows
        for index, token_ids in enumerate(pieces_of(row["text"], 2048))
    }
    packed_chunks = collect_dicts(packed_segments(spark, corpus_dir))
    assert {
        (c["doc_id"], c["piece"]): (c["start"], c["length"], c["ids_crc32"])
        for c in packed_chunks
    } == expected
    assert len(packed_chunks) == len(expected)
    assert (
        count_gapless_sequences(packed_chunks, 2048)
        <= sum(chunk["length"] for chunk in packed_chunks) // 2048 + 2
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_and_chunk(corpus(spark, []), tokenizer_path(TOKENIZER))
        ).collect()
        == []
    )
