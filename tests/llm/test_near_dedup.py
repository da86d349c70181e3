"""Tests for near-duplicate detection: SetSketch properties and connected components against brute force."""

import math
import random

import numpy as np
import pytest

from tests.building import create_df
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    reference_components,
    corpus,
    replace_random_words,
    random_text,
    build_shingles,
    min_reachable_nodes,
    with_conflicting_columns,
)
from tillhouse.llm.components import label_components
from tillhouse.llm.linking import Banding
from tillhouse.llm.near_dedup import drop_near_duplicates, near_duplicates
from tillhouse.llm.queries import near_copies
from tillhouse.llm.set_sketch import (
    BASE,
    RATE,
    joint_estimate,
    merge_sketches,
    build_set_sketch,
)


def hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    return sorted(
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in reference_components(shingles).items()
    )


@pytest.mark.parametrize("sizes", [(0, 3), (1, 1), (2, 700), (5000, 300)])
def test_merged_sketches_equal_sketch_of_union(sizes):
    left = hashes(1, sizes[0])
    right = hashes(2, sizes[1])
    merged = merge_sketches(build_set_sketch(left, 100), build_set_sketch(right, 100))
    assert (
        merged.tolist()
        == build_set_sketch(np.concatenate([right, left, left]), 100).tolist()
    )


@pytest.mark.parametrize("size", [1, 40, 100_000])
def test_registers_are_truncated_logarithms_of_exponential_minima(size):
    minima = BASE ** (0.5 - build_set_sketch(hashes(3, size), 4096))
    assert minima.mean() * RATE * size == pytest.approx(1, abs=0.06)


def test_joint_estimate_maximizes_likelihood_with_lower_variance_than_match_rate():
    hash_sets = [hashes(seed, 400) for seed in range(300)]
    left, right = (
        np.array([build_set_sketch(values[span], 128) for values in hash_sets])
        for span in (slice(0, 390), slice(90, 400))
    )
    estimates = joint_estimate(left, right, np.full(300, 390), np.full(300, 310))
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < (left == right).mean(axis=1).std()

    similarity = np.linspace(0.01, 0.79, 4000)
    u = 390 / 700
    v = 310 / 700
    p_higher, p_lower = (
        -np.log1p(-(a - b * similarity) * (BASE - 1) / BASE) / math.log(BASE)
        for a, b in ((u, v), (v, u))
    )
    counts = [
        (left[0] > right[0]).sum(),
        (left[0] < right[0]).sum(),
        (left[0] == right[0]).sum(),
    ]
    log_likelihood = counts @ np.log([p_higher, p_lower, 1 - p_higher - p_lower])
    assert estimates[0] == pytest.approx(similarity[log_likelihood.argmax()], abs=0.001)


def test_lsh_banding_meets_target_false_negative_rate():
    banding = Banding.tuned(0.75, 1e-4, 128)
    assert banding == Banding(25, 4) and banding.miss_chance(0.75) <= 1e-4 < Banding(
        24, 4
    ).miss_chance(0.75)
    with pytest.raises(ValueError, match="too few"):
        Banding.tuned(0.01, 1e-4, 128)


def test_labels_connected_components_across_tasks(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)] + [
        (-1, node) for node in range(200, 300)
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(100)]
    labels = dict(
        collect_tuples(
            label_components(
                create_df(spark, "id long, other long", edges), links_per_task=80
            )
        )
    )
    nodes = {node for edge in edges for node in edge}
    assert min_reachable_nodes(labels, labels.items()) == min_reachable_nodes(
        nodes, edges
    )
    assert all(labels[a] == labels[b] for a, b in edges)


def test_sample_components_match_brute_force(spark, corpus_dir, sample_rows):
    assert collect_tuples(near_copies(spark, corpus_dir)) == brute_force_dedup(
        {row["doc_id"]: row["text"] for row in sample_rows}
    )


def test_finds_all_matches_in_skewed_buckets_chains_and_at_threshold(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.tables.MAX_BROADCAST_KEYS", 0)
    base_text = random_text(1, 100)
    chain_words = random_text(2, 500).split()
    short_doc_words = random_text(3, 12).split()
    texts = [replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(150)]
    texts += [replace_random_words(text, 999, 1) for text in texts[::5]]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        " ".join(chain_words[start : start + 74]) for start in range(301, 400, 11)
    ]
    texts += [
        " ".join(short_doc_words[:7]),
        " ".join(short_doc_words[:8]),
        " ".join(short_doc_words[:10]),
        *[random_text(4, 30)] * 100,
    ]
    random.Random(1).shuffle(texts)
    actual = collect_tuples(
        near_duplicates(corpus(spark, enumerate(texts, -50)), block_members=7)
    )
    assert actual == brute_force_dedup(dict(enumerate(texts, -50)))
    assert 40 < sum(is_kept for *_, is_kept in actual) < 150


def test_handles_identical_rows_and_null_or_ambiguous_ids(spark):
    text = random_text(1, 50)
    other_text = random_text(2, 50)
    rows = [
        (1, text),
        (1, text),
        (2, text.upper()),
        (2, text.upper()),
        (3, text),
        (3, other_text),
        (None, text),
        (4, None),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id") == [(1,), (3,), (3,), (4,), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(corpus(spark, [])).collect() == []
