"""Tests that apportionment matches sequential Sainte-Lague allocation and that source mixes meet their targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.building import create_df
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tillhouse.llm.mixing import apply_mix, apportion, mix_sources
from tillhouse.llm.queries import mix_plan, source_mix


def reference_targets(
    sizes: dict, weights: dict, volume: float, max_repeats: int
) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget = volume * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        over_cap = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if shares[source] > max_repeats * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def sum_by_source(rows: list[dict], value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return totals


def test_apportion_matches_sequential_sainte_lague(spark):
    rng, rows, expected = random.Random(1), [], []
    for election in range(60):
        votes = [
            rng.choice([0, 1, 3, 5, rng.randrange(10_000)])
            for _ in range(rng.randint(1, 12))
        ]
        total_seats, seats = rng.choice([0, 1, 7, 300]), [0] * len(votes)
        for _ in range(total_seats if any(votes) else 0):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        rows += [
            (election, party, count, total_seats) for party, count in enumerate(votes)
        ]
        expected += [(election, party, count) for party, count in enumerate(seats)]
    votes_df = create_df(spark, "election int, party int, votes long, house long", rows)
    allocation_df = apportion(votes_df, "votes", "house", ["election"], ["party"])
    assert collect_tuples(allocation_df, "election", "party", "seats") == expected


def test_sample_sources_meet_targets_within_tolerance(spark, corpus_dir, sample_rows):
    sizes = sum_by_source(
        sample_rows, lambda row: len(split_on_whitespace(row["text"]))
    )
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    plan_rows = collect_dicts(source_mix(spark, corpus_dir))
    assert sorted((row["doc_id"], row["size"]) for row in plan_rows) == sorted(
        (row["doc_id"], len(split_on_whitespace(row["text"]))) for row in sample_rows
    )
    assert {row["source"]: row["source_size"] for row in plan_rows} == sizes
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(targets)
    assert sum_by_source(plan_rows, lambda row: row["taken"]) == pytest.approx(
        targets, rel=0.005
    )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in plan_rows)


def test_skewed_source_is_sharded_and_mix_matches_plan(spark, many_partitions):
    rows = [(n, random_text(n, 5 + n % 20), "en", "big") for n in range(1200)]
    rows += [
        (2000 + n, text, "en", None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 3000)])
    ]
    rows += [(7, "the same row", "en", "copies")] * 300 + [
        (None, "no id", "en", "copies"),
        (8, "a", "en", "unwanted"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    weights_df = create_df(
        spark,
        "source string, weight int",
        [("big", 2), (None, 1), ("copies", 9), ("absent", 1)],
    )
    plan_df = mix_sources(docs, weights_df, volume=0.6, max_repeats=3)
    plan_rows = collect_dicts(plan_df)
    sampled_sizes = sum_by_source(plan_rows, lambda row: row["taken"])
    assert (
        len(plan_rows) == len(rows)
        and len({row["shard"] for row in plan_rows if row["source"] == "big"}) == 5
    )
    assert sampled_sizes == pytest.approx(
        {row["source"]: row["target"] for row in plan_rows}, rel=0.005
    )
    assert sampled_sizes["unwanted"] == 0 and sampled_sizes["copies"] == pytest.approx(
        3 * 902, rel=0.005
    )
    assert (
        sum(
            row["taken"] not in (0, row["size"])
            for row in plan_rows
            if row["source"] == "big"
        )
        <= 2 * 5
    )

    mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert (
        sum_by_source(
            collect_dicts(mixed_df), lambda row: len(split_on_whitespace(row["text"]))
        )
        == sampled_sizes
    )
    assert collect_tuples(
        mix_sources(docs.repartition(3), weights_df, volume=0.6, max_repeats=3)
    ) == collect_tuples(plan_df)
    assert collect_tuples(
        mix_sources(docs, weights_df, volume=0.6, max_repeats=3, seed=1)
    ) != collect_tuples(plan_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_gets_zero_allocation(spark, rows):
    plan_rows = collect_tuples(
        mix_plan(corpus(spark, rows)),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    assert plan_rows == [(doc_id, 0, 0, 0.0, 0) for doc_id, _ in rows]
