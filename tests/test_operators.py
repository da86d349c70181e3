"""Tests that compare the generic operators with brute-force implementations on skewed inputs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, permutations

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead

from tests.building import NOON, create_df
from tests.comparing import collect_tuples
from tillhouse.operators.baskets import (
    count_neighbours,
    find_frequent_itemsets,
    page_rank,
    with_basket_sizes,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.intervals import merge_intervals
from tillhouse.operators.joins import as_of_join
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.merge import merge_versions
from tillhouse.operators.skew import MIN_HOT_KEY_ROWS_SETTING
from tillhouse.operators.windows import (
    SLICE,
    NextValue,
    PreviousValue,
    RunningSum,
    slice_by_range,
    slice_hot_keys,
    apply_sliced_window,
)

KEYS = ["hot"] * 5 + ["", "a", "A", "b", "c"]


def minutes_after_noon(minutes: int):
    return NOON + timedelta(minutes=minutes)


@pytest.mark.parametrize(
    ("keys", "min_busy_rows"), [(["key"], 40), (["key"], 200), ([], 0)]
)
def test_sliced_window_matches_native_window(
    spark, settings, many_partitions, keys, min_busy_rows
):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), seq, rng.choice([None] * 30 + [1, 2])) for seq in range(300)
    ]
    df = create_df(spark, "key string, seq int, rare int", rows)
    with settings({MIN_HOT_KEY_ROWS_SETTING: str(min_busy_rows)}):
        sliced_df = (
            slice_hot_keys(df, keys, ["seq"]) if keys else slice_by_range(df, ["seq"])
        )
    assert (sliced_df.filter("key = 'hot'").select(SLICE).distinct().count() > 2) == (
        min_busy_rows < 200
    )

    measures = {
        "total": RunningSum(col("seq")),
        "before": PreviousValue(col("rare")),
        "after": NextValue(col("seq")),
    }
    window = Window.partitionBy(*keys).orderBy("seq")
    previous_non_null = last("rare", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "seq", F.sum("seq").over(window), previous_non_null, lead("seq").over(window)
    )
    assert collect_tuples(
        apply_sliced_window(sliced_df, keys, ["seq"], **measures), "seq", *measures
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize(
    ("direction", "tolerance"), [("backward", None), ("backward", 20), ("forward", 20)]
)
def test_as_of_join_finds_the_nearest_candidate(spark, direction, tolerance):
    rng = random.Random(2)
    left_rows = [
        (rng.choice([*KEYS, "lonely"]), row_id, rng.randrange(200))
        for row_id in range(200)
    ]
    right_rows = [
        (rng.choice(KEYS), row_id, rng.randrange(0, 200, 20)) for row_id in range(40)
    ]
    joined_df = as_of_join(
        create_df(
            spark,
            "key string, id int, at timestamp",
            [(k, i, minutes_after_noon(t)) for k, i, t in left_rows],
        ),
        create_df(
            spark,
            "key string, match int, since timestamp",
            [(k, i, minutes_after_noon(t)) for k, i, t in right_rows],
        ),
        ["key"],
        "at",
        "since",
        direction=direction,
        tolerance=tolerance and timedelta(minutes=tolerance),
    )
    sign, select_nearest = (1, max) if direction == "backward" else (-1, min)
    expected = []
    for key, row_id, time in left_rows:
        candidates = [
            (t, i)
            for k, i, t in right_rows
            if k == key and 0 <= sign * (time - t) <= (tolerance or 200)
        ]
        expected.append((row_id, select_nearest(candidates)[1] if candidates else None))
    assert collect_tuples(joined_df, "id", "match") == expected


def test_merge_intervals_treats_max_gap_as_inclusive(spark):
    intervals = [
        (0, 0),
        (30, 30),
        (61, 200),
        (70, 70),
        (150, 150),
        (230, 230),
        (261, 261),
    ]
    schema = "key string, started_at timestamp, ended_at timestamp, events long"
    df = create_df(
        spark,
        schema,
        [
            ("k", minutes_after_noon(start), minutes_after_noon(end), 1)
            for start, end in intervals
        ],
    )
    merged_df = merge_intervals(df, ["key"], timedelta(minutes=30), ["events"])
    assert collect_tuples(merged_df) == [
        ("k", minutes_after_noon(a), minutes_after_noon(b), n)
        for a, b, n in [(0, 30, 2), (61, 230, 4), (261, 261, 1)]
    ]


@hypothesis.settings(max_examples=10, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.lists(
        st.tuples(st.sampled_from("abc"), st.none() | st.integers(0, 9), st.booleans())
    )
)
def test_merge_versions_is_idempotent_and_independent_of_batching(spark, versions):
    schema = "key string, kept int, updated int, first_seq long, last_seq long"
    rows = [
        ((key, value, value, seq, seq), in_first_batch)
        for seq, (key, value, in_first_batch) in enumerate(versions)
    ]
    first_df, second_df = (
        create_df(
            spark,
            schema,
            [row for row, in_first_batch in rows if in_first_batch == batch_flag],
        )
        for batch_flag in (True, False)
    )
    merged_df = merge_versions(first_df, ["key"], ["kept"])
    for _ in range(2):
        merged_df = merge_versions(merged_df.union(second_df), ["key"], ["kept"])

    values_by_key = defaultdict(list)
    for key, value, _ in versions:
        values_by_key[key].append(value)
    expected = [
        (key, history[0], history[-1]) for key, history in sorted(values_by_key.items())
    ]
    assert collect_tuples(merged_df, "key", "kept", "updated") == expected


def test_new_surrogate_keys_are_unique_compact_and_stable(spark):
    existing_df = create_df(spark, "sk long", [(7,), (1000,)])
    keyed_df = assign_surrogate_keys(
        spark.range(0, 5000, numPartitions=7), existing_df, "sk"
    )
    keys = [key for (key,) in collect_tuples(keyed_df, "sk")]
    assert len(set(keys)) == 5000
    assert 1000 < min(keys) and max(keys) <= 1000 + 5000 + 7
    assert collect_tuples(keyed_df) == collect_tuples(keyed_df.repartition(3))


def test_connected_components_on_long_chain_star_and_cycle(spark):
    nodes = [f"n{number}" for number in range(300)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:297]
    cycle = nodes[297:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *permutations(cycle, 2),
        ("alone", "alone"),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(create_df(spark, "node string, neighbour string", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(cycle),
        set(star),
        set(chain),
    ]


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    """Return many small baskets and several large, partially overlapping ones."""
    rng = random.Random(4)
    items = [f"i{number:02d}" for number in range(40)]
    small_baskets = [rng.sample(items[:12], rng.randint(1, 4)) for _ in range(80)]
    large_baskets = [
        items[:30],
        items[5:25],
        items[10:24],
        items[10:24],
        items[28:38],
        rng.sample(items[:38], 15),
    ]
    return [sorted(basket) for basket in [*small_baskets, *large_baskets, items[38:]]]


@pytest.fixture(scope="module")
def lines(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return with_basket_sizes(create_df(spark, "basket string, item string", rows))


@pytest.mark.parametrize(
    ("min_baskets", "max_size", "block_size"),
    [(1, 2, 4), (2, 2, 4), (4, 4, 4), (4, 4, 256)],
)
def test_frequent_itemsets_are_exact_regardless_of_block_size(
    lines, baskets, min_baskets, max_size, block_size
):
    sizes = range(2, max_size + 1)
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    expected = {
        itemset: count
        for itemset, count in support_counts.items()
        if count >= min_baskets
    }
    assert sorted(
        collect_tuples(find_frequent_itemsets(lines, min_baskets, max_size, block_size))
    ) == sorted(expected.items())


@pytest.mark.parametrize("block_size", [4, 256])
def test_neighbour_counts_are_exact_regardless_of_block_size(
    lines, baskets, block_size
):
    pairs = {pair for basket in baskets for pair in permutations(basket, 2)}
    assert dict(collect_tuples(count_neighbours(lines, block_size))) == Counter(
        item for item, _ in pairs
    )


def test_page_rank_matches_edge_list_reference(lines, baskets):
    edge_weights = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    out_weights = Counter(item for item, _ in edge_weights.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(3):
        contributions = Counter()
        for (src, dst), weight in edge_weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            item: 0.15 / len(out_weights) + 0.85 * contributions[item]
            for item in out_weights
        }
    assert dict(collect_tuples(page_rank(lines, 3, 0.85))) == pytest.approx(
        scores, rel=1e-12
    )
