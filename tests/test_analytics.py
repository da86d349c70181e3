"""Tests for funnels, account linking, product centrality and approximate aggregates against brute-force results."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, permutations, product

import pytest

from tests.building import NOON, documents, event, make_user
from tests.comparing import connect_duckdb, collect_tuples
from tillhouse.analytics import queries
from tillhouse.analytics.accounts import group_accounts
from tillhouse.analytics.estimates import category_overlap
from tillhouse.analytics.sessions import find_abandoned_carts, build_funnel
from tillhouse.schemas import EVENTS, USERS
from tillhouse.sql_text import load_sql

FUNNEL_STEPS = {
    "v": "view_product",
    "c": "add_to_cart",
    "k": "start_checkout",
    "p": "purchase",
}


@pytest.fixture(scope="module")
def sample(samples):
    """Return the largest sample's directory and a DuckDB connection to its tables."""
    sample_dir = str(samples / "sf0.1")
    return sample_dir, connect_duckdb(sample_dir)


def test_funnel_matches_reference_for_all_short_step_sequences(spark):
    paths = [
        "".join(path)
        for length in range(1, 7)
        for path in product(FUNNEL_STEPS, repeat=length)
    ]
    # Each session is on a separate day. Pairs of events share a timestamp to exercise tie-breaking by ID.
    events = [
        event(
            f"{path}-{i}",
            "u1",
            path,
            event_type=FUNNEL_STEPS[step],
            timestamp=NOON + timedelta(day, i // 2),
        )
        for day, path in enumerate(paths)
        for i, step in enumerate(path)
    ]
    expected = [
        (1, *(int(bool(re.search(".*".join("vckp"[:n]), path))) for n in range(1, 5)))
        for path in paths
    ]
    assert [
        row[2:]
        for row in collect_tuples(build_funnel(documents(spark, EVENTS, events)))
    ] == expected


def test_cart_is_abandoned_unless_purchased_within_one_day_of_last_add(spark):
    day = timedelta(days=1)
    epsilon = timedelta(microseconds=1)
    delays = {
        "before": -epsilon,
        "at once": 0 * epsilon,
        "just in time": day,
        "too late": day + epsilon,
    }
    events = [event(f"add {name}", name, event_type="add_to_cart") for name in delays]
    events += [
        event(name, name, "s2", event_type="purchase", timestamp=NOON + delay)
        for name, delay in delays.items()
    ]
    events.append(
        event("too young", "young", event_type="add_to_cart", timestamp=NOON + epsilon)
    )
    abandoned = find_abandoned_carts(documents(spark, EVENTS, events), NOON + day)
    assert collect_tuples(abandoned, "user_id") == [("before",), ("too late",)]


def test_account_linking_uses_historical_contacts_and_ascii_only_case_folding(spark):
    users = [
        make_user("b", email=" Same@Shop.example "),
        make_user("c", email="same@shop.example"),
        make_user("c", phone="+0000000"),
        make_user("a", phone="+0000000"),
        make_user("invalid", phone="+0000000", age=3),
        make_user("d", email="É@shop.example"),
        make_user("e", email="é@shop.example"),
    ]
    groups = collect_tuples(group_accounts(documents(spark, USERS, users)))
    assert groups == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_linked_accounts_match_reference_connected_components(spark, sample):
    sample_dir, database = sample
    contacts = (
        database.sql(load_sql("checked_users"))
        .filter("errors = ''")
        .select("user_id, email, phone")
        .fetchall()
    )
    groups = {user_id: {user_id} for user_id, _, _ in contacts}
    first_user_by_contact = {}
    for user_id, email, phone in contacts:
        for contact in (email.strip(" ").encode().lower(), phone):
            merged = (
                groups[user_id]
                | groups[first_user_by_contact.setdefault(contact, user_id)]
            )
            groups.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (user_id, min(group), len(group)) for user_id, group in groups.items()
    )
    assert collect_tuples(queries.linked_accounts(spark, sample_dir)) == expected


def test_product_importance_matches_reference_pagerank(spark, data_dir, database):
    orders = (
        database.sql(load_sql("order_contents"))
        .aggregate("list(product_id)", "order_id")
        .fetchall()
    )
    edges = Counter(
        pair for (products,) in orders for pair in permutations(products, 2)
    )
    out_weights = Counter(src for src, _ in edges.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(10):
        contributions = [
            (dst, scores[src] * weight / out_weights[src])
            for (src, dst), weight in edges.items()
        ]
        scores = {
            item: 0.15 / len(out_weights)
            + 0.85 * sum(v for dst, v in contributions if dst == item)
            for item in out_weights
        }
    result = collect_tuples(queries.product_importance(spark, data_dir))
    assert {item: degree for item, degree, _ in result} == Counter(
        src for src, _ in edges
    )
    assert {item: score for item, _, score in result} == pytest.approx(
        scores, rel=1e-11
    )


def test_active_user_estimates_are_within_five_percent(spark, sample):
    sample_dir, database = sample
    events = database.sql(
        "SELECT date, user_id FROM dds_fact_events JOIN dds_dim_date USING (date_sk) JOIN dds_dim_users USING (user_sk)"
    )
    users_by_day = dict(events.aggregate("date, list(user_id)").fetchall())
    result = collect_tuples(queries.approx_active_users(spark, sample_dir))
    assert [row[:2] for row in result] == sorted(
        (day, len(users)) for day, users in users_by_day.items()
    )
    for day, _, *estimates in result:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            exact = len(
                {
                    user_id
                    for lag in range(window_days)
                    for user_id in users_by_day.get(day - timedelta(lag), ())
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_quantiles(
    result: list[tuple],
    values_by_group: dict,
    quantiles: tuple[float, ...],
    rank_error: float,
) -> None:
    assert [row[:2] for row in result] == sorted(
        (group, len(values)) for group, values in values_by_group.items()
    )
    for group, count, *estimates in result:
        sorted_values = sorted(values_by_group[group])
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            low = math.floor(count * (quantile - rank_error))
            high = math.ceil(count * (quantile + rank_error))
            assert (
                sorted_values[max(low, 1) - 1]
                <= estimate
                <= sorted_values[min(high, count) - 1]
            )


def test_order_value_quantiles_are_within_rank_error(spark, sample):
    sample_dir, database = sample
    orders = database.sql(
        """SELECT date_trunc('month', min(date))::DATE AS sale_month, sum(amount)::DOUBLE AS amount
        FROM dds_fact_sales JOIN dds_dim_date USING (date_sk) GROUP BY order_id"""
    )
    amounts = dict(orders.aggregate("sale_month, list(amount)").fetchall())
    assert_quantiles(
        collect_tuples(queries.approx_order_value_quantiles(spark, sample_dir)),
        amounts,
        (0.5, 0.9, 0.99),
        0.005,
    )


def test_arrival_delay_quantiles_are_within_rank_error(spark, sample):
    sample_dir, database = sample
    timestamped_docs = (
        database.sql(load_sql("all_documents"))
        .distinct()
        .filter("doc_time IS NOT NULL")
    )
    delays = dict(
        timestamped_docs.aggregate(
            "collection, list((epoch_us(arrived_at) - epoch_us(doc_time)) / 1e6)"
        ).fetchall()
    )
    assert_quantiles(
        collect_tuples(queries.approx_arrival_delay(spark, sample_dir)),
        delays,
        (0.5, 0.95, 0.99),
        0.002,
    )


def test_heavy_hitters_include_frequent_and_exclude_infrequent_visitors(spark, sample):
    sample_dir, database = sample
    rows = database.sql("SELECT user_id, session_id FROM shop_events").fetchall()
    counts = Counter(
        pair
        for row in rows
        for pair in zip(("user_id", "session_id"), row)
        if pair[1] is not None
    )
    result = collect_tuples(queries.approx_heavy_visitors(spark, sample_dir))
    estimates = {(field, value): estimate for field, value, estimate in result}
    assert {
        key for key, count in counts.items() if count >= 0.005 * len(rows)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.004 * len(rows)
        assert abs(estimate - counts[key]) <= 0.001 * len(rows)


def test_category_overlap_covers_every_pair(spark, sample):
    sample_dir, database = sample
    buyers = defaultdict(set)
    sales = database.sql(
        "FROM dds_fact_sales JOIN dds_dim_users USING (user_sk) JOIN dds_dim_products USING (product_sk)"
    )
    for category, user_id in sales.select("category, user_id").fetchall():
        buyers[category].add(user_id)
    result = collect_tuples(queries.approx_category_buyer_overlap(spark, sample_dir))
    assert [row[:2] for row in result] == list(combinations(sorted(buyers), 2))
    for category_a, category_b, union_size, intersection_size in result:
        exact = (
            len(buyers[category_a] | buyers[category_b]),
            len(buyers[category_a] & buyers[category_b]),
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(0.05 * exact[0], 2)
        )


def test_category_overlap_is_accurate_beyond_sketch_capacity(spark):
    user_ranges = {0: (0, 200_000), 1: (150_000, 300_000), 2: (300_000, 400_000)}
    sales = [
        spark.range(*bounds).selectExpr("id AS user_sk", f"{key} AS product_sk")
        for key, bounds in user_ranges.items()
    ]
    users = spark.range(400_000).selectExpr("id AS user_sk", "string(id) AS user_id")
    products = spark.range(3).selectExpr("id AS product_sk", "string(id) AS category")
    result = collect_tuples(
        category_overlap(sales[0].union(sales[1]).union(sales[2]), users, products)
    )
    for row, exact in zip(
        result, [(300_000, 50_000), (300_000, 0), (250_000, 0)], strict=True
    ):
        assert row[2:] == pytest.approx(exact, abs=0.05 * exact[0])
