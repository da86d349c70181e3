"""Boundary tests for every document validation rule."""

from math import inf, nan

import pytest
from pyspark.sql.functions import col

from tests.building import (
    NOON,
    at,
    documents,
    event,
    line,
    order,
    make_product,
    make_user,
)
from tests.comparing import collect_tuples
from tillhouse.documents.extraction import recent
from tillhouse.documents.validation import (
    order_plausibility_rules,
    filter_valid_documents,
    validate,
)
from tillhouse.operators.rules import apply_rules, violations
from tillhouse.schemas import EVENTS, ORDERS, PRODUCTS, USERS

# Each entry is (collection, valid document, {field: (valid values, invalid values)}).
BOUNDARY_CASES = [
    (
        USERS,
        make_user(),
        {
            "first_name": ([" ", "x" * 100, "😀" * 100], ["", "x" * 101]),
            "last_name": (["x"], ["", "x" * 101]),
            "email": (["a@b.c", ".@"], ["a@b", "a.b"]),
            "phone": (["+123456", "+abcdef"], ["+12345", "1234567"]),
            "country": (["UK"], ["U"]),
            "age": ([18, 120], [17, 121]),
            "lifetime_value": ([0.0, 1e8, inf], [-0.01, nan]),
        },
    ),
    (
        PRODUCTS,
        make_product(),
        {
            "product_id": (
                ["PROD_ZZZZ9999"],
                ["PROD_zzzz9999", "PROD_ZZZZ999", "PROD_ZZZZ99999", "PROD_ZZZZ9999\n"],
            ),
            "name": (["x" * 255], ["", "x" * 256]),
            "category": ([""], []),
            "price": ([0.004, 100_000.0], [0.0, 100_000.01, nan]),
            "stock": ([0], [-1]),
            "rating": ([0.0, 5.0], [-0.1, 5.1, nan]),
        },
    ),
    (
        ORDERS,
        order(),
        {
            "order_id": (
                ["ORD_ABCDEF123456"],
                ["ORD_ABCDEF12345", "ORD_ABCDEF1234567"],
            ),
            "items": (
                [[line(quantity=100)], [line(price=3.0)], [line(product_id="")]],
                [
                    [None],
                    [line(quantity=0)],
                    [line(quantity=101)],
                    [line(price=nan)],
                    [line(), line(total=0.0)],
                ],
            ),
            "total_amount": ([10.01], [10.02, 0.0, nan, inf]),
            "status": (["refunded"], ["Delivered", "pending "]),
            "payment_method": (["crypto"], ["cash"]),
        },
    ),
    (
        EVENTS,
        event(),
        {
            "event_id": ([""], []),
            "event_type": (["purchase"], ["click"]),
            "device": (["tablet"], ["tv"]),
            "referrer": ([None, ""], []),
        },
    ),
]


@pytest.mark.parametrize(
    ("collection", "good", "edges"),
    BOUNDARY_CASES,
    ids=[case[0].name for case in BOUNDARY_CASES],
)
def test_each_field_is_validated_independently_at_its_boundaries(
    spark, collection, good, edges
):
    cases = [
        ({field: None}, field) for field in good if field not in collection.optional
    ]
    for field, (valid_values, invalid_values) in edges.items():
        cases += [({field: value}, "") for value in valid_values] + [
            ({field: value}, field) for value in invalid_values
        ]
    df = documents(spark, collection, [good | overrides for overrides, _ in cases])
    expected = [(seq, errors) for seq, (_, errors) in enumerate(cases)]
    assert collect_tuples(validate(df, collection), "doc_seq", "errors") == expected
    assert collect_tuples(filter_valid_documents(df, collection), "doc_seq") == [
        (seq,) for seq, errors in expected if not errors
    ]


def test_order_total_is_compared_in_double_precision(spark):
    orders = [
        order(1, "u", [line("A", 1, 100.0)], total_amount=100.01),
        order(2, "u", [], total_amount=0.01),
    ]
    validated_df = validate(documents(spark, ORDERS, orders), ORDERS)
    assert collect_tuples(validated_df, "doc_seq", "errors") == [
        (0, "total_amount"),
        (1, ""),
    ]


def test_failed_rules_are_listed_alphabetically_and_null_fails(spark):
    users_df = documents(
        spark, USERS, [make_user(age=None), make_user(age=30), make_user(age=70)]
    )
    rules = {"young": col("age") < 50, "adult": col("age") >= 18}
    assert collect_tuples(violations(users_df, rules), "doc_seq", "errors") == [
        (0, "adult,young"),
        (2, "young"),
    ]
    assert collect_tuples(apply_rules(users_df, {}), "errors") == [("",)] * 3


def test_plausibility_rules_reject_non_finite_values(spark):
    orders = [
        order(),
        order(1, "", []),
        order(1, "u", [line("A", 1, inf)], created_at=at("2026-03-14 12:00:01")),
    ]
    violations_df = violations(
        documents(spark, ORDERS, orders), order_plausibility_rules()
    )
    assert collect_tuples(violations_df, "doc_seq", "errors") == [
        (1, "has_buyer,has_lines"),
        (2, "line_total,not_future"),
    ]


def test_lookback_includes_lower_bound_and_future_timestamps(spark):
    event_times = [
        at("2026-03-14 11:54:59.999999"),
        at("2026-03-14 11:55"),
        at("2031-01-01"),
        None,
    ]
    events_df = documents(spark, EVENTS, [event(timestamp=ts) for ts in event_times])
    assert collect_tuples(recent(events_df, EVENTS, NOON), "doc_seq") == [(1,), (2,)]
