"""Tests for reports against hand-computed examples, and for the side outputs written by the document queries."""

from datetime import date
from decimal import Decimal

import pytest

from tests.building import (
    NOON,
    at,
    batch,
    event,
    create_df,
    line,
    order,
    make_product,
    product_id,
    make_user,
)
from tests.comparing import assert_same_rows, collect_tuples
from tillhouse.analytics.sales import calendar_rollup
from tillhouse.analytics.stock import days_of_stock
from tillhouse.documents import queries
from tillhouse.quality.feeds import rejection_outcomes
from tillhouse.quality.marts import sales_missed_by_refresh
from tillhouse.quality.tables import count_violations
from tillhouse.schemas import COLLECTIONS, STAR_SCHEMAS
from tillhouse.sources.shop import Star
from tillhouse.sql_text import load_sql
from tillhouse.warehouse.staging import (
    build_staged_order_items,
    staged_orders,
    build_staged_products,
)

SATURDAY = date(2026, 3, 14)
MONDAY = date(2026, 3, 16)
APRIL_FIRST = date(2026, 4, 1)


@pytest.fixture
def calendar(spark):
    return create_df(
        spark, STAR_SCHEMAS["dim_date"], [(1, SATURDAY), (2, MONDAY), (3, APRIL_FIRST)]
    )


def sale(key: int, /, **overrides) -> dict:
    keys = {
        "sale_sk": key,
        "date_sk": 1,
        "user_sk": 1,
        "product_sk": 1,
        "order_id": f"o{key}",
    }
    return keys | {"quantity": 1, "amount": Decimal(10), "loaded_at": NOON} | overrides


def test_document_with_numeric_overflow_counts_as_rejected(spark):
    users = [
        *(make_user("repaired", age=5), make_user("repaired")),
        *(make_user("stale"), make_user("stale", lifetime_value=1e8)),
        *(
            make_user("lost", lifetime_value=1e9),
            make_user("lost too", email=""),
            make_user("fine"),
            make_user(user_id=None),
        ),
    ]
    documents = batch(
        spark,
        users=users,
        orders=[order(1, "u1", [line("A", 2, 6e7)]), order(1)],
        events=[event()],
    )
    expected = [
        ("events", 0, 0, 0, 0),
        ("orders", 1, 1, 0, 0),
        ("products", 0, 0, 0, 0),
        ("users", 4, 1, 1, 2),
    ]
    assert collect_tuples(rejection_outcomes(documents)) == expected


def test_refresh_misses_sales_loaded_more_than_30_days_late(spark, calendar):
    sales = [
        sale(1),
        sale(2, loaded_at=at("2026-04-13 23:59")),
        sale(3, loaded_at=at("2026-04-14"), amount=Decimal(7)),
    ]
    report_df = sales_missed_by_refresh(
        create_df(spark, STAR_SCHEMAS["fact_sales"], [*sales, sale(4, date_sk=2)]),
        calendar,
    )
    assert collect_tuples(report_df) == [
        (SATURDAY, 3, 27.0, 1, 7.0, 31),
        (MONDAY, 1, 10.0, 0, 0.0, -2),
    ]


def test_calendar_rollup_aggregates_months_into_quarters_and_years(spark, calendar):
    sales = [sale(1), sale(2, quantity=2), sale(3, date_sk=2, amount=Decimal(60))]
    sales += [sale(4, date_sk=3, amount=Decimal(20)), sale(5, date_sk=9)]
    march_totals = (2, 4, 80.0, 0.25)
    april_totals = (1, 1, 20.0, 0.0)
    year_totals = (3, 5, 100.0, 0.2)
    assert collect_tuples(
        calendar_rollup(create_df(spark, STAR_SCHEMAS["fact_sales"], sales), calendar)
    ) == [
        (2026, 1, 3, *march_totals),
        (2026, 1, None, *march_totals),
        (2026, 2, 4, *april_totals),
        (2026, 2, None, *april_totals),
        (2026, None, None, *year_totals),
        (None, None, None, *year_totals),
    ]


def test_days_of_stock_excludes_old_and_refunded_orders(spark):
    orders = [
        order(1, "u1", [line("A", 3)], created_at=at("2026-02-28 12:00")),
        order(2, "u1", [line("A", 4)]),
        order(3, "u1", [line("A", 50), line("B", 1)], status="refunded"),
        order(4, "u1", [line("B", 9)], created_at=at("2026-02-28 11:59")),
    ]
    inputs = batch(
        spark, products=[make_product("A", stock=10), make_product("B")], orders=orders
    )
    staged_dfs = (
        build_staged_products(inputs["products"]),
        staged_orders(inputs["orders"]),
        build_staged_order_items(inputs["orders"]),
    )
    expected = [
        (product_id("A"), "Books", 10, 7, 20.0),
        (product_id("B"), "Books", 5, 0, None),
    ]
    assert collect_tuples(days_of_stock(*staged_dfs, NOON)) == expected


def test_every_constraint_detects_injected_violations(spark):
    user_row = make_user() | {
        "user_sk": 1,
        "lifetime_value": Decimal(1),
        "valid_from": SATURDAY,
        "is_current": True,
    }
    product_row = make_product() | {"product_sk": 1, "price": Decimal(1)}
    event_row = event() | {"event_sk": 1, "date_sk": 1, "user_sk": 1, "loaded_at": NOON}
    orphan_keys = {"date_sk": 9, "user_sk": 9, "product_sk": 9}
    # Synthetic data: three copies of a valid row, plus one row with a missing value and orphaned foreign keys.
    rows = {
        "dim_date": ({"date_sk": 1, "date": SATURDAY}, {"date_sk": 2}),
        "dim_users": (
            user_row,
            user_row | {"user_sk": 2, "email": None, "is_current": None},
        ),
        "dim_products": (
            product_row,
            product_row | {"product_sk": None, "product_id": "other"},
        ),
        "fact_sales": (sale(1), sale(2, amount=None, **orphan_keys)),
        "fact_events": (
            event_row,
            event_row | orphan_keys | {"event_sk": 2, "event_id": "e2", "page": None},
        ),
    }
    star = Star(
        **{
            name: create_df(spark, STAR_SCHEMAS[name], [valid] * 3 + [invalid])
            for name, (valid, invalid) in rows.items()
        }
    )
    violation_counts = collect_tuples(count_violations(star))
    assert len(violation_counts) == 20
    assert all(
        count == (2 if check.endswith("_key") else 1)
        for _, check, count in violation_counts
    ), violation_counts


@pytest.mark.parametrize("name", [collection.name for collection in COLLECTIONS])
def test_validation_quarantines_full_rejected_documents(
    spark, data_dir, database, written_tables, name
):
    getattr(queries, f"validate_{name}")(spark, data_dir)
    expected = (
        database.sql(load_sql(f"checked_{name}"))
        .filter("errors <> ''")
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(
        written_tables[f"quarantine_{name}"].read().drop("loaded_at").toArrow(),
        expected,
    )


def test_extract_writes_full_documents(spark, data_dir, database, written_tables):
    queries.extract_recent_documents(spark, data_dir)
    for collection in COLLECTIONS:
        expected = database.sql(
            f"""FROM shop_{collection.name} WHERE "{collection.time}" >= '2026-01-25 11:55:00'"""
        )
        assert_same_rows(
            written_tables[f"extract_{collection.name}"].read().toArrow(),
            expected.to_arrow_table(),
        )
