"""Tests for the persisted warehouse and marts across multiple runs, using hand-computed expected results."""

import shutil
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.building import (
    NOON,
    at,
    batch,
    documents,
    event,
    create_df,
    line,
    order,
    order_id,
    make_product,
    product_id,
    make_user,
)
from tests.comparing import collect_tuples
from tests.rough_data import HOT_ORDER_ID
from tillhouse.filesystem import finished_folders
from tillhouse.plans.compaction import (
    compact_marts,
    compact_warehouse,
    get_tables_to_compact,
)
from tillhouse.plans.load import (
    LoadRun,
    load_arrivals,
    load_documents,
    load_recent,
    claim_new_arrivals,
)
from tillhouse.plans.reporting import refresh_marts
from tillhouse.quality.tables import count_violations
from tillhouse.schemas import EVENTS, ORDERS, STAR_SCHEMAS, USERS
from tillhouse.sources.shop import ShopData
from tillhouse.warehouse.dimensions import Versioning
from tillhouse.warehouse.facts import join_dim_users
from tillhouse.warehouse.maintenance import collapse_versions, correct_sales
from tillhouse.warehouse.queries import describe_sales, create_scratch_warehouse
from tillhouse.warehouse.staging import (
    Staging,
    build_staged_order_items,
    staged_orders,
    build_staged_users,
)
from tillhouse.warehouse.store import Warehouse

NEXT_NOON = at("2026-03-15 12:00")
FEB_12 = date(2026, 2, 12)
MAR_13 = date(2026, 3, 13)
MAR_14 = date(2026, 3, 14)
MAR_15 = date(2026, 3, 15)


def first_batch(spark):
    return batch(
        spark,
        users=[
            make_user("u1", age=24),
            make_user("u2", age=35),
            make_user("u3", age=50),
            make_user("child", age=9),
        ],
        products=[
            make_product("A", price=49.99),
            make_product("B", price=50.0),
            make_product("C", price=200.0, category="Toys"),
        ],
        orders=[
            order(1, "u1", [line("A", 2, 49.99), line("B", 1, 50.0)]),
            order(
                2, "u2", [line("C", 1, 200.0), line("C", 2, 200.0)], status="cancelled"
            ),
            order(3, "u2", [line("B", 1, 50.0)], created_at=at("2026-02-12")),
            order(4, "u4", [line("A", 1, 49.99)]),
        ],
        events=[
            event("e1"),
            event("e2"),
            event("e3", "u3", "s2", timestamp=at("2026-03-13")),
        ],
    )


def second_batch(spark):
    return batch(
        spark,
        first_seq=100,
        users=[make_user("u1", age=25), make_user("u4", age=49)],
        products=[make_product("B", price=250.0)],
        orders=[
            order(1, "u1", [line("A", 3, 49.99)]),
            order(5, "u1", [line("A", 1, 49.99)]),
        ],
        events=[
            event("e1", page="/new"),
            event("e4", "u1", "s3"),
            event("e5", "u4", "s4", timestamp=NEXT_NOON),
        ],
    )


SALES_AFTER_BOTH_BATCHES = [
    (order_id(1), product_id("A"), "u1", MAR_14, 2),
    (order_id(1), product_id("B"), "u1", MAR_14, 1),
    (order_id(2), product_id("C"), "u2", MAR_14, 2),
    (order_id(3), product_id("B"), "u2", FEB_12, 1),
    (order_id(4), product_id("A"), "u4", MAR_14, 1),
    (order_id(5), product_id("A"), "u1", MAR_14, 1),
]


def sales(warehouse: Warehouse) -> list[tuple]:
    load_run_ids = [
        run_id for run_id in warehouse.fact_sales.runs() if run_id.startswith("load")
    ]
    return collect_tuples(
        describe_sales(warehouse, *load_run_ids),
        "order_id",
        "product_id",
        "user_id",
        "sale_date",
        "quantity",
    )


def deliver(shop: ShopData, first_seq: int, *users: dict) -> None:
    for name, df in batch(shop.spark, first_seq, users=list(users)).items():
        df.coalesce(1).write.parquet(f"{shop.folder}/shop_{name}.parquet", "append")


def test_file_arriving_between_claim_and_scan_is_deferred_to_next_run(spark, tmp_path):
    class ConcurrentWriteShopData(ShopData):
        def documents(self):
            deliver(self, 20, make_user("unclaimed"))
            return super().documents()

    shop = ShopData(spark, f"{tmp_path}/shop")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    deliver(shop, 0)
    LoadRun(
        claim_new_arrivals(shop, warehouse, at("2026-03-01")),
        warehouse,
        at("2026-03-01"),
    ).signal_completion()
    deliver(shop, 10, make_user("claimed"))
    claimed_batch = claim_new_arrivals(
        ConcurrentWriteShopData(spark, shop.folder), warehouse, NEXT_NOON
    )
    assert collect_tuples(claimed_batch["users"], "user_id") == [("claimed",)]


def test_documents_are_staged_exactly_once_despite_late_files(spark, tmp_path):
    shop = ShopData(spark, f"{tmp_path}/shop")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    deliver(
        shop,
        0,
        make_user("on time"),
        make_user("ahead", arrived_at=at("2026-03-14 14:30")),
    )
    load_arrivals(shop, warehouse, at("2026-03-14 13:00"))
    deliver(shop, 10, make_user("late file"))
    load_recent(shop.documents(), warehouse, at("2026-03-14 15:00"))
    LoadRun(
        claim_new_arrivals(shop, warehouse, NEXT_NOON), warehouse, NEXT_NOON
    ).stage()
    deliver(shop, 20, make_user("during the stop"))
    for run_time in (NEXT_NOON, at("2026-03-16")):
        load_arrivals(shop, warehouse, run_time)

    user_totals_df = warehouse.rejection_log.read().filter(
        "collection = 'users' AND measure = 'total'"
    )
    assert [
        count for _, count in collect_tuples(user_totals_df, "run_time", "documents")
    ] == [1, 0, 2, 1]
    assert warehouse.staging.users.read().count() == 4


def test_load_caches_table_listing_until_next_write(spark, tmp_path, monkeypatch):
    listing_counts = Counter()

    def count_listing(session, parent: str):
        listing_counts[parent] += 1
        return finished_folders(session, parent)

    monkeypatch.setattr("tillhouse.sources.tables.finished_folders", count_listing)
    load_documents(first_batch(spark), Warehouse(spark, str(tmp_path)), NOON)
    assert max(listing_counts.values()) == 2


@pytest.mark.parametrize("versioning", Versioning)
def test_new_user_surrogate_keys_exceed_expired_version_keys(
    spark, tmp_path, versioning
):
    warehouse = Warehouse(spark, str(tmp_path))
    base_version = make_user("old") | {"lifetime_value": Decimal(1)}
    existing_versions = [
        base_version | {"user_sk": 1, "is_current": True},
        base_version | {"user_sk": 50, "is_current": False},
    ]
    warehouse.seed(
        dim_users=create_df(spark, STAR_SCHEMAS["dim_users"], existing_versions)
    )
    for run_number, users in enumerate([[], [], [make_user("new")]]):
        warehouse.version_users(
            build_staged_users(documents(spark, USERS, users)),
            MAR_14,
            f"load-{run_number}",
            versioning,
        )
    assert collect_tuples(
        warehouse.dim_users.read().filter("user_sk > 50"), "user_id"
    ) == [("new",)]


def test_next_load_recovers_from_incomplete_load(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    incomplete_run = LoadRun(first_batch(spark), warehouse, NOON, Versioning.ON_CHANGE)
    incomplete_run.stage()
    incomplete_run.load_dimensions()
    assert warehouse.last_completed_load() is None
    assert warehouse.star().dim_users.isEmpty()
    with pytest.raises(RuntimeError, match="has not completed"):
        compact_warehouse(warehouse)

    load_documents(second_batch(spark), warehouse, NEXT_NOON, Versioning.ON_CHANGE)
    assert [row[:4] for row in sales(warehouse)] == [
        row[:4] for row in SALES_AFTER_BOTH_BATCHES
    ]
    versions = collect_tuples(warehouse.star().dim_users, "user_id", "is_current")
    assert versions == [
        ("u1", False),
        ("u1", True),
        ("u2", True),
        ("u3", True),
        ("u4", True),
    ]

    rows_before = [collect_tuples(table) for table in warehouse.star()]
    compact_warehouse(warehouse)
    assert [collect_tuples(table) for table in warehouse.star()] == rows_before


def test_staging_quarantines_invalid_rows_and_sets_loaded_at_only_on_upserted_rows(
    spark, tmp_path
):
    staging = Staging(spark, str(tmp_path))
    staging.load(
        {"users": documents(spark, USERS, [make_user("u1"), make_user("u2")])},
        NOON,
        "first",
    )
    updates = [
        make_user("u1", lifetime_value=1e8),
        make_user("u1", age=3, email=""),
        make_user("u2", lifetime_value=1.005, created_at=NEXT_NOON),
    ]
    staging.load(
        {"users": documents(spark, USERS, updates, first_seq=10)}, NEXT_NOON, "second"
    )
    assert collect_tuples(
        staging.users.read(), "user_id", "lifetime_value", "created_at", "loaded_at"
    ) == [
        ("u1", Decimal("10.00"), NOON, NOON),
        ("u2", Decimal("1.01"), NOON, NEXT_NOON),
    ]
    assert collect_tuples(staging.quarantines["users"].read(), "doc_seq", "errors") == [
        (10, "overflow"),
        (11, "age,email"),
    ]


def test_deduplication_keeps_earliest_event_across_out_of_order_batches(
    spark, tmp_path
):
    staging = Staging(spark, str(tmp_path))
    for seq in (5, 1, 9):
        staging.load(
            {"events": documents(spark, EVENTS, [event(page=f"/{seq}")], seq)},
            NOON,
            f"run-{seq}",
        )
    assert collect_tuples(staging.events.read(), "event_id", "page") == [("e1", "/1")]


def test_sales_corrections_are_persisted_and_idempotent(spark, data_dir):
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop, "dim_products", "fact_sales")
    cancellation_df = documents(
        spark,
        ORDERS,
        [order(order_id=HOT_ORDER_ID, status="cancelled")],
        first_seq=2**62,
    )
    order_versions_df = shop.orders.unionByName(cancellation_df)
    orders_df = staged_orders(order_versions_df)
    items_df = build_staged_order_items(order_versions_df)
    expected_by_key = {
        key: values
        for key, *values in collect_tuples(
            shop.fact_sales, "sale_sk", "quantity", "amount"
        )
    }
    corrections_df = correct_sales(warehouse, orders_df, items_df, "once")
    for key, *values in collect_tuples(
        corrections_df, "sale_sk", "new_quantity", "new_amount"
    ):
        expected_by_key[key] = values
    expected_rows = [
        (key, *values)
        for key, values in expected_by_key.items()
        if values != [None, None]
    ]
    assert len(expected_rows) < len(expected_by_key)
    assert (
        collect_tuples(warehouse.fact_sales.read(), "sale_sk", "quantity", "amount")
        == expected_rows
    )
    assert correct_sales(warehouse, orders_df, items_df, "twice").isEmpty()


def test_collapse_versions_preserves_user_attributes_for_each_fact(
    spark, data_dir, many_partitions
):
    warehouse = create_scratch_warehouse(
        ShopData(spark, data_dir), "dim_users", "fact_sales", "fact_events"
    )

    def collect_enriched_facts() -> list[list[tuple]]:
        star = warehouse.star()
        joined_dfs = [
            join_dim_users(fact_df, star.dim_users, "email", "age")
            for fact_df in (star.fact_sales, star.fact_events)
        ]
        return [collect_tuples(fact_df.drop("user_sk")) for fact_df in joined_dfs]

    facts_before = collect_enriched_facts()
    version_count_before = warehouse.dim_users.read().count()
    collapse_versions(warehouse, "collapse")
    assert collect_enriched_facts() == facts_before
    assert warehouse.dim_users.read().count() < version_count_before
