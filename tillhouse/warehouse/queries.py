"""Named queries that run individual load steps on a scratch copy of the warehouse."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tillhouse.clock import LOAD_TIME, make_run_id
from tillhouse.documents.extraction import filter_by_arrival_time
from tillhouse.functions.dates import utc_date
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import prepare_lookup_table
from tillhouse.operators.keys import get_max_key
from tillhouse.schemas import EVENTS, ORDERS, PRODUCTS, USERS, Collection
from tillhouse.scratch import scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import ShopData
from tillhouse.warehouse import maintenance
from tillhouse.warehouse.dimensions import Versioning, get_current_versions
from tillhouse.warehouse.facts import join_dim_date, join_dim_products, join_dim_users
from tillhouse.warehouse.staging import (
    Staging,
    drop_merge_metadata,
    build_staged_order_items,
    staged_orders,
    build_staged_products,
    build_staged_users,
)
from tillhouse.warehouse.store import LOAD, Warehouse

# The staging queries merge two batches: documents that arrived by this cutoff, then the rest.
FIRST_BATCH_END = datetime(2026, 1, 13, tzinfo=UTC)

LOAD_RUN_NAME = make_run_id(LOAD, LOAD_TIME)


def create_scratch_warehouse(shop: ShopData, *table_names: str) -> Warehouse:
    """Create a warehouse in a scratch directory, seeded with copies of the named tables."""
    warehouse = Warehouse(shop.spark, scratch_folder(shop.spark, "warehouse"))
    warehouse.seed(**{name: shop.star_table(name) for name in table_names})
    return warehouse


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage users, keeping the latest attributes and the original dates."""
    return _stage_in_two_batches(spark, data_dir, USERS, "users")


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage products, keeping the latest attributes and the original creation time."""
    return _stage_in_two_batches(spark, data_dir, PRODUCTS, "products")


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order headers, keeping the latest status, payment and total, and the original user and creation time."""
    return _stage_in_two_batches(spark, data_dir, ORDERS, "orders")


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order lines, keeping the latest record for each order and product."""
    return _stage_in_two_batches(spark, data_dir, ORDERS, "order_items")


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage events, keeping the first valid record for each."""
    return _stage_in_two_batches(spark, data_dir, EVENTS, "events")


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension, with new rows flagged."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop, "dim_date")
    warehouse.extend_calendar(LOAD_TIME.date(), LOAD_RUN_NAME)
    return _flag_new_rows(warehouse.dim_date.read(), shop.dim_date, "date_sk")


def load_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the user dimension, creating a new version for every staged user."""
    return _build_user_versions(ShopData(spark, data_dir), Versioning.EVERY_RUN)


def load_dim_users_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the user dimension, creating versions only for new and changed users."""
    return _build_user_versions(ShopData(spark, data_dir), Versioning.ON_CHANGE)


def load_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product dimension, with new rows flagged."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop, "dim_products")
    warehouse.update_products(build_staged_products(shop.products), LOAD_RUN_NAME)
    return _flag_new_rows(
        warehouse.dim_products.read(), shop.dim_products, "product_sk"
    )


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales facts and return the appended rows with their dimensions' natural keys."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(
        shop, "dim_date", "dim_users", "dim_products", "fact_sales"
    )
    staging = warehouse.staging
    run_concurrently(
        spark,
        [
            partial(
                staging.merge, {ORDERS.name: shop.orders}, LOAD_TIME, LOAD_RUN_NAME
            ),
            partial(warehouse.extend_calendar, LOAD_TIME.date(), LOAD_RUN_NAME),
            partial(
                warehouse.version_users,
                build_staged_users(shop.users),
                LOAD_TIME.date(),
                LOAD_RUN_NAME,
            ),
            partial(
                warehouse.update_products,
                build_staged_products(shop.products),
                LOAD_RUN_NAME,
            ),
        ],
    )
    warehouse.append_sales(
        staging.order_items.read(), staging.orders.read(), LOAD_TIME, LOAD_RUN_NAME
    )
    return describe_sales(warehouse, LOAD_RUN_NAME).drop("loaded_at")


def load_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event facts and return the appended rows with their dimensions' natural keys."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop, "dim_date", "dim_users", "fact_events")
    run_concurrently(
        spark,
        [
            partial(
                warehouse.staging.insert_new_events,
                shop.events,
                LOAD_TIME,
                LOAD_RUN_NAME,
            ),
            partial(warehouse.extend_calendar, LOAD_TIME.date(), LOAD_RUN_NAME),
            partial(
                warehouse.version_users,
                build_staged_users(shop.users),
                LOAD_TIME.date(),
                LOAD_RUN_NAME,
            ),
        ],
    )
    warehouse.append_events(warehouse.staging.events.read(), LOAD_TIME, LOAD_RUN_NAME)
    appended = join_dim_date(
        warehouse.fact_events.written_by(LOAD_RUN_NAME),
        broadcast(warehouse.dim_date.read()),
    )
    users = prepare_lookup_table(
        get_current_versions(warehouse.dim_users.written_by(LOAD_RUN_NAME)).select(
            "user_sk", "user_id"
        )
    )
    return join_dim_users(appended, users).select(
        *("event_sk", "date_sk", "user_sk", "event_id", "user_id"),
        col("date").alias("event_date"),
        *("event_type", "session_id", "page", "device", "browser", "referrer"),
    )


def correct_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a copy of the sales fact table with redelivered orders and return the corrections."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop, "dim_products", "fact_sales")
    orders = staged_orders(shop.orders)
    order_items = build_staged_order_items(shop.orders)
    return maintenance.correct_sales(
        warehouse, orders, order_items, make_run_id("correct", LOAD_TIME)
    )


def collapse_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate user versions in a copy of the warehouse and return the surviving versions."""
    warehouse = create_scratch_warehouse(
        ShopData(spark, data_dir), "dim_users", "fact_sales", "fact_events"
    )
    return maintenance.collapse_versions(warehouse, make_run_id("collapse", LOAD_TIME))


def describe_sales(warehouse: Warehouse, *run_ids: str) -> DataFrame:
    """Return the sales facts appended by the given runs, with their product ID, user ID and sale date."""
    sales = join_dim_date(
        warehouse.fact_sales.written_by(*run_ids), warehouse.dim_date.read()
    )
    sales = join_dim_products(
        join_dim_users(sales, warehouse.dim_users.read()),
        warehouse.dim_products.read(),
        "product_id",
    )
    return sales.select(
        *(
            "sale_sk",
            "date_sk",
            "user_sk",
            "product_sk",
            "order_id",
            "product_id",
            "user_id",
        ),
        col("date").alias("sale_date"),
        *("quantity", "amount", "loaded_at"),
    )


def describe_loaded_facts(warehouse: Warehouse) -> DataFrame:
    """Return the sales and event facts appended by completed loads, with their natural keys and load date."""
    run_ids = warehouse.completed_loads.runs()
    sales = describe_sales(warehouse, *run_ids)
    events = join_dim_date(
        warehouse.fact_events.written_by(*run_ids), warehouse.dim_date.read()
    )
    events = join_dim_users(events, warehouse.dim_users.read()).withColumn(
        "product_id", lit("")
    )
    facts = {
        "sales": sales.withColumnsRenamed(
            {"order_id": "source_id", "sale_date": "fact_date"}
        ),
        "events": events.withColumnsRenamed(
            {"event_id": "source_id", "date": "fact_date"}
        ),
    }
    return union_with_label(facts, "fact").select(
        *(
            "fact",
            "source_id",
            "product_id",
            "user_id",
            "fact_date",
            "quantity",
            "amount",
        ),
        utc_date("loaded_at").alias("loaded_on"),
    )


def _stage_in_two_batches(
    spark: SparkSession, data_dir: str, collection: Collection, table_name: str
) -> DataFrame:
    documents = ShopData(spark, data_dir).collection(collection)
    staging = Staging(spark, scratch_folder(spark, "staging"))
    table = getattr(staging, table_name)
    batches = {
        FIRST_BATCH_END: filter_by_arrival_time(documents, None, FIRST_BATCH_END),
        LOAD_TIME: filter_by_arrival_time(documents, FIRST_BATCH_END, None),
    }
    for run_time, batch in batches.items():
        staging.load(
            {collection.name: batch}, run_time, make_run_id("stage", run_time), [table]
        )
    return drop_merge_metadata(table.read())


def _build_user_versions(shop: ShopData, versioning: Versioning) -> DataFrame:
    warehouse = create_scratch_warehouse(shop, "dim_users")
    warehouse.version_users(
        build_staged_users(shop.users), LOAD_TIME.date(), LOAD_RUN_NAME, versioning
    )
    return warehouse.dim_users.read()


def _flag_new_rows(
    dimension: DataFrame, existing: DataFrame, key_col: str
) -> DataFrame:
    return dimension.withColumn("is_new", col(key_col) > get_max_key(existing, key_col))
