"""Named data quality queries. Each takes a Spark session and a directory of shop tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import LOAD_TIME
from tillhouse.operators.frames import empty_frame, union_all
from tillhouse.quality import feeds, loading, marts, tables
from tillhouse.schemas import STAR_SCHEMAS
from tillhouse.scratch import scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import ShopData, Star
from tillhouse.sources.tables import TableLayout, Table
from tillhouse.warehouse import dimensions
from tillhouse.warehouse.facts import join_order_headers
from tillhouse.warehouse.staging import (
    build_staged_events,
    build_staged_order_items,
    staged_orders,
    build_staged_products,
    build_staged_users,
)


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in each collection, including duplicates and null keys."""
    return feeds.count_documents(ShopData(spark, data_dir).documents())


def extraction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that five-minute polling misses or extracts more than once."""
    return feeds.polling_outcomes(ShopData(spark, data_dir).documents())


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the raw documents."""
    return feeds.profile_fields(ShopData(spark, data_dir).raw_documents)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the warehouse's unique key, not-null and foreign key constraints."""
    return tables.count_violations(ShopData(spark, data_dir).star())


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and size in bytes of each warehouse table when written sorted by primary key."""
    shop = ShopData(spark, data_dir)
    scratch_dir = scratch_folder(spark, "sorted")
    sorted_tables = {
        name: Table(
            spark,
            scratch_dir,
            TableLayout(f"dds_{name}", schema, sort_by=(schema.names[0],)),
        )
        for name, schema in STAR_SCHEMAS.items()
    }
    run_concurrently(
        spark,
        [
            partial(table.replace, shop.star_table(name), "copy")
            for name, table in sorted_tables.items()
        ],
    )
    return tables.compute_table_sizes(sorted_tables.values())


def pending_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines and events that loading all documents would leave pending, and their missing dimensions."""
    shop = ShopData(spark, data_dir)
    run_date = LOAD_TIME.date()
    # The load expires every existing user version, so only staged users can match.
    empty_dim_users = empty_frame(spark, STAR_SCHEMAS["dim_users"])
    users, products = run_concurrently(
        spark,
        [
            partial(
                dimensions.user_changes,
                empty_dim_users,
                build_staged_users(shop.users),
                run_date,
            ),
            partial(
                dimensions.product_changes,
                shop.dim_products,
                build_staged_products(shop.products),
            ),
        ],
    )
    star = Star(
        dim_date=union_all(
            [shop.dim_date, dimensions.generate_missing_dates(shop.dim_date, run_date)]
        ),
        dim_users=users,
        dim_products=union_all([shop.dim_products, products]),
        fact_sales=shop.fact_sales,
        fact_events=shop.fact_events,
    )
    order_lines = join_order_headers(
        build_staged_order_items(shop.orders), staged_orders(shop.orders)
    )
    return loading.find_pending_facts(
        order_lines, build_staged_events(shop.events), star
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders whose header total does not match the sum of their staged lines."""
    orders = ShopData(spark, data_dir).orders
    return loading.find_unreconciled_orders(
        staged_orders(orders), build_staged_order_items(orders)
    )


def rejected_key_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, products, orders and events with a rejected document by outcome: repaired, stale or lost."""
    return feeds.rejection_outcomes(ShopData(spark, data_dir).documents())


def late_sales_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per day, the sales that were loaded too late for the daily sales mart."""
    shop = ShopData(spark, data_dir)
    return marts.sales_missed_by_refresh(shop.fact_sales, shop.dim_date)
