"""Named queries that run end-to-end jobs in scratch space and return their reports."""

import logging
from contextlib import AbstractContextManager, ExitStack, nullcontext
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillhouse.clock import LOAD_TIME, REPORT_DATE, make_run_id, start_of_day
from tillhouse.documents.extraction import LOOKBACK_MINUTES
from tillhouse.documents.validation import field_rules
from tillhouse.functions.dates import utc_date
from tillhouse.marts import definitions
from tillhouse.marts.backfill import backfill_daily_marts
from tillhouse.marts.measures import audience_measures, summary_measures
from tillhouse.marts.queries import EARLIER_FACTS_END, EARLIER_REPORT_DATE
from tillhouse.operators.frames import count_rows, union_with_label
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.compaction import compact_marts
from tillhouse.plans.erasure import erase_users
from tillhouse.plans.json_load import load_json_files
from tillhouse.plans.load import (
    LoadRun,
    load_arrivals,
    load_documents,
    load_recent,
    claim_new_arrivals,
)
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.reporting import load_and_refresh, load_and_report, refresh_marts
from tillhouse.schemas import EVENTS, ORDERS, PRODUCTS, USERS
from tillhouse.scratch import materialize, scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.json_files import export_documents
from tillhouse.sources.shop import ShopData, Star
from tillhouse.sources.tables import Table
from tillhouse.warehouse.queries import describe_sales, create_scratch_warehouse
from tillhouse.warehouse.staging import RulesByCollection, Staging
from tillhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Run times for the queries that load the documents over several runs.
SUCCESSIVE_RUN_TIMES = tuple(datetime(2026, 1, day, tzinfo=UTC) for day in (10, 18, 26))

# Session config key for the database URL, for callers that cannot pass it as an argument.
DATABASE_SETTING = "spark.tillhouse.database.url"

# The transfer uses a separate table because a refresh in the same database keeps older days and a load time in dm_daily_sales.
TRANSFER_TABLE = "dm_daily_sales_transfer"

# The columns used as each mart's row key, volume and amount in the combined overview.
MART_OVERVIEW = {
    "daily_sales": ("sale_date", "unique_customers", "total_revenue"),
    "category_performance": ("category", "total_units_sold", "total_revenue"),
    "user_behavior": ("user_id", "total_events", "total_spent"),
    "top_products": ("product_id", "total_quantity_sold", "total_revenue"),
    "daily_active_users": ("date", "dau"),
}


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every document into a copy of the warehouse, and return the counts."""
    shop = ShopData(spark, data_dir)
    return load_documents(
        shop.documents(), create_scratch_warehouse(shop, *Star._fields), LOAD_TIME
    )


def warehouse_poll_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of a polling load that runs five minutes after a load of all earlier arrivals."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop, *Star._fields)
    load_arrivals(shop, warehouse, LOAD_TIME - timedelta(minutes=LOOKBACK_MINUTES))
    counts = load_recent(shop.documents(), warehouse, LOAD_TIME, LOOKBACK_MINUTES)
    return counts.unionByName(
        count_rows({"user_versions": warehouse.dim_users.read()}, "item")
    )


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales appended by three successive loads when the second is interrupted and restarted."""
    warehouse = _load_with_restart(ShopData(spark, data_dir))
    sales = describe_sales(warehouse, *warehouse.completed_loads.runs())
    version_counts = (
        warehouse.dim_users.read()
        .groupBy("user_id")
        .agg(count("*").alias("user_versions"))
    )
    return lookup_join(sales, version_counts, ["user_id"]).select(
        *("order_id", "product_id", "user_id", "sale_date", "quantity", "amount"),
        utc_date("loaded_at").alias("loaded_on"),
        "user_versions",
    )


def load_rejection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed and rejected document counts for each of three successive loads, by collection and reason."""
    return _load_with_restart(ShopData(spark, data_dir)).rejection_log.read()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every document with four extra rules, replay the quarantine without them, and return the outcomes."""
    staging = Staging(spark, scratch_folder(spark, "staging"), _build_stricter_rules())
    staging.load(
        ShopData(spark, data_dir).documents(),
        LOAD_TIME,
        make_run_id("stage", LOAD_TIME),
    )
    return replay_quarantine(spark, staging.root, LOAD_TIME + timedelta(days=1))


def json_files_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw documents as JSON files, load those into staging, and return the counts by outcome."""
    folder = scratch_folder(spark, "import")
    export_documents(ShopData(spark, data_dir).raw_documents, f"{folder}/files")
    return load_json_files(spark, f"{folder}/files", f"{folder}/staging", LOAD_TIME)


def _load_with_restart(shop: ShopData) -> Warehouse:
    warehouse = create_scratch_warehouse(shop, *Star._fields)
    first_run_time, second_run_time, third_run_time = SUCCESSIVE_RUN_TIMES
    load_arrivals(shop, warehouse, first_run_time)
    interrupted_load = LoadRun(
        claim_new_arrivals(shop, warehouse, second_run_time), warehouse, second_run_time
    )
    interrupted_load.stage()
    interrupted_load.load_dimensions()

    # Simulate a restart: reopen the warehouse from its root folder with no in-memory state.
    warehouse = Warehouse(shop.spark, warehouse.root)
    load_arrivals(shop, warehouse, second_run_time)
    load_arrivals(shop, warehouse, third_run_time)
    return warehouse


def _build_stricter_rules() -> RulesByCollection:
    extra_rules = {
        USERS: {"minimum_age": col("age") >= 21},
        PRODUCTS: {"price_limit": col("price") <= 100},
        ORDERS: {"settled_status": col("status") != "processing"},
        EVENTS: {"supported_device": col("device") != "tablet"},
    }
    return {
        collection.name: {**field_rules(collection), **rule}
        for collection, rule in extra_rules.items()
    }


def _build_star_snapshots(star: Star) -> dict[datetime, Star]:
    return {
        start_of_day(EARLIER_REPORT_DATE): star.loaded_before(EARLIER_FACTS_END),
        start_of_day(REPORT_DATE): star,
    }


def _get_retained_rows(
    mart: Table, before_df: DataFrame, amount_column: str
) -> DataFrame:
    (key,) = mart.layout.key
    removed_counts = before_df.groupBy(key).agg(
        (count("*") - 1).alias("versions_removed")
    )
    return (
        mart.read()
        .join(removed_counts, key)
        .select(
            col(key).alias("row_key"),
            utc_date("loaded_at").alias("loaded_on"),
            "total_orders",
            col(amount_column).alias("amount"),
            "versions_removed",
        )
    )
