"""Maintenance outside the insert-only load: correcting sales facts and merging duplicate user versions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillhouse.documents.validation import LOST_STATUSES
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.windows import (
    SLICE,
    PreviousValue,
    flag_changes,
    apply_sliced_window,
)
from tillhouse.schemas import USER_ATTRIBUTES
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Table
from tillhouse.warehouse.dimensions import label_users
from tillhouse.warehouse.facts import join_dim_products
from tillhouse.warehouse.store import Warehouse

VERSION_ORDER = ("valid_from", "user_sk")


def find_sales_corrections(
    fact_sales: DataFrame,
    dim_products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
) -> DataFrame:
    """Compare facts with staging, returning deletes for orders in ``LOST_STATUSES`` and updates for changed lines."""
    sales = fact_sales.select("sale_sk", "order_id", "product_sk", "quantity", "amount")
    order_flags = orders.select(
        "order_id", col("status").isin(*LOST_STATUSES).alias("lost")
    )
    staged_items = order_items.select(
        "order_id",
        "product_id",
        col("quantity").alias("new_quantity"),
        col("total").alias("new_amount"),
    )
    joined = join_dim_products(
        lookup_join(sales, order_flags, ["order_id"]), dim_products, "product_id"
    )
    joined = lookup_join(joined, staged_items, ["order_id", "product_id"], "left")
    should_delete = col("lost")
    has_changed = (col("quantity") != col("new_quantity")) | (
        col("amount") != col("new_amount")
    )
    return joined.filter(should_delete | has_changed).select(
        "sale_sk",
        "order_id",
        "product_id",
        when(should_delete, "delete").otherwise("update").alias("action"),
        col("quantity").alias("old_quantity"),
        col("amount").alias("old_amount"),
        when(~should_delete, col("new_quantity")).alias("new_quantity"),
        when(~should_delete, col("new_amount")).alias("new_amount"),
    )


def apply_sales_corrections(fact_sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return ``fact_sales`` with the deletes and updates in ``corrections`` applied."""
    changes = corrections.select("sale_sk", "action", "new_quantity", "new_amount")
    return (
        fact_sales.join(changes, "sale_sk", "left")
        .filter(~col("action").eqNullSafe("delete"))
        .withColumn("quantity", coalesce("new_quantity", "quantity"))
        .withColumn("amount", coalesce("new_amount", "amount"))
        .select(*fact_sales.columns)
    )


def correct_sales(
    warehouse: Warehouse, orders: DataFrame, order_items: DataFrame, run_id: str
) -> DataFrame:
    """Reconcile the sales facts with staged orders and lines, and return the applied corrections.

    This rewrites the whole fact table, so run it off-peak. If an order in ``LOST_STATUSES`` is redelivered,
    the load appends its lines again and the next correction removes them.
    """
    warehouse.require_no_unfinished_load()
    existing_sales = warehouse.fact_sales.read(before=run_id)
    corrections = materialize(
        find_sales_corrections(
            existing_sales, warehouse.dim_products.read(), orders, order_items
        )
    )
    warehouse.fact_sales.replace(
        apply_sales_corrections(existing_sales, corrections), run_id
    )
    return corrections


def assign_survivor_keys(dim_users: DataFrame) -> DataFrame:
    """Add ``survivor_sk``: the key of the first row in each group of a user's consecutive identical versions."""
    flagged = flag_changes(dim_users, ["user_id"], VERSION_ORDER, USER_ATTRIBUTES.names)
    group_start_sk = when(col("changed"), col("user_sk"))
    with_previous_key = apply_sliced_window(
        flagged, ["user_id"], VERSION_ORDER, survivor_sk=PreviousValue(group_start_sk)
    )
    return with_previous_key.withColumn(
        "survivor_sk", coalesce(group_start_sk, "survivor_sk")
    ).drop("changed", SLICE)


def merge_duplicate_versions(versions: DataFrame) -> DataFrame:
    """Return one row per ``survivor_sk``, valid through its group's last version, with the group's version count."""
    group_summaries = versions.groupBy(col("survivor_sk").alias("user_sk")).agg(
        F.max(struct(*VERSION_ORDER, "valid_to", "is_current")).alias("last"),
        count("*").alias("versions"),
    )
    survivors = versions.filter(col("user_sk") == col("survivor_sk"))
    merged = survivors.join(group_summaries, "user_sk")
    return merged.select(
        "user_sk",
        "user_id",
        *USER_ATTRIBUTES.names,
        "valid_from",
        "last.valid_to",
        "last.is_current",
        "versions"
    )


def collapse_versions(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Merge consecutive identical user versions and remap the facts to the surviving keys.

    Returns the surviving versions, each with its counts of merged versions and referencing facts.
    """
    warehouse.require_no_unfinished_load()
    versions = materialize(
        assign_survivor_keys(warehouse.dim_users.read(before=run_id))
    )
    key_mapping = versions.filter(col("user_sk") != col("survivor_sk")).select(
        "user_sk", "survivor_sk"
    )

    def remap_user_keys(fact_table: Table) -> None:
        joined = fact_table.read(before=run_id).join(key_mapping, "user_sk", "left")
        fact_table.replace(
            joined.withColumn("user_sk", coalesce("survivor_sk", "user_sk")), run_id
        )

    # Rewrite the facts first: the surviving keys are already in the old dimension, so a failure cannot orphan a fact.
    run_concurrently(
        warehouse.spark,
        [
            partial(remap_user_keys, warehouse.fact_sales),
            partial(remap_user_keys, warehouse.fact_events),
        ],
    )
    merged = merge_duplicate_versions(versions)
    warehouse.dim_users.replace(label_users(merged), run_id)

    fact_references = union_all(
        [
            warehouse.fact_sales.read().select("user_sk", lit(1).alias("sale")),
            warehouse.fact_events.read().select("user_sk", lit(1).alias("event")),
        ]
    )
    fact_counts = fact_references.groupBy("user_sk").agg(
        count("sale").alias("sales_facts"), count("event").alias("event_facts")
    )
    summary = merged.drop(*USER_ATTRIBUTES.names).join(fact_counts, "user_sk", "left")
    return summary.fillna(0, ["sales_facts", "event_facts"])
