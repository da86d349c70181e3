"""Sales and event facts: dimension key lookups for staged rows and date-filtered reads.

A staged row stays pending until the first run in which all its dimension rows exist. It is then
inserted as a fact and never updated by later loads.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tillhouse.functions.dates import floor_div, utc_date
from tillhouse.operators.joins import prepare_lookup_table, lookup_join
from tillhouse.operators.rules import passes_rules
from tillhouse.warehouse.dimensions import get_current_versions

DIMENSION_KEYS = ("date_sk", "user_sk", "product_sk")
# Columns selected from the staged order line and order header to build a sales fact.
LINE_COLUMNS = ("order_id", "product_id", "quantity", "total")
HEADER_COLUMNS = ("order_id", "user_id", "created_at")

# Fact tables are partitioned by blocks of consecutive date keys, about a month each. Daily partitions
# would produce dozens of small files per load, since every load includes a few late-arriving facts.
DATE_BLOCK = "date_block"
DAYS_PER_BLOCK = 32


def date_block(date_sk: Column) -> Column:
    """Return the fact table partition value for a date key."""
    return floor_div(date_sk, DAYS_PER_BLOCK)


def join_order_headers(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join staged order lines to their headers to add ``user_id`` and ``created_at``."""
    return lookup_join(
        order_items.select(*LINE_COLUMNS), orders.select(*HEADER_COLUMNS), ["order_id"]
    )


def find_unloaded_sales(
    order_lines: DataFrame,
    fact_sales: DataFrame,
    dim_date: DataFrame,
    dim_users: DataFrame,
    dim_products: DataFrame,
) -> DataFrame:
    """Return order lines not yet in ``fact_sales``, with their dimension keys (null if unmatched)."""
    product_keys = dim_products.groupBy("product_id").agg(
        F.max("product_sk").alias("product_sk")
    )
    with_product_key = lookup_join(
        order_lines, prepare_lookup_table(product_keys), ["product_id"], "left"
    )
    join_keys = ["order_id", "product_sk"]
    unloaded = with_product_key.join(
        prepare_lookup_table(fact_sales.select(join_keys).distinct()),
        join_keys,
        "left_anti",
    )
    with_keys = _with_date_and_user_keys(unloaded, "created_at", dim_date, dim_users)
    return with_keys.withColumn("amount", col("total"))


def find_unloaded_events(
    events: DataFrame, fact_events: DataFrame, dim_date: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Return events not yet in ``fact_events``, with their dimension keys (null if unmatched)."""
    unloaded = events.join(
        prepare_lookup_table(fact_events.select("event_id").distinct()),
        "event_id",
        "left_anti",
    )
    return _with_date_and_user_keys(unloaded, "timestamp", dim_date, dim_users)


def has_all_dimension_keys(unloaded: DataFrame) -> Column:
    """Return a predicate for rows that are ready to load because all their dimension keys are non-null."""
    return passes_rules(
        {key: col(key).isNotNull() for key in DIMENSION_KEYS if key in unloaded.columns}
    )


def aggregate_daily_sales(fact_sales: DataFrame, dimension_key: str) -> DataFrame:
    """Aggregate line count, quantity and amount by date key and dimension key.

    Pre-aggregating limits skew in dimension joins: even a hot user or product key has only one row per day.
    """
    return fact_sales.groupBy(dimension_key, "date_sk").agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("amount"),
    )


def aggregate_daily_events(fact_events: DataFrame) -> DataFrame:
    """Count events by date key and user key to limit join skew, as in :func:`aggregate_daily_sales`."""
    return fact_events.groupBy("user_sk", "date_sk").agg(count("*").alias("events"))


def join_dim_date(
    facts: DataFrame, dim_date: DataFrame, start_date: date | None = None
) -> DataFrame:
    """Inner join facts to ``dim_date`` to add ``date``, excluding dates before ``start_date`` if given.

    The range's minimum date key is collected eagerly and applied to the fact scan as a literal filter,
    enabling partition and row group pruning, or predicate pushdown to the source database.
    """
    days = dim_date.select("date_sk", "date")
    if start_date is not None:
        days = days.filter(col("date") >= start_date)
        first_day = days.select("date_sk").orderBy("date_sk").first()
        min_date_sk = lit(first_day.date_sk if first_day else None).cast("long")
        facts = facts.filter(col("date_sk") >= min_date_sk)
        if DATE_BLOCK in facts.columns:
            facts = facts.filter(col(DATE_BLOCK) >= date_block(min_date_sk))
    return facts.join(days, "date_sk")


def join_dim_users(
    facts: DataFrame, dim_users: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Inner join facts to their version in ``dim_users`` to add ``user_id`` and the given attributes."""
    return facts.join(dim_users.select("user_sk", "user_id", *attributes), "user_sk")


def join_dim_products(
    facts: DataFrame, dim_products: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Inner join facts to ``dim_products`` to add the current values of the given attributes."""
    return facts.join(dim_products.select("product_sk", *attributes), "product_sk")


def _with_date_and_user_keys(
    df: DataFrame, timestamp_col: str, dim_date: DataFrame, dim_users: DataFrame
) -> DataFrame:
    date_keys = dim_date.groupBy("date").agg(F.max("date_sk").alias("date_sk"))
    user_keys = (
        get_current_versions(dim_users)
        .groupBy("user_id")
        .agg(F.max("user_sk").alias("user_sk"))
    )
    with_date_key = lookup_join(
        df.withColumn("date", utc_date(timestamp_col)),
        broadcast(date_keys),
        ["date"],
        "left",
    ).drop("date")
    return lookup_join(
        with_date_key, prepare_lookup_table(user_keys), ["user_id"], "left"
    )
