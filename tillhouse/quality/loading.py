"""Data quality reports on staged data: facts with missing dimension rows, and orders that do not reconcile."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillhouse.operators.frames import union_with_label
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.sources.shop import Star
from tillhouse.warehouse import facts

RECONCILIATION_TOLERANCE = Decimal("0.01")


def find_pending_facts(
    order_lines: DataFrame, events: DataFrame, star: Star
) -> DataFrame:
    """Return the staged order lines and events that fail a dimension lookup, flagging each missing dimension."""
    unloaded_sales = facts.find_unloaded_sales(
        order_lines, star.fact_sales, star.dim_date, star.dim_users, star.dim_products
    )
    unloaded_events = facts.find_unloaded_events(
        events, star.fact_events, star.dim_date, star.dim_users
    )
    missing_flags = [
        col("date_sk").isNull().alias("missing_date"),
        col("user_sk").isNull().alias("missing_user"),
    ]
    pending_by_fact = {
        "sales": unloaded_sales.filter(
            ~facts.has_all_dimension_keys(unloaded_sales)
        ).select(
            col("order_id").alias("source_id"),
            "product_id",
            "user_id",
            *missing_flags,
            col("product_sk").isNull().alias("missing_product"),
        ),
        "events": unloaded_events.filter(
            ~facts.has_all_dimension_keys(unloaded_events)
        ).select(
            col("event_id").alias("source_id"),
            lit("").alias("product_id"),
            "user_id",
            *missing_flags,
            lit(False).alias("missing_product"),
        ),
    }
    return union_with_label(pending_by_fact, "fact")


def with_line_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add the count and exact total of its staged lines to each staged order header."""
    totals = items.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum("total").alias("lines_total")
    )
    return orders.join(totals, "order_id", "left").withColumns(
        {
            "line_count": zeroifnull("line_count"),
            "lines_total": zeroifnull("lines_total").cast(MONEY_TOTAL),
        }
    )


def find_unreconciled_orders(
    orders: DataFrame, items: DataFrame, tolerance: Decimal = RECONCILIATION_TOLERANCE
) -> DataFrame:
    """Return the staged orders whose total differs from the sum of their staged lines by more than ``tolerance``.

    This happens when a product appears twice in an order, or a later document omits a line.
    """
    order_totals = with_line_totals(orders.select("order_id", "total_amount"), items)
    difference = (col("total_amount") - col("lines_total")).cast(MONEY_TOTAL)
    return order_totals.withColumn("difference", difference).filter(
        F.abs("difference") > tolerance
    )
