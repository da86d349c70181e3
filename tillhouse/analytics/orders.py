"""Order and price analytics on source documents: net revenue, status transitions and price history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.documents.validation import LOST_STATUSES, filter_valid_documents
from tillhouse.functions.dates import to_micros, micros_between, utc_date
from tillhouse.functions.numbers import money_mean, money_sum, to_money
from tillhouse.operators.windows import (
    NextValue,
    PreviousValue,
    filter_changes,
    row_number,
    apply_sliced_window,
)
from tillhouse.schemas import ORDERS, PRODUCTS
from tillhouse.warehouse.facts import join_dim_products


def nest_order_lines(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Build nested order documents from flat sales lines, with line and order totals at list price.

    Lines are collected into an array, so each order must fit in a single row, as it does in the source.
    """
    lines = join_dim_products(fact_sales, dim_products, "product_id", "price")
    total = col("price") * col("quantity")
    line = struct(
        "product_id",
        "quantity",
        col("price").cast("double").alias("price"),
        total.cast("double").alias("total"),
    )
    sorted_lines = sort_array(collect_list(struct("sale_sk", line.alias("line"))))
    return lines.groupBy("order_id").agg(
        sorted_lines["line"].alias("items"), money_sum(total).alias("total_amount")
    )


def net_revenue(orders: DataFrame) -> DataFrame:
    """Compute gross and net revenue per day and payment method. Net excludes cancelled and refunded orders."""
    is_lost = col("status").isin(*LOST_STATUSES)
    net_amount = when(~is_lost, col("total_amount"))
    return orders.groupBy(
        utc_date("created_at").alias("order_date"), "payment_method"
    ).agg(
        count("*").alias("order_count"),
        money_sum("total_amount").alias("gross_revenue"),
        count_if(is_lost).alias("lost_orders"),
        zeroifnull(money_sum(net_amount)).alias("net_revenue"),
        money_mean(net_amount).alias("avg_net_order_value"),
    )


def status_transitions(documents: DataFrame) -> DataFrame:
    """Count order status transitions and measure the hours spent in the previous status."""
    states = (
        filter_valid_documents(documents, ORDERS)
        .select("order_id", "doc_seq", "status", "arrived_at")
        .distinct()
    )
    changes = filter_changes(states, ["order_id"], ["doc_seq"], ["status"])
    transitions = apply_sliced_window(
        changes,
        ["order_id"],
        ["doc_seq"],
        before=PreviousValue(struct("status", "arrived_at")),
    )
    hours = micros_between("before.arrived_at", "arrived_at") / to_micros(
        timedelta(hours=1)
    )
    return (
        transitions.filter(col("before").isNotNull())
        .groupBy(
            col("before.status").alias("from_status"), col("status").alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("order_count"),
            avg(hours).alias("avg_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def price_periods(documents: DataFrame) -> DataFrame:
    """Return one row per product and period of constant price. The product dimension has no price history."""
    prices = filter_valid_documents(documents, PRODUCTS).select(
        "product_id",
        "doc_seq",
        to_money(col("price")).alias("price"),
        col("arrived_at").alias("valid_from"),
    )
    periods = apply_sliced_window(
        filter_changes(prices.distinct(), ["product_id"], ["doc_seq"], ["price"]),
        ["product_id"],
        ["doc_seq"],
        version=row_number(),
        previous_price=PreviousValue(col("price")),
        valid_to=NextValue(col("valid_from")),
    )
    return periods.select(
        "product_id",
        col("version").cast("int"),
        "price",
        "previous_price",
        "valid_from",
        "valid_to",
    )
