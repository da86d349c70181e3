"""Days of stock cover. Stock levels are available in staging but not in the product dimension."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tillhouse.documents.validation import LOST_STATUSES
from tillhouse.functions.dates import timestamp_literal
from tillhouse.warehouse.facts import join_order_headers

DEMAND_DAYS = 14


def days_of_stock(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    run_time: datetime,
    demand_days: int = DEMAND_DAYS,
) -> DataFrame:
    """Return each staged product's stock level, recent units sold and days of cover.

    Cancelled and refunded orders are excluded. ``days_of_cover`` is null for products with no recent sales.
    """
    is_recent = col("created_at").between(
        timestamp_literal(run_time - timedelta(days=demand_days)),
        timestamp_literal(run_time),
    )
    lines = join_order_headers(
        items, orders.filter(is_recent & ~col("status").isin(*LOST_STATUSES))
    )
    demand = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return products.join(demand, "product_id", "left").select(
        "product_id",
        "category",
        "stock",
        zeroifnull("units").alias("recent_units"),
        (col("stock").cast("double") * demand_days / col("units")).alias(
            "days_of_cover"
        ),
    )
