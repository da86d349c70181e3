"""Named queries for the models. Each takes a SparkSession and a directory of shop tables.

The default dates fall within the dataset's date range, so predictions can be compared with actuals.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.documents.validation import filter_valid_documents
from tillhouse.marts.queries import user_lifetime_behavior
from tillhouse.models import conversion, customers, demand, outliers, recommendations
from tillhouse.schemas import PRODUCTS
from tillhouse.sources.shop import ShopData
from tillhouse.warehouse.facts import join_dim_date, join_dim_products, join_dim_users
from tillhouse.warehouse.staging import (
    build_staged_events,
    build_staged_order_items,
    staged_orders,
)

PREDICTED_MONTH = date(2025, 12, 1)
FORECAST_START = date(2025, 12, 18)
SESSION_TRAINING_END = datetime(2026, 1, 18, tzinfo=UTC)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by lifetime activity and spend."""
    return customers.segment_customers(user_lifetime_behavior(spark, data_dir))


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, month: date = PREDICTED_MONTH
) -> DataFrame:
    """Predict each customer's repeat purchase probability for the month."""
    return customers.predict_repeat_purchase(_daily_activity(spark, data_dir), month)


def customer_value_model(
    spark: SparkSession, data_dir: str, month: date = PREDICTED_MONTH
) -> DataFrame:
    """Predict each customer's spend for the month."""
    return customers.predict_spend(_daily_activity(spark, data_dir), month)


def session_conversion_model(
    spark: SparkSession, data_dir: str, learning_end: datetime = SESSION_TRAINING_END
) -> DataFrame:
    """Predict the conversion probability of each session after the training cutoff, given its first event."""
    return conversion.predict_conversion(
        build_staged_events(ShopData(spark, data_dir).events), learning_end
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, history_end: date = PREDICTED_MONTH
) -> DataFrame:
    """Recommend ten products per customer, excluding products they have already purchased."""
    shop = ShopData(spark, data_dir)
    sales = join_dim_date(
        shop.fact_sales, shop.dim_date.filter(col("date") < history_end)
    )
    history = join_dim_products(
        join_dim_users(sales, shop.dim_users), shop.dim_products, "product_id"
    )
    return recommendations.recommend(history)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast daily units sold per category over a 14-day horizon."""
    shop = ShopData(spark, data_dir)
    return demand.forecast_demand(
        shop.fact_sales, shop.dim_date, shop.dim_products, start
    )


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged order with its outlier score and, if flagged, the reasons."""
    shop = ShopData(spark, data_dir)
    list_prices = (
        filter_valid_documents(shop.products, PRODUCTS)
        .select(
            "product_id",
            "doc_seq",
            col("price").alias("list_price"),
            col("arrived_at").alias("listed_at"),
        )
        .distinct()
    )
    signals = outliers.compute_order_signals(
        staged_orders(shop.orders),
        build_staged_order_items(shop.orders),
        list_prices,
        shop.fact_sales,
        shop.dim_users,
    )
    return outliers.score_orders(signals)


def _daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return customers.build_daily_activity(
        shop.fact_sales, shop.fact_events, shop.dim_date, shop.dim_users
    )
