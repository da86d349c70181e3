"""Named queries for the marts. Each takes a SparkSession and a directory of shop tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import REPORT_DATE, make_run_id, start_of_day
from tillhouse.functions.dates import timestamp_literal, utc_date
from tillhouse.marts import definitions
from tillhouse.scratch import scratch_folder
from tillhouse.sources.shop import ShopData

# As-of date of the initial refresh in queries that show how marts change over time.
EARLIER_REPORT_DATE = date(2025, 12, 10)
EARLIER_FACTS_END: datetime = start_of_day(EARLIER_REPORT_DATE + timedelta(days=1))


def daily_sales(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return daily revenue, orders, customers and average order line amount for the last 30 days."""
    shop = ShopData(spark, data_dir)
    return definitions.daily_sales(shop.fact_sales, shop.dim_date, run_date)


def category_performance(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return units, revenue, average list price and orders per category for the last 30 days."""
    shop = ShopData(spark, data_dir)
    return definitions.category_performance(
        shop.fact_sales, shop.dim_date, shop.dim_products, run_date
    )


def user_behavior(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return activity and spend per user from facts that reference the user's current version."""
    shop = ShopData(spark, data_dir)
    return definitions.user_behavior(
        shop.fact_events, shop.fact_sales, shop.dim_date, shop.dim_users, run_date
    )


def user_lifetime_behavior(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return activity and spend per user across all of the user's versions."""
    shop = ShopData(spark, data_dir)
    return definitions.user_lifetime_behavior(
        shop.fact_events, shop.fact_sales, shop.dim_date, shop.dim_users, run_date
    )


def top_products(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the top 20 products by revenue for the last 30 days."""
    shop = ShopData(spark, data_dir)
    return definitions.top_products(
        shop.fact_sales, shop.dim_date, shop.dim_products, run_date
    )


def daily_active_users(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return daily counts of active and new user versions for the last 30 days."""
    shop = ShopData(spark, data_dir)
    return definitions.daily_active_users(
        shop.fact_events, shop.dim_date, shop.dim_users, run_date
    )


def active_users_weekly(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return DAU, WAU, their ratio and new users per day for the last 30 days, counted by user id."""
    shop = ShopData(spark, data_dir)
    return definitions.active_users_weekly(
        shop.fact_events, shop.dim_date, shop.dim_users, run_date
    )
