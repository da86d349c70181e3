"""Named analytics queries. Each takes a SparkSession and a directory of shop tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    accounts,
    customers,
    estimates,
    orders,
    products,
    sales,
    sessions,
    stock,
)
from tillhouse.clock import LOAD_TIME, REPORT_DATE, make_run_id
from tillhouse.marts.definitions import product_sales
from tillhouse.scratch import scratch_folder
from tillhouse.sources.shop import ShopData
from tillhouse.sources.tables import Table
from tillhouse.warehouse.staging import (
    build_staged_events,
    build_staged_order_items,
    staged_orders,
    build_staged_products,
)


def sales_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by every combination of country, age group and price band, with subtotals."""
    shop = ShopData(spark, data_dir)
    return sales.segment_cube(shop.fact_sales, shop.dim_users, shop.dim_products)


def category_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category, with rolling and month-to-date totals."""
    shop = ShopData(spark, data_dir)
    return sales.category_trend(shop.fact_sales, shop.dim_date, shop.dim_products)


def sales_by_country_at_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the buyer's country as of the sale date."""
    shop = ShopData(spark, data_dir)
    return sales.sales_by_country_as_of_sale(
        shop.fact_sales, shop.dim_date, shop.dim_users
    )


def product_revenue_ranking(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Rank the products sold in the last 30 days by revenue, overall and within their category."""
    shop = ShopData(spark, data_dir)
    return sales.rank_products(
        product_sales(shop.fact_sales, shop.dim_date, shop.dim_products, run_date)
    )


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by year, quarter and month, with subtotals and the weekend share of revenue."""
    shop = ShopData(spark, data_dir)
    return sales.calendar_rollup(shop.fact_sales, shop.dim_date)


def stock_cover(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Compute each product's days of stock cover from demand over the last two weeks."""
    shop = ShopData(spark, data_dir)
    headers = staged_orders(shop.orders)
    items = build_staged_order_items(shop.orders)
    return stock.days_of_stock(
        build_staged_products(shop.products), headers, items, run_time
    )


def assemble_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the sales facts into order documents, at list price."""
    shop = ShopData(spark, data_dir)
    return orders.nest_order_lines(shop.fact_sales, shop.dim_products)


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per day and payment method, with and without cancelled and refunded orders."""
    return orders.net_revenue(staged_orders(ShopData(spark, data_dir).orders))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and measure the time spent in the previous status."""
    return orders.status_transitions(ShopData(spark, data_dir).orders)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history, with one row per period of constant price."""
    return orders.price_periods(ShopData(spark, data_dir).products)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session: time range, event count, entry and exit pages, referrer and purchase flag."""
    return sessions.summarize_sessions(
        build_staged_events(ShopData(spark, data_dir).events)
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel step from product view to purchase, per day and device."""
    return sessions.build_funnel(build_staged_events(ShopData(spark, data_dir).events))


def abandoned_carts(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Find sessions with a non-empty cart and no purchase by the user within a day."""
    return sessions.find_abandoned_carts(
        build_staged_events(ShopData(spark, data_dir).events), run_time
    )


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the buyer's last referrer in the preceding seven days."""
    shop = ShopData(spark, data_dir)
    return sessions.attribute_orders(
        staged_orders(shop.orders), build_staged_events(shop.events)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly user cohort that is active again in later weeks."""
    shop = ShopData(spark, data_dir)
    return customers.weekly_retention(shop.fact_events, shop.dim_date, shop.dim_users)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative spend per customer by month of first purchase."""
    shop = ShopData(spark, data_dir)
    return customers.cohort_value(shop.fact_sales, shop.dim_date, shop.dim_users)


def customer_rfm(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    shop = ShopData(spark, data_dir)
    return customers.rfm_scores(
        shop.fact_sales, shop.dim_date, shop.dim_users, run_date
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are connected through shared emails or phone numbers."""
    return accounts.group_accounts(ShopData(spark, data_dir).users)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in orders, with confidence and lift."""
    return products.product_pairs(_load_order_contents(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets of two to four products that occur in at least five orders."""
    return products.product_bundles(_load_order_contents(spark, data_dir))


def product_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return products.product_centrality(_load_order_contents(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from one stored sketch per day."""
    shop = ShopData(spark, data_dir)
    sketch_table = Table(
        spark, scratch_folder(spark, "audience"), estimates.DAILY_AUDIENCE
    )
    sketches = estimates.daily_audience(shop.fact_events, shop.dim_date, shop.dim_users)
    sketch_table.upsert(sketches, make_run_id("sketch", LOAD_TIME))
    return estimates.active_users(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    shop = ShopData(spark, data_dir)
    return estimates.order_value_quantiles(shop.fact_sales, shop.dim_date)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of document arrival delay per collection."""
    return estimates.arrival_delays(ShopData(spark, data_dir).documents())


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and sessions that each account for roughly 0.5% or more of the raw events."""
    return estimates.heavy_hitters(
        ShopData(spark, data_dir).events, ("user_id", "session_id")
    )


def approx_category_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of categories."""
    shop = ShopData(spark, data_dir)
    return estimates.category_overlap(
        shop.fact_sales, shop.dim_users, shop.dim_products
    )


def _load_order_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return products.order_contents(shop.fact_sales, shop.dim_products)
