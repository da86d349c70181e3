"""Transformations that define each reporting mart.

Join strategies are left to the planner, which broadcasts a dimension only if its measured size is small
and otherwise splits skewed partitions. Distinct counts shuffle by the counted value, so a hot date, user
or category key is spread across all tasks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.numbers import money_mean, money_sum
from tillhouse.operators.repeats import MAY_REPEAT, flag_possible_duplicates
from tillhouse.warehouse.dimensions import get_current_versions
from tillhouse.warehouse.facts import join_dim_date, join_dim_products, join_dim_users

RANGE_DAYS = 30
TOP_PRODUCTS = 20


def range_start(run_date: date) -> date:
    """Return the start of the refresh window. It has no upper bound, so future-dated facts are included."""
    return run_date - timedelta(days=RANGE_DAYS)


def daily_sales(
    fact_sales: DataFrame, dim_date: DataFrame, run_date: date
) -> DataFrame:
    """Return :func:`sales_by_day` for the refresh window, newest first."""
    return sales_by_day(fact_sales, dim_date, range_start(run_date)).orderBy(
        desc("sale_date")
    )


def sales_by_day(
    fact_sales: DataFrame, dim_date: DataFrame, start_date: date | None
) -> DataFrame:
    """Aggregate sales by day, starting at ``start_date`` if given.

    Customers are counted by user version (surrogate key) rather than user id, and ``avg_order_value`` is
    the mean order line amount. Orders are included regardless of status.
    """
    return (
        join_dim_date(fact_sales, dim_date, start_date)
        .groupBy(col("date").alias("sale_date"))
        .agg(
            money_sum("amount").alias("total_revenue"),
            count_distinct("order_id").alias("total_orders"),
            count_distinct("user_sk").alias("unique_customers"),
            money_mean("amount").alias("avg_order_value"),
        )
    )


def category_performance(
    fact_sales: DataFrame, dim_date: DataFrame, dim_products: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate sales by category over the refresh window, highest revenue first.

    ``avg_price`` is the current list price averaged over the order lines, not the price paid.
    """
    sales = join_dim_date(fact_sales, dim_date, range_start(run_date))
    return (
        join_dim_products(sales, dim_products, "category", "price")
        .groupBy("category")
        .agg(
            F.sum("quantity").alias("total_units_sold"),
            money_sum("amount").alias("total_revenue"),
            money_mean("price").alias("avg_price"),
            count_distinct("order_id").alias("total_orders"),
        )
        .orderBy(desc("total_revenue"), "category")
    )


def sales_per_product_key(sales: DataFrame) -> DataFrame:
    """Sum the quantity and exact amount per product surrogate key."""
    return sales.groupBy("product_sk").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")
    )


def aggregate_by_product(totals: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Roll up totals from surrogate key to product, adding the product name and category."""
    return (
        join_dim_products(
            totals,
            dim_products,
            "product_id",
            col("name").alias("product_name"),
            "category",
        )
        .groupBy("product_id", "product_name", "category")
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("amount").alias("total_revenue"),
        )
    )


def product_sales(
    fact_sales: DataFrame, dim_date: DataFrame, dim_products: DataFrame, run_date: date
) -> DataFrame:
    """Return quantity and exact revenue per product for the refresh window, pre-aggregating before the join."""
    return aggregate_by_product(
        sales_per_product_key(
            join_dim_date(fact_sales, dim_date, range_start(run_date))
        ),
        dim_products,
    )


def rank_top_products(products: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Rank the top products by revenue, starting at 1 and breaking ties by lowest product id.

    Each task keeps only its local top rows, so the ranking window sees at most ``top_n`` rows.
    """
    sort_order = [desc("total_revenue"), asc("product_id")]
    return (
        products.orderBy(*sort_order)
        .limit(top_n)
        .withColumn("rank", row_number().over(Window.orderBy(*sort_order)).cast("long"))
        .withColumn("total_revenue", col("total_revenue").cast("double"))
    )


def top_products(
    fact_sales: DataFrame,
    dim_date: DataFrame,
    dim_products: DataFrame,
    run_date: date,
    top_n: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return the top products by revenue for the refresh window, in rank order."""
    return rank_top_products(
        product_sales(fact_sales, dim_date, dim_products, run_date), top_n
    )


def user_event_stats(
    fact_events: DataFrame, dim_date: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Return the event count, session count and first and last active dates per user.

    Events with a unique id are pre-aggregated by session, so only possibly duplicated ids are shuffled.
    """
    is_possible_duplicate = col(MAY_REPEAT)
    event_id = col("event_id")
    sessions = (
        join_dim_date(flag_possible_duplicates(fact_events, ["event_id"]), dim_date)
        .groupBy(
            "user_sk",
            "session_id",
            when(is_possible_duplicate, event_id).alias("repeated_id"),
        )
        .agg(
            count(when(~is_possible_duplicate, event_id)).alias("single_events"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return (
        join_dim_users(sessions, dim_users)
        .groupBy("user_id")
        .agg(
            (zeroifnull(F.sum("single_events")) + count_distinct("repeated_id")).alias(
                "total_events"
            ),
            count_distinct("session_id").alias("total_sessions"),
            F.min("first_date").alias("first_active_date"),
            F.max("last_date").alias("last_active_date"),
        )
    )


def user_order_stats(fact_sales: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Return the order count and total spend per user."""
    return (
        join_dim_users(fact_sales, dim_users)
        .groupBy("user_id")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            money_sum("amount").alias("total_spent"),
        )
    )


def user_lifetime_behavior(
    fact_events: DataFrame,
    fact_sales: DataFrame,
    dim_date: DataFrame,
    dim_users: DataFrame,
    run_date: date,
) -> DataFrame:
    """Aggregate activity and spend per user across all of the user's dimension versions.

    Activity dates come from events only, and default to the run date for users with orders but no events.
    """
    return (
        user_event_stats(fact_events, dim_date, dim_users)
        .join(user_order_stats(fact_sales, dim_users), "user_id", "full")
        .select(
            "user_id",
            *map(
                _zero_if_null,
                ("total_events", "total_sessions", "total_orders", "total_spent"),
            ),
            *(
                coalesce(name, lit(run_date)).alias(name)
                for name in ("first_active_date", "last_active_date")
            ),
        )
    )


def user_behavior(
    fact_events: DataFrame,
    fact_sales: DataFrame,
    dim_date: DataFrame,
    dim_users: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return :func:`user_lifetime_behavior` restricted to facts that reference a current user version.

    The minimum current surrogate key is pushed down to both fact scans as a literal lower bound. When every
    load creates new versions, this skips the files of all earlier loads.
    """
    current_users = get_current_versions(dim_users)
    (min_user_sk,) = current_users.select("user_sk").orderBy("user_sk").first() or (
        None,
    )
    is_recent = col("user_sk") >= lit(min_user_sk).cast("long")
    return user_lifetime_behavior(
        fact_events.filter(is_recent),
        fact_sales.filter(is_recent),
        dim_date,
        current_users,
        run_date,
    )


def daily_users(
    fact_events: DataFrame, dim_date: DataFrame, start_date: date | None
) -> DataFrame:
    """Count the distinct user versions with an event on each day."""
    return (
        join_dim_date(fact_events, dim_date, start_date)
        .groupBy("date")
        .agg(count_distinct("user_sk").alias("dau"))
    )


def new_users(versions: DataFrame, start_date: date | None) -> DataFrame:
    """Count user versions by their ``valid_from`` date."""
    new_versions = (
        versions.filter(col("valid_from") >= start_date) if start_date else versions
    )
    return new_versions.groupBy(col("valid_from").alias("date")).agg(
        count("*").alias("new_users")
    )


def daily_active_users(
    fact_events: DataFrame, dim_date: DataFrame, dim_users: DataFrame, run_date: date
) -> DataFrame:
    """Return :func:`active_users_by_day` for the refresh window, newest first."""
    return active_users_by_day(
        fact_events, dim_date, dim_users, range_start(run_date)
    ).orderBy(desc("date"))


def active_users_by_day(
    fact_events: DataFrame,
    dim_date: DataFrame,
    dim_users: DataFrame,
    start_date: date | None,
) -> DataFrame:
    """Count active and new user versions for each day with events, starting at ``start_date`` if given.

    The scheduled mart leaves its weekly columns at 0; :func:`active_users_weekly` computes them.
    """
    return (
        daily_users(fact_events, dim_date, start_date)
        .join(new_users(get_current_versions(dim_users), start_date), "date", "left")
        .withColumns({"wau": lit(0).cast("long"), "dau_wau_ratio": lit(0.0)})
        .select("date", "dau", "wau", "dau_wau_ratio", _zero_if_null("new_users"))
    )


def active_users_weekly(
    fact_events: DataFrame, dim_date: DataFrame, dim_users: DataFrame, run_date: date
) -> DataFrame:
    """Return DAU, trailing 7-day WAU and first-seen users for each day with events, counted by user id."""
    start_date = range_start(run_date)
    user_days = (
        join_dim_date(fact_events, dim_date, start_date - timedelta(days=6))
        .select("user_sk", "date")
        .distinct()
    )
    exploded_days = (
        join_dim_users(user_days, dim_users)
        .select("user_id", "date", explode(sequence(lit(0), lit(6))).alias("days_ago"))
        .withColumn("date", date_add("date", col("days_ago")))
        .filter(col("date") >= start_date)
    )
    active_users = (
        exploded_days.groupBy("date", "user_id")
        .agg(F.min("days_ago").alias("days_ago"))
        .groupBy("date")
        .agg(count_if(col("days_ago") == 0).alias("dau"), count("*").alias("wau"))
        .filter(col("dau") > 0)
    )
    first_versions = dim_users.groupBy("user_id").agg(
        F.min("valid_from").alias("valid_from")
    )
    return active_users.join(
        new_users(first_versions, range_start(run_date)), "date", "left"
    ).select(
        "date",
        "dau",
        "wau",
        (col("dau") / col("wau")).alias("dau_wau_ratio"),
        _zero_if_null("new_users"),
    )


def _zero_if_null(column: str) -> Column:
    return zeroifnull(column).alias(column)
