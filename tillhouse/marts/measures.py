"""Summary KPIs for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tillhouse.marts.store import Marts
from tillhouse.operators.frames import union_all


def sales_measures(daily_sales: DataFrame) -> DataFrame:
    """Return total revenue and orders over all stored days, and the unweighted mean of the daily averages."""
    return daily_sales.agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        avg("avg_order_value").alias("avg_order_value"),
    )


def audience_measures(daily_active_users: DataFrame) -> DataFrame:
    """Return total active user-days and the mean DAU/WAU ratio as a percentage."""
    return daily_active_users.agg(
        F.sum("dau").alias("total_dau"), (avg("dau_wau_ratio") * 100).alias("retention")
    )


def customer_measures(user_behavior: DataFrame) -> DataFrame:
    """Return the mean spend per user, including users with no spend."""
    return user_behavior.agg(avg("total_spent").alias("avg_ltv"))


def summary_measures(marts: Marts, *extra_measures: DataFrame) -> DataFrame:
    """Combine the six measures of the stored marts and any single-row ``extra_measures`` into one row."""
    measures = union_all(
        [
            sales_measures(marts.daily_sales.read()),
            audience_measures(marts.daily_active_users.read()),
            customer_measures(marts.user_behavior.read()),
            *extra_measures,
        ]
    )
    return measures.agg(
        *(F.max(measure).alias(measure) for measure in measures.columns)
    )
