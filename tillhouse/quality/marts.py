"""Reports on late-arriving data that the daily marts miss because they only refresh a window of recent days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when, zeroifnull

from tillhouse.functions.dates import utc_date
from tillhouse.functions.numbers import money_sum
from tillhouse.marts.definitions import RANGE_DAYS
from tillhouse.warehouse.facts import join_dim_date


def sales_missed_by_refresh(
    fact_sales: DataFrame, dim_date: DataFrame, range_days: int = RANGE_DAYS
) -> DataFrame:
    """Summarize, per day, the sales that miss the mart because they loaded after their date left the refresh window.

    ``longest_delay_days`` is the window size needed to capture all of that day's sales.
    """
    delay_days = datediff(utc_date("loaded_at"), "date")
    is_missed = delay_days > range_days
    return (
        join_dim_date(fact_sales, dim_date)
        .groupBy(col("date").alias("sale_date"))
        .agg(
            count("*").alias("line_count"),
            money_sum("amount").alias("revenue"),
            count_if(is_missed).alias("missed_lines"),
            zeroifnull(money_sum(when(is_missed, col("amount")))).alias(
                "missed_revenue"
            ),
            F.max(delay_days).alias("longest_delay_days"),
        )
    )
