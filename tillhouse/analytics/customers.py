"""Cohort analysis and RFM scoring. Users are identified by ``user_id`` across all dimension versions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    first,
    greatest,
    lit,
    months_between,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.windows import RunningSum, slice_by_range, apply_sliced_window
from tillhouse.scratch import materialize
from tillhouse.warehouse.facts import (
    aggregate_daily_events,
    aggregate_daily_sales,
    join_dim_date,
    join_dim_users,
)

TOP_SCORE = 5


def weekly_retention(
    fact_events: DataFrame, dim_date: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Compute weekly retention for user cohorts defined by their first active week.

    Events are first deduplicated by user and week, so window partitions are bounded by the number of weeks.
    """
    events = join_dim_users(
        join_dim_date(aggregate_daily_events(fact_events), dim_date), dim_users
    )
    user_weeks = events.select(
        "user_id", trunc("date", "week").alias("week")
    ).distinct()
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        )
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_number",
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def cohort_value(
    fact_sales: DataFrame, dim_date: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Compute monthly buyers, revenue and cumulative spend per customer, by month of first purchase."""
    sales = join_dim_users(
        join_dim_date(aggregate_daily_sales(fact_sales, "user_sk"), dim_date), dim_users
    )
    spend = sales.groupBy("user_id", trunc("date", "month").alias("month")).agg(
        F.sum("amount").alias("amount")
    )
    monthly = materialize(
        spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("buyers"), F.sum("amount").alias("amount")),
        "cohorts",
    )
    cohorts = (
        monthly.select("cohort_month")
        .distinct()
        .withColumn("last_month", monthly.agg(F.max("month")).scalar())
    )
    month_offsets = {
        name: months_between(name, "cohort_month").cast("int")
        for name in ("month", "last_month")
    }
    month_spine = cohorts.withColumn(
        "month_number", explode(sequence(lit(0), month_offsets["last_month"]))
    )
    series = (
        union_all(
            [monthly.withColumn("month_number", month_offsets["month"]), month_spine]
        )
        .groupBy("cohort_month", "month_number")
        .agg(
            zeroifnull(F.sum("buyers")).alias("buyers"),
            zeroifnull(F.sum("amount")).alias("amount"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_number")
    cohort_size = first("buyers").over(cumulative_window)
    return series.select(
        "cohort_month",
        "month_number",
        cohort_size.alias("cohort_size"),
        "buyers",
        col("amount").cast("double").alias("revenue"),
        (F.sum("amount").over(cumulative_window).cast("double") / cohort_size).alias(
            "value_per_customer"
        ),
    )


def rfm_scores(
    fact_sales: DataFrame, dim_date: DataFrame, dim_users: DataFrame, run_date: date
) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5 by percentile rank.

    Ties get the same score. Exact score thresholds are derived from the counts per distinct value,
    which avoids a global sort of customers and a join back to their ranks.
    """
    customers = materialize(
        join_dim_users(join_dim_date(fact_sales, dim_date), dim_users)
        .groupBy("user_id")
        .agg(
            datediff(lit(run_date), F.max("date")).alias("recency_days"),
            count_distinct("order_id").alias("frequency"),
            F.sum("amount").alias("monetary"),
        ),
        "customers",
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = customers.select(*(metric.alias(name) for name, metric in metrics.items()))
    counts = (
        values.unpivot([], list(metrics), "scale", "merit")
        .groupBy("scale", "merit")
        .count()
    )
    counts = slice_by_range(counts, ["scale", "merit"])
    counts = apply_sliced_window(
        counts, ["scale"], ["merit"], no_better=RunningSum(col("count"))
    )
    count_below = col("no_better") - col("count")
    score = 1 + call_function(
        "div", TOP_SCORE * count_below, lit(max(customers.count(), 1))
    )
    # Safe to collect: at most five rows for each of the three metrics.
    thresholds = (
        counts.groupBy("scale", score.alias("score"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    scores = {name: lit(1) for name in metrics}
    for row in thresholds:
        scores[row.scale] = greatest(
            scores[row.scale], when(metrics[row.scale] >= row.merit, row.score)
        )
    return customers.withColumns(scores).withColumn(
        "monetary", col("monetary").cast("double")
    )
