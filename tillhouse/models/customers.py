"""Customer segmentation, repeat purchase prediction and spend prediction.

The predictive models are trained on the month before the target month: features are computed as of the
start of that month, and labels come from purchases during it. No target-month data leaks into training.
"""

import math
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_distinct,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    stddev_pop,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.models.learning import (
    SEED,
    fit_probability,
    fit_ridge,
    assemble_features,
)
from tillhouse.operators.frames import union_all
from tillhouse.scratch import materialize
from tillhouse.warehouse.facts import (
    aggregate_daily_events,
    join_dim_date,
    join_dim_users,
)

SEGMENT_FEATURES = ("total_events", "total_sessions", "total_orders", "total_spent")

# Half-life of the exponential decay applied to past activity.
HALF_LIFE_DAYS = 30
# Recent order count at which a customer's own spend rate and the model estimate get equal weight.
SHRINKAGE_PRIOR_ORDERS = 30
DAYS_PER_MONTH = 30.4


def segment_customers(behavior: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each user a k-means ``segment`` based on log-transformed, standardised activity and spend."""
    log_features = [
        log1p(greatest(col(name), lit(0))).alias(name) for name in SEGMENT_FEATURES
    ]
    users = materialize(behavior.select("user_id", *log_features), "behavior")
    stats = users.agg(
        *(array(avg(name), stddev_pop(name)) for name in SEGMENT_FEATURES)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return users.select("user_id", lit(0).alias("segment"))
    features_df = assemble_features(users, scaled_features)
    model = KMeans(
        k=num_segments, seed=SEED, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).select("user_id", "segment")


def build_daily_activity(
    fact_sales: DataFrame,
    fact_events: DataFrame,
    dim_date: DataFrame,
    dim_users: DataFrame,
) -> DataFrame:
    """Return daily activity per user. Each row holds either ``orders`` and ``spend``, or ``events``."""
    sales = fact_sales.groupBy("user_sk", "date_sk").agg(
        count_distinct("order_id").alias("orders"), F.sum("amount").alias("spend")
    )
    activity = join_dim_users(
        join_dim_date(
            union_all([sales, aggregate_daily_events(fact_events)]), dim_date
        ),
        dim_users,
    )
    return activity.select("user_id", "date", "orders", "spend", "events")


def build_train_test_sets(
    activity: DataFrame, month: date
) -> tuple[DataFrame, DataFrame]:
    """Return existing customers' features and labels for the previous month (train) and ``month`` (test)."""
    previous_month = (month - timedelta(days=1)).replace(day=1)
    age_days = datediff("month", "date")
    is_past = age_days > 0
    in_month = trunc("date", "month") == col("month")
    has_orders = col("orders").isNotNull()
    decay = F.pow(lit(0.5), age_days / HALF_LIFE_DAYS)

    def sum_if(value: Column, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, value))).cast("double")

    snapshots = materialize(
        activity.withColumn("month", explode(array(lit(previous_month), lit(month))))
        .groupBy("user_id", "month")
        .agg(
            F.min(when(is_past & has_orders, age_days)).alias("days_since_order"),
            F.min(when(is_past, age_days)).alias("days_since_activity"),
            F.max(when(is_past, age_days)).alias("days_known"),
            *(
                sum_if(col(name), is_past).alias(name)
                for name in ("orders", "spend", "events")
            ),
            *(
                sum_if(col(name) * decay, is_past).alias(f"recent_{name}")
                for name in ("orders", "spend", "events")
            ),
            bool_or(in_month & has_orders).alias("bought"),
            sum_if(col("spend"), in_month).alias("actual_spend"),
        )
        .filter(col("orders") > 0),
        "months",
    )
    return snapshots.filter(col("month") == previous_month), snapshots.filter(
        col("month") == month
    )


def predict_repeat_purchase(activity: DataFrame, month: date) -> DataFrame:
    """Return each existing customer's purchase ``probability`` for the month, with the ``bought`` label."""
    train_df, test_df = build_train_test_sets(activity, month)
    probability = fit_probability(train_df, _build_history_features(), col("bought"))
    return test_df.select("user_id", probability.alias("probability"), "bought")


def predict_spend(activity: DataFrame, month: date) -> DataFrame:
    """Return each existing customer's ``predicted_spend`` and ``actual_spend`` for the month.

    The prediction is the purchase probability times the expected spend given a purchase. The latter is
    recent spend plus a ridge regression correction, weighted so that a few very large accounts do not
    dominate the fit. It is blended with the customer's own monthly rate, whose weight grows with order count.
    """
    train_df, test_df = build_train_test_sets(activity, month)
    probability = fit_probability(train_df, _build_history_features(), col("bought"))
    features = [col("recent_orders"), col("recent_spend")]
    residual = col("actual_spend") - col("recent_spend")
    weight = 1 / (1 + col("recent_orders")) ** 2
    model_spend = col("recent_spend") + fit_ridge(
        train_df.filter("bought"), features, residual, weight
    )
    effective_days = (
        (1 - F.pow(lit(0.5), col("days_known") / HALF_LIFE_DAYS))
        * HALF_LIFE_DAYS
        / math.log(2)
    )
    monthly_rate = (
        col("recent_spend")
        * DAYS_PER_MONTH
        / greatest(effective_days, lit(DAYS_PER_MONTH))
    )
    rate_weight = col("recent_orders") / (col("recent_orders") + SHRINKAGE_PRIOR_ORDERS)
    predicted = probability * greatest(
        rate_weight * monthly_rate + (1 - rate_weight) * model_spend, lit(0.0)
    )
    return test_df.select("user_id", predicted.alias("predicted_spend"), "actual_spend")


def _build_history_features() -> list[Column]:
    age_cols = ("days_since_order", "days_since_activity", "days_known")
    feature_cols = (*age_cols, "orders", "events", "recent_orders", "recent_events")
    return [log1p(name) for name in feature_cols]
