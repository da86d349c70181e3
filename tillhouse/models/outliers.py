"""Outlier detection that flags orders for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import as_of_join, lookup_join
from tillhouse.scratch import materialize
from tillhouse.warehouse.facts import join_dim_users

# An order is an outlier if any signal is at least this many robust standard deviations above its median.
OUTLIER_THRESHOLD = 3.5
# Z-score of the 99th percentile of a normal distribution.
NORMAL_P99 = 2.326
# Floor for the robust standard deviation. Signals are on a log scale, so this is about 5%.
MIN_SPREAD = 0.05

SIGNALS = (
    "high_value",
    "high_for_buyer",
    "many_lines",
    "bulk_quantity",
    "below_list_price",
    "above_list_price",
)


def compute_order_signals(
    orders: DataFrame,
    items: DataFrame,
    list_prices: DataFrame,
    fact_sales: DataFrame,
    dim_users: DataFrame,
) -> DataFrame:
    """Return each staged order with its metrics and one column per signal, null if it cannot be computed.

    ``list_prices`` holds each product's ``list_price`` effective from ``listed_at``. Line items are compared
    with the price as of the order time. A buyer's baseline amount is the geometric mean of their other
    orders, whether loaded or staged.
    """
    orders = materialize(
        orders.select("order_id", "user_id", "created_at", "total_amount"), "orders"
    )
    lines = lookup_join(items, orders.select("order_id", "created_at"), ["order_id"])
    lines = as_of_join(lines, list_prices, ["product_id"], "created_at", "listed_at")
    log_markup = log1p("total") - log1p(col("list_price") * col("quantity"))
    line_stats = lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.max("quantity").alias("largest_quantity"),
        F.max(-log_markup).alias("below_list_price"),
        F.max(log_markup).alias("above_list_price"),
    )

    log_amount = log1p(greatest("total_amount", lit(0)))
    loaded_orders = join_dim_users(fact_sales, dim_users).groupBy("order_id")
    loaded_orders = loaded_orders.agg(
        F.min("user_id").alias("user_id"), F.sum("amount").alias("total_amount")
    )
    all_orders = union_all(
        [orders, loaded_orders.join(orders, "order_id", "left_anti")]
    )
    buyers = all_orders.groupBy("user_id").agg(
        F.sum(log_amount).alias("sizes"), (count("*") - 1).alias("other_orders")
    )
    mean_log_amount = try_divide(col("sizes") - log_amount, col("other_orders"))
    # A mean over few orders is noisy, so down-weight deviations from it.
    confidence = sqrt(col("other_orders") / (col("other_orders") + 1))

    enriched_orders = lookup_join(
        orders.join(line_stats, "order_id", "left"), buyers, ["user_id"]
    )
    return enriched_orders.withColumns(
        {
            "line_count": zeroifnull("line_count"),
            "usual_amount": F.round(expm1(mean_log_amount), 2),
            "high_value": log_amount,
            "high_for_buyer": (log_amount - mean_log_amount) * confidence,
            "many_lines": log("line_count"),
            "bulk_quantity": log("largest_quantity"),
        }
    ).drop("sizes")


def score_orders(signals: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Add each order's outlier ``score``, an ``is_unusual`` flag, and the triggering signals as ``reasons``.

    Each signal is converted to a robust z-score using its median and 99th percentile across the input
    orders, both of which are insensitive to rare outliers.
    """
    signals = materialize(signals, "signals")
    signal_quantiles = signals.agg(
        *(percentile_approx(name, [0.5, 0.99]) for name in SIGNALS)
    ).first()
    z_scores = {}
    for name, quantiles in zip(SIGNALS, signal_quantiles, strict=True):
        median, p99 = quantiles or (0.0, 0.0)
        z_scores[name] = (col(name) - median) / max(
            (p99 - median) / NORMAL_P99, MIN_SPREAD
        )
    score = greatest(lit(0.0), *z_scores.values())
    reasons = concat_ws(
        ",", *(when(z_score >= threshold, name) for name, z_score in z_scores.items())
    )
    return signals.withColumns(
        {"score": score, "is_unusual": score >= threshold, "reasons": reasons}
    ).select(
        *(
            "order_id",
            "user_id",
            "created_at",
            "total_amount",
            "usual_amount",
            "line_count",
            "largest_quantity",
        ),
        *("score", "is_unusual", "reasons"),
    )
