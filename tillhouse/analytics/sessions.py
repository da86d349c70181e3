"""Session summaries, funnels, abandoned carts and attribution, computed from staged events.

A session is keyed by ``user_id`` and ``session_id``; its events are ordered by timestamp and then by ID.
The guest account and stuck session IDs cause heavy key skew, so these functions avoid shuffling all of
a user's or a session's events into a single partition.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from tillhouse.functions.dates import timestamp_literal, utc_date
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import as_of_join, lookup_join
from tillhouse.scratch import materialize

SESSION_KEY = ("user_id", "session_id")
ABANDONED_AFTER = timedelta(hours=24)
ATTRIBUTION_WINDOW = timedelta(days=7)
CHECKOUT_WINDOW = timedelta(minutes=30)


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Summarize each session: time range, event count, entry and exit pages, referrer and purchase flag."""
    return (
        events.groupBy(*SESSION_KEY)
        .agg(
            F.min(struct("timestamp", "event_id", "page", "device", "referrer")).alias(
                "first"
            ),
            F.max(struct("timestamp", "event_id", "page")).alias("last"),
            count("*").alias("event_count"),
            count_distinct("page").alias("distinct_pages"),
            bool_or(_is_event_type("purchase")).alias("purchased"),
        )
        .select(
            *SESSION_KEY,
            col("first.timestamp").alias("started_at"),
            col("last.timestamp").alias("ended_at"),
            "event_count",
            "distinct_pages",
            col("first.page").alias("entry_page"),
            col("last.page").alias("exit_page"),
            "first.device",
            "first.referrer",
            "purchased",
        )
    )


def build_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach product view, cart, checkout and purchase in order, per day and device.

    The first and last steps need only a session's first view and last purchase. The intermediate steps
    need the first cart event after that view and the last checkout before that purchase. Two
    aggregations are therefore enough, without iterating over each session's events.
    """
    steps = materialize(
        events.select(*SESSION_KEY, "timestamp", "event_id", "event_type", "device"),
        "steps",
    )
    sort_key = struct("timestamp", "event_id")
    sessions = materialize(
        steps.groupBy(*SESSION_KEY)
        .agg(
            F.min(struct("timestamp", "event_id", "device")).alias("first"),
            F.min(when(_is_event_type("view_product"), sort_key)).alias("first_view"),
            F.max(when(_is_event_type("purchase"), sort_key)).alias("last_purchase"),
        )
        .withColumns(
            {"session_date": utc_date("first.timestamp"), "device": col("first.device")}
        )
        .drop("first"),
        "sessions",
    )
    intermediate_steps = steps.filter(
        _is_event_type("add_to_cart") | _is_event_type("start_checkout")
    ).drop("device")
    progress = (
        lookup_join(
            intermediate_steps,
            sessions.filter(col("first_view").isNotNull()),
            SESSION_KEY,
        )
        .groupBy(*SESSION_KEY, "session_date", "device")
        .agg(
            F.min(
                when(
                    _is_event_type("add_to_cart") & (sort_key > col("first_view")),
                    sort_key,
                )
            ).alias("cart"),
            F.max(when(_is_event_type("start_checkout"), sort_key)).alias(
                "last_checkout"
            ),
            F.max(
                when(
                    _is_event_type("start_checkout")
                    & (sort_key < col("last_purchase")),
                    sort_key,
                )
            ).alias("paid_checkout"),
        )
    )
    view_flags = sessions.select(
        "session_date", "device", col("first_view").isNotNull().alias("viewed")
    )
    return (
        union_all([view_flags, progress])
        .groupBy("session_date", "device")
        .agg(
            count("viewed").alias("sessions"),
            count_if("viewed").alias("viewed"),
            count("cart").alias("carted"),
            count_if(col("cart") < col("last_checkout")).alias("checked_out"),
            count_if(col("cart") < col("paid_checkout")).alias("purchased"),
        )
    )


def find_abandoned_carts(
    events: DataFrame, run_time: datetime, timeout: timedelta = ABANDONED_AFTER
) -> DataFrame:
    """Find sessions with a non-empty cart and no purchase by the user within ``timeout`` of the last addition."""
    cart_events = events.filter(
        _is_event_type("add_to_cart")
        | _is_event_type("remove_from_cart")
        | _is_event_type("purchase")
    )
    cart_events = materialize(
        cart_events.select(*SESSION_KEY, "event_type", "timestamp"), "carts"
    )
    carts = (
        cart_events.filter(~_is_event_type("purchase"))
        .groupBy(*SESSION_KEY)
        .agg(
            count_if(_is_event_type("add_to_cart")).alias("adds"),
            count_if(_is_event_type("remove_from_cart")).alias("removes"),
            F.max(when(_is_event_type("add_to_cart"), col("timestamp"))).alias(
                "last_added_at"
            ),
        )
        .filter(
            (col("adds") > col("removes"))
            & (col("last_added_at") <= timestamp_literal(run_time - timeout))
        )
    )
    purchases = cart_events.filter(_is_event_type("purchase")).select(
        "user_id", col("timestamp").alias("purchased_at")
    )
    with_next_purchase = as_of_join(
        carts,
        purchases,
        ["user_id"],
        "last_added_at",
        "purchased_at",
        direction="forward",
        tolerance=timeout,
    )
    return with_next_purchase.filter(col("purchased_at").isNull()).drop("purchased_at")


def attribute_orders(
    orders: DataFrame, events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each order to the buyer's last event with a referrer in the preceding ``window`` (last touch)."""
    touchpoints = events.filter(col("referrer") != "")
    touchpoints = touchpoints.select(
        "user_id", "event_id", "referrer", col("timestamp").alias("touched_at")
    )
    orders = orders.select("order_id", "user_id", "total_amount", "created_at")
    return as_of_join(
        orders, touchpoints, ["user_id"], "created_at", "touched_at", tolerance=window
    ).drop("created_at")


def match_checkouts(
    checkouts: DataFrame, orders: DataFrame, window: timedelta = CHECKOUT_WINDOW
) -> DataFrame:
    """Join each checkout to the user's first order within ``window`` after ``checkout_at``, if there is one."""
    order_times = orders.select(
        "user_id", "order_id", col("created_at").alias("ordered_at")
    )
    return as_of_join(
        checkouts,
        order_times,
        ["user_id"],
        "checkout_at",
        "ordered_at",
        direction="forward",
        tolerance=window,
    )


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type
