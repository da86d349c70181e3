"""Streaming jobs on the event feed: deduplication, live traffic metrics, sessionization and checkout matching."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.sessions import CHECKOUT_WINDOW, match_checkouts
from tillhouse.documents.validation import filter_valid_documents
from tillhouse.functions.dates import (
    to_micros,
    micros_between,
    time_bucket_start,
    time_bucket,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.intervals import merge_intervals
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import (
    ARRIVAL_SCHEMA,
    EVENTS,
    LONG,
    ORDERS,
    STRING,
    TIMESTAMP,
    schema,
    drop_fields,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import (
    PARTITION_BY_ARRIVAL,
    TableLayout,
    Table,
    partition_by_days,
    keyed_layout,
)
from tillhouse.streaming.job import (
    EVERY_FIVE_MINUTES,
    StreamJob,
    Streams,
    Trigger,
    append_first_copies,
    combine,
    split_by_stream,
)
from tillhouse.warehouse.staging import stageable

ALLOWED_LATENESS = timedelta(minutes=60)
TRAFFIC_WINDOW = timedelta(minutes=5)
VISIT_GAP = timedelta(minutes=30)
# Spark's watermark starts at the epoch and drops rows at or before it, so event time is shifted by this offset.
WATERMARK_SHIFT = timedelta(days=10_000 * 366)

# The first occurrence of each event, with only the columns that the aggregation jobs need.
SEEN_EVENTS = keyed_layout(
    "seen_events",
    drop_fields(EVENTS.schema, "session_id", "page", "browser", "referrer"),
    ["event_id"],
    PARTITION_BY_ARRIVAL,
)
SEEN_ORDERS = keyed_layout(
    "seen_orders",
    schema(
        ARRIVAL_SCHEMA, order_id=STRING, user_id=STRING, created_at=TIMESTAMP, slot=LONG
    ),
    ["order_id"],
    PARTITION_BY_ARRIVAL,
)
ORDERS_BY_SLOT = TableLayout(
    "orders_by_slot",
    SEEN_ORDERS.schema,
    partitioning=PARTITION_BY_ARRIVAL,
    bucket_by=("user_id", "slot"),
)
CHECKOUT_ORDERS = TableLayout(
    "checkout_orders",
    schema(
        event_id=STRING,
        user_id=STRING,
        checkout_at=TIMESTAMP,
        order_id=STRING,
        ordered_at=TIMESTAMP,
        slot=LONG,
    ),
    key=("event_id",),
    partitioning=partition_by_days("checkout_at", 32),
    bucket_by=("user_id", "slot"),
)
WINDOW_VISITORS = keyed_layout(
    "window_visitors",
    schema(window_start=TIMESTAMP, device=STRING, user_id=STRING, arrived_at=TIMESTAMP),
    ["window_start", "device", "user_id"],
    PARTITION_BY_ARRIVAL,
)
TRAFFIC = keyed_layout(
    "traffic",
    schema(
        window_start=TIMESTAMP,
        device=STRING,
        event_count=LONG,
        purchases=LONG,
        active_users=LONG,
    ),
    ["window_start", "device"],
    partition_by_days("window_start", 366),
)
VISITS = TableLayout(
    "visits",
    schema(
        user_id=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        event_count=LONG,
        purchases=LONG,
    ),
    key=("user_id", "started_at"),
    partitioning=partition_by_days("ended_at", 32),
    bucket_by=("user_id",),
)


class EventJob(StreamJob):
    """Base class for jobs that consume the valid documents of the event stream."""

    inputs = (EVENTS.name,)

    def transform(self, streams: Streams) -> DataFrame:
        return filter_valid_documents(streams[EVENTS.name], EVENTS)


class EventDeduplication(EventJob):
    """Deduplicate events, keeping the first valid occurrence no matter how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.events = self._table(
            keyed_layout(
                "unique_events", EVENTS.schema, ["event_id"], PARTITION_BY_ARRIVAL
            )
        )

    def store(self, batch: DataFrame, run: str) -> None:
        append_first_copies(self.events, batch, run)


class OnTimeDeduplication(EventJob):
    """Deduplicate events that arrive within an hour, and route the rest to a separate table.

    Spark's state store retains only that hour. Late and future-dated events are filtered out before
    the watermark is applied, so clock skew cannot advance it past on-time events.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.events = self._table(
            TableLayout(
                "on_time_events", EVENTS.schema, partitioning=PARTITION_BY_ARRIVAL
            )
        )
        self.set_aside = Table(
            spark,
            target,
            TableLayout(
                "untimely_events", EVENTS.schema, partitioning=PARTITION_BY_ARRIVAL
            ),
        )

    def start(
        self, streams: Streams, trigger: Trigger = EVERY_FIVE_MINUTES
    ) -> list[StreamingQuery]:
        untimely_df = super().transform(streams).filter(~_is_on_time())
        untimely_query = self._start(
            "untimely",
            untimely_df,
            "append",
            self.set_aside.append,
            [self.set_aside],
            trigger,
        )
        return [*super().start(streams, trigger), untimely_query]

    def transform(self, streams: Streams) -> DataFrame:
        # ``dropDuplicates`` keeps an arbitrary duplicate within a batch, so aggregate to keep the earliest arrival.
        payload = struct(*drop_fields(EVENTS.schema, "event_id").names)
        # A row exactly at the watermark counts as late, hence the extra second.
        watermark_delay = f"{ALLOWED_LATENESS.total_seconds() + 1:.0f} seconds"
        on_time_df = (
            super()
            .transform(streams)
            .filter(_is_on_time())
            .withColumn("batch_time", current_timestamp())
        )
        return (
            on_time_df.withColumn(
                "shifted_time",
                timestamp_micros(unix_micros("timestamp") + to_micros(WATERMARK_SHIFT)),
            )
            .withWatermark("shifted_time", watermark_delay)
            .groupBy("event_id", "shifted_time")
            .agg(
                min_by(payload, struct("arrived_at", "doc_seq")).alias("first"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def store(self, batch: DataFrame, run: str) -> None:
        self.events.append(batch.filter("is_new").select("event_id", "first.*"), run)


class TrafficWindows(EventJob):
    """Maintain exact event, purchase and user counts per five-minute window and device, with no lateness limit."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.events = self._table(SEEN_EVENTS)
        self.visitors = self._table(WINDOW_VISITORS)
        self.counts = self._table(TRAFFIC)

    def store(self, batch: DataFrame, run: str) -> None:
        key_cols = self.counts.layout.key
        metric_cols = ("event_count", "purchases", "active_users")
        events_df = append_first_copies(self.events, batch, run)
        events_df = events_df.withColumns(
            {
                "window_start": time_bucket_start("timestamp", TRAFFIC_WINDOW),
                **_event_counts(),
            }
        )
        visitors_df = append_first_copies(
            self.visitors, events_df, run, order=["user_id"]
        )
        existing_df = self.counts.read_matching(events_df, before=run)
        counts_df = union_all(
            [existing_df, events_df, visitors_df.withColumn("active_users", lit(1))]
        )
        self.counts.upsert(
            counts_df.groupBy(*key_cols).agg(
                *(F.sum(name).alias(name) for name in metric_cols)
            ),
            run,
        )


class Visits(EventJob):
    """Sessionize each user's events into visits, split by inactivity gaps of more than 30 minutes.

    New events are merged with nearby existing visits rather than with the user's earlier events, so
    a late event can extend a visit or merge two at any time. The user's other visits are unchanged.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.events = self._table(SEEN_EVENTS)
        self.visits = self._table(VISITS)

    def store(self, batch: DataFrame, run: str) -> None:
        events_df = append_first_copies(self.events, batch, run)
        event_time = col("timestamp")
        intervals_df = events_df.withColumns(
            {"started_at": event_time, "ended_at": event_time, **_event_counts()}
        )
        # An event can only affect a visit that overlaps the event's 30-minute slot or an adjacent one.
        slots_df = events_df.select(
            "user_id", time_bucket(event_time, VISIT_GAP).alias("slot")
        ).distinct()
        slot_range = sequence(
            time_bucket("started_at", VISIT_GAP) - 1,
            time_bucket("ended_at", VISIT_GAP) + 1,
        )
        existing_df = self.visits.read_matching(events_df, before=run).withColumn(
            "slot", explode(slot_range)
        )
        affected_df = materialize(
            lookup_join(existing_df, slots_df, ["user_id", "slot"], "left_semi")
            .drop("slot")
            .distinct(),
            "visits",
        )
        visits_df = merge_intervals(
            union_all([affected_df, intervals_df]),
            ["user_id"],
            VISIT_GAP,
            ["event_count", "purchases"],
        )
        self.visits.upsert(visits_df, run, outdated=affected_df)


class CheckoutOrders(StreamJob):
    """Match each checkout to the order that followed it, regardless of which arrives first.

    Both are stored with their 30-minute ``slot``. An order can only match a checkout by the same user in
    the same or the previous slot, so each batch re-evaluates only those checkouts.
    """

    inputs = (EVENTS.name, ORDERS.name)

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.events = self._table(SEEN_EVENTS)
        self.orders = self._table(SEEN_ORDERS)
        self.orders_by_slot = self._table(ORDERS_BY_SLOT)
        self.matches = self._table(CHECKOUT_ORDERS)

    def transform(self, streams: Streams) -> DataFrame:
        events_df = filter_valid_documents(streams[EVENTS.name], EVENTS).select(
            SEEN_EVENTS.schema.names
        )
        orders_df = stageable(streams[ORDERS.name], ORDERS).withColumn(
            "slot", time_bucket("created_at", CHECKOUT_WINDOW)
        )
        return combine(
            {
                EVENTS.name: events_df,
                ORDERS.name: orders_df.select(SEEN_ORDERS.schema.names),
            }
        )

    def store(self, batch: DataFrame, run: str) -> None:
        dfs_by_stream = split_by_stream(batch)
        new_events_df, new_orders_df = run_concurrently(
            self.spark,
            [
                partial(
                    append_first_copies, self.events, dfs_by_stream[EVENTS.name], run
                ),
                partial(
                    append_first_copies, self.orders, dfs_by_stream[ORDERS.name], run
                ),
            ],
        )
        self.orders_by_slot.append(new_orders_df, run)
        new_checkouts_df = new_events_df.filter(
            col("event_type") == "start_checkout"
        ).select(
            "event_id",
            "user_id",
            col("timestamp").alias("checkout_at"),
            time_bucket("timestamp", CHECKOUT_WINDOW).alias("slot"),
        )
        affected_df = self.matches.read_matching(
            _with_neighbour_slot(new_orders_df, -1), before=run
        )
        checkouts_df = materialize(
            new_checkouts_df.union(affected_df.select(new_checkouts_df.columns)),
            "checkouts",
        )
        orders_df = self.orders_by_slot.read_matching(
            _with_neighbour_slot(checkouts_df, +1)
        )
        self.matches.upsert(match_checkouts(checkouts_df, orders_df), run)


def _is_on_time() -> Column:
    return micros_between("timestamp", "arrived_at").between(
        0, to_micros(ALLOWED_LATENESS)
    )


def _event_counts() -> dict[str, Column]:
    return {
        "event_count": lit(1),
        "purchases": (col("event_type") == "purchase").cast("int"),
    }


def _with_neighbour_slot(df: DataFrame, offset: int) -> DataFrame:
    return df.withColumn("slot", explode(array("slot", col("slot") + offset)))
