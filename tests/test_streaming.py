"""Tests for streaming jobs with late-arriving data and mid-batch failures."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    NOON,
    at,
    batch,
    event,
    order,
    order_id,
    make_product,
    make_user,
)
from tests.comparing import collect_tuples
from tillhouse.marts.definitions import top_products
from tillhouse.sources.buckets import BUCKETS_SETTING
from tillhouse.sources.shop import ShopData
from tillhouse.sources.tables import Table
from tillhouse.streaming.events import (
    CheckoutOrders,
    OnTimeDeduplication,
    TrafficWindows,
    Visits,
)
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.loading import (
    DocumentsToMartsJob,
    BufferedEventLoadJob,
    UserHistoryJob,
)
from tillhouse.streaming.sales import TopProductsJob


def minutes_after_noon(minutes: float):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that delivers documents with increasing sequence numbers and runs a job until it catches up."""
    inbox = Inbox(spark, f"{tmp_path}/inbox")
    seq_offsets = iter(range(0, 10_000, 100))

    def deliver_and_run(job, failing_table: Table | None = None, **rows):
        documents = batch(spark, next(seq_offsets), **rows)
        inbox.deliver({name: documents[name] for name in job.inputs})
        if failing_table is not None:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="disk is full"
            ):
                for write_method in ("append", "upsert", "replace"):
                    patch.setattr(failing_table, write_method, _raise_disk_full)
                job.run(inbox.streams(job.inputs))
        job.run(inbox.streams(job.inputs))

    return deliver_and_run


def _raise_disk_full(*_, **__):
    raise OSError("disk is full")


def test_late_event_merges_two_sessions(spark, tmp_path, feed):
    job = Visits(spark, str(tmp_path))
    feed(
        job,
        events=[
            event("a", timestamp=minutes_after_noon(0)),
            event("b", timestamp=minutes_after_noon(60)),
            event("c", "other"),
        ],
    )
    assert job.visits.read().count() == 3
    late_events = [
        event("d", timestamp=minutes_after_noon(30), event_type="purchase"),
        event("a", timestamp=minutes_after_noon(500)),
    ]
    feed(job, failing_table=job.visits, events=late_events)
    assert collect_tuples(job.visits.read()) == [
        ("other", NOON, NOON, 1, 0),
        ("u1", minutes_after_noon(0), minutes_after_noon(60), 3, 1),
    ]


def test_batch_rewrites_only_affected_sessions(spark, tmp_path, feed):
    job = Visits(spark, str(tmp_path))
    feed(
        job,
        events=[
            event(str(hours), timestamp=minutes_after_noon(60 * hours))
            for hours in (-2000, -5, 0, 5)
        ],
    )
    feed(job, events=[event("earlier", timestamp=minutes_after_noon(-30))])
    assert collect_tuples(job.visits.written_by(job.visits.runs()[-1])) == [
        ("u1", minutes_after_noon(-30), NOON, 2, 0)
    ]
    assert job.visits.read().count() == 4


def test_job_periodically_compacts_tables_and_deletes_superseded_folders(
    spark, tmp_path, feed, monkeypatch, settings
):
    monkeypatch.setattr("tillhouse.streaming.job.BATCHES_PER_COMPACTION", 2)
    monkeypatch.setattr("tillhouse.streaming.job.GRACE_BATCHES", 1)
    job = Visits(spark, str(tmp_path))
    with settings({BUCKETS_SETTING: "1"}):
        for batch_index in range(4):
            feed(
                job,
                events=[
                    event("repeated"),
                    event(
                        str(batch_index), timestamp=minutes_after_noon(20 * batch_index)
                    ),
                ],
            )
    assert job.events.live_files().count() == 1 and len(job.visits.runs()) == 2
    assert collect_tuples(job.visits.read()) == [
        ("u1", minutes_after_noon(0), minutes_after_noon(60), 5, 0)
    ]


def test_replayed_batch_is_counted_once(spark, tmp_path, feed):
    job = TrafficWindows(spark, str(tmp_path))
    feed(job, events=[event("a")])
    next_batch = [
        event("a"),
        event("b", timestamp=minutes_after_noon(4.99)),
        event("c", "u2"),
        event("d", timestamp=minutes_after_noon(5)),
    ]
    feed(job, failing_table=job.counts, events=next_batch)
    assert collect_tuples(job.counts.read()) == [
        (NOON, "mobile", 3, 0, 2),
        (minutes_after_noon(5), "mobile", 1, 0, 1),
    ]


def test_dedup_keeps_on_time_events_after_future_timestamp_and_evicts_state(
    spark, tmp_path, feed
):
    job = OnTimeDeduplication(spark, str(tmp_path))
    latest_event = event(
        "newest", timestamp=minutes_after_noon(60), arrived_at=minutes_after_noon(60)
    )
    feed(
        job,
        events=[
            event("a"),
            event("a", "second"),
            event("future", timestamp=minutes_after_noon(10**6)),
            latest_event,
        ],
    )
    feed(
        job,
        events=[
            event("a", "third", arrived_at=minutes_after_noon(60)),
            event("b", arrived_at=minutes_after_noon(60)),
        ],
    )
    late_arrival = minutes_after_noon(600)
    feed(
        job,
        events=[
            event("late", arrived_at=late_arrival),
            event("c", timestamp=late_arrival, arrived_at=late_arrival),
        ],
    )
    assert collect_tuples(job.events.read(), "event_id", "user_id") == [
        (event_id, "u1") for event_id in ("a", "b", "c", "newest")
    ]
    assert collect_tuples(job.set_aside.read(), "event_id") == [("future",), ("late",)]
    state_df = spark.read.load(
        f"{tmp_path}/progress/OnTimeDeduplication-main", "statestore"
    )
    assert collect_tuples(state_df, "key.event_id") == [("c",)]


def test_dedup_keeps_on_time_events_at_and_before_epoch(spark, tmp_path, feed):
    job = OnTimeDeduplication(spark, str(tmp_path))
    event_times = [at("1969-12-31 23:50"), at("1970-01-01")]
    feed(
        job,
        events=[
            event(timestamp=ts, arrived_at=ts + timedelta(minutes=5))
            for ts in event_times
        ],
    )
    assert collect_tuples(job.events.read(), "timestamp") == [
        (ts,) for ts in event_times
    ]


def test_top_products_window_advances_with_run_time(spark, data_dir, tmp_path):
    shop = ShopData(spark, data_dir)
    inbox = Inbox(spark, f"{tmp_path}/inbox")
    job = TopProductsJob(spark, str(tmp_path), shop.star)
    for job.fixed_time, parity in ((at("2025-11-01"), 0), (at("2026-01-20"), 1)):
        inbox.feed(job, {"sales": shop.fact_sales.filter(f"sale_sk % 2 = {parity}")})
    expected_df = top_products(
        shop.fact_sales, shop.dim_date, shop.dim_products, job.fixed_time.date()
    )
    assert collect_tuples(job.mart.read().drop("loaded_at")) == collect_tuples(
        expected_df
    )


def test_checkout_is_rematched_when_earlier_order_arrives_late(spark, tmp_path, feed):
    job = CheckoutOrders(spark, str(tmp_path))
    event_times = {"a": minutes_after_noon(20), "b": minutes_after_noon(19.9)}
    checkouts = [
        event(event_id, event_type="start_checkout", timestamp=ts)
        for event_id, ts in event_times.items()
    ]
    feed(job, events=checkouts, orders=[order(3, created_at=minutes_after_noon(50))])
    assert collect_tuples(job.matches.read(), "event_id", "order_id") == [
        ("a", order_id(3)),
        ("b", None),
    ]
    feed(
        job,
        orders=[
            order(number, created_at=minutes_after_noon(minutes))
            for number, minutes in [(2, 40), (1, 40), (3, 21)]
        ],
    )
    assert collect_tuples(job.matches.read(), "event_id", "order_id") == [
        ("a", order_id(1)),
        ("b", order_id(1)),
    ]


def test_buffered_events_load_once_when_user_arrives(spark, tmp_path, feed):
    job = BufferedEventLoadJob(spark, str(tmp_path))
    feed(job, events=[event("a"), event("b", "never")], users=[make_user(age=5)])
    assert job.loaded.read().isEmpty()
    feed(
        job,
        failing_table=job.loaded,
        users=[make_user(arrived_at=minutes_after_noon(9))],
        events=[event("a")],
    )
    assert collect_tuples(job.loaded.read(), "event_id", "ready_at", "waited") == [
        ("a", minutes_after_noon(9), True)
    ]
    assert collect_tuples(job.waiting.read(), "event_id") == [("b",)]


def test_user_history_versions_every_change_and_ignores_stale_duplicates(
    spark, tmp_path, feed, many_partitions
):
    job = UserHistoryJob(spark, str(tmp_path))
    feed(job, users=[make_user(age=age) for age in (20, 20, 21)])
    feed(
        job,
        users=[
            make_user(age=20, doc_seq=0),
            make_user(age=21),
            make_user(age=20),
            make_user(age=20),
        ],
    )
    history = collect_tuples(job.history.read(), "version", "age", "is_current")
    assert history == [(1, 20, False), (2, 21, False), (3, 20, True)]


def test_replayed_end_to_end_batch_adds_no_user_versions(spark, tmp_path, feed):
    job = DocumentsToMartsJob(spark, str(tmp_path))
    job.fixed_time = NOON
    documents = {
        "users": [make_user()],
        "products": [make_product()],
        "orders": [order()],
        "events": [event()],
    }
    feed(job, failing_table=job.warehouse.fact_events, **documents)
    assert [table.count() for table in job.warehouse.star()] == [1096, 1, 1, 1, 1]
    assert collect_tuples(
        job.marts.daily_sales.read(), "sale_date", "total_revenue"
    ) == [(NOON.date(), 10.0)]


def test_batch_resumed_next_day_keeps_original_run_time(spark, tmp_path, monkeypatch):
    job = DocumentsToMartsJob(spark, str(tmp_path))
    inbox = Inbox(spark, f"{tmp_path}/in")
    window_start = at("2026-02-12")
    inbox.deliver(
        batch(
            spark,
            users=[make_user()],
            products=[make_product()],
            orders=[order(created_at=window_start)],
        )
    )
    job.fixed_time = NOON
    monkeypatch.setattr(job.marts, "refresh", _raise_disk_full)
    with pytest.raises(StreamingQueryException, match="disk is full"):
        job.run(inbox.streams(job.inputs))

    resumed_job = DocumentsToMartsJob(spark, str(tmp_path))
    resumed_job.fixed_time = NOON + timedelta(days=1)
    resumed_job.run(inbox.streams(job.inputs))
    assert collect_tuples(
        resumed_job.marts.daily_sales.read(), "sale_date", "loaded_at"
    ) == [(window_start.date(), NOON)]
