"""Fixtures for measuring shuffle and write volume, with event rows wide enough to make one shuffle detectable."""

import json
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, sha2

from tests.building import NOON, batch, documents, event, make_user
from tillhouse.filesystem import get_java_class
from tillhouse.schemas import EVENTS
from tillhouse.scratch import materialize
from tillhouse.warehouse.store import Warehouse

EVENT_COUNT = 20_000
# Total incompressible bytes in the event IDs: a lower bound on their shuffled or stored size with any codec.
ID_BYTES = EVENT_COUNT * 64


@pytest.fixture
def measured(spark, settings, tmp_path_factory):
    """Return a context manager that suppresses auto-broadcast joins and yields task metrics, populated on exit."""

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("log")
        sc = spark.sparkContext._jsc.sc()
        metrics = SimpleNamespace()
        log_conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = get_java_class(
            spark, "org.apache.spark.scheduler.EventLoggingListener"
        )(
            "events",
            sc.applicationAttemptId(),
            get_java_class(spark, "java.net.URI")(log_dir.as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            with settings({"spark.sql.autoBroadcastJoinThreshold": "1"}):
                yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        entries = map(json.loads, (log_dir / "events").read_text().splitlines())
        tasks = [entry["Task Metrics"] for entry in entries if "Task Metrics" in entry]
        metrics.shuffled = sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )
        metrics.written = sum(task["Output Metrics"]["Bytes Written"] for task in tasks)
        metrics.most_rows_written = max(
            task["Output Metrics"]["Records Written"] for task in tasks
        )
        metrics.most_rows_received = max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        )

    return capture_metrics


@pytest.fixture(scope="module")
def wide_batch(spark):
    """Return a batch of events with long synthetic IDs, alternating between an active and an inactive user."""
    events = spark.range(EVENT_COUNT, numPartitions=2).crossJoin(
        documents(spark, EVENTS, [event()])
    )
    events = events.withColumns(
        {
            "doc_seq": col("id"),
            "event_id": sha2(col("id").cast("string"), 512),
            "user_id": expr("concat('u', id % 2 + 1)"),
        }
    )
    users = [make_user("u1"), make_user("u2", is_active=False)]
    return batch(spark, users=users) | {"events": materialize(events.drop("id"))}


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with only the date dimension populated."""
    new_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    new_warehouse.extend_calendar(NOON.date(), "calendar")
    return new_warehouse
