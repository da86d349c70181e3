"""Tests that dimension key lookups do not shuffle events."""

from tests.building import NOON
from tests.movement.conftest import EVENT_COUNT, ID_BYTES
from tillhouse.warehouse.staging import build_staged_users


def test_append_does_not_shuffle_event_facts(warehouse, wide_batch, measured):
    events = wide_batch["events"]
    warehouse.version_users(
        build_staged_users(wide_batch["users"]), NOON.date(), "first"
    )
    warehouse.append_events(events.filter("doc_seq < 100"), NOON, "first")
    with measured() as metrics:
        warehouse.append_events(events, NOON, "second")
    assert metrics.shuffled < ID_BYTES
    assert warehouse.fact_events.written_by("second").count() == EVENT_COUNT - 100
