"""Tests that no step of an end-to-end load shuffles the full event data."""

from tests.building import NOON
from tests.movement.conftest import EVENT_COUNT, ID_BYTES
from tillhouse.plans.load import load_documents


def test_load_shuffles_less_than_total_event_id_size(warehouse, wide_batch, measured):
    with measured() as metrics:
        counts = dict(load_documents(wide_batch, warehouse, NOON).collect())
    assert counts["events"] == counts["fact_events"] == EVENT_COUNT
    assert metrics.shuffled < ID_BYTES and metrics.written < 5 * ID_BYTES
