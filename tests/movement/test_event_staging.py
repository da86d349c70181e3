"""Tests that staging shuffles only duplicate events."""

import pytest

from tests.building import NOON, create_df
from tests.movement.conftest import EVENT_COUNT, ID_BYTES
from tillhouse.operators import joins
from tillhouse.operators.repeats import deduplicate


def test_successive_batches_are_written_once_without_full_shuffle(
    warehouse, wide_batch, measured
):
    events = wide_batch["events"]
    with measured() as metrics:
        warehouse.staging.insert_new_events(
            events.filter("doc_seq < 100"), NOON, "first"
        )
        warehouse.staging.insert_new_events(
            events.union(events.filter("doc_seq < 200")), NOON, "second"
        )
    assert metrics.shuffled < ID_BYTES and metrics.written < 2 * ID_BYTES
    assert sorted(
        warehouse.staging.events.read().toArrow()["doc_seq"].to_pylist()
    ) == list(range(EVENT_COUNT))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplicate_keeps_first_row_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # Hashing ignores nulls, so the last two keys collide.
    expected = [
        ("a", "b", 1),
        ("c", "d", 2),
        (None, None, 3),
        ("e", None, 4),
        (None, "e", 5),
    ]
    df = create_df(
        spark,
        "x string, y string, place int",
        [("a", "b", 7), (None, None, 6), ("a", "b", 1), *expected],
    )
    assert deduplicate(df, ["x", "y"], ["place"]).orderBy("place").collect() == expected
