"""Tests that bucketed table writes are compressed and incur no shuffle or write amplification."""

from tests.movement.conftest import EVENT_COUNT, ID_BYTES
from tillhouse.schemas import EVENTS
from tillhouse.sources.tables import PARTITION_BY_ARRIVAL, Table, keyed_layout


def test_append_avoids_shuffle_and_compresses_ids(
    spark, tmp_path, wide_batch, measured
):
    table = Table(
        spark,
        str(tmp_path),
        keyed_layout("events", EVENTS.schema, ["event_id"], PARTITION_BY_ARRIVAL),
    )
    events = wide_batch["events"]
    with measured() as metrics:
        table.append(events, "first")
    assert metrics.shuffled == 0
    assert ID_BYTES < metrics.written < 1.6 * ID_BYTES
    assert table.read_matching(events).count() == EVENT_COUNT
    assert (
        table.read_matching(events.filter("doc_seq % 1000 = 0")).count()
        == EVENT_COUNT // 1000
    )
