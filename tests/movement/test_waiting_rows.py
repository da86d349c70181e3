"""Tests that upserting a batch into a few pending rows does not shuffle every key in the batch."""

from pyspark.sql.functions import lit

from tests.building import documents, event
from tests.movement.conftest import EVENT_COUNT, ID_BYTES
from tillhouse.operators.merge import upsert_rows
from tillhouse.schemas import EVENTS


def test_upsert_shuffles_only_pending_row_keys(spark, wide_batch, measured):
    events = wide_batch["events"]
    pending_df = (
        events.filter("doc_seq < 5")
        .union(documents(spark, EVENTS, [event()]))
        .withColumn("page", lit("/old"))
    )
    with measured() as metrics:
        page_counts = dict(
            upsert_rows(pending_df, events, ["event_id"])
            .groupBy("page")
            .count()
            .collect()
        )
    assert page_counts == {"/": EVENT_COUNT, "/old": 1}
    assert metrics.shuffled < ID_BYTES / 10
