"""Tests that the streaming job buffers and loads events without shuffling them."""

from tests.movement.conftest import EVENT_COUNT, ID_BYTES
from tillhouse.streaming.loading import BufferedEventLoadJob


def test_micro_batch_does_not_shuffle_events(spark, tmp_path, wide_batch, measured):
    job = BufferedEventLoadJob(spark, str(tmp_path))
    first_batch = {
        "users": wide_batch["users"].filter("is_active"),
        "events": wide_batch["events"].filter("doc_seq < 100"),
    }
    job.store(job.transform(first_batch), "first")
    assert job.waiting.read().count() == 50
    with measured() as metrics:
        job.store(job.transform(wide_batch), "second")
    assert metrics.shuffled < ID_BYTES
    assert job.loaded.read().count() == EVENT_COUNT and job.waiting.read().isEmpty()
