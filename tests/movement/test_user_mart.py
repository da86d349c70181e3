"""Tests that the user mart counts distinct events without shuffling all event IDs."""

from pyspark.sql.functions import broadcast, lit

from tests.building import NOON, create_df
from tests.movement.conftest import EVENT_COUNT, ID_BYTES
from tillhouse.marts.definitions import user_event_stats


def test_only_duplicate_event_ids_are_shuffled(spark, wide_batch, measured):
    events = wide_batch["events"].selectExpr(
        "doc_seq", "event_id", "session_id", "1L AS date_sk"
    )
    user_filters = {1: "true", 2: "doc_seq < 10", 3: "doc_seq < 3"}
    first, second, third = (
        events.filter(predicate).withColumn("user_sk", lit(user_sk))
        for user_sk, predicate in user_filters.items()
    )
    day = NOON.date()
    dim_date = broadcast(create_df(spark, "date_sk long, date date", [(1, day)]))
    dim_users = create_df(
        spark, "user_sk long, user_id string", [(1, "u1"), (2, "u1"), (3, "u2")]
    )
    with measured() as metrics:
        stats = sorted(
            user_event_stats(
                first.union(second).union(third), dim_date, dim_users
            ).collect()
        )
    assert stats == [("u1", EVENT_COUNT, 1, day, day), ("u2", 3, 1, day, day)]
    assert metrics.shuffled < ID_BYTES / 2
