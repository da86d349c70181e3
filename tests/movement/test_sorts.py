"""Tests that per-task sorts stay small, so that large loads do not spill events to disk."""

from contextlib import ExitStack

import pytest
from pyspark.sql.functions import concat, format_string, sha2, unhex

from tests.building import NOON, documents, make_user
from tests.movement.conftest import EVENT_COUNT
from tillhouse.operators import joins
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.schemas import BINARY, LONG, USERS, schema
from tillhouse.session import SPLIT_SETTING, smaller_splits
from tillhouse.sources.tables import TableLayout, Table
from tillhouse.warehouse.staging import build_staged_users


def test_large_fact_partition_is_written_by_multiple_tasks(
    spark, tmp_path, settings, measured
):
    table = Table(
        spark,
        str(tmp_path),
        TableLayout("facts", schema(sk=LONG, id=LONG, noise=BINARY), bucket_by=("id",)),
    )
    # Generate 77 MB of incompressible synthetic data.
    noise = concat(
        *(unhex(sha2(format_string(f"{part}/%d", "id"), 512)) for part in range(20))
    )
    df = spark.range(60_000, numPartitions=1).withColumn("noise", noise)
    keyed_df = assign_surrogate_keys(df, table.read(), "sk")
    # Simulate a large load, where Spark does not shrink splits to fill idle cores.
    with settings({"spark.sql.files.minPartitionNum": "1"}), measured() as metrics:
        table.append(keyed_df, "first")
    assert metrics.most_rows_written < 40_000 and metrics.shuffled < 1000
    assert sorted(table.read().select("id", "sk").collect()) == [
        (i, i + 1) for i in range(60_000)
    ]


def test_lookup_too_large_to_broadcast_uses_hash_join_without_sort(
    spark, warehouse, wide_batch, settings, monkeypatch
):
    users = documents(spark, USERS, [make_user(f"u{i}") for i in range(1, 41)])
    warehouse.version_users(build_staged_users(users), NOON.date(), "first")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    lookup_table = joins.prepare_lookup_table(
        warehouse.dim_users.read().select("user_id", "user_sk")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined_df = joins.lookup_join(
            wide_batch["events"], lookup_table, ["user_id"], "left"
        )
        user_keys = joined_df.toArrow()["user_sk"]
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert (len(user_keys), user_keys.null_count, len(user_keys.unique())) == (
        EVENT_COUNT,
        0,
        2,
    )


@pytest.mark.parametrize(("own", "inside"), [("1g", "4096"), ("1k", "1024")])
def test_overlapping_writes_restore_session_split_size(spark, settings, own, inside):
    with settings({SPLIT_SETTING: own}), ExitStack() as first, ExitStack() as second:
        first.enter_context(smaller_splits(spark, 4096))
        second.enter_context(smaller_splits(spark, 4096))
        first.close()
        assert spark.conf.get(SPLIT_SETTING) == inside
        second.close()
        assert spark.conf.get(SPLIT_SETTING) == own
