"""Tests for quarantine replay, daily mart repair and user erasure, including recovery from partial failures."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.building import NOON, at, batch, event, order, make_user
from tests.comparing import collect_tuples
from tillhouse.documents.validation import field_rules
from tillhouse.plans.load import load_documents
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.reporting import refresh_marts
from tillhouse.schemas import EVENTS, USERS
from tillhouse.sources.tables import Table
from tillhouse.warehouse.staging import Staging

NEXT_NOON = at("2026-03-15 12:00")


def fail(*_):
    raise OSError("disk is full")


def test_quarantine_replay_preserves_document_order_after_failure(
    spark, tmp_path, monkeypatch
):
    rules = {
        USERS.name: {**field_rules(USERS), "adult": col("age") >= 21},
        EVENTS.name: {**field_rules(EVENTS), "small": col("device") != "tablet"},
    }
    staging = Staging(spark, str(tmp_path), rules)
    users = [
        make_user(age=19, created_at=at("2020-01-01")),
        make_user(age=30),
        make_user("u2", age=19, email=""),
    ]
    staging.load(
        batch(spark, users=users, events=[event(device="tablet"), event()]),
        NOON,
        "first",
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk is full"):
        patch.setattr(Table, "replace", fail)
        replay_quarantine(spark, staging.root, NEXT_NOON)

    for day, released_count in ((16, 2), (17, 0)):
        assert (
            replay_quarantine(spark, staging.root, at(f"2026-03-{day}"))
            .filter("released")
            .count()
            == released_count
        )
        assert collect_tuples(staging.users.read(), "age", "created_at") == [
            (30, at("2020-01-01"))
        ]
        assert collect_tuples(staging.events.read(), "device") == [("tablet",)]
        assert collect_tuples(
            staging.quarantines["users"].read(), "user_id", "errors"
        ) == [("u2", "email")]
