"""Tests that reporting appended event facts with their users does not shuffle the facts."""

from tests.movement.conftest import EVENT_COUNT, ID_BYTES
from tillhouse.operators.frames import empty_frame
from tillhouse.schemas import STAR_SCHEMAS
from tillhouse.warehouse.queries import load_fact_events


def test_load_and_report_do_not_shuffle_event_facts(
    spark, tmp_path, wide_batch, measured
):
    for name in ("users", "events"):
        wide_batch[name].write.parquet(f"{tmp_path}/shop_{name}.parquet")
    for name in ("dim_date", "dim_users", "fact_events"):
        empty_frame(spark, STAR_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/dds_{name}.parquet"
        )
    with measured() as metrics:
        report = load_fact_events(spark, str(tmp_path)).toArrow()
    assert metrics.shuffled < ID_BYTES
    assert sorted(report["user_id"].to_pylist()) == sorted(
        ["u1", "u2"] * (EVENT_COUNT // 2)
    )
