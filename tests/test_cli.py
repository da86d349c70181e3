"""End-to-end tests for the CLI, invoked as a scheduler would invoke it."""

import re

import pytest

from tests.comparing import collect_tuples
from tillhouse.catalog import discover_queries
from tillhouse.cli import main
from tillhouse.sources.shop import ShopData
from tillhouse.sql_text import load_sql
from tillhouse.streaming.events import EventDeduplication
from tillhouse.streaming.inbox import Inbox


def test_daily_jobs_run_end_to_end(spark, data_dir, database, tmp_path, capsys):
    source = f"--source={data_dir}"
    warehouse = f"--warehouse={tmp_path}/warehouse"
    marts = f"--marts={tmp_path}/marts"
    main(["seed", source, warehouse])
    main(["run", source, warehouse, marts, "--run-time=2026-01-25T13:00+01:00"])
    ((total_orders, total_dau),) = (
        database.sql(load_sql("measures_after_load"))
        .select("total_orders, total_dau")
        .fetchall()
    )
    assert re.search(
        rf"\| *{total_orders}\|[^|]+\| *{total_dau}\|", capsys.readouterr().out
    )
    main(["compact-marts", marts])
    assert re.search(r"user_behavior\|.* KiB\|", capsys.readouterr().out)
    main(["sql", "SELECT sum(total_orders) FROM dm_daily_sales", warehouse, marts])
    assert re.search(rf"\| *{total_orders}\|", capsys.readouterr().out)
    main(["rejections", warehouse])
    assert "failed:device" in capsys.readouterr().out
    main(
        [
            "backfill",
            warehouse,
            marts,
            "--first-day=2025-10-01",
            "--last-day=2025-10-31",
        ]
    )
    assert re.search(r"daily_sales\| *added\|", capsys.readouterr().out)
    main(["superseded", warehouse, marts])
    assert re.search(
        r"dim_users/write=\d+\.replace\.seed.*/is_current=true", capsys.readouterr().out
    )


def test_stream_once_processes_all_available_input(spark, data_dir, database, tmp_path):
    Inbox(spark, f"{tmp_path}/inbox").deliver(
        {"events": ShopData(spark, data_dir).events}
    )
    main(
        [
            "stream",
            "dedup-events",
            f"--source={tmp_path}/inbox",
            f"--target={tmp_path}/out",
            "--once",
        ]
    )
    stored_events = EventDeduplication(spark, f"{tmp_path}/out").events.read()
    assert stored_events.count() == len(database.sql(load_sql("unique_events")))


def test_named_query_writes_full_result(spark, data_dir, tmp_path):
    main(
        ["query", "top_products", f"--source={data_dir}", f"--output={tmp_path}/result"]
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result")) == collect_tuples(
        discover_queries()["top_products"](spark, data_dir)
    )


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert re.search(
        r"^daily_sales +Revenue, orders", capsys.readouterr().out, re.MULTILINE
    )


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--source=anywhere"])
    assert "invalid choice" in capsys.readouterr().err
