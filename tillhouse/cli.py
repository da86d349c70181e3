"""Run the warehouse jobs from a scheduler or a shell."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse.catalog import discover_queries
from tillhouse.clock import as_utc, make_run_id
from tillhouse.documents.extraction import LOOKBACK_MINUTES
from tillhouse.marts.backfill import backfill_daily_marts
from tillhouse.marts.measures import summary_measures
from tillhouse.marts.store import Marts
from tillhouse.plans import compaction, load, reporting
from tillhouse.plans.delivery import (
    deliver_daily_sales,
    publish_marts,
    refresh_database_marts,
)
from tillhouse.plans.erasure import erase_users
from tillhouse.plans.json_load import load_export_folder, load_json_files
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.views import register_views
from tillhouse.quality.tables import count_violations
from tillhouse.session import build_session
from tillhouse.sources.jdbc import Database
from tillhouse.sources.shop import ShopData
from tillhouse.sources.tables import TARGET_FILE_BYTES
from tillhouse.streaming import events, loading, sales
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.job import EVERY_FIVE_MINUTES, AVAILABLE_NOW, StreamJob
from tillhouse.warehouse import maintenance
from tillhouse.warehouse.dimensions import Versioning
from tillhouse.warehouse.store import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 50

STREAM_JOBS = {
    "documents-to-marts": loading.DocumentsToMartsJob,
    "documents-to-marts-on-change": partial(
        loading.DocumentsToMartsJob, versioning=Versioning.ON_CHANGE
    ),
    "ingest": loading.IngestJob,
    "upsert-orders": loading.StagingUpsertJob,
    "user-history": loading.UserHistoryJob,
    "late-dimensions": loading.BufferedEventLoadJob,
    "dedup-events": events.EventDeduplication,
    "dedup-on-time-events": events.OnTimeDeduplication,
    "event-windows": events.TrafficWindows,
    "sessions": events.Visits,
    "checkout-orders": events.CheckoutOrders,
}

ARGUMENTS = {
    "--source": {"required": True, "help": "the folder to read from"},
    "--warehouse": {
        "required": True,
        "help": "the folder of the staging and star tables",
    },
    "--marts": {"required": True, "help": "the folder of the marts"},
    "--target": {
        "required": True,
        "help": "the folder of the job's tables and progress",
    },
    "--source-url": {
        "required": True,
        "help": "the JDBC address of the database to read from",
    },
    "--target-url": {
        "required": True,
        "help": "the JDBC address of the database to write to",
    },
    "--format": {
        "choices": ("parquet", "orc", "json"),
        "default": "parquet",
        "help": "of the source tables",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601; now by default. A retry must repeat it.",
    },
    "--take": {
        "choices": ("arrivals", "recent", "all"),
        "default": "arrivals",
        "help": "the documents that no load has taken, those dated within the lookback, or all",
    },
    "--lookback-minutes": {
        "type": int,
        "default": LOOKBACK_MINUTES,
        "help": "for --take recent",
    },
    "--versioning": {
        "type": Versioning,
        "choices": list(Versioning),
        "default": Versioning.EVERY_RUN,
    },
    "--users": {"required": True, "help": "a Parquet table with the column user_id"},
    "--first-day": {"type": date.fromisoformat, "help": "ISO 8601; open by default"},
    "--last-day": {"type": date.fromisoformat, "help": "ISO 8601; open by default"},
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size that merged files aim at",
    },
    "--grace-writes": {
        "type": int,
        "default": 0,
        "help": "spare what was current up to so many writes ago",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when caught up, instead of running every five minutes",
    },
    "--output": {"help": "a new folder for the whole result, as Parquet"},
    "statement": {},
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of those that the queries command lists",
    },
}


def seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse from exported star schema tables."""
    Warehouse(spark, args.warehouse).seed(
        **ShopData(spark, args.source, args.format).star()._asdict()
    )


def load_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load documents into the staging, dimension and fact tables."""
    shop = ShopData(spark, args.source, args.format)
    warehouse = Warehouse(spark, args.warehouse)
    if args.take == "arrivals":
        return load.load_arrivals(shop, warehouse, args.run_time, args.versioning)
    if args.take == "recent":
        return load.load_recent(
            shop.documents(),
            warehouse,
            args.run_time,
            args.lookback_minutes,
            args.versioning,
        )
    return load.load_documents(
        shop.documents(), warehouse, args.run_time, args.versioning
    )


def import_json(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage exported JSON documents for the next load."""
    return load_json_files(spark, args.source, args.warehouse, args.run_time)


def load_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the exported JSON files that have not been processed yet."""
    return load_export_folder(
        args.source, Warehouse(spark, args.warehouse), args.run_time, args.versioning
    )


def rejections(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the processed and rejected document counts for each load, latest first."""
    return (
        Warehouse(spark, args.warehouse)
        .rejection_log.read()
        .orderBy(desc("run_time"), "collection", "measure")
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage the quarantined documents that pass the current validation rules."""
    return (
        replay_quarantine(spark, args.warehouse, args.run_time)
        .groupBy("collection", "released")
        .count()
    )


def erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase the listed users and print the superseded folders that must then be deleted."""
    erasure = erase_users(
        Warehouse(spark, args.warehouse),
        Marts(spark, args.marts),
        spark.read.parquet(args.users),
    )
    for folder in erasure.folders_to_remove:
        print(f"Remove to complete the erasure: {folder}")
    return erasure.report


def backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill missing days in the daily marts and restate days that differ from the facts."""
    star = Warehouse(spark, args.warehouse).star()
    marts = Marts(spark, args.marts)
    actions_df = backfill_daily_marts(
        star, marts, args.run_time, args.first_day, args.last_day
    )
    return actions_df.groupBy("mart", "action").count()


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the five marts from the last completed load."""
    return reporting.refresh_marts(
        Warehouse(spark, args.warehouse).star(), Marts(spark, args.marts), args.run_time
    )


def measures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the summary measures of the stored marts."""
    return summary_measures(Marts(spark, args.marts))


def run_chain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the warehouse, refresh the marts and show the summary measures."""
    load_warehouse(spark, args)
    refresh(spark, args)
    return measures(spark, args)


def compact_marts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the versioned marts to their latest rows and show their sizes."""
    return compaction.compact_marts(Marts(spark, args.marts))


def compact_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the small files written by loads and show the table sizes."""
    return compaction.compact_warehouse(
        Warehouse(spark, args.warehouse), args.file_bytes
    )


def list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the table folders superseded by newer writes, for retention cleanup."""
    warehouse = Warehouse(spark, args.warehouse)
    pending_tables = (warehouse.waiting_sales, warehouse.waiting_events)
    for table in (
        *compaction.get_tables_to_compact(warehouse),
        *pending_tables,
        *Marts(spark, args.marts).tables,
    ):
        for folder in table.superseded_folders(args.grace_writes):
            print(folder)


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the warehouse rows that violate a key, not-null or foreign key constraint."""
    return count_violations(Warehouse(spark, args.warehouse).star())


def correct_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update changed sales facts from staging and delete those of cancelled or refunded orders."""
    warehouse = Warehouse(spark, args.warehouse)
    orders_df = warehouse.staging.orders.read()
    items_df = warehouse.staging.order_items.read()
    corrections_df = maintenance.correct_sales(
        warehouse, orders_df, items_df, make_run_id("correct", args.run_time)
    )
    return corrections_df.groupBy("action").count()


def collapse_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge consecutive identical user versions and remap the facts to the retained versions."""
    maintenance.collapse_versions(
        Warehouse(spark, args.warehouse), make_run_id("collapse", args.run_time)
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mirror the five stored marts to a database."""
    publish_marts(Marts(spark, args.marts), Database(spark, args.target_url))


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute daily sales from the source database's warehouse and write them to the target database."""
    deliver_daily_sales(
        Database(spark, args.source_url),
        Database(spark, args.target_url),
        args.run_time.date(),
    )


def refresh_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh all five marts in the target database from the source database's warehouse."""
    return refresh_database_marts(
        Database(spark, args.source_url),
        Database(spark, args.target_url),
        args.run_time,
    )


def stream_top_products(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the top products as sales facts arrive in the source's sales subfolder."""
    _run_stream(
        sales.TopProductsJob(spark, args.target, Warehouse(spark, args.warehouse).star),
        args,
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in the source's subfolders."""
    _run_stream(STREAM_JOBS[args.job](spark, args.target), args)


def _run_stream(job: StreamJob, args: argparse.Namespace) -> None:
    job.run(
        Inbox(job.spark, args.source).streams(job.inputs),
        AVAILABLE_NOW if args.once else EVERY_FIVE_MINUTES,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of shop tables."""
    return discover_queries()[args.name](spark, args.source)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the stored tables, such as stg_orders, dds_fact_sales and dm_daily_sales."""
    register_views(Warehouse(spark, args.warehouse), Marts(spark, args.marts))
    return spark.sql(args.statement)


_LOAD_ARGUMENTS = (
    "--source --warehouse --format --run-time --take --lookback-minutes --versioning"
)

COMMANDS: dict[str, tuple[Command, str]] = {
    "seed": (seed, "--source --warehouse --format"),
    "load": (load_warehouse, _LOAD_ARGUMENTS),
    "import-json": (import_json, "--source --warehouse --run-time"),
    "load-export": (load_export, "--source --warehouse --run-time --versioning"),
    "rejections": (rejections, "--warehouse --output"),
    "replay-quarantine": (replay, "--warehouse --run-time"),
    "erase-users": (erase, "--warehouse --marts --users"),
    "backfill": (backfill, "--warehouse --marts --run-time --first-day --last-day"),
    "refresh": (refresh, "--warehouse --marts --run-time"),
    "measures": (measures, "--marts"),
    "run": (run_chain, f"{_LOAD_ARGUMENTS} --marts"),
    "compact-marts": (compact_marts, "--marts"),
    "compact-warehouse": (compact_warehouse, "--warehouse --file-bytes"),
    "superseded": (list_superseded, "--warehouse --marts --grace-writes"),
    "check": (check, "--warehouse"),
    "correct-sales": (correct_sales, "--warehouse --run-time"),
    "collapse-versions": (collapse_versions, "--warehouse --run-time"),
    "publish": (publish, "--marts --target-url"),
    "deliver": (deliver, "--source-url --target-url --run-time"),
    "refresh-database": (refresh_database, "--source-url --target-url --run-time"),
    "stream-top-products": (
        stream_top_products,
        "--source --warehouse --target --once",
    ),
    "stream": (stream, "job --source --target --once"),
    "query": (query, "name --source --output"),
    "sql": (sql, "statement --warehouse --marts --output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``queries``, which needs no Spark session."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, (command, arguments) in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments.split():
            subcommand.add_argument(argument, **ARGUMENTS[argument])
    subcommands.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result, or write it to ``--output``."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in discover_queries().items():
            print(f"{name:32}{query_fn.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if "run_time" in args:
        args.run_time = as_utc(args.run_time or datetime.now(UTC))
    command, _ = COMMANDS[args.command]
    report_df = command(
        SparkSession.getActiveSession() or build_session(f"tillhouse {args.command}"),
        args,
    )
    if getattr(args, "output", None):
        report_df.write.parquet(args.output)
    elif report_df is not None:
        report_df.show(MAX_DISPLAY_ROWS, truncate=60)
