"""Named queries that replay stored tables through a streaming job and return its output."""

from itertools import pairwise
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tillhouse.clock import REPORT_DATE, start_of_day
from tillhouse.documents.extraction import extract_arrivals
from tillhouse.operators.frames import union_with_label
from tillhouse.plans.queries import SUCCESSIVE_RUN_TIMES
from tillhouse.quality.loading import with_line_totals
from tillhouse.schemas import EVENTS
from tillhouse.scratch import scratch_folder, scratch_scope
from tillhouse.sources.shop import ShopData
from tillhouse.streaming import events, loading, sales
from tillhouse.streaming.inbox import Inbox, replay
from tillhouse.streaming.job import StreamJob
from tillhouse.warehouse.staging import drop_merge_metadata

Job = TypeVar("Job", bound=StreamJob)

DEFAULT_NUM_BATCHES = 2


def stream_ingest(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Count accepted and quarantined JSON documents by collection and arrival date."""
    return _replay_job(
        loading.IngestJob(spark, _create_output_dir(spark)), data_dir, batches
    ).daily_counts()


def stream_dedup_events(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Deduplicate events across all batches, keeping the first valid record for each."""
    job = _replay_job(
        events.EventDeduplication(spark, _create_output_dir(spark)), data_dir, batches
    )
    return job.events.read().select("event_id", "doc_seq", *EVENTS.fields.names[1:])


def stream_dedup_on_time_events(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return deduplicated events that arrived within an hour of their event time."""
    job = _replay_job(
        events.OnTimeDeduplication(spark, _create_output_dir(spark)),
        data_dir,
        batches,
        unix_micros("arrived_at"),
    )
    return job.events.read().select(
        "event_id", "timestamp", "user_id", "event_type", "session_id"
    )


def stream_upsert_orders(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return staged order headers with the count and total amount of their staged lines."""
    staging = _replay_job(
        loading.StagingUpsertJob(spark, _create_output_dir(spark)), data_dir, batches
    ).staging
    return with_line_totals(
        drop_merge_metadata(staging.orders.read()), staging.order_items.read()
    )


def stream_user_history(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the SCD Type 2 user history, with one version per attribute change."""
    return (
        _replay_job(
            loading.UserHistoryJob(spark, _create_output_dir(spark)), data_dir, batches
        )
        .history.read()
        .drop("doc_seq")
    )


def stream_late_dimensions(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return each event's state (loaded or waiting for its user) and the time it became ready to load."""
    job = _replay_job(
        loading.BufferedEventLoadJob(spark, _create_output_dir(spark)),
        data_dir,
        batches,
    )
    event_states = union_with_label(
        {"loaded": job.loaded.read(), "waiting": job.waiting.read()}, "state"
    )
    return event_states.select("event_id", "user_id", "state", "ready_at", "waited")


def stream_event_windows(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Count events, purchases and active users by five-minute window and device."""
    return _replay_job(
        events.TrafficWindows(spark, _create_output_dir(spark)), data_dir, batches
    ).counts.read()


def stream_sessions(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return each user's sessions, using a 30-minute inactivity gap."""
    return _replay_job(
        events.Visits(spark, _create_output_dir(spark)), data_dir, batches
    ).visits.read()


def stream_checkout_orders(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Match each checkout to the order placed within the next 30 minutes, if any."""
    return (
        _replay_job(
            events.CheckoutOrders(spark, _create_output_dir(spark)), data_dir, batches
        )
        .matches.read()
        .drop("slot")
    )


def stream_top_products(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the top-products mart after replaying all sales facts."""
    job = sales.TopProductsJob(
        spark, _create_output_dir(spark), ShopData(spark, data_dir).star
    )
    job.fixed_time = start_of_day(REPORT_DATE)
    return (
        _replay_job(job, data_dir, batches, col("sale_sk"))
        .mart.read()
        .drop("loaded_at")
        .orderBy("rank")
    )


def _create_output_dir(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")


def _replay_job(
    job: Job, data_dir: str, batches: int, order_by: Column | None = None
) -> Job:
    shop = ShopData(job.spark, data_dir)
    source_table_names = {"documents": "raw_documents", "sales": "fact_sales"}
    tables = {
        name: getattr(shop, source_table_names.get(name, name)) for name in job.inputs
    }
    with scratch_scope(job.spark) as inbox_dir:
        replay(
            job,
            Inbox(job.spark, inbox_dir),
            tables,
            col("doc_seq") if order_by is None else order_by,
            batches,
        )
    return job
