"""The warehouse load: stage documents, load dimensions, load facts, then signal completion.

Writes are idempotent: every step writes under the run ID, and a table accepts one write per run. An
interrupted load can therefore be rerun, which skips completed writes and performs the rest. A run looks up
existing rows for its batch by bucket, and rewrites only the staging time partitions that the batch touches.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    lit,
    map_concat,
    map_from_entries,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.clock import as_utc, make_run_id
from tillhouse.documents.extraction import (
    LOOKBACK_MINUTES,
    filter_by_arrival_time,
    extract_recent,
)
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import count_rows, union_with_label, union_all
from tillhouse.plans.intake import claim_files, build_processed_files_filter
from tillhouse.scratch import scratch_scope
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import Documents, ShopData
from tillhouse.sources.tables import Table, listed_once
from tillhouse.warehouse.dimensions import Versioning, get_current_versions
from tillhouse.warehouse.staging import OVERFLOW_ERROR
from tillhouse.warehouse.store import LOAD, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadRun:
    """The steps of one load. :meth:`execute` runs them in order; a scheduler may also call them individually."""

    documents: Documents
    warehouse: Warehouse
    run_time: datetime
    versioning: Versioning = Versioning.EVERY_RUN
    label: str | None = None

    @property
    def name(self) -> str:
        """The run ID, stable across retries. Derived from the label if set, otherwise from the run time."""
        return (
            f"{LOAD}-{self.label}" if self.label else make_run_id(LOAD, self.run_time)
        )

    def execute(self) -> DataFrame:
        """Run or resume the load, and return its counts as ``item`` and ``row_count``."""
        with listed_once():
            if self.name not in self.warehouse.completed_loads.runs():
                self._require_no_later_load()
                for step in (
                    self.stage,
                    self.load_dimensions,
                    self.load_facts,
                    self.signal_completion,
                ):
                    log.info("%s: %s", self.name, step.__name__)
                    with scratch_scope(self.warehouse.spark):
                        step()
            return self.warehouse.completed_loads.written_by(self.name).select(
                "item", "row_count"
            )

    def stage(self) -> None:
        """Create missing tables, merge valid documents into staging and quarantine the rest."""
        self.warehouse.create()
        self.warehouse.staging.load(self.documents, self.run_time, self.name)

    def load_dimensions(self) -> None:
        """Load the date, user and product dimensions."""
        warehouse = self.warehouse
        staging = self.warehouse.staging
        run_date = as_utc(self.run_time).date()
        version_all_users = self.versioning == Versioning.EVERY_RUN
        users = (
            staging.users.read()
            if version_all_users
            else self._newly_staged(staging.users)
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(warehouse.extend_calendar, run_date, self.name),
                partial(
                    warehouse.version_users, users, run_date, self.name, self.versioning
                ),
                partial(
                    warehouse.update_products,
                    self._newly_staged(staging.products),
                    self.name,
                ),
            ],
        )

    def load_facts(self) -> None:
        """Append the sales and events that have matching dimension rows, and write the rejection log."""
        warehouse = self.warehouse
        staging = self.warehouse.staging
        items, orders, events = map(
            self._newly_staged, (staging.order_items, staging.orders, staging.events)
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    warehouse.append_sales, items, orders, self.run_time, self.name
                ),
                partial(warehouse.append_events, events, self.run_time, self.name),
                self._log_rejections,
            ],
        )

    def signal_completion(self) -> None:
        """Record the completed run and its counts, making its writes visible to the marts.

        The counts are the valid documents submitted per collection and the rows in each star schema table.
        For ``dim_users``, only current versions are counted.
        """
        warehouse = self.warehouse
        tables = self.warehouse.star_tables
        last_run = self.warehouse.last_completed_load()
        # Tables with only appends since the last load are counted incrementally from that load's row count.
        append_only = [
            name
            for name, table in tables.items()
            if table.has_only_grown_since(last_run)
        ]
        previous_counts = warehouse.completed_loads.written_by(last_run).filter(
            col("item").isin(append_only)
        )
        dfs = {
            name: table.written_after(last_run) if name in append_only else table.read()
            for name, table in tables.items()
        }
        dfs["dim_users"] = get_current_versions(dfs["dim_users"])
        valid_counts = warehouse.rejection_log.written_by(self.name).filter(
            col("measure") == "valid"
        )
        counts = (
            count_rows(dfs, "item")
            .union(previous_counts.select("item", "row_count"))
            .union(valid_counts.select("collection", "documents"))
            .groupBy("item")
            .agg(F.sum("row_count").alias("row_count"))
            .withColumns(
                {"run": lit(self.name), "run_time": timestamp_literal(self.run_time)}
            )
        )
        warehouse.completed_loads.append(counts, self.name)

    def rejected(self, collection: str) -> DataFrame:
        """Return the ``errors`` of each document rejected by this run."""
        return (
            self.warehouse.staging.quarantines[collection]
            .written_by(self.name)
            .select("errors")
        )

    def _log_rejections(self) -> None:
        """Write the run's document counts per collection: total, valid, invalid, overflow, and per failed field.

        Deriving the counts from the few rejects avoids validating every document again.
        """
        errors = col("errors")
        rejected_df = union_with_label(
            {name: self.rejected(name) for name in self.documents}, "collection"
        )
        combined_df = union_all(
            [
                union_with_label(
                    {name: df.select() for name, df in self.documents.items()},
                    "collection",
                ),
                rejected_df,
            ]
        )
        # Every document adds 1 to the valid count, and each invalid reject subtracts 1.
        failures = transform(
            split(errors, ","),
            lambda name: struct(concat(lit("failed:"), name), lit(1)),
        )
        deltas = (
            when(errors.isNull(), expr("map('total', 1, 'valid', 1)"))
            .when(errors == OVERFLOW_ERROR, expr("map('overflow', 1)"))
            .otherwise(
                map_concat(
                    expr("map('invalid', 1, 'valid', -1)"), map_from_entries(failures)
                )
            )
        )
        counts = (
            combined_df.groupBy("collection", errors)
            .count()
            .select("*", explode(deltas).alias("measure", "amount"))
        )
        default_measures = self.warehouse.spark.range(1, numPartitions=1).select(
            explode(lit(list(self.documents))).alias("collection"),
            explode(lit(["total", "valid", "invalid", "overflow"])).alias("measure"),
        )
        document_count = zeroifnull(F.sum(col("count") * col("amount"))).alias(
            "documents"
        )
        totals = (
            union_all([counts, default_measures])
            .groupBy("collection", "measure")
            .agg(document_count)
        )
        self.warehouse.rejection_log.append(
            totals.withColumn("run_time", timestamp_literal(self.run_time)), self.name
        )

    def _require_no_later_load(self) -> None:
        # An out-of-order retry would give user versions an end date earlier than their start date.
        last_load_time = self.warehouse.last_load_time()
        if last_load_time is not None and as_utc(self.run_time) < last_load_time:
            raise ValueError(
                f"The warehouse has been loaded up to {last_load_time}, which is after {self.run_time}."
            )

    def _newly_staged(self, table: Table) -> DataFrame:
        return table.written_after(self.warehouse.last_completed_load())


def load_documents(
    documents: Documents,
    warehouse: Warehouse,
    run_time: datetime,
    versioning: Versioning = Versioning.EVERY_RUN,
) -> DataFrame:
    """Load all the given documents, e.g. for an initial load or a backfill, and return the run's counts."""
    return LoadRun(documents, warehouse, run_time, versioning).execute()


def load_recent(
    documents: Documents,
    warehouse: Warehouse,
    run_time: datetime,
    lookback_minutes: int = LOOKBACK_MINUTES,
    versioning: Versioning = Versioning.EVERY_RUN,
) -> DataFrame:
    """Run a polling load of documents whose event time is in the lookback window. Later arrivals are missed."""
    return load_documents(
        extract_recent(documents, run_time, lookback_minutes),
        warehouse,
        run_time,
        versioning,
    )


def load_arrivals(
    shop: ShopData,
    warehouse: Warehouse,
    run_time: datetime,
    versioning: Versioning = Versioning.EVERY_RUN,
) -> DataFrame:
    """Load every document that arrived before ``run_time`` and was not processed by an earlier arrival-based load."""
    return load_documents(
        claim_new_arrivals(shop, warehouse, run_time), warehouse, run_time, versioning
    )


def claim_new_arrivals(
    shop: ShopData, warehouse: Warehouse, run_time: datetime
) -> Documents:
    """Claim arrivals before ``run_time``: all from new files, and those since the watermark from processed files.

    The watermark is the time of the last arrival-based load. On its own, it would miss late-arriving files.
    """
    file_log = warehouse.taken_source_files
    watermark = warehouse.last_load_time(wrote_to=file_log)
    new_files = claim_files(
        warehouse, file_log, shop.document_paths(), make_run_id(LOAD, run_time)
    )
    documents = shop.documents()
    processed_files = build_processed_files_filter(
        warehouse, file_log, shop.document_paths()
    )
    scans = [
        (files, start)
        for files, start in ((new_files, None), (processed_files, watermark))
        if files is not None
    ]

    def filter_new_arrivals(df: DataFrame) -> DataFrame:
        arrival_dfs = [
            filter_by_arrival_time(df.filter(files), start, run_time)
            for files, start in scans
        ]
        return union_all(arrival_dfs) if arrival_dfs else df.limit(0)

    return {name: filter_new_arrivals(df) for name, df in documents.items()}
