"""Streaming load jobs: ingestion, staging, user history and the end-to-end pipeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit

from tillhouse.documents.screening import (
    ACCEPTED,
    RAW_QUARANTINE,
    UNKNOWN_COLLECTION,
    classify_documents,
)
from tillhouse.documents.validation import filter_valid_documents
from tillhouse.functions.dates import timestamp_literal, utc_date
from tillhouse.marts.store import Marts
from tillhouse.operators.frames import conform_to_schema, union_all
from tillhouse.operators.joins import prepare_lookup_table, lookup_join
from tillhouse.operators.windows import (
    NextValue,
    RunningSum,
    filter_changes,
    apply_sliced_window,
)
from tillhouse.plans.compaction import get_tables_to_compact
from tillhouse.plans.load import LoadRun
from tillhouse.plans.reporting import load_and_refresh
from tillhouse.schemas import (
    ARRIVAL_SCHEMA,
    BOOLEAN,
    COLLECTIONS,
    DATE,
    EVENTS,
    INT,
    LONG,
    ORDERS,
    STRING,
    TIMESTAMP,
    USER_ATTRIBUTES,
    USERS,
    schema,
    drop_fields,
)
from tillhouse.scratch import COMPRESSION, materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import (
    PARTITION_BY_ARRIVAL,
    PARTITION_BY_IS_CURRENT,
    TableLayout,
    partition_by_days,
    keyed_layout,
)
from tillhouse.streaming.job import (
    StreamJob,
    Streams,
    append_first_copies,
    combine,
    deduplicate_batch,
    split_by_stream,
)
from tillhouse.warehouse.dimensions import Versioning
from tillhouse.warehouse.staging import Staging, stageable
from tillhouse.warehouse.store import Warehouse

USER_HISTORY = TableLayout(
    "user_history",
    schema(
        schema(user_id=STRING, version=INT),
        USER_ATTRIBUTES,
        valid_from=DATE,
        valid_to=DATE,
        is_current=BOOLEAN,
        doc_seq=LONG,
    ),
    key=("user_id", "version"),
    partitioning=PARTITION_BY_IS_CURRENT,
)
KNOWN_USERS_LAYOUT = keyed_layout(
    "known_users",
    schema(ARRIVAL_SCHEMA, user_id=STRING),
    ["user_id"],
    partition_by_days("arrived_at", 128),
)


class IngestJob(StreamJob):
    """Route incoming JSON documents to one typed table per collection, or to the quarantine table."""

    inputs = ("documents",)

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.accepted = {
            c.name: self._table(
                TableLayout(
                    f"accepted_{c.name}", c.schema, partitioning=PARTITION_BY_ARRIVAL
                )
            )
            for c in COLLECTIONS
        }
        self.quarantine = self._table(RAW_QUARANTINE)

    def transform(self, streams: Streams) -> DataFrame:
        raw = streams["documents"]
        is_known_collection = col("collection").isin(*self.accepted)
        unknown_documents = raw.filter(
            ~is_known_collection.eqNullSafe(True)
        ).withColumn("outcome", lit(UNKNOWN_COLLECTION))
        return combine(
            {
                **{c.name: classify_documents(raw, c) for c in COLLECTIONS},
                UNKNOWN_COLLECTION: unknown_documents,
            }
        )

    def store(self, batch: DataFrame, run_id: str) -> None:
        classified = split_by_stream(batch)
        is_accepted = col("outcome") == ACCEPTED
        loaded_at = timestamp_literal(self._run_time(run_id))
        rejected = (
            union_all(classified.values())
            .filter(~is_accepted)
            .withColumn("loaded_at", loaded_at)
        )
        writes = [
            partial(table.append, classified[name].filter(is_accepted), run_id)
            for name, table in self.accepted.items()
        ]
        run_concurrently(
            self.spark, [*writes, partial(self.quarantine.append, rejected, run_id)]
        )

    def daily_counts(self) -> DataFrame:
        """Count the documents accepted and quarantined so far, by collection and arrival date."""
        accepted = [
            table.read().withColumn("collection", lit(name))
            for name, table in self.accepted.items()
        ]
        return (
            union_all([*accepted, self.quarantine.read()])
            .groupBy("collection", utc_date("arrived_at").alias("arrival_date"))
            .agg(
                count_if(col("outcome").isNull()).alias("accepted"),
                count("outcome").alias("quarantined"),
            )
        )


class StagingUpsertJob(StreamJob):
    """Upsert the given collections into their staging tables (order headers and lines by default)."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        collections: tuple[str, ...] = (ORDERS.name,),
    ):
        super().__init__(spark, target)
        self.inputs = collections
        self.staging = Staging(spark, target)
        self.tables += [*self.staging.tables, *self.staging.quarantines.values()]

    def transform(self, streams: Streams) -> DataFrame:
        return combine(streams)

    def store(self, batch: DataFrame, run_id: str) -> None:
        self.staging.load(split_by_stream(batch), self._run_time(run_id), run_id)


class UserHistoryJob(StreamJob):
    """Maintain SCD Type 2 user history with one version per attribute change, even within a single batch."""

    inputs = (USERS.name,)

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.history = self._table(USER_HISTORY)

    def transform(self, streams: Streams) -> DataFrame:
        user_records = stageable(streams[USERS.name], USERS).withColumn(
            "valid_from", utc_date("arrived_at")
        )
        return conform_to_schema(
            user_records,
            drop_fields(USER_HISTORY.schema, "version", "valid_to", "is_current"),
        )

    def store(self, batch: DataFrame, run_id: str) -> None:
        # Put each user's current version ahead of their new documents so version numbering continues from it.
        current = self.history.read(before=run_id).filter("is_current")
        current = materialize(
            current.join(batch.select("user_id").distinct(), "user_id", "left_semi")
        )
        current_doc_seqs = current.select("user_id", col("doc_seq").alias("opened_by"))
        updates = lookup_join(batch.distinct(), current_doc_seqs, ["user_id"], "left")
        updates = updates.filter(
            col("opened_by").isNull() | (col("doc_seq") > col("opened_by"))
        ).drop("opened_by")
        user_records = union_all(
            [
                current.select(*batch.columns, col("version").alias("step")),
                updates.withColumn("step", lit(1)),
            ]
        )
        versions = apply_sliced_window(
            filter_changes(
                user_records, ["user_id"], ["doc_seq"], USER_ATTRIBUTES.names
            ),
            ["user_id"],
            ["doc_seq"],
            version=RunningSum(col("step")),
            valid_to=NextValue(col("valid_from")),
        )
        self.history.upsert(
            versions.withColumn("is_current", col("valid_to").isNull()), run_id
        )


class BufferedEventLoadJob(StreamJob):
    """Handle late-arriving users by buffering each event, with no timeout, and loading it once its user exists."""

    inputs = (USERS.name, EVENTS.name)

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.users = self._table(KNOWN_USERS_LAYOUT)
        self.waiting = self._table(TableLayout("held_events", EVENTS.schema))
        self.loaded = self._table(
            keyed_layout(
                "loaded_events",
                schema(EVENTS.schema, ready_at=TIMESTAMP, waited=BOOLEAN),
                ["event_id"],
                PARTITION_BY_ARRIVAL,
            )
        )

    def transform(self, streams: Streams) -> DataFrame:
        users = stageable(streams[USERS.name], USERS).select(
            *self.users.layout.schema.names
        )
        return combine(
            {
                USERS.name: users,
                EVENTS.name: filter_valid_documents(streams[EVENTS.name], EVENTS),
            }
        )

    def store(self, batch: DataFrame, run_id: str) -> None:
        documents = split_by_stream(batch)
        append_first_copies(self.users, documents[USERS.name], run_id)
        events = documents[EVENTS.name].unionByName(self.waiting.read(before=run_id))
        users = self.users.read_matching(events).select(
            "user_id", col("arrived_at").alias("known_at")
        )
        joined_events = lookup_join(
            deduplicate_batch(self.loaded, events, run_id),
            prepare_lookup_table(users),
            ["user_id"],
            "left",
        )
        joined_events = materialize(joined_events, "tried", COMPRESSION)
        ready_events = joined_events.filter(col("known_at").isNotNull()).withColumns(
            {
                "ready_at": greatest("arrived_at", "known_at"),
                "waited": col("known_at") > col("arrived_at"),
            }
        )
        pending_events = joined_events.filter(col("known_at").isNull())
        run_concurrently(
            self.spark,
            [
                partial(self.loaded.append, ready_events, run_id),
                partial(self.waiting.replace, pending_events, run_id),
            ],
        )


class DocumentsToMartsJob(StreamJob):
    """Run the full pipeline on each batch: staging, dimensions and facts, then all five marts."""

    inputs = tuple(collection.name for collection in COLLECTIONS)

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        versioning: Versioning = Versioning.EVERY_RUN,
    ):
        super().__init__(spark, target)
        self.versioning = versioning
        self.warehouse = Warehouse(spark, f"{self.target}/warehouse")
        self.marts = Marts(spark, f"{self.target}/marts")
        pending_tables = (self.warehouse.waiting_sales, self.warehouse.waiting_events)
        self.tables += [
            *get_tables_to_compact(self.warehouse),
            *pending_tables,
            *self.marts.tables,
        ]

    def transform(self, streams: Streams) -> DataFrame:
        return combine(streams)

    def store(self, batch: DataFrame, run_id: str) -> None:
        load = LoadRun(
            split_by_stream(batch),
            self.warehouse,
            self._run_time(run_id),
            self.versioning,
            run_id,
        )
        load_and_refresh(load, self.marts)
