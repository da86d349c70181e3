"""Shared logic for streaming jobs: query startup, batch naming and table compaction.

Most jobs here must retain keys indefinitely, since documents may arrive weeks late. That state is kept in
tables rather than in Spark's state store, where it would grow unbounded on the executors. Each micro-batch
reads a table's pre-batch snapshot and writes to it once, using the batch name as the run name. Retries are
therefore idempotent: when Spark replays a batch after a failure, only the missing writes are applied.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import collect_first_timestamp, timestamp_literal
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import prepare_lookup_table
from tillhouse.operators.repeats import deduplicate
from tillhouse.plans.compaction import compact_tables
from tillhouse.schemas import TIMESTAMP, schema
from tillhouse.scratch import COMPRESSION, materialize, scratch_scope
from tillhouse.sources.tables import TableLayout, Table, listed_once

Streams = Mapping[str, DataFrame]
Trigger = Mapping[str, object]

EVERY_FIVE_MINUTES: Trigger = {"processingTime": "5 minutes"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

BATCHES_PER_COMPACTION = 96
# A job retains its superseded folders for this many batches so that in-flight reads can finish.
GRACE_BATCHES = 24


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under ``target``. Checkpoints are stored there too."""

    # The names of the job's input streams.
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        self.tables: list[Table] = []
        self._run_times = self._table(
            TableLayout("batch_time", schema(run_time=TIMESTAMP))
        )
        # Backfills set this to override the run time of their batches.
        self.fixed_time: datetime | None = None

    @abstractmethod
    def transform(self, streams: Streams) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch: DataFrame, run: str) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    def start(
        self, streams: Streams, trigger: Trigger = EVERY_FIVE_MINUTES
    ) -> list[StreamingQuery]:
        """Start the job, or resume it from its checkpoint."""
        return [
            self._start(
                "main",
                self.transform(streams),
                self.output_mode,
                self.store,
                self.tables,
                trigger,
            )
        ]

    def run(self, streams: Streams, trigger: Trigger = AVAILABLE_NOW) -> None:
        """Run the job, blocking until all of its queries terminate or one fails."""
        queries = self.start(streams, trigger)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def _run_time(self, run: str) -> datetime:
        """Return the batch's run time. It is persisted before any other write, so a later replay uses the same value."""
        if run in self._run_times.runs():
            return collect_first_timestamp(self._run_times.written_by(run), "run_time")
        run_time = self.fixed_time or datetime.now(UTC)
        self._run_times.replace(
            self.spark.range(1, numPartitions=1).select(
                timestamp_literal(run_time).alias("run_time")
            ),
            run,
        )
        return run_time

    def _table(self, layout: TableLayout) -> Table:
        self.tables.append(Table(self.spark, self.target, layout))
        return self.tables[-1]

    def _start(
        self,
        name: str,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, str], None],
        tables: Sequence[Table],
        trigger: Trigger,
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The query ID is tied to the checkpoint, so starting from a new checkpoint never reuses a batch name.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(self.spark), listed_once():
                write_batch(batch, f"batch-{query_id[:8]}-{batch_id}")
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                compact_tables(tables)
                for table in tables:
                    table.clear_superseded(GRACE_BATCHES)

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.target}/progress/{type(self).__name__}-{name}"
        ).start()


def combine(streams: Streams) -> DataFrame:
    """Union several streams into one, so that they share micro-batches and a single checkpoint."""
    return union_with_label(
        {name: df.select(struct("*").alias(name)) for name, df in streams.items()},
        "stream",
    )


def split_by_stream(batch: DataFrame) -> dict[str, DataFrame]:
    """Split a batch of a combined stream into one DataFrame per stream, reading the sources only once."""
    materialized_df = materialize(batch, "batch", COMPRESSION)
    return {
        name: materialized_df.filter(col("stream") == name).select(f"{name}.*")
        for name in batch.columns[1:]
    }


def deduplicate_batch(
    table: Table, batch: DataFrame, run: str, order: Sequence[str] = ("doc_seq",)
) -> DataFrame:
    """Return the batch's first row per key, excluding keys that were already in the table before the run."""
    key_cols = list(table.layout.key)
    existing_keys_df = prepare_lookup_table(
        table.read_matching(batch, before=run).select(key_cols)
    )
    return deduplicate(batch, key_cols, order).join(
        existing_keys_df, key_cols, "left_anti"
    )


def append_first_copies(
    table: Table, batch: DataFrame, run: str, order: Sequence[str] = ("doc_seq",)
) -> DataFrame:
    """Append the result of :func:`deduplicate_batch` to the table, and return the rows as written."""
    table.append(deduplicate_batch(table, batch, run, order), run)
    return table.written_by(run)
