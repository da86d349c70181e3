"""Parquet tables with atomic, idempotent writes.

Parquet has no transactions, and a job must not overwrite its own input. Each write therefore goes to a new
folder, named after its run, and is committed once Spark has written the ``_SUCCESS`` marker there.
An append adds files to partitions, and an upsert rewrites the affected partitions (copy-on-write). As a result:

* reads scan the table's live folders, with no merge step;
* writes are atomic, and readers keep the snapshot that they started with;
* a run writes to a table at most once, so restarted jobs and replayed batches create no duplicates.

A table supports a single writer at a time, plus an optional concurrent compaction.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import dropwhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    concat_ws,
    count,
    lit,
    regexp_extract,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillhouse.filesystem import (
    finished_folders,
    resolve_hadoop_path,
    list_subdirectories,
)
from tillhouse.functions.dates import time_bucket
from tillhouse.operators.frames import conform_to_schema, empty_frame, union_all
from tillhouse.schemas import LONG, STRING, schema, drop_fields
from tillhouse.scratch import COMPRESSION, SORTED_SPLIT_BYTES, materialize
from tillhouse.session import smaller_splits
from tillhouse.sources.buckets import (
    KEY_HASH,
    default_buckets,
    read_buckets,
    write_buckets,
)

# The sequence number of the write that inserted or last updated a row.
CHANGED_IN = "changed_in"
RUN_NAME = re.compile(r"[A-Za-z0-9_-]+")
TARGET_FILE_BYTES = 256 << 20
# The maximum number of buckets that a single task writes to. More would produce too many small files.
MAX_BUCKETS_PER_TASK = 32

_listing_cache: ContextVar[dict | None] = ContextVar("table_listings", default=None)
_created_folders: set[str] = set()


@dataclass(frozen=True)
class Partitioning:
    """A partition column and its expression. If a ``mutable`` partition is set, the others are append-only."""

    column: str
    value: Callable[[], Column]
    mutable: str | None = None


def partition_by_days(timestamp_col: str, days: int) -> Partitioning:
    """Partition into periods of ``days`` days. Shorter periods are cheaper to rewrite, but late data creates more files."""
    return Partitioning(
        "period", lambda: zeroifnull(time_bucket(timestamp_col, timedelta(days=days)))
    )


PARTITION_BY_ARRIVAL = partition_by_days("arrived_at", 8)
# A single write both appends the closed versions and replaces the current ones.
PARTITION_BY_IS_CURRENT = Partitioning(
    "is_current", lambda: col("is_current"), mutable="true"
)


@dataclass(frozen=True)
class TableLayout:
    """A table's name, schema, upsert key and physical file layout.

    ``bucket_by`` lists the columns that batches use to look up existing rows.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    bucket_by: tuple[str, ...] = ()


def keyed_layout(
    name: str,
    table_schema: StructType,
    key_cols: Sequence[str],
    partitioning: Partitioning,
) -> TableLayout:
    """Build the layout of a table that is bucketed by its key for lookups."""
    return TableLayout(
        name,
        table_schema,
        tuple(key_cols),
        partitioning=partitioning,
        bucket_by=tuple(key_cols),
    )


@contextmanager
def listed_once() -> Iterator[None]:
    """Cache each table's listing within the block, refreshing it only after a write. Meant for a table's sole writer."""
    token = _listing_cache.set({})
    try:
        yield
    finally:
        _listing_cache.reset(token)


@dataclass(frozen=True)
class _Write:
    number: int
    kind: str
    run: str
    buckets: int
    attempt: str = field(default_factory=lambda: uuid4().hex[:8])

    @classmethod
    def parse(cls, folder: str) -> "_Write":
        number, kind, run, buckets, attempt = folder.removeprefix("write=").split(".")
        return cls(int(number), kind, run, int(buckets), attempt)

    @property
    def folder(self) -> str:
        return f"write={self.number:09d}.{self.kind}.{self.run}.{self.buckets}.{self.attempt}"

    @property
    def gathers(self) -> bool:
        return self.kind in ("upsert", "compact") or self.buckets > MAX_BUCKETS_PER_TASK


class _PartitionSegment(NamedTuple):
    """The data from one write in one partition. The partition name is empty for an unpartitioned table."""

    write: _Write
    partition: str

    @property
    def folder(self) -> str:
        return f"{self.write.folder}/{self.partition}".rstrip("/")


class Table:
    """A Parquet table with the given layout, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self.path = f"{root.rstrip('/')}/{layout.name}"
        self._partition_by = [layout.partitioning.column] if layout.partitioning else []
        metadata_cols = [CHANGED_IN, KEY_HASH] if layout.bucket_by else [CHANGED_IN]
        self._file_columns = schema(
            drop_fields(layout.schema, *self._partition_by),
            **dict.fromkeys(metadata_cols, LONG),
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot or, if ``before`` names a run, the snapshot preceding that run's write."""
        return self._scan(self._live(before)).drop(CHANGED_IN)

    def read_with_write_order(self) -> DataFrame:
        """Read the current snapshot with the ``changed_in`` column, which is higher for rows written later."""
        return self._scan(self._live())

    def read_matching(self, batch: DataFrame, before: str | None = None) -> DataFrame:
        """Like :meth:`read`, but return only rows whose ``bucket_by`` hash matches that of a row in the batch."""
        segments = self._live(before)
        bucket_cols = self.layout.bucket_by
        if not segments:
            return empty_frame(self.spark, self.layout.schema)
        hashes_df = batch.select(
            xxhash64(
                *(col(c).cast(self.layout.schema[c].dataType) for c in bucket_cols)
            ).alias(KEY_HASH)
        )
        folders = [segment.folder for segment in segments]
        num_buckets = segments[0].write.buckets
        matched_df = read_buckets(
            self.path, folders, self._file_columns, num_buckets, hashes_df
        )
        return self._with_partition(matched_df).select(self.layout.schema.names)

    def read_latest_folders(self, min_write_number: int | None = None) -> DataFrame:
        """Read the live folders from ``min_write_number`` onwards, by default from the last non-empty write.

        These hold the maximum of a monotonically increasing key, so finding it needs no full table scan.
        """
        segments = self._live()
        if min_write_number is None:
            min_write_number = max(
                (
                    s.write.number
                    for s in segments
                    if s.partition and s.write.kind != "compact"
                ),
                default=0,
            )
        return self._scan(
            [
                segment
                for segment in segments
                if segment.write.number >= min_write_number
            ]
        ).drop(CHANGED_IN)

    def written_by(self, *runs: str) -> DataFrame:
        """Return the rows inserted or updated by the given runs, scanning only those runs' folders."""
        segments = [
            segment
            for write, write_segments in self._writes().items()
            if write.run in runs
            for segment in write_segments
        ]
        return self._scan(segments, f"{CHANGED_IN} = bigint(left(write, 9))").drop(
            CHANGED_IN
        )

    def written_after(self, run: str | None) -> DataFrame:
        """Return the rows inserted or updated after the run's write, or all rows if the run is unknown."""
        write_number = next(
            (write.number for write in self._writes() if write.run == run), 0
        )
        later_segments = [
            segment for segment in self._live() if segment.write.number > write_number
        ]
        return self._scan(later_segments, f"{CHANGED_IN} > {write_number}").drop(
            CHANGED_IN
        )

    def has_only_grown_since(self, run: str | None) -> bool:
        """Return whether the run wrote to the table and no row has been updated or deleted since."""
        kinds = [
            write.kind
            for write in dropwhile(lambda write: write.run != run, self._writes())
        ]
        return bool(kinds) and {"append", "compact"}.issuperset(kinds[1:])

    def runs(self) -> list[str]:
        """List the runs that have written to the table, oldest first."""
        return [write.run for write in self._writes()]

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self._listing():
            folder = self._new_folder(_Write(0, "create", "create", 0))
            empty_frame(self.spark, self.layout.schema).write.parquet(folder)

    def append(self, df: DataFrame, run: str) -> None:
        """Append ``df`` to the table."""
        if write := self._next_write(run, "append"):
            self._save(self._stamped(df, write), write)

    def replace(self, df: DataFrame, run: str) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        if write := self._next_write(run, "replace"):
            self._save(self._stamped(df, write), write)

    def upsert(
        self, df: DataFrame, run: str, outdated: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, rewriting the affected partitions.

        Existing rows in ``outdated`` are also deleted. It must include any row whose new version is in another partition.
        """
        if not self.layout.key:
            raise ValueError(f"Table {self.layout.name} has no key to upsert by.")
        live_segments = self._live()
        write = self._next_write(run, "upsert")
        if not (live_segments and write):
            return self.append(df, run)
        df, affected_partitions = self._stamped(df, write), self._mutable_partitions()
        if affected_partitions is None:
            df = materialize(df, "changes")
        deletes_df = df if outdated is None else union_all([df, outdated])
        affected_partitions = affected_partitions or self._partitions_of(deletes_df)
        if not affected_partitions:
            return self.append(df, run)
        key_cols = list(self.layout.key)
        unchanged_df = self._scan(
            [s for s in live_segments if s.partition in affected_partitions]
        ).join(deletes_df[key_cols], key_cols, "left_anti")
        return self._save(unchanged_df.unionByName(df), write, affected_partitions)

    def compact(
        self,
        run: str,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Rewrite only the partitions with small files that can be merged into files of up to ``file_bytes``.

        Concurrent writes take precedence over the compaction. The data is unchanged unless ``row_filter`` is
        given, which receives all rows with their write order and returns the ones to retain.
        """
        writes = self._writes()
        live_segments = self._live()
        partition_sizes = {
            partition: size
            for partition, size, is_fragmented in self._partition_sizes(
                live_segments, file_bytes
            ).collect()
            if is_fragmented or row_filter
        }
        if partition_sizes:
            df = self._scan(
                [s for s in live_segments if s.partition in partition_sizes]
            )
            total_bytes = sum(partition_sizes.values())
            rows_per_file = max(df.count() * file_bytes // total_bytes, 1)
            df = row_filter(df) if row_filter else df
            if not (self.layout.bucket_by or self.layout.sort_by):
                df = df.repartitionByRange(
                    -(-total_bytes // file_bytes),
                    *self._partition_values(),
                    df.columns[0],
                )
            write = _Write(
                list(writes)[-1].number, "compact", run, live_segments[0].write.buckets
            )
            self._save(df, write, partition_sizes, rows_per_file)

    def live_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of each live data file, using only file listings."""
        return self._files(self._live())

    def superseded_folders(self, grace_writes: int = 0) -> list[str]:
        """List the folders that were superseded or abandoned at least ``grace_writes`` writes ago, oldest first.

        The last run's folder is retained to mark where that run ended, as is the folder of the last ``replace``.
        """
        writes = self._writes()
        eligible_writes = list(writes)[: max(len(writes) - grace_writes, 0)]
        live_segments = set(
            self._current({write: writes[write] for write in eligible_writes})
        )
        retained_writes = {s.write for s in live_segments} | {
            *[write for write in eligible_writes if write.kind != "compact"][-1:]
        }
        retained_writes |= {
            *[
                write
                for write in eligible_writes
                if write.kind == "replace" and self.layout.partitioning
            ][-1:]
        }
        folders = []
        for write in map(
            _Write.parse,
            (
                sorted(list_subdirectories(self.spark, self.path))
                if eligible_writes
                else []
            ),
        ):
            if write in retained_writes:
                folders += [
                    s.folder
                    for s in writes[write]
                    if s.partition and s not in live_segments
                ]
            elif write in eligible_writes or (
                write not in writes and _is_abandoned(write, eligible_writes[-1])
            ):
                folders.append(write.folder)
        return [f"{self.path}/{folder}" for folder in folders]

    def clear_superseded(self, grace_writes: int = 0) -> list[str]:
        """Delete the superseded folders created by this process, and return the rest for their owner to clean up."""
        unowned_folders = []
        for folder in self.superseded_folders(grace_writes):
            if _created_folders.isdisjoint([folder, folder.rpartition("/")[0]]):
                unowned_folders.append(folder)
            else:
                file_system, path = resolve_hadoop_path(self.spark, folder)
                file_system.delete(path, True)
                _created_folders.discard(folder)
        self._list_again()
        return unowned_folders

    def _listing(self) -> dict[str, list[str]]:
        listings = {} if _listing_cache.get() is None else _listing_cache.get()
        if self.path not in listings:
            listings[self.path] = finished_folders(self.spark, self.path)
        return listings[self.path]

    def _list_again(self) -> None:
        if _listing_cache.get() is not None:
            _listing_cache.get()[self.path] = finished_folders(self.spark, self.path)

    def _writes(self) -> dict[_Write, list[_PartitionSegment]]:
        """Map committed writes to their segments, in order. A compaction sorts right after the last write it merged."""
        committed = {
            _Write.parse(folder): partitions
            for folder, partitions in self._listing().items()
        }
        sorted_writes = sorted(
            (write for write in committed if write.number),
            key=lambda w: (w.number, w.kind == "compact"),
        )
        return {
            w: [
                _PartitionSegment(w, name)
                for name in (committed[w] if self.layout.partitioning else [""])
            ]
            for w in sorted_writes
        }

    def _live(self, before: str | None = None) -> list[_PartitionSegment]:
        return self._current(self._writes(), before)

    def _current(
        self, writes: dict[_Write, list[_PartitionSegment]], before: str | None = None
    ) -> list[_PartitionSegment]:
        live_by_partition: dict[str, list[_PartitionSegment]] = {}
        mutable_partitions = self._mutable_partitions()
        for write, segments in writes.items():
            if write.run == before:
                break
            if write.kind == "replace":
                live_by_partition.clear()
            for segment in segments:
                if write.kind == "compact" or (
                    write.kind == "upsert"
                    and (
                        not mutable_partitions
                        or segment.partition in mutable_partitions
                    )
                ):
                    live_by_partition.pop(segment.partition, None)
                live_by_partition.setdefault(segment.partition, []).append(segment)
        return [
            segment for segments in live_by_partition.values() for segment in segments
        ]

    def _scan(
        self, segments: Sequence[_PartitionSegment], condition: str = "true"
    ) -> DataFrame:
        output_schema = schema(self.layout.schema, **{CHANGED_IN: LONG})
        if not segments:
            return empty_frame(self.spark, output_schema)
        reader = self.spark.read.schema(schema(output_schema, write=STRING)).option(
            "basePath", self.path
        )
        return (
            reader.parquet(*(f"{self.path}/{s.folder}" for s in segments))
            .filter(condition)
            .select(output_schema.names)
        )

    def _files(self, segments: Sequence[_PartitionSegment]) -> DataFrame:
        if not segments:
            return empty_frame(self.spark, schema(path=STRING, length=LONG))
        folders = [f"{self.path}/{segment.folder}" for segment in segments]
        return self.spark.read.load(
            folders, "binaryFile", recursiveFileLookup=True
        ).select("path", "length")

    def _partition_sizes(
        self, segments: Sequence[_PartitionSegment], file_bytes: int
    ) -> DataFrame:
        """Return each partition's size in bytes, and whether any bucket with uncompacted writes has excess files."""
        partition = regexp_extract("path", r"/write=[^/]+/([^/]+)/[^/]+$", 1).alias(
            "partition"
        )
        bucket = regexp_extract("path", r"_(\d+)\.c\d+[^/]+$", 1).alias("bucket")
        is_uncompacted = ~col("path").rlike(r"/write=\d+\.compact\.")
        is_fragmented = bool_or(is_uncompacted) & (
            count("*") > ceil(F.sum("length") / file_bytes)
        )
        bucket_stats_df = (
            self._files(segments)
            .groupBy(partition, bucket)
            .agg(F.sum("length").alias("n"), is_fragmented.alias("many"))
        )
        return bucket_stats_df.groupBy("partition").agg(F.sum("n"), bool_or("many"))

    def _mutable_partitions(self) -> set[str] | None:
        partitioning = self.layout.partitioning
        return (
            {f"{partitioning.column}={partitioning.mutable}"}
            if partitioning and partitioning.mutable
            else None
        )

    def _partition_values(self) -> list[Column]:
        return [self.layout.partitioning.value()] if self.layout.partitioning else []

    def _partitions_of(self, df: DataFrame) -> set[str]:
        partition_name = concat_ws(
            "=", *map(lit, self._partition_by), *self._partition_values()
        )
        return {
            partition for (partition,) in df.select(partition_name).distinct().collect()
        }

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(zip(self._partition_by, self._partition_values())))

    def _next_write(self, run: str, kind: str) -> _Write | None:
        """Return the run's pending write, or None if already committed. Only ``replace`` can change the bucket count."""
        if not RUN_NAME.fullmatch(run):
            raise ValueError(
                f"A run name holds only letters, digits, '-' and '_', not {run!r}."
            )
        writes = list(self._writes())
        if any(write.run == run for write in writes):
            return None
        if writes and kind != "replace":
            return _Write(writes[-1].number + 1, kind, run, writes[-1].buckets)
        num_buckets = default_buckets(self.spark) if self.layout.bucket_by else 0
        return _Write(writes[-1].number + 1 if writes else 1, kind, run, num_buckets)

    def _stamped(self, df: DataFrame, write: _Write) -> DataFrame:
        return conform_to_schema(df, self.layout.schema).withColumn(
            CHANGED_IN, lit(write.number).cast("long")
        )

    def _new_folder(self, write: _Write) -> str:
        _created_folders.add(folder := f"{self.path}/{write.folder}")
        return folder

    def _save(
        self,
        df: DataFrame,
        write: _Write,
        rewritten_partitions: Collection[str] = (),
        rows_per_file: int = 0,
    ) -> None:
        folder = self._new_folder(write)
        # A rewritten partition must supersede the existing one even if it ends up empty.
        for partition in rewritten_partitions:
            file_system, path = resolve_hadoop_path(self.spark, f"{folder}/{partition}")
            file_system.mkdirs(path)
        df = self._with_partition(df)
        columns = [*self._file_columns.names, *self._partition_by]
        options = {
            "compression": COMPRESSION,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "maxRecordsPerFile": str(rows_per_file),
        }
        if self.layout.bucket_by:
            df = self._arranged(
                df.withColumn(KEY_HASH, xxhash64(*self.layout.bucket_by))[columns],
                write,
            )
            # Each task sorts its entire output, so a default-sized input split would spill to disk.
            with (
                nullcontext()
                if write.gathers
                else smaller_splits(self.spark, SORTED_SPLIT_BYTES)
            ):
                write_buckets(df, folder, write.buckets, self._partition_by, options)
        else:
            self._arranged(df[columns], write).write.options(**options).parquet(
                folder, "append", self._partition_by
            )
        self._list_again()

    def _arranged(self, df: DataFrame, write: _Write) -> DataFrame:
        """Distribute rows across write tasks: one task per bucket, or one per range of the sort key.

        Rows are repartitioned by bucket only to merge files or to avoid creating too many. Otherwise
        each task writes its own rows to their buckets, which avoids a shuffle and uses every core.
        """
        if write.buckets:
            return df.repartition(write.buckets, KEY_HASH) if write.gathers else df
        return df.orderBy(*self.layout.sort_by) if self.layout.sort_by else df


def _is_abandoned(uncommitted: _Write, last_committed: _Write) -> bool:
    """Return whether a later commit shows that the write failed. A compaction may still be running concurrently."""
    may_be_running = uncommitted.kind == "compact" and last_committed.kind not in (
        "compact",
        "replace",
    )
    return 0 < uncommitted.number <= last_committed.number and not may_be_running
