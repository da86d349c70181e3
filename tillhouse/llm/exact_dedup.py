"""Exact deduplication as a stateful streaming query, using only DataFrame functions.

Texts are duplicates if they are identical after removing ASCII whitespace. For every digest seen, the
RocksDB state store holds the first document's id and row locator (file and row index). There is no
watermark, so state never expires, and text is not stored, so state stays small. When a digest repeats,
both texts are fetched by locator and compared byte by byte to detect hash collisions.
"""

from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    isnull,
    length,
    lit,
    lower,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.filesystem import finished_folders, resolve_hadoop_path
from tillhouse.llm.tables import materialize_keys
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize, scratch_folder, scratch_scope
from tillhouse.session import changed_settings

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
BATCH_BYTES = 256 << 30

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Share one memory budget across an executor's state stores, regardless of partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SOURCE_SCHEMA = "doc_id long, text string"
_ARRIVAL_SCHEMA = "doc_id long, digest binary, n_chars int, file long, row long, first_id long, other_bytes binary"
_ROW_LOCATOR_COLUMNS = ["file", "row"]


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as a 32-byte binary column."""
    return unhex(sha2(content, 256))


class ExactDeduplicator:
    """Streaming deduplicator for the Parquet files at ``source``. State and results are stored in ``work_dir``.

    Files may be added at any time but must not be moved, because the state references their rows.
    The query can be stopped at any point and resumed without losing or duplicating documents.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        work_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source.rstrip("/")
        self.folder = work_dir
        self.digest = digest

    def start(self, batch_bytes: int = BATCH_BYTES, **trigger) -> StreamingQuery:
        """Start the query with micro-batches of about ``batch_bytes``. The trigger defaults to ``availableNow``."""
        reader = self.spark.readStream.schema(_SOURCE_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        doc_metadata = struct(
            current_timestamp().alias("batch_time"),
            "doc_id",
            *_row_locator(),
            coalesce(length("text"), lit(0)).alias("n_chars"),
        )
        ingested = reader.parquet(self._pattern()).select(
            self.digest(_normalized_content()).alias("digest"),
            doc_metadata.alias("doc"),
        )
        # Both branches below reuse this shuffle of narrow rows, so each text is hashed only once.
        ingested = ingested.repartition("doc")
        first_seen = ingested.groupBy("digest").agg(F.min("doc").alias("doc"))
        combined = ingested.withColumn("retained", lit(False)).union(
            first_seen.withColumn("retained", lit(True))
        )
        writer = combined.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/state"
        )
        writer = writer.foreachBatch(self._record).trigger(
            **trigger or {"availableNow": True}
        )
        # Without unloading, an availableNow query leaves its state stores open on executors long after it terminates.
        unload_settings = {
            "spark.sql.streaming.stateStore.unloadOnCommit": str(not trigger)
        }
        with changed_settings(self.spark, _STATE_SETTINGS | unload_settings):
            return writer.start()

    def catch_up(self, batch_bytes: int = BATCH_BYTES) -> "ExactDeduplicator":
        """Ingest the files added since the last run, blocking until done."""
        self.start(batch_bytes).awaitTermination()
        return self

    def arrivals(self) -> DataFrame:
        """Return all ingested rows, each with the ``first_id`` stored in state for its digest.

        ``other_bytes`` holds the row's normalized content on a hash collision and is null otherwise.
        """
        return self.spark.read.schema(_ARRIVAL_SCHEMA).parquet(
            *self._recorded().values()
        )

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the locator per ingested row.

        Each duplicate group keeps the text with the most code points, breaking ties by smallest id, nulls last.
        Null text is treated as empty. Identical rows all count toward the group size, but only one is kept.
        Other columns are ignored, and empty input produces an empty result.
        """
        sort_key = struct(
            (-col("n_chars")).alias("shortness"),
            isnull("doc_id"),
            "doc_id",
            *_ROW_LOCATOR_COLUMNS,
        )
        ingested = self.arrivals()
        group_keys = ["digest", "other_bytes"]
        groups = ingested.groupBy(*group_keys).agg(
            F.min(sort_key).alias("best"), count("*").alias("group_size")
        )
        return lookup_join(ingested, groups, group_keys).select(
            "doc_id",
            col("best.doc_id").alias("keep_id"),
            "group_size",
            expr("file = best.file AND row = best.row").alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            *_ROW_LOCATOR_COLUMNS,
        )

    def survivors(self, schema: StructType | str = _SOURCE_SCHEMA) -> DataFrame:
        """Read the source with ``schema``, excluding rows identified as duplicates."""
        source_df = self.spark.read.schema(schema).parquet(self.source)
        duplicates = materialize_keys(
            self.verdicts().filter("NOT kept").select(*_ROW_LOCATOR_COLUMNS)
        )
        metadata = source_df.metadataColumn("_metadata")
        join_condition = [
            xxhash64(metadata["file_path"]) == duplicates["file"],
            metadata["row_index"] == duplicates["row"],
        ]
        return source_df.join(duplicates, join_condition, "left_anti")

    def _recorded(self) -> dict[int, str]:
        """Return the output directory of each fully written micro-batch, keyed by batch id."""
        parent = f"{self.folder}/arrivals"
        return {
            int(name.partition("-")[0]): f"{parent}/{name}"
            for name in finished_folders(self.spark, parent)
        }

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Check a micro-batch for hash collisions and write its rows. A replayed batch only updates the state."""
        with scratch_scope(self.spark) as scratch_dir:
            batch_df.write.parquet(f"{scratch_dir}/batch")
            if batch_id in self._recorded():
                return
            # Read with the caller's session, because AQE is disabled in a stateful streaming query's session.
            staged = self.spark.read.schema(batch_df.schema).parquet(
                f"{scratch_dir}/batch"
            )
            first_seen = staged.filter("retained").select(
                "digest", col("doc").alias("first")
            )
            ingested = materialize(
                lookup_join(
                    staged.filter("NOT retained").select("digest", "doc.*"),
                    first_seen,
                    ["digest"],
                )
            )
            collisions = self._collisions(
                ingested.filter("file != first.file OR row != first.row")
            )
            verified = ingested.join(
                collisions, _ROW_LOCATOR_COLUMNS, "left"
            ).withColumn("first_id", col("first.doc_id"))
            verified.drop("first", "batch_time").write.parquet(
                f"{self.folder}/arrivals/{batch_id:010d}-{uuid4().hex}"
            )

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return the locator and content of each candidate that differs from the first document with its digest."""
        locators = materialize_keys(
            candidates.select(*_ROW_LOCATOR_COLUMNS).union(
                candidates.select("first.file", "first.row").distinct()
            )
        )
        # Collecting one hash per file scales like a file listing. Filtering on the path lets Spark skip other files.
        file_hashes = [
            row["file"] for row in locators.select("file").distinct().collect()
        ]
        source_df = (
            self.spark.read.schema(_SOURCE_SCHEMA)
            .parquet(self.source)
            .select(*_row_locator(), "text")
        )
        matched = source_df.filter(col("file").isin(file_hashes)).join(
            locators, _ROW_LOCATOR_COLUMNS, "left_semi"
        )
        contents = materialize(
            matched.select(
                *_ROW_LOCATOR_COLUMNS, _normalized_content().alias("other_bytes")
            ),
            "contents",
        )
        if contents.count() != locators.count():
            raise FileNotFoundError(
                f"Files that were taken in from {self.source} have been moved or changed."
            )

        first_contents = contents.toDF("first_file", "first_row", "first_bytes")
        pairs = candidates.selectExpr(
            *_ROW_LOCATOR_COLUMNS, "first.file AS first_file", "first.row AS first_row"
        )
        pairs = lookup_join(
            pairs.join(contents, _ROW_LOCATOR_COLUMNS),
            first_contents,
            ["first_file", "first_row"],
        )
        return materialize(
            pairs.filter("other_bytes != first_bytes").select(*contents.columns),
            "collisions",
        )

    def _pattern(self) -> str:
        """Return the source path, as an exact-match glob for a single file, since file streams need a directory or glob."""
        file_system, path = resolve_hadoop_path(self.spark, self.source)
        parent, slash, name = self.source.rpartition("/")
        return f"{parent}{slash}{{{name}}}" if file_system.isFile(path) else self.source


def find_exact_duplicates_in_files(spark: SparkSession, source: str) -> DataFrame:
    """Return :meth:`ExactDeduplicator.verdicts` for ``source`` without row locators, keeping state in scratch space."""
    return (
        ExactDeduplicator(spark, source, scratch_folder(spark, "exact"))
        .catch_up()
        .verdicts()
        .drop(*_ROW_LOCATOR_COLUMNS)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping all columns. Input other than a plain Parquet directory scan is staged first."""
    work_dir = scratch_folder(docs.sparkSession, "exact")
    source = _get_parquet_source_dir(docs)
    if source is None:
        docs.write.parquet(source := f"{work_dir}/source")
    return (
        ExactDeduplicator(docs.sparkSession, source, work_dir)
        .catch_up()
        .survivors(docs.schema)
    )


def _get_parquet_source_dir(docs: DataFrame) -> str | None:
    """Return the source directory if ``docs`` is a plain Parquet scan, otherwise None."""
    path_variants = [
        variant
        for file in docs.inputFiles()[:1]
        for variant in (file, file.removeprefix("file://"))
    ]
    candidate_dirs = (
        unquote(file).rpartition("/")[0]
        for file in path_variants
        if file.rpartition("/")[2].startswith("part-")
    )
    reader = docs.sparkSession.read.schema(docs.schema)
    return next(
        (
            directory
            for directory in candidate_dirs
            if docs.sameSemantics(reader.parquet(directory))
        ),
        None,
    )


def _normalized_content() -> Column:
    """Return the text as bytes without ASCII whitespace. Six literal replacements are much faster than one regex."""
    text = coalesce("text", lit(""))
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text).cast(
        "binary"
    )


def _row_locator() -> list[Column]:
    return [
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]
