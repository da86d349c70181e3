"""Read and write documents as JSON Lines, with one ``NAME`` or ``collection=NAME`` directory per collection.

Each line has one of three formats:

* An envelope with ``doc_seq``, ``arrived_at`` and the document's text as ``body``. It preserves the exact
  arrival order and stores the body unchanged, even if it is missing or spans several lines.
* A document dumped from a document store in relaxed Extended JSON. Arrival metadata is derived from its
  object ID, which starts with the insertion time in epoch seconds and ends with the writer's counter.
* A document without an object ID. These are ordered by file name, then by line number.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    count,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    regexp_substr,
    shiftleft,
    substring,
    timestamp_seconds,
    when,
)

from tillhouse.filesystem import resolve_hadoop_path
from tillhouse.operators.frames import empty_frame, union_all
from tillhouse.schemas import (
    ARRIVAL_SCHEMA,
    COLLECTIONS,
    RAW_DOCUMENT_SCHEMA,
    SOURCE_FILE,
    STRING,
    schema,
)
from tillhouse.scratch import materialize

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}

OBJECT_ID_PATTERN = r"\b[0-9a-f]{24}\b"
# Extended JSON wraps timestamps and some numbers in a single-field object with one of these keys.
WRAPPED_VALUE_PATTERN = r'\{\s*"\$(?:date|numberInt|numberLong|numberDouble|numberDecimal)"\s*:\s*("[^"\\]*")\s*\}'


def export_documents(raw_documents: DataFrame, export_dir: str) -> None:
    """Write the raw documents of the four collections as JSON envelopes. ``export_dir`` must not already exist."""
    known_documents = raw_documents.filter(
        col("collection").isin(*(collection.name for collection in COLLECTIONS))
    )
    known_documents.select(*RAW_DOCUMENT_SCHEMA.names).write.options(
        **JSON_OPTIONS
    ).partitionBy("collection").json(export_dir)


def list_collection_folders(spark: SparkSession, export_dir: str) -> dict[str, str]:
    """Map each collection subdirectory to its collection name. Other subdirectories are ignored."""

    def exists(location: str) -> bool:
        file_system, path = resolve_hadoop_path(spark, location)
        return file_system.exists(path)

    if not exists(export_dir):
        raise FileNotFoundError(f"There is no export at {export_dir}.")
    candidate_dirs = {
        f"{export_dir}/{prefix}{c.name}": c.name
        for c in COLLECTIONS
        for prefix in ("", "collection=")
    }
    return {subdir: name for subdir, name in candidate_dirs.items() if exists(subdir)}


def read_exported_documents(
    spark: SparkSession, export_dir: str, file_filter: Column | None = None
) -> DataFrame:
    """Read the raw documents in ``export_dir`` with their ``source_file``, optionally restricted by ``file_filter``."""
    collection_dfs = [
        spark.read.text(subdir, recursiveFileLookup=True)
        .filter(lit(True) if file_filter is None else file_filter)
        .select("value", lit(name).alias("collection"), "_metadata.*")
        for subdir, name in list_collection_folders(spark, export_dir).items()
    ]
    if not collection_dfs:
        return empty_frame(spark, schema(RAW_DOCUMENT_SCHEMA, source_file=STRING))
    top_level_fields = from_json(
        "value", schema(ARRIVAL_SCHEMA, body=STRING, _id=STRING), JSON_OPTIONS
    )
    parsed_df = _with_line_numbers(union_all(collection_dfs)).select(
        "*", inline(array(top_level_fields))
    )

    epoch_seconds = _object_id_part(1, 8)
    counter = _object_id_part(19, 6)
    source_seq = coalesce("doc_seq", shiftleft(epoch_seconds, 24) + counter)
    unwrapped_body = regexp_replace("value", WRAPPED_VALUE_PATTERN, "$1")
    return parsed_df.select(
        coalesce(source_seq, "line").alias("doc_seq"),
        coalesce(
            "arrived_at", timestamp_seconds(epoch_seconds), "file_modification_time"
        ).alias("arrived_at"),
        "collection",
        when(col("doc_seq").isNotNull(), col("body"))
        .otherwise(unwrapped_body)
        .alias("body"),
        when(source_seq.isNull(), col("file_name")).otherwise("").alias(SOURCE_FILE),
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line`` number. A task reads each file block sequentially, so only the blocks need ordering."""
    block_keys = ["file_path", "file_block_start"]
    lines = materialize(
        lines.withColumn("line", monotonically_increasing_id()), "lines"
    )
    block_stats = lines.groupBy(*block_keys).agg(
        F.max("line").alias("last"), count("*").alias("lines")
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = materialize(
        block_stats.select(*block_keys, (running_count - col("last")).alias("shift")),
        "blocks",
    )
    return lines.join(offsets, block_keys).withColumn(
        "line", col("line") + col("shift")
    )


def _object_id_part(start: int, length: int) -> Column:
    object_id = regexp_substr("_id", lit(OBJECT_ID_PATTERN))
    return conv(substring(object_id, start, length), 16, 10).cast("long")
