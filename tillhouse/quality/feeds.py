"""Data quality reports on the raw document feeds: volume, polling loss, schema drift and rejection outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tillhouse.documents.extraction import LOOKBACK_MINUTES, document_times
from tillhouse.functions.dates import floor_div, to_micros, utc_date
from tillhouse.functions.json_values import field_types
from tillhouse.operators.frames import union_with_label
from tillhouse.schemas import COLLECTIONS, Collection
from tillhouse.sources.shop import Documents
from tillhouse.warehouse.staging import get_staging_errors

POLL_INTERVAL = timedelta(minutes=5)


def count_documents(documents: Documents) -> DataFrame:
    """Count rows, distinct documents, distinct natural keys and null-key documents per collection."""

    def count_collection(collection: Collection) -> DataFrame:
        delivery_counts = (
            documents[collection.name]
            .groupBy("doc_seq", col(collection.key).alias("key"))
            .count()
        )
        return delivery_counts.agg(
            zeroifnull(F.sum("count")).alias("row_count"),
            count("*").alias("documents"),
            count_distinct("key").alias("distinct_keys"),
            count_if(col("key").isNull()).alias("keyless_documents"),
        )

    return union_with_label(
        {collection.name: count_collection(collection) for collection in COLLECTIONS},
        "collection",
    )


def polling_outcomes(
    documents: Documents,
    interval: timedelta = POLL_INTERVAL,
    lookback: timedelta = timedelta(minutes=LOOKBACK_MINUTES),
) -> DataFrame:
    """Count the documents that polling misses, extracts once or extracts repeatedly, per collection and arrival date.

    A document is extracted by every poll from the first one after its arrival to the last one whose
    lookback window still covers its event time, so the number of polls is computed rather than simulated.
    """
    first_poll = -floor_div(-unix_micros("arrived_at"), to_micros(interval))
    last_poll = floor_div(
        unix_micros("own_time") + to_micros(lookback), to_micros(interval)
    )
    poll_count = zeroifnull(last_poll - first_poll + 1)
    return (
        document_times(documents)
        .select(
            "collection",
            utc_date("arrived_at").alias("arrival_date"),
            poll_count.alias("polls"),
        )
        .groupBy("collection", "arrival_date")
        .agg(
            count("*").alias("documents"),
            count_if(col("polls") < 1).alias("missed"),
            count_if(col("polls") == 1).alias("taken_once"),
            count_if(col("polls") > 1).alias("taken_again"),
        )
    )


def profile_fields(raw_documents: DataFrame) -> DataFrame:
    """Profile each collection's top-level fields and JSON types, with document counts and first/last seen times.

    A body that is not a JSON object is reported with an empty field name and the type ``unreadable``. Each body
    is reduced to its field names and types before the shuffle, and only the distinct schemas are exploded.
    """
    unreadable = array(
        struct(lit("").alias("field"), lit("unreadable").alias("json_type"))
    )
    schema_stats = (
        raw_documents.withColumn(
            "shape", coalesce(field_types(col("body")), unreadable)
        )
        .select("doc_seq", "arrived_at", "collection", "shape")
        .distinct()
        .groupBy("collection", "shape")
        .agg(
            count("*").alias("documents"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    return (
        schema_stats.select("*", inline("shape"))
        .groupBy("collection", "field", "json_type")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def rejection_outcomes(documents: Documents) -> DataFrame:
    """Count the keys with at least one rejected document, per collection and outcome.

    A document is rejected if it fails validation or has an amount too large for staging. A key is
    ``repaired`` if a valid document arrived after its last rejected one, ``stale`` if valid ones only arrived
    earlier, and ``lost`` if none arrived. Stale and lost keys should be reviewed in the quarantine.
    """

    def count_outcomes(collection: Collection) -> DataFrame:
        keyed_documents = documents[collection.name].dropna(subset=collection.key)
        is_valid = col("errors") == ""
        latest_per_key = (
            keyed_documents.withColumn("errors", get_staging_errors(collection))
            .groupBy(collection.key)
            .agg(
                F.max(when(is_valid, col("doc_seq"))).alias("last_valid"),
                F.max(when(~is_valid, col("doc_seq"))).alias("last_rejected"),
            )
        )
        return latest_per_key.filter(col("last_rejected").isNotNull()).agg(
            count("*").alias("rejected_keys"),
            count_if(col("last_valid") > col("last_rejected")).alias("repaired"),
            count_if(col("last_valid") < col("last_rejected")).alias("stale"),
            count_if(col("last_valid").isNull()).alias("lost"),
        )

    return union_with_label(
        {collection.name: count_outcomes(collection) for collection in COLLECTIONS},
        "collection",
    )
