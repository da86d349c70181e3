"""Select the documents to process in a run."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import union_with_label
from tillhouse.schemas import COLLECTIONS, Collection
from tillhouse.sources.shop import Documents

LOOKBACK_MINUTES = 5


def recent(
    df: DataFrame,
    collection: Collection,
    run_time: datetime,
    lookback_minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Return the documents whose event time is within the lookback window or in the future.

    This needs no state from earlier runs, but it misses documents that arrive later than the
    lookback window allows. :func:`filter_by_arrival_time` does not drop late arrivals.
    """
    return df.filter(
        col(collection.time)
        >= timestamp_literal(run_time) - timedelta(minutes=lookback_minutes)
    )


def extract_recent(
    documents: Documents, run_time: datetime, lookback_minutes: int = LOOKBACK_MINUTES
) -> Documents:
    """Apply the :func:`recent` filter to every collection."""
    return {
        c.name: recent(documents[c.name], c, run_time, lookback_minutes)
        for c in COLLECTIONS
    }


def filter_by_arrival_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the documents that arrived in ``[start, end)``; None leaves that side unbounded."""
    if start is not None:
        df = df.filter(col("arrived_at") >= timestamp_literal(start))
    if end is not None:
        df = df.filter(col("arrived_at") < timestamp_literal(end))
    return df


def extract_arrivals(
    documents: Documents, start: datetime | None, end: datetime | None
) -> Documents:
    """Apply :func:`filter_by_arrival_time` to every collection."""
    return {
        name: filter_by_arrival_time(df, start, end) for name, df in documents.items()
    }


def document_times(documents: Documents) -> DataFrame:
    """Return one row per document with its collection, arrival time and event time (``own_time``)."""
    times_by_collection = {
        c.name: documents[c.name]
        .select("doc_seq", "arrived_at", col(c.time).alias("own_time"))
        .distinct()
        for c in COLLECTIONS
    }
    return union_with_label(times_by_collection, "collection")
