"""Landing folders for file-based streams, and helpers to replay stored tables through them."""

from collections.abc import Iterable, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx

from tillhouse.schemas import COLLECTIONS, RAW_DOCUMENT_SCHEMA, STAR_SCHEMAS
from tillhouse.scratch import COMPRESSION
from tillhouse.session import run_concurrently
from tillhouse.streaming.job import StreamJob, Streams

# Supported input streams: the four collections, raw JSON documents, and sales facts.
STREAM_SCHEMAS = {
    **{collection.name: collection.schema for collection in COLLECTIONS},
    "documents": RAW_DOCUMENT_SCHEMA,
    "sales": STAR_SCHEMAS["fact_sales"],
}


class Inbox:
    """A landing folder with one subfolder of Parquet files per stream, such as ``events``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def streams(self, names: Iterable[str]) -> Streams:
        """Read the named streams with their declared schemas. Each micro-batch consumes all new files."""
        reader = self.spark.readStream
        return {
            name: reader.schema(STREAM_SCHEMAS[name]).parquet(f"{self.folder}/{name}")
            for name in names
        }

    def deliver(self, dfs_by_stream: Mapping[str, DataFrame]) -> None:
        """Append each DataFrame to its stream's folder."""
        writes = [
            partial(
                df.write.parquet,
                f"{self.folder}/{name}",
                "append",
                compression=COMPRESSION,
            )
            for name, df in dfs_by_stream.items()
        ]
        run_concurrently(self.spark, writes)

    def feed(self, job: StreamJob, dfs_by_stream: Mapping[str, DataFrame]) -> None:
        """Append the DataFrames to their streams, then run the job until it has processed all available data."""
        self.deliver(dfs_by_stream)
        job.run(self.streams(job.inputs))


def split_by_range(
    df: DataFrame, order_col: Column, num_splits: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of roughly equal size by ``order_col``, which must be a non-null integer."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    bounds = (
        df.agg(percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    ) or []
    bound_conditions = [lit(True), *(order_col > bound for bound in bounds), lit(False)]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise(bound_conditions)
    ]


def replay(
    job: StreamJob,
    inbox: Inbox,
    tables: Mapping[str, DataFrame],
    order_col: Column,
    num_batches: int,
) -> None:
    """Backfill a job from stored tables. The job stops after each batch and resumes from its checkpoint."""
    splits_by_stream = {
        name: split_by_range(df, order_col, num_batches) for name, df in tables.items()
    }
    for i in range(num_batches):
        inbox.feed(
            job,
            {
                name: splits[i]
                for name, splits in splits_by_stream.items()
                if i < len(splits)
            },
        )
