"""Spark bucketing for plain directories, so that a batch can look up existing rows without shuffling them.

Rows are bucketed and sorted by one column, the hash of their key. Bucket pruning only works on a single column,
and hashing spreads even a skewed order with a third of all lines across every bucket. Spark only reads bucket
metadata from its catalog, so the directories are registered as an external table while the plan is being built.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

KEY_HASH = "key_hash"
# Session setting for the bucket count of a new table. Defaults to one bucket for every two cores.
BUCKETS_SETTING = "spark.tillhouse.buckets"
# Maximum batch size, in rows, for which keys are pushed down to the scan as an IN filter.
MAX_LISTED_KEYS = 1000


def default_buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new or fully rewritten table."""
    return int(
        spark.conf.get(
            BUCKETS_SETTING, str(max(spark.sparkContext.defaultParallelism // 2, 1))
        )
    )


def write_buckets(
    df: DataFrame,
    output_dir: str,
    buckets: int,
    partition_by: Sequence[str],
    options: Mapping[str, str],
) -> None:
    """Append one sorted file per task, bucket and partition. Partition columns must come last in ``df``."""
    clauses = f"OPTIONS ({', '.join(f'{name!r} {value!r}' for name, value in options.items())})"
    if partition_by:
        clauses += f" PARTITIONED BY ({', '.join(partition_by)})"
    with _temporary_external_table(
        df.sparkSession, df.schema, output_dir, buckets, clauses
    ) as table:
        df.write.insertInto(table)


def read_buckets(
    base_dir: str,
    subdirs: Sequence[str],
    columns: StructType,
    buckets: int,
    key_hashes: DataFrame,
) -> DataFrame:
    """Read the rows matching ``key_hashes`` from the given subdirectories of ``base_dir``.

    A small batch uses an IN filter, which prunes buckets and skips non-matching pages in the sorted files.
    A large batch is repartitioned to match the stored buckets and semi-joined against them.
    """
    spark = key_hashes.sparkSession
    with _temporary_external_table(
        spark, columns, f"{base_dir}/{{{','.join(subdirs)}}}", buckets
    ) as table:
        bucketed_df = spark.table(table)
    hash_literals = [
        str(key_hash) for (key_hash,) in key_hashes.take(MAX_LISTED_KEYS + 1)
    ]
    if len(hash_literals) > MAX_LISTED_KEYS:
        return bucketed_df.join(
            key_hashes.distinct().repartition(buckets, KEY_HASH), KEY_HASH, "left_semi"
        )
    return bucketed_df.filter(
        f"{KEY_HASH} IN ({', '.join(hash_literals)})" if hash_literals else "false"
    )


@contextmanager
def _temporary_external_table(
    spark: SparkSession,
    columns: StructType,
    location: str,
    buckets: int,
    clauses: str = "",
) -> Iterator[str]:
    """Register an external table at ``location`` and yield its name. Dropping it on exit leaves the files intact."""
    table = f"tillhouse_{uuid4().hex}"
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in columns
    )
    spark.sql(
        f"""CREATE TABLE {table} ({columns_ddl}) USING parquet {clauses}
        CLUSTERED BY ({KEY_HASH}) SORTED BY ({KEY_HASH}) INTO {buckets} BUCKETS LOCATION '{escaped_location}'"""
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")
