"""Surrogate key generation without a database sequence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tillhouse.scratch import COMPRESSION, materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
ROW_INDEX_BITS = 33


def get_max_key(df: DataFrame, key: str) -> Column:
    """Return the maximum key as a scalar expression, or 0 if the table is empty."""
    return coalesce(df.agg(F.max(key)).scalar(), lit(0))


def assign_surrogate_keys(df: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Assign unique surrogate keys greater than any key in ``target``, without a shuffle.

    Each row's partition ID and row index are materialized, so keys are stable across task retries. Keys
    are interleaved across partitions: with ``n`` partitions, partition ``i`` gets offsets ``i``, ``i + n``
    and so on. Keys may have gaps, but they grow with the row count, whereas the raw IDs would overflow
    64 bits within weeks of loading every five minutes.
    """
    indexed = materialize(
        df.withColumn("_id", monotonically_increasing_id()), key, COMPRESSION
    )
    partition = shiftright("_id", ROW_INDEX_BITS)
    row_index = col("_id").bitwiseAND((1 << ROW_INDEX_BITS) - 1)
    num_partitions = indexed.agg(F.max(partition) + 1).scalar()
    return indexed.withColumn(
        key, get_max_key(target, key) + row_index * num_partitions + partition + 1
    ).drop("_id")
