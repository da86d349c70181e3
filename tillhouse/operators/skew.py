"""Data skew detection: find hot keys that have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

# Session config key and default for the row count a key must exceed to be considered hot.
MIN_HOT_KEY_ROWS_SETTING = "spark.tillhouse.minBusyKeyRows"
MIN_HOT_KEY_ROWS = 20_000


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a filter for keys that would fill more than half a shuffle partition, or None if there are none.

    There are at most twice as many hot keys as partitions, which bounds the collect to the driver. Keys
    are matched by hash; a key that collides with a hot key is also treated as hot, which is harmless.
    """
    conf = df.sparkSession.conf
    row_count = df.count()
    min_rows = int(conf.get(MIN_HOT_KEY_ROWS_SETTING, str(MIN_HOT_KEY_ROWS)))
    if row_count <= min_rows:
        return None
    rows_per_partition = row_count / int(conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys)
    hot_keys_df = (
        df.groupBy(key_hash.alias("hash"))
        .count()
        .filter(col("count") > max(rows_per_partition / 2, min_rows))
    )
    hot_key_hashes = [row["hash"] for row in hot_keys_df.collect()]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None
