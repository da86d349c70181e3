"""Joins that handle skewed keys."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import to_micros, micros_between
from tillhouse.operators.frames import union_all
from tillhouse.operators.windows import (
    NextValue,
    PreviousValue,
    slice_hot_keys,
    apply_sliced_window,
)
from tillhouse.schemas import STRING
from tillhouse.scratch import materialize

# Maximum estimated in-memory size of a broadcast table, and the per-row overhead used in that estimate.
MAX_BROADCAST_BYTES = 128 << 20
BROADCAST_ROW_BYTES = 40


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and ``df`` is small enough to broadcast.

    Expects a materialized DataFrame with numeric, date/time and string columns.
    """
    return (
        _is_broadcast_enabled(df.sparkSession)
        and _estimate_size_bytes(df) <= MAX_BROADCAST_BYTES
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for joining to a large, wide DataFrame, and broadcast it if it fits.

    By default, Spark shuffles the large side once the lookup's size estimate exceeds a few megabytes, even
    if that side is a thousand times larger or the lookup is actually empty. If the lookup only fits per shuffle
    partition, a shuffle hash join is hinted: the large side is still shuffled, but not sorted and spilled.
    """
    spark = df.sparkSession
    lookup_df = materialize(df, "keys")
    if not _is_broadcast_enabled(spark):
        return lookup_df
    size_bytes = _estimate_size_bytes(lookup_df)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if size_bytes <= MAX_BROADCAST_BYTES:
        return broadcast(lookup_df)
    return (
        lookup_df.hint("shuffle_hash")
        if size_bytes <= num_partitions * MAX_BROADCAST_BYTES
        else lookup_df
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key. Join keys must not be null.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly
    from a shuffle and nothing downstream relies on the partitioning. An aggregation on the same key, before
    or after the join, would prevent that. Null-safe equality partitions by a different expression, which
    keeps skew splitting available. Spark still broadcasts the lookup table if it finds it small enough.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    direction: Literal["backward", "forward"] = "backward",
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each left row to the right row with the same key that is nearest in time; unmatched rows get nulls.

    A backward join matches the latest right row at or before the left row's time, breaking ties by the highest
    values in column order. A forward join matches the earliest at or after it, breaking ties by the lowest.
    Keys and times must not be null, and ``tolerance`` requires timestamp columns.

    To avoid a range join, both sides are unioned into one timeline and matches are filled in with a
    window function. Hot keys are sliced so that their timelines are spread across tasks.
    """
    is_backward = direction == "backward"
    left_cols = [column for column in left.columns if column not in keys]
    right_cols = [column for column in right.columns if column not in keys]
    timeline = union_all(
        [
            left.select(
                *keys, col(left_time_col).alias("_at"), struct(*left_cols).alias("_row")
            ),
            right.select(
                *keys,
                col(right_time_col).alias("_at"),
                struct(*right_cols).alias("_candidate"),
            ),
        ]
    )
    # To match equal times, right rows sort before left rows if backward and after if forward. Nulls sort first.
    order_by = (
        ["_at", "_row", "_candidate"] if is_backward else ["_at", "_candidate", "_row"]
    )
    nearest = (PreviousValue if is_backward else NextValue)(col("_candidate"))
    matched = apply_sliced_window(
        slice_hot_keys(timeline, keys, order_by), keys, order_by, _match=nearest
    )

    match = col("_match")
    if tolerance is not None:
        match = when(
            F.abs(micros_between(match[right_time_col], "_at")) <= to_micros(tolerance),
            match,
        )
    columns = [
        column if column in keys else col("_row")[column].alias(column)
        for column in left.columns
    ]
    return matched.filter(col("_row").isNotNull()).select(
        *columns, *(match[name].alias(name) for name in right_cols)
    )


def _is_broadcast_enabled(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def _estimate_size_bytes(df: DataFrame) -> int:
    # Count strings twice because the join key is stored in addition to its row.
    string_bytes = [
        2 * zeroifnull(octet_length(field.name))
        for field in df.schema
        if field.dataType == STRING
    ]
    row_bytes = sum(string_bytes, lit(BROADCAST_ROW_BYTES + 8 * len(df.columns)))
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
