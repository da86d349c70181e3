"""Merging of overlapping or nearby time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tillhouse.functions.dates import to_micros, micros_between, time_bucket


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (``started_at`` to ``ended_at``) that are at most ``gap`` apart.

    ``sum_cols`` are summed per merged interval. Intervals starting in the same ``gap``-sized time bucket
    always merge, so they are pre-aggregated. The window then sees at most one row per bucket, which
    bounds its partition size by the time span rather than by the key's row count.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(column).alias(column) for column in sum_cols),
    ]
    window = Window.partitionBy(*keys).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, time_bucket("started_at", gap).alias("_slot"))
        .agg(*agg_exprs)
        .withColumn(
            "_opens", micros_between(previous_max_end, "started_at") > to_micros(gap)
        )
        .withColumn("_number", count_if("_opens").over(window))
        .groupBy(*keys, "_number")
        .agg(*agg_exprs)
        .drop("_number")
    )
