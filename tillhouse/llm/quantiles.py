"""Mergeable quantile sketches stored as DataFrame rows: DDSketch (Masson, Rim and Lee, VLDB 2019).

A sketch counts values in logarithmic buckets, which bounds the relative error of every quantile.
Sketches are merged by summing counts. Merging is exact, so results are independent of partitioning,
a skewed key aggregates down to a few hundred rows per task, and stored sketches of historical data
can be merged with new ones.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, sign, when

RELATIVE_ERROR = 0.005
# Smaller values all fall into the lowest bucket, which represents zero.
SMALLEST_VALUE = 1e-6

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key as rows of ``bucket`` and ``n``. Values must be non-negative; nulls are ignored."""
    bucket = ceil(
        log(greatest(col(value_col) / SMALLEST_VALUE, lit(1.0))) / math.log(_GAMMA)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count ``n`` and one named quantile column per entry in ``probabilities``."""
    window = Window.partitionBy(*keys)
    ranked = sketches.withColumn(
        "rank", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    bucket_value = (
        sign("bucket")
        * F.pow(lit(_GAMMA), "bucket")
        * (2 * SMALLEST_VALUE / (_GAMMA + 1))
    )
    quantile_exprs = (
        F.min(when(col("rank") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_exprs)
