"""Deduplication and upserts by key. Each reduces its input map-side, which keeps hot keys cheap to shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, min_by, struct

from tillhouse.operators.joins import prepare_lookup_table

# Columns holding the arrival sequence numbers of the first and last documents merged into a row.
FIRST_SEQ = "first_seq"
LAST_SEQ = "last_seq"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark plans this as a window group limit before and after the shuffle, so each task emits one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key."""
    return first_per_key(df, keys, [desc(column) for column in version_cols])


def merge_versions(
    df: DataFrame,
    keys: Sequence[str],
    preserved_cols: Sequence[str] = (),
    tie_break_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge all versions of each key into a single row.

    Values come from the latest version, except that ``preserved_cols`` come from the earliest and
    ``max_cols`` take the maximum across versions.

    The output retains ``first_seq`` and ``last_seq``, so it can be merged incrementally with more rows.
    The result is independent of batching, row order and duplicates.
    """
    first_cols = [*preserved_cols, FIRST_SEQ]
    last_cols = [
        column for column in df.columns if column not in (*keys, *first_cols, *max_cols)
    ]
    return (
        df.groupBy(*keys)
        .agg(
            min_by(struct(*first_cols), FIRST_SEQ).alias("first"),
            max_by(struct(*last_cols), struct(LAST_SEQ, *tie_break_cols)).alias("last"),
            *(F.max(column).alias(column) for column in max_cols),
        )
        .select(*keys, "last.*", "first.*", *max_cols)
        .select(*df.columns)
    )


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``updates`` plus the ``target`` rows whose keys are not in ``updates``.

    Suited to a small target and many updates: only update keys that also exist in the target are shuffled.
    """
    if target.isEmpty():
        return updates
    matched_keys = updates.select(*keys).join(
        prepare_lookup_table(target.select(*keys)), list(keys), "left_semi"
    )
    return updates.unionByName(target.join(matched_keys, list(keys), "left_anti"))
