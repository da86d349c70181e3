"""Deduplication that shuffles only the rows whose key may be duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.merge import first_per_key
from tillhouse.scratch import materialize

MAY_REPEAT = "may_repeat"


def flag_possible_duplicates(
    df: DataFrame, keys: Sequence[str], among: DataFrame | None = None
) -> DataFrame:
    """Add a ``may_repeat`` column that is false only if the row's key is unique.

    Only key hashes are shuffled. A hash collision causes a harmless false positive. If there are too
    many duplicate keys to broadcast, every row is flagged. Pass ``among`` to count the keys in a
    superset of ``df`` that is cheaper to read.
    """
    key_hash = xxhash64(*keys)
    hash_counts = (
        (df if among is None else among).groupBy(key_hash.alias("_repeated")).count()
    )
    duplicate_hashes = materialize(
        hash_counts.filter(col("count") > 1).drop("count"), "repeated"
    )
    if not fits_broadcast(duplicate_hashes):
        return df.withColumn(MAY_REPEAT, lit(True))
    joined_df = df.join(
        broadcast(duplicate_hashes), key_hash == col("_repeated"), "left"
    )
    return joined_df.withColumn(MAY_REPEAT, col("_repeated").isNotNull()).drop(
        "_repeated"
    )


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`first_per_key`, but unique rows skip the shuffle. Suited to wide rows with few duplicates."""
    flagged_df = flag_possible_duplicates(df, keys, among)
    may_repeat = col(MAY_REPEAT)
    return (
        flagged_df.filter(~may_repeat)
        .union(first_per_key(flagged_df.filter(may_repeat), keys, order))
        .drop(MAY_REPEAT)
    )
