"""Exact item co-occurrence for baskets of any size.

The operators take basket lines: distinct (``basket``, ``item``) rows with the basket's ``size``. A full
self-join is quadratic in basket size, so a single bulk order can make it too expensive. Instead, pairs
are generated in blocks of bounded size, and each item's largest baskets are excluded from pair generation
and only probed for pairs found elsewhere. No basket is truncated or dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

BLOCK_SIZE = 256
# Checkpoint scores at this interval to limit recomputation after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 3


def with_basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Add ``size`` to distinct (``basket``, ``item``) rows. Single-item baskets have no pairs and are dropped."""
    sizes = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return materialize(lookup_join(basket_items, sizes, ["basket"]), "lines")


def find_frequent_itemsets(
    lines: DataFrame, min_support: int, max_size: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` items that occur in at least ``min_support`` baskets.

    Returns the sorted ``items`` and their support count, ``baskets``. Itemsets grow by one item per pass:
    two frequent itemsets in the same basket that differ only in their last item form an occurrence of their union.
    """
    # A frequent itemset occurs in more baskets than this, so at least one of them goes through pair generation.
    max_excluded = min_support - 1 if _has_large_baskets(lines, block_size) else 0
    # Each line represents the itemset formed by its prefix (initially empty) and its item.
    lines = lines.withColumn("prefix", F.slice(array("item"), 1, 0))
    itemset_dfs = []
    for size in range(2, max_size + 1):
        candidates = _find_pair_occurrences(lines, max_excluded, block_size).select(
            array_append("prefix", col("item")).alias("prefix"),
            col("partner").alias("item"),
            "basket",
            "size",
        )
        support_counts = candidates.groupBy("prefix", "item").agg(
            count("*").alias("baskets")
        )
        frequent = support_counts.filter(col("baskets") >= min_support)
        if size < max_size:
            frequent = materialize(frequent, "sets")
            lines = materialize(
                lookup_join(candidates, frequent, ["prefix", "item"], "left_semi"),
                "lines",
            )
        itemset_dfs.append(
            frequent.select(
                array_append("prefix", col("item")).alias("items"), "baskets"
            )
        )
    return union_all(itemset_dfs)


def count_neighbours(lines: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Count the distinct other items that share a basket with each ``item``.

    The item's largest basket is counted from its size; only neighbours outside it are enumerated.
    """
    anchors, largest = _split_largest_baskets(
        lines, ["item"], int(_has_large_baskets(lines, block_size)), block_size
    )
    pairs = _generate_pairs(anchors, lines, [], block_size).filter(
        col("item") != col("partner")
    )
    pairs = lookup_join(
        pairs.select("item", "partner").distinct(), largest, ["item"], "left"
    )
    large_lines = lines.filter(col("size") > block_size).select(
        "basket", col("item").alias("partner")
    )
    outside_largest = pairs.join(large_lines, ["basket", "partner"], "left_anti")
    partial_counts = [
        outside_largest.withColumn("share", lit(1)),
        largest.withColumn("share", col("size") - 1),
    ]
    return (
        union_all(partial_counts)
        .groupBy("item")
        .agg(F.sum("share").alias("neighbours"))
    )


def page_rank(lines: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item``, with edges weighted by the number of shared baskets.

    Item-to-item edges are never materialized. Each item contributes its score divided by its weighted degree
    to each of its baskets, and receives each basket's total. A virtual basket per item subtracts the item's
    own contribution. Each iteration is therefore linear in the number of lines.
    """
    weights = lines.groupBy("item").agg(
        F.sum(col("size") - 1).alias("weight"), count("*").alias("baskets")
    )
    weights = materialize(weights, "weights")
    basket_links = lookup_join(lines, weights, ["item"]).withColumns(
        {"own": lit(False), "takes": lit(1)}
    )
    self_links = weights.withColumns(
        {"basket": col("item"), "own": lit(True), "takes": -col("baskets")}
    )
    links = materialize(
        union_all([basket_links, self_links]).select(
            "item", "basket", "own", "weight", "takes"
        ),
        "links",
    )

    uniform_score = 1 / max(weights.count(), 1)
    scores = weights.select("item", lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
        basket_totals = lookup_join(links, scores, ["item"]).groupBy("basket", "own")
        basket_totals = basket_totals.agg(
            F.sum(col("score") / col("weight")).alias("pot")
        )
        incoming_score = F.sum(col("pot") * col("takes"))
        scores = lookup_join(links, basket_totals, ["basket", "own"]).groupBy("item")
        scores = scores.agg(
            ((1 - damping) * uniform_score + damping * incoming_score).alias("score")
        )
    return scores


def _has_large_baskets(lines: DataFrame, block_size: int) -> bool:
    return not lines.filter(col("size") > block_size).isEmpty()


def _split_largest_baskets(
    lines: DataFrame, keys: Sequence[str], top_n: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (remaining, largest), where largest is each key's ``top_n`` baskets above ``block_size``."""
    if top_n == 0:
        return lines, lines.limit(0)
    is_large = col("size") > block_size
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("size"), "basket"))
    largest = (
        lines.filter(is_large)
        .withColumn("_place", rank)
        .filter(col("_place") <= top_n)
        .drop("_place")
    )
    remaining_large = lines.filter(is_large).join(
        largest, [*keys, "basket"], "left_anti"
    )
    return lines.filter(~is_large).unionByName(remaining_large), largest


def _generate_pairs(
    anchors: DataFrame, lines: DataFrame, extra_keys: Sequence[str], block_size: int
) -> DataFrame:
    """Join each anchor line to every ``partner`` with the same basket and ``extra_keys``, salted by block."""
    num_blocks = ceil(col("size") / block_size)
    replicated_anchors = anchors.withColumn(
        "_block", explode(sequence(lit(0), num_blocks - 1))
    )
    partners = lines.select(
        *extra_keys,
        "basket",
        pmod(xxhash64("item"), num_blocks).alias("_block"),
        col("item").alias("partner")
    )
    return replicated_anchors.join(partners, [*extra_keys, "basket", "_block"]).drop(
        "_block"
    )


def _find_pair_occurrences(
    lines: DataFrame, max_excluded: int, block_size: int
) -> DataFrame:
    """Return all occurrences of pairs found in at least one basket not excluded from pair generation."""
    anchors, excluded = _split_largest_baskets(
        lines, ["prefix", "item"], max_excluded, block_size
    )
    pairs = _generate_pairs(anchors, lines, ["prefix"], block_size).filter(
        col("item") < col("partner")
    )
    candidates = lookup_join(
        pairs.select("prefix", "item", "partner").distinct(),
        excluded,
        ["prefix", "item"],
    )
    large_lines = lines.filter(col("size") > block_size).withColumnRenamed(
        "item", "partner"
    )
    return pairs.unionByName(
        lookup_join(
            candidates, large_lines, ["prefix", "basket", "partner"], "left_semi"
        )
    )
