"""Product recommendations based on association rules and popularity, excluding past purchases."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from tillhouse.analytics.products import product_pairs
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.windows import slice_by_range, row_number, apply_sliced_window
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently

# Ranks are generated in pages of this size to avoid building a large array in a single row.
PAGE_SIZE = 1024
# Approximate maximum number of candidate rows aggregated per scoring task.
OFFERS_PER_TASK = 500_000


@dataclass(frozen=True)
class RecommenderParams:
    """Recommender hyperparameters. Tune them with :func:`count_hits` on a holdout month."""

    # Minimum support (orders with both products) and confidence for a rule. Weaker rules add no signal
    # beyond popularity, and would link nearly every pair of products.
    min_orders: int = 2
    min_confidence: float = 0.02
    # Pseudo-count added to the antecedent's order count, which smooths confidence for rare products.
    prior_orders: int = 20
    # Weight of a product's share of all purchases, relative to the summed confidence of its rules.
    popularity_weight: float = 3.0


def mine_association_rules(
    history: DataFrame, settings: RecommenderParams = RecommenderParams()
) -> DataFrame:
    """Return rules from ``bought`` (antecedent) to ``product_id`` (consequent) with their ``confidence``."""
    lines = history.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    ).distinct()
    rule_structs = [
        struct(
            col(f"product_{antecedent}").alias("bought"),
            col(f"product_{consequent}").alias("product_id"),
            (
                col("orders_both")
                / (col(f"orders_{antecedent}") + settings.prior_orders)
            ).alias("confidence"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    rules = product_pairs(materialize(lines, "contents"), settings.min_orders).select(
        inline(array(*rule_structs))
    )
    return rules.filter(col("confidence") >= settings.min_confidence)


def recommend(
    history: DataFrame,
    count: int = 10,
    settings: RecommenderParams = RecommenderParams(),
) -> DataFrame:
    """Return the top ``count`` products in ``history`` per ``user_id``, excluding that user's purchases.

    ``history`` has an ``order_id`` and a ``product_id`` per purchase. A product's score is its popularity
    plus the summed confidence of the rules that link the user's purchases to it.

    Users are not scored against the full catalogue. Products with no matching rule are scored on popularity
    alone, so it is enough to consider the top sellers, with one extra for each product the user has
    purchased. This gives the same results at a cost linear in the size of the history.
    """
    purchases, rules = run_concurrently(
        history.sparkSession,
        [
            lambda: materialize(
                history.select("user_id", "product_id").distinct(), "owned"
            ),
            lambda: materialize(mine_association_rules(history, settings), "rules"),
        ],
    )
    popularity = _rank_by_popularity(purchases, settings.popularity_weight)
    rank_limits = purchases.groupBy("user_id").agg(
        (F.count("*") + count).alias("depth")
    )
    enriched_rules = lookup_join(rules, popularity, ["product_id"])
    candidate_dfs = [
        lookup_join(
            purchases.withColumnRenamed("product_id", "bought"),
            enriched_rules,
            ["bought"],
        ),
        lookup_join(_explode_ranks(rank_limits, col("depth")), popularity, ["place"]),
    ]
    candidates = (
        union_all([*candidate_dfs, purchases.withColumn("is_owned", lit(True))])
        .repartition(
            _estimate_scoring_partitions(rules, popularity, count),
            "user_id",
            "product_id",
        )
        .groupBy("user_id", "product_id")
        .agg(
            (zeroifnull(F.sum("confidence")) + F.max("popularity")).alias("score"),
            F.max("is_owned").alias("own"),
        )
        .filter(col("own").isNull())
    )
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    )
    return candidates.select("user_id", rank.alias("rank"), "product_id").filter(
        col("rank") <= count
    )


def count_hits(recs: DataFrame, holdout_purchases: DataFrame) -> int:
    """Count the users who later purchased at least one of their recommended products."""
    return (
        recs.join(holdout_purchases, ["user_id", "product_id"], "left_semi")
        .select("user_id")
        .distinct()
        .count()
    )


def _rank_by_popularity(purchases: DataFrame, weight: float) -> DataFrame:
    share = F.count("*") / max(purchases.count(), 1)
    products = purchases.groupBy("product_id").agg(
        (weight * share).alias("popularity"), F.count("*").alias("buyers")
    )
    order_by = [-col("popularity"), "product_id"]
    ranked = apply_sliced_window(
        slice_by_range(products, order_by), [], order_by, place=row_number()
    )
    return materialize(
        ranked.select("product_id", "popularity", "buyers", "place"), "popular"
    )


def _estimate_scoring_partitions(
    rules: DataFrame, popularity: DataFrame, count: int
) -> int:
    """Estimate the partition count for scoring. Spark would base it on the much smaller input before fan-out.

    Each purchase yields one row per rule for its product, one for itself, and at most ``count + 1`` top sellers.
    """
    fanout = lookup_join(
        rules.select(col("bought").alias("product_id")), popularity, ["product_id"]
    ).select("buyers")
    (num_candidates,) = (
        fanout.union(popularity.select(col("buyers") * (count + 2)))
        .agg(F.sum("buyers"))
        .first()
    )
    return (num_candidates or 0) // OFFERS_PER_TASK + 1


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each row into one row per rank (``place``) from 1 to ``max_rank``."""
    pages = df.withColumn(
        "_page", explode(sequence(lit(1), max_rank, lit(PAGE_SIZE).cast("long")))
    )
    ranks = sequence("_page", least(col("_page") + PAGE_SIZE - 1, max_rank))
    return (
        pages.repartition(*df.columns, "_page")
        .withColumn("place", explode(ranks))
        .drop("_page")
    )
