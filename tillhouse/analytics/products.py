"""Market basket analysis: product pairs, frequent itemsets and co-purchase graph centrality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_size, col, count, count_distinct

from tillhouse.operators.baskets import (
    count_neighbours,
    find_frequent_itemsets,
    page_rank,
    with_basket_sizes,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize
from tillhouse.warehouse.facts import join_dim_products


def order_contents(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Return the distinct (order, product) pairs as ``basket`` and ``item`` columns."""
    sales = join_dim_products(fact_sales, dim_products, col("product_id").alias("item"))
    return materialize(
        sales.select(col("order_id").alias("basket"), "item").distinct(), "contents"
    )


def product_pairs(basket_items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    frequent_products = _get_frequent_products(basket_items, min_orders)
    lines = with_basket_sizes(
        lookup_join(basket_items, frequent_products, ["item"], "left_semi")
    )
    pairs = find_frequent_itemsets(lines, min_orders, max_size=2).select(
        col("items")[0].alias("product_a"),
        col("items")[1].alias("product_b"),
        col("baskets").alias("orders_both"),
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            frequent_products.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    total_orders = basket_items.agg(count_distinct("basket")).scalar()
    support = col("orders_both").cast("double")
    marginal_product = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumns(
        {
            "confidence": support / col("orders_a"),
            "lift": support * total_orders / marginal_product,
        }
    )


def product_bundles(
    basket_items: DataFrame, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Return the itemsets of 2 to ``max_size`` products that occur in at least ``min_orders`` orders."""
    lines = with_basket_sizes(
        lookup_join(
            basket_items,
            _get_frequent_products(basket_items, min_orders),
            ["item"],
            "left_semi",
        )
    )
    return find_frequent_itemsets(lines, min_orders, max_size).select(
        array_join("items", ",").alias("product_ids"),
        array_size("items").alias("set_size"),
        col("baskets").alias("order_count"),
    )


def product_centrality(
    basket_items: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the degree and PageRank of each product in the co-purchase graph."""
    lines = with_basket_sizes(basket_items)
    scored = count_neighbours(lines).join(page_rank(lines, iterations, damping), "item")
    return scored.withColumnRenamed("item", "product_id")


def _get_frequent_products(basket_items: DataFrame, min_orders: int) -> DataFrame:
    order_counts = basket_items.groupBy("item").agg(count("*").alias("orders"))
    return materialize(order_counts.filter(col("orders") >= min_orders), "popular")
