"""Sales by segment, over time, by the buyer's country, and by product rank."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.bands import age_group, price_category
from tillhouse.functions.numbers import money_sum
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import as_of_join
from tillhouse.operators.merge import first_per_key
from tillhouse.operators.windows import (
    RunningSum,
    slice_by_range,
    row_number,
    apply_sliced_window,
)
from tillhouse.scratch import materialize
from tillhouse.warehouse.dimensions import label_dates
from tillhouse.warehouse.facts import (
    aggregate_daily_sales,
    join_dim_date,
    join_dim_products,
    join_dim_users,
)

SEGMENTS = ("country", "age_group", "price_category")


def segment_cube(
    fact_sales: DataFrame, dim_users: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Aggregate revenue, units, orders and customers for every grouping set of country, age group and price band.

    ``cube`` with two distinct counts would shuffle 24 copies of every fact. Instead, facts are pre-aggregated
    to one row per segment and order or customer, then repartitioned by ID. The eight grouping sets
    are then expanded and counted within each partition.
    """
    sales = join_dim_users(
        fact_sales, dim_users, "country", age_group(col("age")).alias("age_group")
    )
    sales = join_dim_products(
        sales, dim_products, price_category(col("price")).alias("price_category")
    )
    totals = [F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity")]
    cells = sales.unpivot(
        [*SEGMENTS, "amount", "quantity"], ["order_id", "user_id"], "kind", "id"
    )
    cells = cells.groupBy(*SEGMENTS, "kind", "id").agg(*totals).repartition("id")
    for segment in SEGMENTS:
        cells = cells.withColumn(segment, explode(array(segment, lit(None))))
    is_order = col("kind") == "order_id"
    return (
        cells.groupBy(*SEGMENTS, "kind", "id")
        .agg(*totals)
        .groupBy(*SEGMENTS)
        .agg(
            money_sum(when(is_order, col("amount"))).alias("revenue"),
            F.sum(when(is_order, col("quantity"))).alias("units"),
            count_if(is_order).alias("order_count"),
            count_if(~is_order).alias("customers"),
        )
    )


def category_trend(
    fact_sales: DataFrame, dim_date: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Return gap-filled daily revenue per category, with a 7-day rolling sum, 7-day lag and month-to-date total.

    The windows run over one row per day, so their partitions are bounded by the number of days.
    """
    sales = join_dim_products(
        join_dim_date(aggregate_daily_sales(fact_sales, "product_sk"), dim_date),
        dim_products,
        "category",
    )
    daily = materialize(
        sales.groupBy("category", "date").agg(F.sum("amount").alias("amount")), "daily"
    )
    date_range = sequence(
        daily.agg(F.min("date")).scalar(), daily.agg(F.max("date")).scalar()
    )
    date_spine = daily.select("category").distinct().withColumn("span", date_range)
    date_spine = date_spine.select(
        "category", explode("span").alias("date"), lit(0).alias("amount")
    )
    series = (
        union_all([daily, date_spine])
        .groupBy("category", "date")
        .agg(F.sum("amount").alias("amount"))
    )

    category_window = Window.partitionBy("category").orderBy("date")
    month_window = Window.partitionBy("category", trunc("date", "month")).orderBy(
        "date"
    )
    metrics = {
        "revenue": col("amount"),
        "revenue_7d": F.sum("amount").over(category_window.rowsBetween(-6, 0)),
        "revenue_week_before": lag("amount", 7).over(category_window),
        "revenue_month_to_date": F.sum("amount").over(month_window),
    }
    return series.select(
        "category",
        col("date").alias("sale_date"),
        *(metric.cast("double").alias(name) for name, metric in metrics.items()),
    )


def sales_by_country_as_of_sale(
    fact_sales: DataFrame, dim_date: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by the buyer's country as of the sale date.

    A fact references the user version that was current at load time, which may be weeks after the sale;
    ``moved_lines`` counts the facts for which the two countries differ. Sales that predate a user's
    first version are assigned to that version.
    """
    sales = join_dim_date(aggregate_daily_sales(fact_sales, "user_sk"), dim_date)
    sales = join_dim_users(sales, dim_users, col("country").alias("loaded_country"))
    versions = dim_users.select("user_id", "valid_from", "user_sk", "country")
    first_versions = first_per_key(versions, ["user_id"], ["valid_from", "user_sk"])
    backdated_versions = first_versions.withColumn(
        "valid_from", lit(date.min.isoformat()).cast("date")
    )
    sales_with_country = as_of_join(
        sales.select("user_id", "date", "loaded_country", "lines", "amount"),
        versions.unionByName(backdated_versions),
        ["user_id"],
        "date",
        "valid_from",
    )
    mismatches = when(col("country") != col("loaded_country"), col("lines")).otherwise(
        0
    )
    return sales_with_country.groupBy(
        trunc("date", "month").alias("sale_month"), "country"
    ).agg(
        F.sum("lines").alias("line_count"),
        money_sum("amount").alias("revenue"),
        F.sum(mismatches).alias("moved_lines"),
    )


def rank_products(product_sales: DataFrame) -> DataFrame:
    """Rank products by revenue, overall and within their category, and add the cumulative revenue share."""
    order_by = [-col("total_revenue"), "product_id"]
    products = slice_by_range(product_sales, order_by)
    ranked = apply_sliced_window(
        products, ["category"], order_by, category_rank=row_number()
    )
    ranked = apply_sliced_window(
        ranked,
        [],
        order_by,
        rank=row_number(),
        revenue_so_far=RunningSum(col("total_revenue")),
    )
    grand_total = products.agg(money_sum("total_revenue")).scalar()
    return ranked.select(
        "product_id",
        "category",
        "total_quantity_sold",
        col("total_revenue").cast("double"),
        "rank",
        "category_rank",
        try_divide(col("revenue_so_far").cast("double"), grand_total).alias(
            "cumulative_share"
        ),
    )


def calendar_rollup(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Roll up sales by year, quarter and month, with the weekend revenue share. Rolled-up levels are null."""
    daily = fact_sales.groupBy("date_sk").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")
    )
    weekend_revenue = zeroifnull(money_sum(when(col("is_weekend"), col("amount"))))
    return (
        label_dates(join_dim_date(daily, dim_date))
        .rollup("year", "quarter", "month")
        .agg(
            count_distinct("date").alias("selling_days"),
            F.sum("quantity").alias("units"),
            money_sum("amount").alias("revenue"),
            try_divide(weekend_revenue, money_sum("amount")).alias("weekend_share"),
        )
    )
