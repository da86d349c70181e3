"""Approximate aggregations using fixed-size sketches to avoid shuffling every distinct value."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    when,
    xxhash64,
)

from tillhouse.documents.extraction import document_times
from tillhouse.functions.dates import micros_between
from tillhouse.functions.numbers import money_sum
from tillhouse.operators.windows import (
    SLICE,
    slice_by_range,
    row_number,
    apply_sliced_window,
)
from tillhouse.schemas import BINARY, DATE, LONG, schema
from tillhouse.sources.shop import Documents
from tillhouse.sources.tables import TableLayout
from tillhouse.warehouse.facts import (
    aggregate_daily_events,
    join_dim_date,
    join_dim_products,
    join_dim_users,
)

# Distinct-count sketches have 2 ** 14 buckets, for a standard error of 0.8%.
SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Frequency sketches track this many values, which bounds the count error at 0.04% of all rows.
MAX_TRACKED_ITEMS = 10_000
SKETCH_MERGE_GROUPS = 256

ACTIVITY_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}
DAILY_AUDIENCE = TableLayout(
    "daily_audience",
    schema(date=DATE, event_count=LONG, users=BINARY),
    key=("date",),
    sort_by=("date",),
)


def daily_audience(
    fact_events: DataFrame, dim_date: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of distinct users for each day."""
    events = join_dim_users(
        join_dim_date(aggregate_daily_events(fact_events), dim_date), dim_users
    )
    # Hash the ID first: the sketch ignores empty strings, which are valid IDs.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_LG_K)
    return events.groupBy("date").agg(
        F.sum("events").alias("event_count"), user_sketch.alias("users")
    )


def active_users(
    daily_sketches: DataFrame, window_days: Mapping[str, int] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Estimate active users over trailing windows for each day with events, using only the daily sketches."""
    day_offset = explode(sequence(lit(0), lit(max(window_days.values()) - 1))).alias(
        "age"
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(col("age") < days, col("users")))).alias(
            name
        )
        for name, days in window_days.items()
    ]
    return (
        daily_sketches.select("*", day_offset)
        .withColumn("date", date_add("date", col("age")))
        .join(daily_sketches.select("date"), "date", "left_semi")
        .groupBy("date")
        .agg(min_by("event_count", "age").alias("event_count"), *estimates)
    )


def order_value_quantiles(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the order count and approximate p50, p90 and p99 order value for each month."""
    orders = join_dim_date(fact_sales, dim_date).groupBy("order_id")
    orders = orders.agg(
        trunc(F.min("date"), "month").alias("sale_month"),
        money_sum("amount").alias("value"),
    )
    return _aggregate_percentiles(
        orders.groupBy("sale_month"), col("value"), "order_count", (50, 90, 99)
    )


def arrival_delays(documents: Documents) -> DataFrame:
    """Estimate the p50, p95 and p99 delay from event time to arrival, in seconds, for each collection."""
    timestamps = document_times(documents).filter(col("own_time").isNotNull())
    delay_seconds = micros_between("own_time", "arrived_at") / 1e6
    return _aggregate_percentiles(
        timestamps.groupBy("collection"), delay_seconds, "documents", (50, 95, 99)
    )


def heavy_hitters(
    df: DataFrame, fields: tuple[str, ...], min_share: float = 0.0045
) -> DataFrame:
    """Find each field's values with an estimated relative frequency of at least ``min_share``, in one pass.

    Per-partition sketches are merged in groups first, so that no single task has to merge them all.
    """
    max_tracked = lit(MAX_TRACKED_ITEMS)
    top_k = lit(min(int(2 / min_share), MAX_TRACKED_ITEMS))
    partial_sketches = df.groupBy(
        (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("_group")
    ).agg(
        count("*").alias("_rows"),
        *(
            call_function("approx_top_k_accumulate", col(field), max_tracked).alias(
                field
            )
            for field in fields
        ),
    )
    merged = (
        partial_sketches.unpivot("_rows", list(fields), "field", "sketch")
        .groupBy("field")
        .agg(
            F.sum("_rows").alias("rows"),
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    return (
        merged.select(
            "field",
            "rows",
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
        )
        .filter(col("item").isNotNull() & (col("count") >= col("rows") * min_share))
        .select(
            "field", col("item").alias("value"), col("count").alias("estimated_rows")
        )
    )


def category_overlap(
    fact_sales: DataFrame, dim_users: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of categories.

    Buyers are aggregated into one theta sketch per category. The sketches are then joined pairwise, so
    that step's compute and shuffle are quadratic in the number of categories but independent of sales volume.
    """
    purchases = (
        join_dim_products(fact_sales, dim_products, "category")
        .select("user_sk", "category")
        .distinct()
    )
    sales = join_dim_users(purchases, dim_users)
    sketches = sales.groupBy("category").agg(
        theta_sketch_agg(xxhash64("user_id"), SKETCH_LG_K).alias("buyers")
    )
    numbered = apply_sliced_window(
        slice_by_range(sketches, ["category"]), [], ["category"], place=row_number()
    ).drop(SLICE)
    preceding_index = explode(sequence(lit(1), col("place") - 1))
    right = numbered.toDF("category_b", "buyers_b", "place").filter(col("place") > 1)
    right = right.withColumn("place", preceding_index)
    pairs = numbered.toDF("category_a", "buyers_a", "place").join(right, "place")
    union_size = theta_sketch_estimate(theta_union("buyers_a", "buyers_b", SKETCH_LG_K))
    overlap = theta_sketch_estimate(theta_intersection("buyers_a", "buyers_b"))
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("buyers_either"),
        least(overlap, union_size).alias("buyers_both"),
    )


def _aggregate_percentiles(
    grouped: GroupedData, value: Column, count_col: str, percents: tuple[int, ...]
) -> DataFrame:
    quantiles = percentile_approx(
        value, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return grouped.agg(
        count("*").alias(count_col),
        *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
    )
