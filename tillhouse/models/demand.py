"""Daily demand forecasting by product category."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    greatest,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.scratch import materialize
from tillhouse.warehouse.facts import (
    aggregate_daily_sales,
    join_dim_date,
    join_dim_products,
)

HORIZON_DAYS = 14
BASELINE_DAYS = 28
# Half-lives of the exponential decay used to estimate the overall trend and each category's share.
TREND_HALF_LIFE_DAYS = 60
SHARE_HALF_LIFE_DAYS = 28
# Prior strengths, in days of pseudo-observations: average demand for each weekday, and zero slope for the trend.
SEASONALITY_PRIOR_DAYS = 0.5
TREND_PRIOR_DAYS = 28
# A category is treated as discontinued after no sales for this multiple of its average gap between sales.
INACTIVITY_GAP_MULTIPLIER = 7


def forecast_demand(
    fact_sales: DataFrame,
    dim_date: DataFrame,
    dim_products: DataFrame,
    start: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast, baseline (four-week mean) and actual units per category and day from ``start``.

    The forecast is top-down: total demand, modelled with a trend and weekly seasonality, times the category's
    recent share. Trend and seasonality are pooled across categories because a single category is too noisy.
    """
    sales = join_dim_products(
        join_dim_date(aggregate_daily_sales(fact_sales, "product_sk"), dim_date),
        dim_products,
        "category",
    )
    daily = sales.groupBy("category", datediff("date", lit(start)).alias("day"))
    daily = materialize(daily.agg(F.sum("quantity").alias("units")), "demand")
    day = col("day")
    history = daily.filter(col("day") < 0)

    # Safe to collect: only one row per calendar day.
    daily_totals = dict(history.groupBy("day").agg(F.sum("units")).collect())
    total_forecast = forecast_total_demand(daily_totals, horizon)
    decayed_total = sum(
        units * 0.5 ** (-day / SHARE_HALF_LIFE_DAYS)
        for day, units in daily_totals.items()
    )

    share = try_divide(
        F.sum(col("units") * F.pow(lit(0.5), -day / SHARE_HALF_LIFE_DAYS)),
        lit(decayed_total),
    )
    category_stats = history.groupBy("category").agg(
        when(_is_discontinued(day), 0.0)
        .otherwise(greatest(share, lit(0.0)))
        .alias("share"),
        (
            F.sum(when(day >= -BASELINE_DAYS, col("units")).otherwise(0))
            / BASELINE_DAYS
        ).alias("baseline_units"),
    )
    category_days = category_stats.select(
        "*", posexplode(lit(total_forecast)).alias("day", "expected")
    )
    return category_days.join(daily, ["category", "day"], "left").select(
        "category",
        date_add(lit(start), day).alias("sale_date"),
        (col("share") * col("expected")).alias("forecast_units"),
        "baseline_units",
        zeroifnull("units").alias("actual_units"),
    )


def _is_discontinued(day: Column) -> Column:
    avg_gap = (F.max(day) - F.min(day) + 1) / count(day)
    return -F.max(day) > INACTIVITY_GAP_MULTIPLIER * avg_gap


def forecast_total_demand(daily_totals: dict[int, int], horizon: int) -> list[float]:
    """Forecast total units for ``horizon`` days from day 0, given past totals keyed by negative day offset.

    Weekly seasonality and trend are both shrunk towards a flat forecast; shrinkage weakens as history grows.
    """
    days = np.arange(min(daily_totals, default=-1), 0)
    future_days = np.arange(horizon)
    units = np.array([max(daily_totals.get(day, 0), 0) for day in days], dtype=float)
    weights = 0.5 ** (-days / TREND_HALF_LIFE_DAYS)
    level = max(np.average(units, weights=weights), np.finfo(float).tiny)
    observed, expected = (
        np.bincount(days % 7, values, minlength=7)
        for values in (weights * units / level, weights)
    )
    seasonality = (observed + SEASONALITY_PRIOR_DAYS) / (
        expected + SEASONALITY_PRIOR_DAYS
    )
    design = seasonality[days % 7, None] * np.column_stack([np.ones(len(days)), days])
    # The sum of squared deviations of n consecutive days from their mean is approximately n^3 / 12.
    prior = np.diag([0, TREND_PRIOR_DAYS**3 / 12])
    intercept, slope = np.linalg.solve(
        design.T @ (design * weights[:, None]) + prior, design.T @ (units * weights)
    )
    return np.maximum(
        seasonality[future_days % 7] * (intercept + slope * future_days), 0
    ).tolist()
