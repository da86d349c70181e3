"""Backfill the daily marts for dates outside the scheduled refresh window."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, isnull, lit, struct, when

from tillhouse.clock import make_run_id
from tillhouse.functions.dates import timestamp_literal, utc_date
from tillhouse.marts import definitions
from tillhouse.marts.store import Marts
from tillhouse.operators.frames import union_with_label
from tillhouse.schemas import LONG, MONEY_TOTAL
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import Star
from tillhouse.sources.tables import Table


def backfill_daily_marts(
    star: Star,
    marts: Marts,
    run_time: datetime,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Reconcile the daily marts with the fact tables from ``first`` to ``last`` (all dates by default).

    Returns the action (``added``, ``restated`` or ``kept``) per mart and date, with user counts and revenue
    before and after. ``kept`` rows are left unchanged, and rows for dates with no remaining facts are deleted.
    """
    dates = star.dim_date.filter(_in_date_range("date", first, last))
    sales = definitions.sales_by_day(star.fact_sales, dates, first)
    active_users = definitions.active_users_by_day(
        star.fact_events, dates, star.dim_users, first
    )
    backfills = [
        partial(
            _backfill_mart,
            marts.daily_sales,
            sales,
            "unique_customers",
            run_time,
            first,
            last,
        ),
        partial(
            _backfill_mart,
            marts.daily_active_users,
            active_users,
            "dau",
            run_time,
            first,
            last,
        ),
    ]
    reports = run_concurrently(marts.spark, backfills)
    return union_with_label(
        {
            mart.layout.name: report
            for mart, report in zip(marts.daily, reports, strict=True)
        },
        "mart",
    )


def _backfill_mart(
    mart: Table,
    due: DataFrame,
    users: str,
    run_time: datetime,
    first: date | None,
    last: date | None,
) -> DataFrame:
    (date_col,), run_id = mart.layout.key, make_run_id("backfill", run_time)
    existing = mart.read(before=run_id).filter(_in_date_range(date_col, first, last))
    has_revenue = "total_revenue" in due.columns
    due = due.withColumn("loaded_at", timestamp_literal(run_time)).select(
        existing.columns
    )

    def get_revenue(struct_col: str) -> Column:
        return (
            col(struct_col)["total_revenue"]
            if has_revenue
            else lit(None).cast("double")
        )

    def get_metrics(struct_col: str) -> Column:
        counts = (
            col(struct_col)[field.name]
            for field in mart.layout.schema
            if field.dataType == LONG
        )
        return array(*counts, get_revenue(struct_col).cast(MONEY_TOTAL))

    action = (
        when(isnull("old"), "added")
        .when(get_metrics("old") == get_metrics("new"), "kept")
        .otherwise("restated")
    )
    old = existing.select(date_col, struct("*").alias("old"))
    new = due.select(date_col, struct("*").alias("new"))
    diff = materialize(
        old.join(new, date_col, "full").withColumn("action", action), "days"
    )
    changed = diff.filter(col("action") != "kept")
    mart.upsert(
        changed.filter("new IS NOT NULL").select("new.*"),
        run_id,
        outdated=changed.select(date_col),
    )
    return diff.filter("new IS NOT NULL").select(
        col(date_col).alias("date"),
        "action",
        utc_date(expr("if(action = 'kept', old, new).loaded_at")).alias("loaded_on"),
        col("old")[users].alias("users_before"),
        col("new")[users].alias("users_after"),
        get_revenue("old").alias("revenue_before"),
        get_revenue("new").alias("revenue_after"),
    )


def _in_date_range(date_col: str, first: date | None, last: date | None) -> Column:
    return col(date_col).between(first or col(date_col), last or col(date_col))
