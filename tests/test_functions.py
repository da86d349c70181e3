"""Boundary value tests for column expressions."""

from datetime import date, timedelta
from decimal import Decimal
from math import inf, nan, nextafter

from pyspark.sql.functions import col

from tests.building import at, create_df
from tests.comparing import collect_dicts
from tillhouse.functions.bands import age_group, price_category
from tillhouse.functions.dates import calendar_fields, time_bucket_start, utc_date
from tillhouse.functions.numbers import (
    MONEY_LIMIT,
    is_in_money_range,
    readable_size,
    to_money,
)


def evaluate(spark, column_func, data_type: str, values: list) -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row["result"]
        for row in collect_dicts(df.select(column_func(col("value")).alias("result")))
    ]


def test_age_groups(spark):
    groups = evaluate(spark, age_group, "int", [24, 25, 34, 35, 49, 50])
    assert groups == ["18-24", "25-34", "25-34", "35-49", "35-49", "50+"]


def test_price_category_uses_price_rounded_to_cents(spark):
    prices = [49.99, 49.995, 50.0, 199.99, 200.0]
    categories = evaluate(
        spark, lambda price: price_category(to_money(price)), "double", prices
    )
    assert categories == ["budget", "medium", "medium", "medium", "premium"]


def test_to_money_rounds_half_up_and_returns_null_on_overflow(spark):
    amounts = evaluate(
        spark,
        to_money,
        "double",
        [1.005, 0.004, 99_999_999.994, 99_999_999.995, inf, nan],
    )
    assert amounts == [
        Decimal("1.01"),
        Decimal("0.00"),
        Decimal("99999999.99"),
        None,
        None,
        None,
    ]


def test_money_range_check_is_consistent_with_to_money(spark):
    amounts = [
        0.0,
        nextafter(MONEY_LIMIT, 0),
        MONEY_LIMIT,
        -MONEY_LIMIT,
        1e300,
        inf,
        nan,
    ]
    assert all(
        evaluate(
            spark,
            lambda amount: is_in_money_range(amount) == to_money(amount).isNotNull(),
            "double",
            amounts,
        )
    )


def test_readable_sizes(spark):
    sizes = evaluate(
        spark,
        readable_size,
        "long",
        [0, 1023, 1024, 1536, 1024**2, 5 * 1024**3, 1024**5],
    )
    assert sizes == [
        "0.00 B",
        "1023.00 B",
        "1.00 KiB",
        "1.50 KiB",
        "1.00 MiB",
        "5.00 GiB",
        "1024.00 TiB",
    ]


def test_dates_and_time_buckets_use_utc_before_and_after_epoch(spark):
    timestamps = [at("2026-03-14 23:59:59.999999"), at("1969-12-31 23:59:59")]
    assert evaluate(spark, utc_date, "timestamp", timestamps) == [
        date(2026, 3, 14),
        date(1969, 12, 31),
    ]
    bucket_starts = evaluate(
        spark,
        lambda ts: time_bucket_start(ts, timedelta(minutes=5)),
        "timestamp",
        timestamps,
    )
    assert bucket_starts == [at("2026-03-14 23:55"), at("1969-12-31 23:55")]


def test_calendar_fields(spark):
    dates_df = create_df(
        spark,
        "date date",
        [(date(2026, 3, 15),), (date(2027, 1, 1),), (date(2025, 12, 29),)],
    )
    sunday, new_year, monday = collect_dicts(
        dates_df.withColumns(calendar_fields("date"))
    )
    assert (sunday["day_of_week"], sunday["is_weekend"], sunday["quarter"]) == (
        0,
        True,
        1,
    )
    assert (sunday["day_name"], sunday["month_name"]) == ("Sunday   ", "March    ")
    assert (new_year["year"], new_year["week_of_year"]) == (2027, 53)
    assert (monday["year"], monday["week_of_year"], monday["is_weekend"]) == (
        2025,
        1,
        False,
    )
