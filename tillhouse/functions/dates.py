"""Date and time expressions. Dates are in UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    lit,
    month,
    pmod,
    quarter,
    rpad,
    timestamp_micros,
    unix_micros,
    weekofyear,
    year,
)

from tillhouse.clock import as_utc

# Month and day names are padded to the length of the longest ones, September and Wednesday.
NAME_WIDTH = 9


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return lit(as_utc(value))


def collect_first_timestamp(df: DataFrame, timestamp: str) -> datetime:
    """Return the first row's timestamp in UTC. Uses epoch microseconds because PySpark collects in local time."""
    (epoch_micros,) = df.select(unix_micros(timestamp)).first()
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=epoch_micros)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity with full 64-bit precision."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the epoch."""
    return floor_div(unix_micros(timestamp), to_micros(width))


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the time bucket containing the timestamp."""
    return timestamp_micros(time_bucket(timestamp, width) * to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def calendar_fields(day: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes for a day. Sunday is weekday 0 and weeks are ISO weeks."""
    day_of_week = dayofweek(day) - 1
    return {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "month_name": rpad(date_format(day, "MMMM"), NAME_WIDTH, " "),
        "day": dayofmonth(day),
        "day_of_week": day_of_week,
        "day_name": rpad(date_format(day, "EEEE"), NAME_WIDTH, " "),
        "week_of_year": weekofyear(day),
        "is_weekend": day_of_week.isin(0, 6),
    }
