"""Column expressions for monetary amounts and byte sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, count, format_string, when

from tillhouse.schemas import MONEY

# The smallest amount that overflows the money type when rounded to cents.
MONEY_LIMIT = 99_999_999.995

SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def to_money(amount: Column) -> Column:
    """Cast a double to the money type, rounding its shortest decimal form half up to cents; null on overflow."""
    return amount.try_cast(MONEY)


def is_in_money_range(amount: Column) -> Column:
    """Check whether :func:`to_money` would return a non-null value, without the cost of the cast."""
    return F.abs(amount) < MONEY_LIMIT


def money_sum(amount: Column | str) -> Column:
    """Sum decimals exactly, then cast the total to a double."""
    return F.sum(amount).cast("double")


def money_mean(amount: Column | str) -> Column:
    """Return the mean of decimals at full precision; ``avg`` would keep only six decimal places."""
    return money_sum(amount) / count(amount)


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def readable_size(size_bytes: Column) -> Column:
    """Format a byte count in the largest unit that gives a value of at least 1, such as ``1.50 KiB``."""
    formatted = format_string("%.2f B", size_bytes.cast("double"))
    for power, unit in enumerate(SIZE_UNITS[1:], start=1):
        scaled = size_bytes / 1024**power
        formatted = when(
            scaled >= 1, format_string(f"%.2f {unit}", bround(scaled, 2))
        ).otherwise(formatted)
    return formatted
