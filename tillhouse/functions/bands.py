"""Age and price buckets used to group users and products in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Each bucket is a (label, exclusive upper bound) pair; the last bucket is unbounded.
AGE_GROUPS = (("18-24", 25), ("25-34", 35), ("35-49", 50), ("50+", None))
PRICE_CATEGORIES = (("budget", 50), ("medium", 200), ("premium", None))


def age_group(age: Column) -> Column:
    """Return the age group label for an age."""
    return _bucketize(age, AGE_GROUPS)


def price_category(price: Column) -> Column:
    """Return the price category label for a price."""
    return _bucketize(price, PRICE_CATEGORIES)


def _bucketize(value: Column, buckets: tuple[tuple[str, int | None], ...]) -> Column:
    labels = [
        lit(label) if upper is None else when(value < upper, label)
        for label, upper in buckets
    ]
    return coalesce(*labels)
