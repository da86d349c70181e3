"""Date, user and product dimensions. The load functions return only the rows to insert or update."""

from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_add, lit, struct

from tillhouse.functions.bands import age_group, price_category
from tillhouse.functions.dates import calendar_fields
from tillhouse.operators.keys import assign_surrogate_keys, get_max_key
from tillhouse.operators.merge import latest_per_key
from tillhouse.schemas import STAR_SCHEMAS, USER_ATTRIBUTES

PRODUCT_ATTRIBUTES = ("name", "category", "price")


class Versioning(StrEnum):
    """Controls when a staged user gets a new SCD Type 2 version."""

    # Every run expires all current versions and inserts one per staged user, changed or not. The
    # dimension therefore grows by one row per user per run.
    EVERY_RUN = "every_run"
    # Insert a version only for new users and users whose attributes changed.
    ON_CHANGE = "on_change"


def label_dates(days: DataFrame) -> DataFrame:
    """Add the calendar columns derived from ``date``."""
    return days.withColumns(calendar_fields("date"))


def label_users(versions: DataFrame) -> DataFrame:
    """Add the ``age_group`` column."""
    return versions.withColumn("age_group", age_group(col("age")))


def label_products(products: DataFrame) -> DataFrame:
    """Add the ``price_category`` column."""
    return products.withColumn("price_category", price_category(col("price")))


def get_current_versions(dim_users: DataFrame) -> DataFrame:
    """Return the current user versions. Rows with a null ``is_current`` are excluded."""
    return dim_users.filter("is_current")


def generate_missing_dates(dim_date: DataFrame, run_date: date) -> DataFrame:
    """Generate missing ``dim_date`` rows from January 1 of the previous year through January 1 two years ahead.

    The generated keys increase with the date, so a date filter on the facts can be expressed as a key range.
    """
    start_date = date(run_date.year - 1, 1, 1)
    end_date = date(run_date.year + 2, 1, 1)
    days = dim_date.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    ).select(
        (get_max_key(dim_date, "date_sk") + 1 + col("id")).alias("date_sk"),
        date_add(lit(start_date), col("id").cast("int")).alias("date"),
    )
    return label_dates(days.join(dim_date.select("date"), "date", "left_anti"))


def user_changes(
    dim_users: DataFrame,
    staged: DataFrame,
    run_date: date,
    versioning: Versioning = Versioning.EVERY_RUN,
) -> DataFrame:
    """Return the SCD Type 2 changes: expired versions with their existing keys and new versions with new keys."""
    to_expire = get_current_versions(dim_users).select(*STAR_SCHEMAS["dim_users"].names)
    to_insert = staged.select("user_id", *USER_ATTRIBUTES.names)
    if versioning == Versioning.ON_CHANGE:
        to_insert = to_insert.join(
            latest_per_key(to_expire, ["user_id"], ["user_sk"]),
            to_insert.columns,
            "left_anti",
        )
    to_insert = assign_surrogate_keys(to_insert, dim_users, "user_sk")
    if versioning == Versioning.ON_CHANGE:
        to_expire = to_expire.join(to_insert, "user_id", "left_semi")

    expired_versions = to_expire.withColumns(
        {"valid_to": lit(run_date), "is_current": lit(False)}
    )
    new_versions = to_insert.withColumns(
        {"valid_from": lit(run_date), "is_current": lit(True)}
    )
    return label_users(
        expired_versions.unionByName(new_versions, allowMissingColumns=True)
    )


def product_changes(dim_products: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the new or changed staged products (SCD Type 1). Existing products keep their surrogate keys."""
    attributes = struct(*PRODUCT_ATTRIBUTES)
    existing = dim_products.select(
        "product_id", col("product_sk").alias("stored_sk"), attributes.alias("stored")
    )
    changed = (
        staged.select("product_id", *PRODUCT_ATTRIBUTES)
        .join(existing, "product_id", "left")
        .filter(~attributes.eqNullSafe(col("stored")))
        .drop("stored")
    )
    with_keys = assign_surrogate_keys(changed, dim_products, "product_sk")
    return label_products(
        with_keys.withColumn("product_sk", coalesce("stored_sk", "product_sk")).drop(
            "stored_sk"
        )
    )
