"""Checks on stored tables: the constraints a database would enforce, and their size on disk."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from tillhouse.functions.numbers import readable_size
from tillhouse.operators.frames import union_with_label, union_all
from tillhouse.operators.rules import passes_rules
from tillhouse.schemas import MONEY, STAR_SCHEMAS
from tillhouse.sources.shop import Star
from tillhouse.sources.tables import Table
from tillhouse.warehouse.dimensions import get_current_versions

NULLABLE_COLUMNS = ("valid_to", "is_current", "referrer")
NATURAL_KEYS = {
    "dim_date": ("date",),
    "dim_users": ("user_id",),
    "dim_products": ("product_id",),
    "fact_sales": ("order_id", "product_sk"),
    "fact_events": ("event_id",),
}
FOREIGN_KEYS = {
    "date_sk": "dim_date",
    "user_sk": "dim_users",
    "product_sk": "dim_products",
}


def count_violations(star: Star) -> DataFrame:
    """Count the violating rows per table and constraint, including constraints with no violations.

    Each fact table is scanned three times: once per unique key, and once for all not-null and foreign key checks.
    """
    check_results = union_with_label(
        {f"dds_{name}": _check_constraints(star, name) for name in star._fields},
        "table_name",
    )
    return check_results.groupBy("table_name", "check_name").agg(
        F.sum("violations").alias("violations")
    )


def compute_control_totals(star: Star) -> DataFrame:
    """Return each table's row count and exact primary key and monetary sums, which any rewrite must preserve."""

    def compute_totals(name: str) -> DataFrame:
        schema = STAR_SCHEMAS[name]
        money_col = next(
            (col(field.name) for field in schema if field.dataType == MONEY), lit(0)
        )
        return getattr(star, name).agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum(col(schema.names[0]).cast("decimal(38,0)"))).alias(
                "key_total"
            ),
            zeroifnull(F.sum(money_col.cast("decimal(38,2)"))).alias("money_total"),
        )

    return union_with_label(
        {name: compute_totals(name) for name in star._fields}, "table_name"
    )


def compute_table_sizes(tables: Iterable[Table]) -> DataFrame:
    """Return each table's row count and the size of its live data files, in bytes and human-readable units."""

    def compute_size(table: Table) -> DataFrame:
        row_count_df = table.read().agg(count("*").alias("rows"))
        return union_all([row_count_df, table.live_files().select("length")]).agg(
            F.sum("rows").alias("row_count"),
            zeroifnull(F.sum("length")).alias("size_bytes"),
        )

    sizes = union_with_label(
        {table.layout.name: compute_size(table) for table in tables}, "table_name"
    )
    return sizes.withColumn("readable_size", readable_size(col("size_bytes")))


def _check_constraints(star: Star, name: str) -> DataFrame:
    """Return partial ``violations`` counts for one table, to be summed by ``check_name``."""
    df = getattr(star, name)
    primary_key, *other_columns = STAR_SCHEMAS[name].names
    fk_checks = {
        f"{key.removesuffix('_sk')}_reference": key
        for key in FOREIGN_KEYS
        if key in other_columns
    }
    duplicate_counts = {
        "primary_key": _count_duplicates(df, [primary_key]),
        "natural_key": _count_duplicates(
            get_current_versions(df) if name == "dim_users" else df, NATURAL_KEYS[name]
        ),
    }

    # Treat a not-null violation as a foreign key that never matches, so one scan covers both checks.
    not_null_rules = {
        c: col(c).isNotNull()
        for c in STAR_SCHEMAS[name].names
        if c not in NULLABLE_COLUMNS
    }
    sentinel_key = when(~passes_rules(not_null_rules), 0)
    keys_by_check = map_from_arrays(
        lit(["not_null", *fk_checks]), array(sentinel_key, *fk_checks.values())
    )
    referenced_keys = df.select(
        explode(keys_by_check).alias("check_name", "key")
    ).filter(col("key").isNotNull())
    violations = referenced_keys.groupBy("check_name", "key").agg(
        count("*").alias("violations")
    )
    if fk_checks:
        dim_keys = {
            check: getattr(star, FOREIGN_KEYS[key]).select(key).toDF("key")
            for check, key in fk_checks.items()
        }
        violations = violations.join(
            union_with_label(dim_keys, "check_name"), ["check_name", "key"], "left_anti"
        )

    check_names = explode(lit([*duplicate_counts, "not_null", *fk_checks])).alias(
        "check_name"
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        check_names, lit(0).alias("violations")
    )
    return union_all(
        [
            union_with_label(duplicate_counts, "check_name"),
            violations.drop("key"),
            zero_counts,
        ]
    )


def _count_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*key_columns)
        .agg((count("*") - 1).alias("violations"))
        .select("violations")
    )
