"""Validation rules for shop documents. Each field rule is named after the field it checks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    count_if,
    forall,
    isnan,
    length,
    lit,
    when,
)

from tillhouse.functions.numbers import is_finite
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.rules import Rules, apply_rules, passes_rules
from tillhouse.schemas import COLLECTIONS, STRING, TIMESTAMP, Collection, schema
from tillhouse.sources.shop import Documents
from tillhouse.sources.tables import TableLayout, Table, partition_by_days

# Allowed values and ID formats for shop documents.
ORDER_STATUSES = (
    "pending",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
    "refunded",
)
PAYMENT_METHODS = ("card", "paypal", "apple_pay", "google_pay", "crypto")
EVENT_TYPES = (
    "view_product",
    "add_to_cart",
    "remove_from_cart",
    "start_checkout",
    "purchase",
)
DEVICES = ("mobile", "desktop", "tablet")
PRODUCT_ID_PATTERN = r"\APROD_[A-Z0-9]{8}\z"
ORDER_ID_PATTERN = r"\AORD_[A-Z0-9]{12}\z"

# Orders with these statuses generate no revenue.
LOST_STATUSES = ("cancelled", "refunded")

ORDER_TOTAL_TOLERANCE = 0.01
LINE_TOTAL_TOLERANCE = 0.005


def field_rules(collection: Collection) -> Rules:
    """Return one rule per required field. Fields without a specific rule get a not-null check."""
    required_fields = [
        name for name in collection.fields.names if name not in collection.optional
    ]
    return {name: col(name).isNotNull() for name in required_fields} | _VALUE_RULES[
        collection.name
    ]()


def validate(df: DataFrame, collection: Collection) -> DataFrame:
    """Add ``errors``, a comma-separated list of failing fields, and an ``is_valid`` flag."""
    return apply_rules(df, field_rules(collection)).withColumn(
        "is_valid", col("errors") == ""
    )


def filter_valid_documents(df: DataFrame, collection: Collection) -> DataFrame:
    """Return the documents that pass every rule."""
    return df.filter(passes_rules(field_rules(collection)))


def quarantine_table(spark: SparkSession, root: str, collection: Collection) -> Table:
    """Return the table that stores the collection's rejected documents in full, with their errors."""
    table_schema = schema(collection.schema, errors=STRING, loaded_at=TIMESTAMP)
    return Table(
        spark,
        root,
        TableLayout(
            f"quarantine_{collection.name}",
            table_schema,
            partitioning=partition_by_days("loaded_at", 32),
        ),
    )


def count_rejections(documents: Documents) -> DataFrame:
    """Return total, valid and invalid document counts per collection, plus nonzero failure counts per field."""
    return union_with_label(
        {
            c.name: _compute_rejection_metrics(documents[c.name], field_rules(c))
            for c in COLLECTIONS
        },
        "collection",
    )


def order_lines_are_valid(items: Column) -> Column:
    """Check that every line item has a product ID, a quantity from 1 to 100, and a positive price and total."""
    return forall(
        items,
        lambda line: line["product_id"].isNotNull()
        & line["quantity"].between(1, 100)
        & _is_positive(line["price"])
        & _is_positive(line["total"]),
    )


def order_total_matches(
    total: Column, items: Column, tolerance: float = ORDER_TOTAL_TOLERANCE
) -> Column:
    """Check that the total is within ``tolerance`` of the line totals, summed as doubles in array order."""
    return (
        F.abs(total - aggregate(items, lit(0.0), lambda acc, line: acc + line["total"]))
        <= tolerance
    )


def order_plausibility_rules() -> Rules:
    """Return the rules for auditing the order feed, which are stricter than those applied at load time."""

    def line_total_matches(line: Column) -> Column:
        abs_diff = F.abs(line["total"] - line["price"] * line["quantity"])
        return (
            is_finite(line["price"])
            & is_finite(line["total"])
            & (abs_diff <= LINE_TOTAL_TOLERANCE)
        )

    return {
        "has_buyer": col("user_id") != "",
        "has_lines": array_size("items") > 0,
        "line_total": forall("items", line_total_matches),
        "not_future": col("created_at") <= col("arrived_at"),
    }


def _is_positive(number: Column) -> Column:
    # Spark sorts NaN above every number, so a lower bound alone would let it pass.
    return (number > 0) & ~isnan(number)


def _user_rules() -> dict[str, Column]:
    return {
        "first_name": length("first_name").between(1, 100),
        "last_name": length("last_name").between(1, 100),
        "email": col("email").contains("@") & col("email").contains("."),
        "phone": col("phone").startswith("+") & (length("phone") >= 7),
        "country": length("country") >= 2,
        "age": col("age").between(18, 120),
        "lifetime_value": (col("lifetime_value") >= 0) & ~isnan("lifetime_value"),
    }


def _product_rules() -> dict[str, Column]:
    return {
        "product_id": col("product_id").rlike(PRODUCT_ID_PATTERN),
        "name": length("name").between(1, 255),
        "price": (col("price") > 0) & (col("price") <= 100_000),
        "stock": col("stock") >= 0,
        "rating": col("rating").between(0, 5),
    }


def _order_rules() -> dict[str, Column]:
    items = col("items")
    total = col("total_amount")
    lines_are_valid = order_lines_are_valid(items)
    # Only reconcile the total against valid line items, so invalid ones do not also fail total_amount.
    total_matches = when(lines_are_valid, order_total_matches(total, items)).otherwise(
        True
    )
    return {
        "order_id": col("order_id").rlike(ORDER_ID_PATTERN),
        "items": lines_are_valid,
        "total_amount": _is_positive(total) & total_matches,
        "status": col("status").isin(*ORDER_STATUSES),
        "payment_method": col("payment_method").isin(*PAYMENT_METHODS),
    }


def _event_rules() -> dict[str, Column]:
    return {
        "event_type": col("event_type").isin(*EVENT_TYPES),
        "device": col("device").isin(*DEVICES),
    }


_VALUE_RULES: dict[str, Callable[[], dict[str, Column]]] = {
    "users": _user_rules,
    "products": _product_rules,
    "orders": _order_rules,
    "events": _event_rules,
}


def _compute_rejection_metrics(df: DataFrame, rules: Rules) -> DataFrame:
    rule_results_df = df.select(
        *(rule.eqNullSafe(True).alias(name) for name, rule in rules.items())
    )
    is_valid = passes_rules({name: col(name) for name in rules})
    counts_df = rule_results_df.agg(
        count("*").alias("total"),
        count_if(is_valid).alias("valid"),
        count_if(~is_valid).alias("invalid"),
        *(count_if(~col(name)).alias(f"failed:{name}") for name in rules),
    )
    metrics_df = counts_df.unpivot([], counts_df.columns, "measure", "documents")
    return metrics_df.filter(
        (col("documents") > 0) | ~col("measure").startswith("failed:")
    )
