"""Test data builders for shop documents. All names, addresses and numbers are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import COLLECTIONS, Collection


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


NOON = at("2026-03-14 12:00")


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so evaluating it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(
    spark: SparkSession,
    collection: Collection,
    rows: Iterable[dict],
    first_seq: int = 0,
) -> DataFrame:
    """Create a collection's DataFrame, assigning arrival sequence numbers in row order."""
    records = [
        {"doc_seq": seq, "arrived_at": NOON} | row
        for seq, row in enumerate(rows, first_seq)
    ]
    return create_df(spark, collection.schema, records)


def batch(
    spark: SparkSession, first_seq: int = 0, **rows: list[dict]
) -> dict[str, DataFrame]:
    """Create a DataFrame for each of the four collections. Omitted collections are empty."""
    return {
        c.name: documents(spark, c, rows.get(c.name, []), first_seq)
        for c in COLLECTIONS
    }


def product_id(code: str) -> str:
    return f"PROD_{code:0>8}"


def order_id(number: int) -> str:
    return f"ORD_{number:012d}"


def make_user(user_id: str = "u1", /, **overrides) -> dict:
    return {
        "user_id": user_id,
        "first_name": "Ada",
        "last_name": "Example",
        "email": f"{user_id}@shop.example",
        "phone": f"+999000{user_id}",
        "country": "Veldoria",
        "age": 30,
        "registration_date": NOON,
        "is_active": True,
        "lifetime_value": 10.0,
        "created_at": NOON,
    } | overrides


def make_product(code: str = "A", /, **overrides) -> dict:
    return {
        "product_id": product_id(code),
        "name": f"Item {code}",
        "category": "Books",
        "price": 10.0,
        "stock": 5,
        "rating": 4.0,
        "created_at": NOON,
    } | overrides


def line(
    code: str = "A", quantity: int = 1, price: float = 10.0, /, **overrides
) -> dict:
    return {
        "product_id": product_id(code),
        "quantity": quantity,
        "price": price,
        "total": price * quantity,
    } | overrides


def order(
    number: int = 1,
    user_id: str = "u1",
    line_items: list[dict] | None = None,
    /,
    **overrides,
) -> dict:
    line_items = [line()] if line_items is None else line_items
    return {
        "order_id": order_id(number),
        "user_id": user_id,
        "items": line_items,
        "total_amount": sum(item["total"] for item in line_items),
        "status": "pending",
        "payment_method": "card",
        "created_at": NOON,
    } | overrides


def event(
    event_id: str = "e1", user_id: str = "u1", session_id: str = "s1", /, **overrides
) -> dict:
    return {
        "event_id": event_id,
        "user_id": user_id,
        "event_type": "view_product",
        "session_id": session_id,
        "timestamp": NOON,
        "page": "/",
        "device": "mobile",
        "browser": "Glimmet",
        "referrer": None,
    } | overrides
