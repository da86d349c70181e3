"""Schemas for the shop's documents and the exported warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
RATING = DecimalType(3, 1)
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from ``base_schemas`` followed by ``columns``. A redefined field keeps its original position."""
    types = {
        field.name: field.dataType
        for base_schema in base_schemas
        for field in base_schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def drop_fields(base_schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in base_schema if field.name not in names])


# Metadata that the document store adds to every document: its arrival sequence number and timestamp.
ARRIVAL_SCHEMA = schema(doc_seq=LONG, arrived_at=TIMESTAMP)
RAW_DOCUMENT_SCHEMA = schema(ARRIVAL_SCHEMA, collection=STRING, body=STRING)
# Documents from plain exports have no sequence number, so they use their line number in the file this column names.
SOURCE_FILE = "source_file"
ORDER_LINE_SCHEMA = schema(product_id=STRING, quantity=INT, price=DOUBLE, total=DOUBLE)


@dataclass(frozen=True)
class Collection:
    """Definition of a shop document collection: its fields, natural key and event time field."""

    name: str
    fields: StructType
    key: str
    time: str = "created_at"
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return schema(ARRIVAL_SCHEMA, self.fields)


USERS = Collection(
    "users",
    schema(
        user_id=STRING,
        first_name=STRING,
        last_name=STRING,
        email=STRING,
        phone=STRING,
        country=STRING,
        age=INT,
        registration_date=TIMESTAMP,
        is_active=BOOLEAN,
        lifetime_value=DOUBLE,
        created_at=TIMESTAMP,
    ),
    key="user_id",
)
PRODUCTS = Collection(
    "products",
    schema(
        product_id=STRING,
        name=STRING,
        category=STRING,
        price=DOUBLE,
        stock=INT,
        rating=DOUBLE,
        created_at=TIMESTAMP,
    ),
    key="product_id",
)
ORDERS = Collection(
    "orders",
    schema(
        order_id=STRING,
        user_id=STRING,
        items=ArrayType(ORDER_LINE_SCHEMA),
        total_amount=DOUBLE,
        status=STRING,
        payment_method=STRING,
        created_at=TIMESTAMP,
    ),
    key="order_id",
)
EVENTS = Collection(
    "events",
    schema(
        event_id=STRING,
        user_id=STRING,
        event_type=STRING,
        session_id=STRING,
        timestamp=TIMESTAMP,
        page=STRING,
        device=STRING,
        browser=STRING,
        referrer=STRING,
    ),
    key="event_id",
    time="timestamp",
    optional=("referrer",),
)
COLLECTIONS = (USERS, PRODUCTS, ORDERS, EVENTS)

# User attributes whose history the warehouse tracks (SCD Type 2).
USER_ATTRIBUTES = schema(
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    phone=STRING,
    country=STRING,
    age=INT,
    lifetime_value=MONEY,
)

# The star schema tables, excluding derived label columns. The first column of each is its primary key.
STAR_SCHEMAS = {
    "dim_date": schema(date_sk=LONG, date=DATE),
    "dim_users": schema(
        schema(user_sk=LONG, user_id=STRING),
        USER_ATTRIBUTES,
        valid_from=DATE,
        valid_to=DATE,
        is_current=BOOLEAN,
    ),
    "dim_products": schema(
        product_sk=LONG, product_id=STRING, name=STRING, category=STRING, price=MONEY
    ),
    "fact_sales": schema(
        sale_sk=LONG,
        date_sk=LONG,
        user_sk=LONG,
        product_sk=LONG,
        order_id=STRING,
        quantity=INT,
        amount=MONEY,
        loaded_at=TIMESTAMP,
    ),
    "fact_events": schema(
        event_sk=LONG,
        date_sk=LONG,
        user_sk=LONG,
        event_id=STRING,
        event_type=STRING,
        session_id=STRING,
        page=STRING,
        device=STRING,
        browser=STRING,
        referrer=STRING,
        loaded_at=TIMESTAMP,
    ),
}
