"""Named queries on raw documents. Each takes a Spark session and a folder of shop tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.clock import LOAD_TIME, make_run_id
from tillhouse.documents import validation
from tillhouse.documents.decoding import decode
from tillhouse.documents.extraction import recent
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.rules import Rules, violations
from tillhouse.schemas import COLLECTIONS, EVENTS, ORDERS, PRODUCTS, USERS, Collection
from tillhouse.scratch import scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import ShopData
from tillhouse.sources.tables import TableLayout, Table


def extract_recent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last five minutes of each collection to a table and list the extracted documents."""
    shop = ShopData(spark, data_dir)
    output_dir = scratch_folder(spark, "extract")

    def extract(collection: Collection) -> tuple[str, DataFrame]:
        table = Table(
            spark,
            output_dir,
            TableLayout(f"extract_{collection.name}", collection.schema),
        )
        table.append(
            recent(shop.collection(collection), collection, LOAD_TIME),
            make_run_id("extract", LOAD_TIME),
        )
        return collection.name, table.read().select(
            "doc_seq",
            col(collection.key).alias("natural_key"),
            col(collection.time).alias("doc_time"),
        )

    return union_with_label(
        dict(run_concurrently(spark, [partial(extract, c) for c in COLLECTIONS])),
        "collection",
    )


def decode_user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode user JSON into typed columns and flag the documents that match the schema."""
    return _decode_collection(spark, data_dir, USERS)


def decode_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode product JSON into typed columns and flag the documents that match the schema."""
    return _decode_collection(spark, data_dir, PRODUCTS)


def decode_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode order JSON into typed columns with nested line items and flag the documents that match the schema."""
    return _decode_collection(spark, data_dir, ORDERS)


def decode_event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode event JSON into typed columns and flag the documents that match the schema."""
    return _decode_collection(spark, data_dir, EVENTS)


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each user document and quarantine the invalid documents."""
    return _validate_collection(spark, data_dir, USERS)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each product document and quarantine the invalid documents."""
    return _validate_collection(spark, data_dir, PRODUCTS)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each order document and quarantine the invalid documents."""
    return _validate_collection(spark, data_dir, ORDERS)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each event document and quarantine the invalid documents."""
    return _validate_collection(spark, data_dir, EVENTS)


def apply_custom_rules(
    spark: SparkSession, data_dir: str, rules: Rules | None = None
) -> DataFrame:
    """Return the orders that violate the given named rules, which default to the plausibility rules."""
    rules = validation.order_plausibility_rules() if rules is None else rules
    violations_df = violations(ShopData(spark, data_dir).orders, rules, "failed_rules")
    return violations_df.select("doc_seq", "order_id", "failed_rules")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and rejected documents per collection, and the failures per field."""
    return validation.count_rejections(ShopData(spark, data_dir).documents())


def _decode_collection(
    spark: SparkSession, data_dir: str, collection: Collection
) -> DataFrame:
    raw_df = ShopData(spark, data_dir).raw_documents.filter(
        col("collection") == collection.name
    )
    return decode(raw_df, collection).select(
        "doc_seq", *collection.fields.names, "decoded"
    )


def _validate_collection(
    spark: SparkSession, data_dir: str, collection: Collection
) -> DataFrame:
    validated_df = validation.validate(
        ShopData(spark, data_dir).collection(collection), collection
    )
    rejected_df = validated_df.filter(~col("is_valid")).withColumn(
        "loaded_at", timestamp_literal(LOAD_TIME)
    )
    quarantine = validation.quarantine_table(
        spark, scratch_folder(spark, "validation"), collection
    )
    quarantine.append(rejected_df, make_run_id("validate", LOAD_TIME))
    return validated_df.select("doc_seq", collection.key, "is_valid", "errors")
