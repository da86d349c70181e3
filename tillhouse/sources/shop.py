"""Readers for the shop's documents and exported warehouse tables, always using explicit schemas."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.dates import timestamp_literal
from tillhouse.schemas import (
    COLLECTIONS,
    EVENTS,
    ORDERS,
    PRODUCTS,
    RAW_DOCUMENT_SCHEMA,
    STAR_SCHEMAS,
    USERS,
    Collection,
)

# Maps each collection name to its documents.
Documents = Mapping[str, DataFrame]


class Star(NamedTuple):
    """The five tables of the star schema."""

    dim_date: DataFrame
    dim_users: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    fact_events: DataFrame

    def loaded_before(self, cutoff: datetime) -> "Star":
        """Return a copy with only the facts loaded before ``cutoff``. Dimensions are unchanged."""
        is_before_cutoff = col("loaded_at") < timestamp_literal(cutoff)
        return self._replace(
            fact_sales=self.fact_sales.filter(is_before_cutoff),
            fact_events=self.fact_events.filter(is_before_cutoff),
        )


class ShopData:
    """Reader for a directory with one file or subdirectory per table, such as ``shop_orders.parquet``.

    ``file_format`` is any Spark format with typed, nested columns: parquet, orc or json. Fields that
    a schema does not declare, such as the document store's ``_id``, are never read.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format

    def collection(self, collection: Collection) -> DataFrame:
        """Read the documents of one collection."""
        return self._read(f"shop_{collection.name}", collection.schema)

    def documents(self) -> Documents:
        """Read the documents of all four collections."""
        return {
            collection.name: self.collection(collection) for collection in COLLECTIONS
        }

    def document_paths(self) -> list[str]:
        """Return the paths of the four collections."""
        return [self._path(f"shop_{collection.name}") for collection in COLLECTIONS]

    def star_table(self, name: str) -> DataFrame:
        """Read one exported warehouse table, such as ``fact_sales``."""
        return self._read(f"dds_{name}", STAR_SCHEMAS[name])

    def star(self) -> Star:
        """Read all exported warehouse tables."""
        return Star(*map(self.star_table, Star._fields))

    @property
    def users(self) -> DataFrame:
        return self.collection(USERS)

    @property
    def products(self) -> DataFrame:
        return self.collection(PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.collection(ORDERS)

    @property
    def events(self) -> DataFrame:
        return self.collection(EVENTS)

    @property
    def raw_documents(self) -> DataFrame:
        return self._read("shop_documents", RAW_DOCUMENT_SCHEMA)

    @property
    def dim_date(self) -> DataFrame:
        return self.star_table("dim_date")

    @property
    def dim_users(self) -> DataFrame:
        return self.star_table("dim_users")

    @property
    def dim_products(self) -> DataFrame:
        return self.star_table("dim_products")

    @property
    def fact_sales(self) -> DataFrame:
        return self.star_table("fact_sales")

    @property
    def fact_events(self) -> DataFrame:
        return self.star_table("fact_events")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.{self.file_format}"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(
            self._path(table), format=self.file_format, schema=schema, timeZone="UTC"
        )
