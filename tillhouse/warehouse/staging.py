"""Staging layer: the latest state of every user, product, order, order line and event."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from tillhouse.documents.validation import (
    field_rules,
    quarantine_table,
    filter_valid_documents,
)
from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.numbers import is_in_money_range
from tillhouse.operators.frames import conform_to_schema
from tillhouse.operators.joins import prepare_lookup_table
from tillhouse.operators.merge import FIRST_SEQ, LAST_SEQ, first_per_key, merge_versions
from tillhouse.operators.repeats import deduplicate
from tillhouse.operators.rules import Rules, failed_rules, passes_rules
from tillhouse.schemas import (
    COLLECTIONS,
    EVENTS,
    INT,
    LONG,
    MONEY,
    ORDER_LINE_SCHEMA,
    ORDERS,
    PRODUCTS,
    RATING,
    SOURCE_FILE,
    STRING,
    TIMESTAMP,
    USERS,
    Collection,
    schema,
    drop_fields,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import Documents
from tillhouse.sources.tables import (
    PARTITION_BY_ARRIVAL,
    TableLayout,
    Table,
    partition_by_days,
    keyed_layout,
)

# Error code for a document that passes validation but has an amount too large for its column.
OVERFLOW_ERROR = "overflow"

# Validation rules keyed by collection name.
RulesByCollection = Mapping[str, Rules]

_SEQUENCE_SCHEMA = schema(file=STRING, number=LONG)
_MERGE_METADATA_SCHEMA = schema(
    first_seq=_SEQUENCE_SCHEMA, last_seq=_SEQUENCE_SCHEMA, loaded_at=TIMESTAMP
)


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging documents into a staging table.

    The latest document to arrive sets every column except the ``preserved`` ones, which keep their values from
    the first. Tables are partitioned on a preserved timestamp, so a batch rewrites only the partitions it touches.
    """

    layout: TableLayout
    collection: Collection
    preserved: tuple[str, ...] = ()
    tie_break: tuple[str, ...] = ()
    unnest: Callable[[DataFrame], DataFrame] = lambda documents: documents

    def versions(self, documents: DataFrame, rules: Rules | None = None) -> DataFrame:
        """Return one row per occurrence of a key in the valid documents, cast to the table's types."""
        valid_df = self.unnest(
            _with_source_file(stageable(documents, self.collection, rules))
        )
        sequenced_df = valid_df.withColumns(
            dict.fromkeys((FIRST_SEQ, LAST_SEQ), _place())
        )
        return conform_to_schema(
            sequenced_df, drop_fields(self.layout.schema, "loaded_at")
        )

    def merge(self, versions_df: DataFrame, highest: Sequence[str] = ()) -> DataFrame:
        """Merge record versions into one row per key."""
        return merge_versions(
            versions_df, self.layout.key, self.preserved, self.tie_break, highest
        )

    def state(self, documents: DataFrame) -> DataFrame:
        """Return the result of merging the documents into an empty table, without merge metadata."""
        return drop_merge_metadata(self.merge(self.versions(documents)))


def explode_order_items(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per line, with its position in ``items`` as ``line_number``."""
    exploded_df = orders.select("*", posexplode("items").alias("line_number", "line"))
    return (
        exploded_df.select("*", "line.*")
        .drop("items", "line")
        .withColumnRenamed("created_at", "ordered_at")
    )


USER_MERGE = MergeRule(
    keyed_layout(
        "stg_users",
        schema(USERS.fields, _MERGE_METADATA_SCHEMA, lifetime_value=MONEY),
        ["user_id"],
        partition_by_days("created_at", 64),
    ),
    USERS,
    preserved=("registration_date", "created_at"),
)
PRODUCT_MERGE = MergeRule(
    keyed_layout(
        "stg_products",
        schema(PRODUCTS.fields, _MERGE_METADATA_SCHEMA, price=MONEY, rating=RATING),
        ["product_id"],
        partition_by_days("created_at", 64),
    ),
    PRODUCTS,
    preserved=("created_at",),
)
ORDER_MERGE = MergeRule(
    keyed_layout(
        "stg_orders",
        schema(
            drop_fields(ORDERS.fields, "items"),
            _MERGE_METADATA_SCHEMA,
            total_amount=MONEY,
        ),
        ["order_id"],
        partition_by_days("created_at", 8),
    ),
    ORDERS,
    preserved=("user_id", "created_at"),
)
ORDER_ITEM_MERGE = MergeRule(
    keyed_layout(
        "stg_order_items",
        schema(
            schema(order_id=STRING),
            schema(ORDER_LINE_SCHEMA, price=MONEY, total=MONEY),
            schema(_MERGE_METADATA_SCHEMA, line_number=INT, ordered_at=TIMESTAMP),
        ),
        ["order_id", "product_id"],
        partition_by_days("ordered_at", 8),
    ),
    ORDERS,
    preserved=("ordered_at",),
    tie_break=("line_number",),
    unnest=explode_order_items,
)
STAGED_EVENTS = keyed_layout(
    "stg_events",
    schema(EVENTS.schema, source_file=STRING, loaded_at=TIMESTAMP),
    ["event_id"],
    PARTITION_BY_ARRIVAL,
)


def amounts_in_range(collection: Collection) -> Column:
    """Check that every amount in the document, rounded to cents, fits its staging column."""
    if collection is USERS:
        return is_in_money_range(col("lifetime_value"))
    if collection is ORDERS:
        items_valid = forall(
            "items",
            lambda x: is_in_money_range(x["price"]) & is_in_money_range(x["total"]),
        )
        return is_in_money_range(col("total_amount")) & items_valid
    return lit(True)


def get_staging_errors(collection: Collection, rules: Rules | None = None) -> Column:
    """Return a document's rejection reason: its failing fields, ``overflow``, or an empty string if it is valid."""
    overflow_error = when(amounts_in_range(collection), "").otherwise(OVERFLOW_ERROR)
    return coalesce(
        nullif(failed_rules(rules or field_rules(collection)), lit("")), overflow_error
    )


def stageable(
    documents: DataFrame, collection: Collection, rules: Rules | None = None
) -> DataFrame:
    """Return documents that pass ``rules`` (the collection's by default) and whose amounts are in range."""
    return documents.filter(passes_rules(rules or field_rules(collection))).filter(
        amounts_in_range(collection)
    )


def drop_merge_metadata(staged_df: DataFrame) -> DataFrame:
    """Drop the columns used only for merging."""
    return staged_df.drop(
        *_MERGE_METADATA_SCHEMA.names,
        "line_number",
        "ordered_at",
        "doc_seq",
        "arrived_at",
        SOURCE_FILE
    )


def build_staged_users(documents: DataFrame) -> DataFrame:
    """Build staged users from user documents without writing them."""
    return USER_MERGE.state(documents)


def build_staged_products(documents: DataFrame) -> DataFrame:
    """Build staged products from product documents without writing them."""
    return PRODUCT_MERGE.state(documents)


def staged_orders(documents: DataFrame) -> DataFrame:
    """Build staged order headers from order documents without writing them."""
    return ORDER_MERGE.state(documents)


def build_staged_order_items(documents: DataFrame) -> DataFrame:
    """Build staged order lines from order documents, keeping the latest line per order and product."""
    return ORDER_ITEM_MERGE.state(documents)


def build_staged_events(documents: DataFrame) -> DataFrame:
    """Return the first valid record for each event, with its sequence number and arrival time."""
    return first_per_key(
        filter_valid_documents(documents, EVENTS), ["event_id"], ["doc_seq"]
    )


class Staging:
    """The five staging tables and the quarantine tables under one root. ``rules`` overrides the default rules."""

    def __init__(
        self, spark: SparkSession, root: str, rules: RulesByCollection | None = None
    ):
        self.spark = spark
        self.root = root
        self.rules = dict(rules or {})
        self.users = Table(spark, root, USER_MERGE.layout)
        self.products = Table(spark, root, PRODUCT_MERGE.layout)
        self.orders = Table(spark, root, ORDER_MERGE.layout)
        self.order_items = Table(spark, root, ORDER_ITEM_MERGE.layout)
        self.events = Table(spark, root, STAGED_EVENTS)
        self.tables = (
            self.users,
            self.products,
            self.orders,
            self.order_items,
            self.events,
        )
        self.quarantines = {
            c.name: quarantine_table(spark, root, c) for c in COLLECTIONS
        }

    def load(
        self,
        documents: Documents,
        run_time: datetime,
        run_id: str,
        tables: Sequence[Table] | None = None,
    ) -> None:
        """:meth:`merge` the valid documents and quarantine the invalid ones."""
        collections = [c for c in COLLECTIONS if c.name in documents]
        quarantine_tasks = [
            partial(self.quarantine, documents[c.name], c, run_time, run_id)
            for c in collections
        ]
        run_concurrently(
            self.spark,
            [
                partial(self.merge, documents, run_time, run_id, tables),
                *quarantine_tasks,
            ],
        )

    def merge(
        self,
        documents: Documents,
        run_time: datetime,
        run_id: str,
        tables: Sequence[Table] | None = None,
    ) -> None:
        """Merge valid documents into their staging tables, optionally limited to ``tables``."""
        merge_targets = [
            (self.users, USERS, partial(self.upsert, USER_MERGE)),
            (self.products, PRODUCTS, partial(self.upsert, PRODUCT_MERGE)),
            (self.orders, ORDERS, partial(self.upsert, ORDER_MERGE)),
            (self.order_items, ORDERS, partial(self.upsert, ORDER_ITEM_MERGE)),
            (self.events, EVENTS, self.insert_new_events),
        ]
        tasks = [
            partial(merge_fn, documents[collection.name], run_time, run_id)
            for table, collection, merge_fn in merge_targets
            if collection.name in documents and table in (tables or self.tables)
        ]
        run_concurrently(self.spark, tasks)

    def quarantine(
        self,
        documents: DataFrame,
        collection: Collection,
        run_time: datetime,
        run_id: str,
    ) -> None:
        """Append rejected documents and their errors to the collection's quarantine table."""
        rejected_df = self.rejected(documents, collection).withColumn(
            "loaded_at", timestamp_literal(run_time)
        )
        self.quarantines[collection.name].append(rejected_df, run_id)

    def rejected(self, documents: DataFrame, collection: Collection) -> DataFrame:
        """Return the documents that cannot be staged, with an ``errors`` column."""
        errors = get_staging_errors(collection, self.rules.get(collection.name))
        return documents.withColumn("errors", errors).filter(col("errors") != "")

    def upsert(
        self,
        merge_rule: MergeRule,
        documents: DataFrame,
        run_time: datetime,
        run_id: str,
    ) -> None:
        """Merge the documents with the existing rows for their keys and upsert the result."""
        table = Table(self.spark, self.root, merge_rule.layout)
        versions_df = merge_rule.versions(
            documents, self.rules.get(merge_rule.collection.name)
        )
        versions_df = versions_df.withColumn("loaded_at", timestamp_literal(run_time))
        existing_df = None
        if table.runs():
            # Matching on the raw documents reads only their keys, at the cost of rewriting a few unchanged rows.
            existing_df = materialize(
                table.read_matching(merge_rule.unnest(documents), before=run_id),
                "stored",
            )
            versions_df = versions_df.unionByName(existing_df)
        table.upsert(
            merge_rule.merge(versions_df, highest=["loaded_at"]), run_id, existing_df
        )

    def insert_new_events(
        self, documents: DataFrame, run_time: datetime, run_id: str
    ) -> None:
        """Deduplicate and insert valid events, replacing an existing row only if the incoming one arrived earlier."""
        valid_df = _with_source_file(
            stageable(documents, EVENTS, self.rules.get(EVENTS.name))
        )
        order_by = [SOURCE_FILE, "doc_seq"]
        new_df = deduplicate(
            valid_df, ["event_id"], order_by, among=documents
        ).withColumn("loaded_at", timestamp_literal(run_time))
        existing_df = (
            materialize(self.events.read_matching(documents, before=run_id))
            if self.events.runs()
            else None
        )
        if existing_df is not None and not existing_df.isEmpty():
            lookup_df = prepare_lookup_table(existing_df.select("event_id", *order_by))
            superseded_df = _join_earlier_duplicates(
                existing_df,
                new_df.join(lookup_df, "event_id", "left_semi"),
                "left_semi",
                or_equal=False,
            )
            new_df = _join_earlier_duplicates(
                new_df, lookup_df, "left_anti", or_equal=True
            )
            # Only an out-of-order batch supersedes existing rows and requires rewriting partitions.
            if not superseded_df.isEmpty():
                return self.events.upsert(new_df, run_id, superseded_df)
        return self.events.append(new_df, run_id)


def _with_source_file(documents: DataFrame) -> DataFrame:
    return (
        documents
        if SOURCE_FILE in documents.columns
        else documents.withColumn(SOURCE_FILE, lit(""))
    )


def _place() -> Column:
    """Return the sort key for arrival order: source file, then sequence number."""
    return struct(SOURCE_FILE, "doc_seq")


def _join_earlier_duplicates(
    events: DataFrame, other_events: DataFrame, how: str, or_equal: bool
) -> DataFrame:
    """Join events to their earlier duplicates in ``other_events``, including ties if ``or_equal`` is set."""
    candidates_df = other_events.select(
        col("event_id").alias("rival_id"), _place().alias("rival_place")
    )
    is_later = (
        _place() >= col("rival_place") if or_equal else _place() > col("rival_place")
    )
    return events.join(
        candidates_df, (col("event_id") == col("rival_id")) & is_later, how
    )
