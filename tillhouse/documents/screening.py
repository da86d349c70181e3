"""Classify raw JSON documents as accepted or rejected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.documents.decoding import decode
from tillhouse.documents.validation import field_rules
from tillhouse.operators.rules import Rules, apply_rules
from tillhouse.schemas import RAW_DOCUMENT_SCHEMA, STRING, TIMESTAMP, Collection, schema
from tillhouse.sources.tables import TableLayout, partition_by_days

ACCEPTED = "accepted"
UNDECODABLE = "undecodable"
INVALID = "invalid"
UNKNOWN_COLLECTION = "unknown_collection"

RAW_QUARANTINE = TableLayout(
    "quarantine_raw",
    schema(RAW_DOCUMENT_SCHEMA, outcome=STRING, errors=STRING, loaded_at=TIMESTAMP),
    partitioning=partition_by_days("loaded_at", 32),
)


def classify_documents(
    raw_df: DataFrame, collection: Collection, extra_rules: Rules | None = None
) -> DataFrame:
    """Decode and validate the collection's raw documents, adding their ``outcome`` and ``errors``.

    An otherwise valid document that fails one of the ``extra_rules`` gets that rule's name as its outcome.
    Only rejected documents retain their ``body``. Materialize the result before filtering it: predicate
    pushdown would duplicate the JSON parsing in the filter once per field.
    """
    decoded_df = decode(raw_df.filter(col("collection") == collection.name), collection)
    validated_df = apply_rules(decoded_df, field_rules(collection))
    outcome = when(~col("decoded"), UNDECODABLE).when(col("errors") != "", INVALID)
    for name, rule in (extra_rules or {}).items():
        outcome = outcome.when(~rule, name)
    return (
        validated_df.withColumn("outcome", outcome.otherwise(ACCEPTED))
        .withColumn("body", when(col("outcome") != ACCEPTED, col("body")))
        .drop("decoded")
    )
