"""Decode JSON documents into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall
from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.functions.json_values import convert, parse_object, extract_variant
from tillhouse.operators.rules import passes_rules
from tillhouse.schemas import Collection


def decode(raw_df: DataFrame, collection: Collection) -> DataFrame:
    """Parse the ``body`` column and add the collection's fields and a ``decoded`` flag.

    A field that is missing or cannot be converted becomes null without affecting the others. ``decoded``
    is true if every field is either fully populated, or optional and missing or null in the source.
    """
    source_cols = {field.name: f"_sent_{field.name}" for field in collection.fields}
    typed_df = (
        raw_df.withColumn("_json", parse_object(col("body"), collection.fields.names))
        .withColumns(
            {
                source_cols[f.name]: extract_variant(col("_json")[f.name], f.dataType)
                for f in collection.fields
            }
        )
        .withColumns(
            {
                f.name: convert(col(source_cols[f.name]), f.dataType)
                for f in collection.fields
            }
        )
    )

    completeness_rules = {
        field.name: _is_complete(col(field.name), field.dataType)
        for field in collection.fields
    }
    for name in collection.optional:
        completeness_rules[name] |= col(source_cols[name]).isNull()
    return typed_df.select(
        *raw_df.columns,
        *collection.fields.names,
        passes_rules(completeness_rules).alias("decoded"),
    )


def _is_complete(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return value.isNotNull() & forall(
            value, lambda element: _is_complete(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        return passes_rules(
            {
                field.name: _is_complete(value[field.name], field.dataType)
                for field in data_type
            }
        )
    return value.isNotNull()
