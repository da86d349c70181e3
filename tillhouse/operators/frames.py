"""DataFrame helpers for unions, row counts and schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Return one row per DataFrame with its name and row count."""
    return union_with_label(
        {name: df.agg(count("*").alias(count_col)) for name, df in dfs.items()},
        label_col,
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    columns = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.range(0).selectExpr(*columns).limit(0)
