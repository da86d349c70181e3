"""Row validation against named rules. A rule is a boolean column; null counts as a failure."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

Rules = Mapping[str, Column]


def failed_rules(rules: Rules) -> Column:
    """Return the names of the rules a row fails, comma-separated in alphabetical order."""
    failures = [when(~rules[name].eqNullSafe(True), name) for name in sorted(rules)]
    return concat_ws(",", *failures)


def passes_rules(rules: Rules) -> Column:
    """Return a filter for rows that pass every rule, in a form that supports predicate pushdown."""
    return reduce(and_, rules.values(), lit(True))


def apply_rules(df: DataFrame, rules: Rules, error_column: str = "errors") -> DataFrame:
    """Add a column listing each row's failed rules. Valid rows get an empty string."""
    return df.withColumn(error_column, failed_rules(rules))


def violations(df: DataFrame, rules: Rules, error_column: str = "errors") -> DataFrame:
    """Return the invalid rows with the names of the rules they fail."""
    return apply_rules(df, rules, error_column).filter(col(error_column) != "")
