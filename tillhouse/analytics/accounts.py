"""Identity resolution for user accounts that share contact details."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, translate, trim

from tillhouse.documents.validation import filter_valid_documents
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import USERS
from tillhouse.scratch import materialize


def group_accounts(users_df: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts transitively linked by shared emails or phone numbers.

    The group ID is the group's lowest ``user_id``. Each account is linked to the lowest ``user_id`` with the
    same contact rather than pairwise, so a placeholder shared by millions adds only one edge per account.
    """
    contacts_df = filter_valid_documents(users_df, USERS).select(
        "user_id",
        translate(trim("email"), ascii_uppercase, ascii_lowercase).alias("email"),
        "phone",
    )
    contacts_df = materialize(
        contacts_df.unpivot(
            "user_id", ["email", "phone"], "kind", "contact"
        ).distinct(),
        "contacts",
    )
    contact_stats_df = contacts_df.groupBy("kind", "contact").agg(
        F.min("user_id").alias("neighbour"), count("*").alias("users")
    )
    edges_df = lookup_join(
        contacts_df, contact_stats_df.filter(col("users") > 1), ["kind", "contact"]
    )
    components_df = materialize(
        connected_components(
            edges_df.select(col("user_id").alias("node"), "neighbour")
        ),
        "members",
    )

    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_accounts_df = lookup_join(
        components_df, groups_df, ["component"]
    ).withColumnRenamed("node", "user_id")
    return (
        contacts_df.select("user_id")
        .distinct()
        .join(linked_accounts_df, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
