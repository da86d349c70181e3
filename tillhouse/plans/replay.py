"""Reprocess quarantined documents after a validation rule changes."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.clock import make_run_id
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import COLLECTIONS, Collection
from tillhouse.scratch import scratch_scope
from tillhouse.session import run_concurrently
from tillhouse.warehouse.staging import RulesByCollection, Staging, get_staging_errors

# The staging column shown in the replay report for each collection.
REPORTED_FIELDS = {
    "users": "age",
    "products": "price",
    "orders": "status",
    "events": "device",
}


def replay_quarantine(
    spark: SparkSession,
    root: str,
    run_time: datetime,
    rules: RulesByCollection | None = None,
) -> DataFrame:
    """Stage the quarantined documents under ``root`` that now pass ``rules`` (the standard rules by default).

    Documents keep their original arrival order, so staging ends up as if they had never been quarantined,
    and the next load picks them up. The rest stay quarantined with updated errors. Staging is written
    first, so an interruption loses no data. Returns the outcome for each document.
    """
    staging = Staging(spark, root, rules)
    run_id = make_run_id("replay", run_time)
    quarantined = {
        name: table.read(before=run_id) for name, table in staging.quarantines.items()
    }
    with scratch_scope(spark):
        staging.merge(quarantined, run_time, run_id)
    rejected = {c.name: staging.rejected(quarantined[c.name], c) for c in COLLECTIONS}
    run_concurrently(
        spark,
        [
            partial(staging.quarantines[name].replace, df, run_id)
            for name, df in rejected.items()
        ],
    )
    return union_with_label(
        {
            c.name: _get_replay_outcomes(staging, quarantined[c.name], c, run_id)
            for c in COLLECTIONS
        },
        "collection",
    )


def _get_replay_outcomes(
    staging: Staging, quarantined_df: DataFrame, collection: Collection, run_id: str
) -> DataFrame:
    table = getattr(staging, collection.name)
    key = col(collection.key).alias("natural_key")
    is_released = (
        get_staging_errors(collection, staging.rules.get(collection.name)) == ""
    )
    before_df = table.read_matching(quarantined_df, before=run_id).select(
        key, lit(True).alias("was_staged")
    )
    after_df = table.read_matching(quarantined_df).select(
        key,
        col(REPORTED_FIELDS[collection.name]).cast("string").alias("staged_value"),
        col(collection.time).alias("staged_time"),
    )
    outcomes_df = quarantined_df.select(
        "doc_seq", key, is_released.alias("released")
    ).distinct()
    outcomes_df = lookup_join(outcomes_df, before_df, ["natural_key"], "left").fillna(
        False, "was_staged"
    )
    return lookup_join(outcomes_df, after_df, ["natural_key"], "left")
