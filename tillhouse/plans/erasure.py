"""Erase users' personal data from the warehouse while retaining their sales records."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit, nullif

from tillhouse.marts.store import Marts
from tillhouse.operators.frames import count_rows, union_with_label
from tillhouse.operators.joins import prepare_lookup_table, lookup_join
from tillhouse.scratch import scratch_scope
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Table
from tillhouse.warehouse.store import Warehouse

ERASED = "erased"
BUYER_MASK = {"user_id": ERASED}
USER_VERSION_MASK = dict.fromkeys(
    ("user_id", "first_name", "last_name", "email", "phone"), ERASED
) | {"is_current": False}

# A quarantined line may not be valid JSON, so fall back to a regex to extract the user ID.
_RAW_USER_ID_EXPR = r"""coalesce(
    get_json_object(body, '$.user_id'), nullif(regexp_extract(body, r'"user_id"\s*:\s*"([^"]*)'), '')
)"""


class ErasureResult(NamedTuple):
    """Deleted, masked and remaining row counts per table, and superseded folders that still contain erased data."""

    report: DataFrame
    folders_to_remove: list[str]


@dataclass(frozen=True)
class _ErasureTarget:
    """A table to erase from. Rows whose ``owner`` is in ``erased`` are deleted, or masked if ``mask`` is set."""

    table: Table
    erased: DataFrame
    mask: Mapping[str, object] | None = None
    owner: str = "user_id"

    def affected(self, df: DataFrame, how: str = "left_semi") -> DataFrame:
        keyed_df = df.withColumn("_owner", expr(self.owner))
        return lookup_join(keyed_df, self.erased.toDF("_owner"), ["_owner"], how).drop(
            "_owner"
        )

    def apply(self, run_id: str) -> None:
        df = self.table.read()
        # Superseded folders may contain data that is no longer in the current rows. Only a full rewrite frees them all.
        if len(self.table.runs()) > 1 or not self.affected(df).isEmpty():
            result_df = self.affected(df, "left_anti")
            if self.mask:
                result_df = result_df.union(
                    self.affected(df).withColumns(
                        {name: lit(v) for name, v in self.mask.items()}
                    )
                )
            self.table.replace(result_df, run_id)


def erase_users(warehouse: Warehouse, marts: Marts, users: DataFrame) -> ErasureResult:
    """Erase every ``user_id`` in ``users``: delete user rows, events and rejects; mask orders and user versions.

    This rewrites the tables, so schedule it off-peak. Only superseded folders created by this process are
    removed. The rest are returned, and the erasure is complete once the caller has removed them.
    Rerun an interrupted erasure to finish it.
    """
    warehouse.require_no_unfinished_load()
    spark = warehouse.spark
    staging = warehouse.staging
    run_id = f"erase-{uuid4().hex[:12]}"
    with scratch_scope(spark):
        user_ids = prepare_lookup_table(
            users.select("user_id").filter(col("user_id") != ERASED).distinct()
        )
        user_sks = prepare_lookup_table(
            warehouse.dim_users.read()
            .join(user_ids, "user_id", "left_semi")
            .select("user_sk")
        )
        targets = {
            "stg_users": _ErasureTarget(staging.users, user_ids),
            "stg_orders": _ErasureTarget(staging.orders, user_ids, BUYER_MASK),
            "stg_events": _ErasureTarget(staging.events, user_ids),
            "quarantine": _ErasureTarget(staging.quarantines["users"], user_ids),
            "fact_events": _ErasureTarget(
                warehouse.fact_events, user_sks, owner="user_sk"
            ),
            "user_behavior": _ErasureTarget(marts.user_behavior, user_ids),
            "dim_users": _ErasureTarget(
                warehouse.dim_users, user_ids, USER_VERSION_MASK
            ),
        }
        unreported_targets = [
            _ErasureTarget(staging.quarantines["orders"], user_ids),
            _ErasureTarget(staging.quarantines["events"], user_ids),
            _ErasureTarget(warehouse.raw_quarantine, user_ids, owner=_RAW_USER_ID_EXPR),
            _ErasureTarget(warehouse.waiting_events, user_ids),
            _ErasureTarget(warehouse.waiting_sales, user_ids, BUYER_MASK),
        ]
        before = _get_report_rows(warehouse, marts)
        affected_counts = dict(
            count_rows(
                {name: t.affected(before[name]) for name, t in targets.items()}, "name"
            ).collect()
        )

        # Mask dim_users last so that a retry can still look up the surrogate keys of the users' event facts.
        *other_targets, last_target = [*unreported_targets, *targets.values()]
        run_concurrently(
            spark, [partial(target.apply, run_id) for target in other_targets]
        )
        last_target.apply(run_id)

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        affected_count = affected_counts.get(name, 0)
        mask = name in targets and targets[name].mask
        return df.agg(
            lit(0 if mask else affected_count).cast("long").alias("rows_deleted"),
            lit(affected_count if mask else 0).cast("long").alias("rows_masked"),
            count("*").alias("rows_left"),
            count_distinct(nullif("user_id", lit(ERASED))).alias("users_left"),
        )

    folders = [
        folder
        for target in (*other_targets, last_target)
        for folder in target.table.clear_superseded()
    ]
    after = _get_report_rows(warehouse, marts)
    return ErasureResult(
        union_with_label(
            {name: summarize_table(name, df) for name, df in after.items()},
            "table_name",
        ),
        folders,
    )


def _get_report_rows(warehouse: Warehouse, marts: Marts) -> dict[str, DataFrame]:
    """Return each reported table's current rows with their ``user_id``. Quarantined documents are deduplicated."""
    staging = warehouse.staging
    user_keys = warehouse.dim_users.read().select("user_sk", "user_id")
    quarantined_df = union_with_label(
        {name: table.read() for name, table in staging.quarantines.items()},
        "collection",
    )
    tables = (
        staging.users,
        staging.orders,
        staging.events,
        warehouse.dim_users,
        marts.user_behavior,
    )
    fact_tables = (warehouse.fact_sales, warehouse.fact_events)
    return {
        **{table.layout.name: table.read() for table in tables},
        **{
            fact.layout.name: fact.read().join(user_keys, "user_sk", "left")
            for fact in fact_tables
        },
        "quarantine": quarantined_df.select(
            "collection", "doc_seq", "user_id"
        ).distinct(),
    }
