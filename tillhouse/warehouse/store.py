"""Warehouse table definitions and the steps that load staged rows into them."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillhouse.documents.screening import RAW_QUARANTINE
from tillhouse.functions.dates import collect_first_timestamp, timestamp_literal
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.merge import upsert_rows
from tillhouse.schemas import (
    BOOLEAN,
    EVENTS,
    INT,
    LONG,
    MONEY,
    STAR_SCHEMAS,
    STRING,
    TIMESTAMP,
    USER_ATTRIBUTES,
    schema,
    drop_fields,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import Star
from tillhouse.sources.tables import (
    CHANGED_IN,
    PARTITION_BY_IS_CURRENT,
    TableLayout,
    Partitioning,
    Table,
)
from tillhouse.warehouse import dimensions, facts
from tillhouse.warehouse.dimensions import Versioning
from tillhouse.warehouse.staging import Staging

# Run ID prefix for loads. A load's writes become visible to readers once it is marked complete.
LOAD = "load"
SEED_RUN = "seed"

DIM_DATE = TableLayout(
    "dim_date",
    schema(
        STAR_SCHEMAS["dim_date"],
        year=INT,
        quarter=INT,
        month=INT,
        month_name=STRING,
        day=INT,
        day_of_week=INT,
        day_name=STRING,
        week_of_year=INT,
        is_weekend=BOOLEAN,
    ),
)
DIM_USERS = TableLayout(
    "dim_users",
    schema(
        schema(user_sk=LONG, user_id=STRING),
        schema(drop_fields(USER_ATTRIBUTES, "lifetime_value"), age_group=STRING),
        STAR_SCHEMAS["dim_users"],
    ),
    key=("user_sk",),
    partitioning=PARTITION_BY_IS_CURRENT,
)
DIM_PRODUCTS = TableLayout(
    "dim_products",
    schema(STAR_SCHEMAS["dim_products"], price_category=STRING),
    key=("product_sk",),
)
FACT_SALES, FACT_EVENTS = (
    TableLayout(
        name,
        schema(STAR_SCHEMAS[name], date_block=LONG),
        partitioning=Partitioning(
            facts.DATE_BLOCK, lambda: facts.date_block(col("date_sk"))
        ),
        bucket_by=natural_key,
    )
    for name, natural_key in (
        ("fact_sales", ("order_id", "product_sk")),
        ("fact_events", ("event_id",)),
    )
)
PENDING_SALES = TableLayout(
    "waiting_sales",
    schema(
        order_id=STRING,
        product_id=STRING,
        quantity=INT,
        total=MONEY,
        user_id=STRING,
        created_at=TIMESTAMP,
    ),
)
PENDING_EVENTS = TableLayout("waiting_events", EVENTS.fields)
COMPLETED_LOADS = TableLayout(
    "completed_loads",
    schema(run=STRING, run_time=TIMESTAMP, item=STRING, row_count=LONG),
)
REJECTION_LOG = TableLayout(
    "rejection_log",
    schema(run_time=TIMESTAMP, collection=STRING, measure=STRING, documents=LONG),
)
INGESTED_FILES_SCHEMA = schema(file=LONG, path=STRING, run=STRING)


def _with_date_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn(facts.DATE_BLOCK, facts.date_block(col("date_sk")))


_DERIVED_COLUMN_TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_date": dimensions.label_dates,
    "dim_users": dimensions.label_users,
    "dim_products": dimensions.label_products,
    "fact_sales": _with_date_block,
    "fact_events": _with_date_block,
}


class Warehouse:
    """The staging and star schema tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.staging = Staging(spark, root)
        self.dim_date = Table(spark, root, DIM_DATE)
        self.dim_users = Table(spark, root, DIM_USERS)
        self.dim_products = Table(spark, root, DIM_PRODUCTS)
        self.fact_sales = Table(spark, root, FACT_SALES)
        self.fact_events = Table(spark, root, FACT_EVENTS)
        self.waiting_sales = Table(spark, root, PENDING_SALES)
        self.waiting_events = Table(spark, root, PENDING_EVENTS)
        self.completed_loads = Table(spark, root, COMPLETED_LOADS)
        self.rejection_log = Table(spark, root, REJECTION_LOG)
        self.taken_source_files = Table(
            spark, root, TableLayout("taken_source_files", INGESTED_FILES_SCHEMA)
        )
        self.taken_export_files = Table(
            spark, root, TableLayout("taken_export_files", INGESTED_FILES_SCHEMA)
        )
        self.raw_quarantine = Table(spark, root, RAW_QUARANTINE)
        self.star_tables: dict[str, Table] = {
            name: getattr(self, name) for name in Star._fields
        }

    def create(self) -> None:
        """Create the staging and star schema tables if they do not exist."""
        run_concurrently(
            self.spark,
            [
                table.create
                for table in (*self.staging.tables, *self.star_tables.values())
            ],
        )

    def seed(self, **exported_tables: DataFrame) -> None:
        """Seed the named star schema tables from exports, skipping any that have already been written to."""
        tasks = [
            partial(
                self.star_tables[name].replace,
                _DERIVED_COLUMN_TRANSFORMS[name](df),
                SEED_RUN,
            )
            for name, df in exported_tables.items()
            if not self.star_tables[name].runs()
        ]
        run_concurrently(self.spark, tasks)

    def star(self) -> Star:
        """Read the star schema, excluding writes from in-progress or interrupted loads."""
        completed_runs = set(self.completed_loads.runs())
        return Star(
            *(
                table.read(before=_find_incomplete_load(table, completed_runs))
                for table in self.star_tables.values()
            )
        )

    def last_completed_load(self) -> str | None:
        """Return the run ID of the latest completed load, if any."""
        return next(
            (
                run_id
                for run_id in reversed(self.completed_loads.runs())
                if run_id.startswith(LOAD)
            ),
            None,
        )

    def last_load_time(self, wrote_to: Table | None = None) -> datetime | None:
        """Return the run time of the latest completed load, optionally among those that wrote to the given table."""
        completed_runs = [
            run_id for run_id in self.completed_loads.runs() if run_id.startswith(LOAD)
        ]
        candidate_runs = (
            set(completed_runs) & set(wrote_to.runs()) if wrote_to else completed_runs
        )
        latest_run = next(
            (run_id for run_id in reversed(completed_runs) if run_id in candidate_runs),
            None,
        )
        return (
            collect_first_timestamp(
                self.completed_loads.written_by(latest_run), "run_time"
            )
            if latest_run
            else None
        )

    def require_no_unfinished_load(self) -> None:
        """Raise ``RuntimeError`` if an incomplete load has left partial writes."""
        completed_runs = set(self.completed_loads.runs())
        for table in (*self.staging.tables, *self.star_tables.values()):
            if run_id := _find_incomplete_load(table, completed_runs):
                raise RuntimeError(
                    f"Run {run_id} has not completed. Start it again or run the next load first."
                )

    def extend_calendar(self, run_date: date, run_id: str) -> None:
        """Append missing dates to the date dimension."""
        self.dim_date.append(
            dimensions.generate_missing_dates(
                self.dim_date.read(before=run_id), run_date
            ),
            run_id,
        )

    def version_users(
        self,
        staged_df: DataFrame,
        run_date: date,
        run_id: str,
        versioning: Versioning = Versioning.EVERY_RUN,
    ) -> None:
        """Apply SCD Type 2 changes to users, expiring old versions and inserting new ones in a single write."""
        # Versions that expired before any current version was inserted cannot hold the maximum surrogate key.
        current_df = dimensions.get_current_versions(
            self.dim_users.read_with_write_order()
        )
        (last_insert_seq,) = current_df.select(CHANGED_IN).orderBy(
            desc(CHANGED_IN)
        ).first() or (0,)
        versions_df = self.dim_users.read_latest_folders(last_insert_seq)
        self.dim_users.upsert(
            dimensions.user_changes(versions_df, staged_df, run_date, versioning),
            run_id,
        )

    def update_products(self, staged_df: DataFrame, run_id: str) -> None:
        """Insert new products and overwrite the attributes of existing ones (SCD Type 1)."""
        self.dim_products.upsert(
            dimensions.product_changes(
                self.dim_products.read(before=run_id), staged_df
            ),
            run_id,
        )

    def append_sales(
        self, items: DataFrame, orders: DataFrame, run_time: datetime, run_id: str
    ) -> None:
        """Load newly staged order lines and retry those pending on a late-arriving dimension row."""
        pending_df = self.waiting_sales.read(before=run_id)
        line_cols = facts.LINE_COLUMNS
        header_cols = facts.HEADER_COLUMNS
        items = upsert_rows(
            pending_df.select(*line_cols),
            items.select(*line_cols),
            ["order_id", "product_id"],
        )
        orders = upsert_rows(
            pending_df.select(*header_cols).distinct(),
            orders.select(*header_cols),
            ["order_id"],
        )
        products = self.dim_products.read()
        loaded_df = self.fact_sales.read_matching(
            lookup_join(items, products, ["product_id"]), before=run_id
        )
        unloaded_df = facts.find_unloaded_sales(
            facts.join_order_headers(items, orders),
            loaded_df,
            self.dim_date.read(),
            self.dim_users.read(),
            products,
        )
        self._append_facts(
            unloaded_df, self.fact_sales, self.waiting_sales, run_time, run_id
        )

    def append_events(self, events: DataFrame, run_time: datetime, run_id: str) -> None:
        """Load newly staged events and retry those pending on a late-arriving dimension row."""
        events = upsert_rows(
            self.waiting_events.read(before=run_id),
            events.select(EVENTS.fields.names),
            ["event_id"],
        )
        loaded_df = self.fact_events.read_matching(events, before=run_id)
        unloaded_df = facts.find_unloaded_events(
            events, loaded_df, self.dim_date.read(), self.dim_users.read()
        )
        self._append_facts(
            unloaded_df, self.fact_events, self.waiting_events, run_time, run_id
        )

    @staticmethod
    def _append_facts(
        unloaded_df: DataFrame,
        fact_table: Table,
        pending_table: Table,
        run_time: datetime,
        run_id: str,
    ) -> None:
        keyed_df = assign_surrogate_keys(
            unloaded_df,
            fact_table.read_latest_folders(),
            fact_table.layout.schema.names[0],
        )
        has_dim_keys = facts.has_all_dimension_keys(keyed_df)
        # Write facts first so a row is removed from the pending table only after it has been loaded.
        fact_table.append(
            _with_date_block(keyed_df.filter(has_dim_keys)).withColumn(
                "loaded_at", timestamp_literal(run_time)
            ),
            run_id,
        )
        pending_table.replace(keyed_df.filter(~has_dim_keys), run_id)


def _find_incomplete_load(table: Table, completed_runs: set[str]) -> str | None:
    """Return the run ID of the first load that wrote to the table after its last completed run, if any."""
    incomplete_run = None
    for run_id in table.runs():
        if run_id in completed_runs:
            incomplete_run = None
        elif incomplete_run is None and run_id.startswith(LOAD):
            incomplete_run = run_id
    return incomplete_run
