"""Load exported JSON files into staging, or run a full warehouse load from them."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tillhouse.clock import make_run_id
from tillhouse.documents.screening import (
    ACCEPTED,
    INVALID,
    RAW_QUARANTINE,
    UNDECODABLE,
    classify_documents,
)
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import union_with_label, union_all
from tillhouse.plans.intake import claim_files
from tillhouse.plans.load import LoadRun
from tillhouse.schemas import COLLECTIONS, Collection
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_concurrently
from tillhouse.sources.json_files import (
    list_collection_folders,
    read_exported_documents,
)
from tillhouse.sources.shop import Documents
from tillhouse.warehouse.dimensions import Versioning
from tillhouse.warehouse.staging import OVERFLOW_ERROR, amounts_in_range
from tillhouse.warehouse.store import LOAD, Warehouse


def load_json_files(
    spark: SparkSession, source: str, target: str, run_time: datetime
) -> DataFrame:
    """Parse, validate and stage the documents exported to ``source``. Bad documents never fail the job.

    ``target`` may be a warehouse folder, in which case its next load picks up the staged rows. Returns
    per-collection counts of total, undecodable, invalid and valid documents, and of rows now in staging.
    """
    warehouse = Warehouse(spark, target)
    outcome = col("outcome")
    classified_docs = _parse_and_validate(read_exported_documents(spark, source))
    _write_staging(
        classified_docs, warehouse, run_time, make_run_id("import", run_time)
    )

    def count_outcomes(name: str) -> DataFrame:
        staged_df = (
            getattr(warehouse.staging, name).read().select(lit(1).alias("staged"))
        )
        return union_all([classified_docs[name].select(outcome), staged_df]).agg(
            count(outcome).alias("documents"),
            count_if(outcome == UNDECODABLE).alias("undecodable"),
            count_if(outcome == INVALID).alias("invalid"),
            count_if(outcome.isin(ACCEPTED, OVERFLOW_ERROR)).alias("valid"),
            count("staged").alias("staged"),
        )

    return union_with_label(
        {name: count_outcomes(name) for name in classified_docs}, "collection"
    )


def load_export_folder(
    source: str,
    warehouse: Warehouse,
    run_time: datetime,
    versioning: Versioning = Versioning.EVERY_RUN,
) -> DataFrame:
    """Load all unprocessed files under ``source`` into the warehouse, regardless of name or age.

    Returns the run's counts. Staging ends up as if the files had arrived in file name order.
    """
    spark = warehouse.spark
    folders = list(list_collection_folders(spark, source))
    new_files = claim_files(
        warehouse, warehouse.taken_export_files, folders, make_run_id(LOAD, run_time)
    )
    with scratch_scope(spark):
        classified_docs = _parse_and_validate(
            read_exported_documents(
                spark, source, lit(False) if new_files is None else new_files
            )
        )
        return _ExportLoad(classified_docs, warehouse, run_time, versioning).execute()


class _ExportLoad(LoadRun):
    """A load of already classified JSON lines, which quarantines rejects with their raw text."""

    def stage(self) -> None:
        self.warehouse.create()
        _write_staging(self.documents, self.warehouse, self.run_time, self.name)

    def rejected(self, collection: str) -> DataFrame:
        outcome = col("outcome")
        errors = when(outcome == INVALID, col("errors")).otherwise(outcome)
        return (
            self.documents[collection]
            .filter(outcome != ACCEPTED)
            .select(errors.alias("errors"))
        )


def _parse_and_validate(raw_df: DataFrame) -> Documents:
    def parse_collection(collection: Collection) -> tuple[str, DataFrame]:
        classified_df = classify_documents(
            raw_df, collection, {OVERFLOW_ERROR: amounts_in_range(collection)}
        )
        return collection.name, materialize(classified_df, collection.name)

    return dict(
        run_concurrently(
            raw_df.sparkSession,
            [partial(parse_collection, collection) for collection in COLLECTIONS],
        )
    )


def _write_staging(
    classified_docs: Documents, warehouse: Warehouse, run_time: datetime, run_id: str
) -> None:
    is_accepted = col("outcome") == ACCEPTED
    accepted_docs = {
        name: df.filter(is_accepted) for name, df in classified_docs.items()
    }
    timestamped_dfs = (
        df.withColumn("loaded_at", timestamp_literal(run_time))
        for df in classified_docs.values()
    )
    rejected_df = union_all(
        df.select(RAW_QUARANTINE.schema.names) for df in timestamped_dfs
    ).filter(~is_accepted)
    writes = [
        partial(warehouse.staging.merge, accepted_docs, run_time),
        partial(warehouse.raw_quarantine.append, rejected_df),
    ]
    run_concurrently(warehouse.spark, [partial(write, run_id) for write in writes])
