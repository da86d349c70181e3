"""Track processed files so that late-arriving files are still ingested.

A set of files is represented as a filter that Spark applies to a scan's file listing, so other files
are never opened. None means no files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillhouse.sources.tables import Table
from tillhouse.warehouse.store import Warehouse

# Includes size and modification time so that an overwritten file is treated as new.
_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def claim_files(
    warehouse: Warehouse, file_log: Table, paths: Sequence[str], run_id: str
) -> Column | None:
    """Claim the files under ``paths`` that no completed load has processed. Call this before scanning them.

    A restarted run reuses its original claim and leaves newer files for the next run.
    Files claimed by a run that never completes can be claimed again.
    """
    file_log.append(
        _find_unprocessed_files(
            warehouse, file_log, _listing(warehouse.spark, paths)
        ).withColumn("run", lit(run_id)),
        run_id,
    )
    claimed_ids = _collect_file_ids(file_log.written_by(run_id))
    return _build_file_filter(claimed_ids) if claimed_ids else None


def build_processed_files_filter(
    warehouse: Warehouse, file_log: Table, paths: Sequence[str]
) -> Column | None:
    """Return a filter for files processed by completed loads. Use it only on scans created before this call.

    The filter excludes the few unprocessed files, so a later scan would treat a newly added file as processed.
    """
    listing = _listing(warehouse.spark, paths)
    unprocessed_ids = _collect_file_ids(
        _find_unprocessed_files(warehouse, file_log, listing)
    )
    return (
        None
        if len(unprocessed_ids) == listing.count()
        else ~_build_file_filter(unprocessed_ids)
    )


def _listing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.load(
        list(paths), "binaryFile", recursiveFileLookup=True
    ).selectExpr(f"{_FILE_ID_EXPR} AS file", "path")


def _find_unprocessed_files(
    warehouse: Warehouse, file_log: Table, listing: DataFrame
) -> DataFrame:
    processed_files = file_log.read().join(
        warehouse.completed_loads.read(), "run", "left_semi"
    )
    return listing.join(processed_files, "file", "left_anti")


def _collect_file_ids(new_files: DataFrame) -> list[int]:
    """Collect one ID per new file to the driver, which takes less memory than the file listing itself."""
    return [row.file for row in new_files.select("file").collect()]


def _build_file_filter(file_ids: list[int]) -> Column:
    return (
        expr(f"{_FILE_ID_EXPR} IN ({', '.join(map(str, file_ids))})")
        if file_ids
        else lit(False)
    )
