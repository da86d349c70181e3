"""Nightly compaction of marts and warehouse tables."""

from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from tillhouse.marts.store import Marts
from tillhouse.operators.frames import count_rows
from tillhouse.quality.tables import compute_table_sizes
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import TARGET_FILE_BYTES, Table
from tillhouse.warehouse.store import Warehouse


def compact_marts(marts: Marts) -> DataFrame:
    """Keep only the latest row per category and per user, and return the sizes of both marts."""
    marts.compact(_generate_run_id())
    return compute_table_sizes(marts.versioned)


def compact_warehouse(
    warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files left by loads into files of about ``file_bytes``, without changing any rows.

    Returns each table's size and its live file counts as ``files_before`` and ``files_after``. Superseded
    files are retained for in-flight readers; see :meth:`Table.clear_superseded`.
    """
    warehouse.require_no_unfinished_load()
    tables = [
        table
        for table in get_tables_to_compact(warehouse)
        if table.runs() or table in warehouse.star_tables.values()
    ]

    def count_files(count_column: str) -> DataFrame:
        return count_rows(
            {table.layout.name: table.live_files() for table in tables},
            "table_name",
            count_column,
        )

    counts_before = materialize(count_files("files_before"), "files")
    compact_tables(tables, file_bytes)
    return (
        compute_table_sizes(tables)
        .join(counts_before, "table_name")
        .join(count_files("files_after"), "table_name")
    )


def get_tables_to_compact(warehouse: Warehouse) -> list[Table]:
    """Return the tables that accumulate files with every load."""
    staging = warehouse.staging
    quarantines = (*staging.quarantines.values(), warehouse.raw_quarantine)
    audit_tables = (
        warehouse.taken_source_files,
        warehouse.taken_export_files,
        warehouse.rejection_log,
    )
    return [
        *staging.tables,
        *quarantines,
        *warehouse.star_tables.values(),
        *audit_tables,
        warehouse.completed_loads,
    ]


def compact_tables(
    tables: Iterable[Table], file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the tables concurrently."""
    tables, run_id = list(tables), _generate_run_id()
    if tables:
        run_concurrently(
            tables[0].spark,
            [partial(table.compact, run_id, file_bytes=file_bytes) for table in tables],
        )


def _generate_run_id() -> str:
    return f"compact-{uuid4().hex[:12]}"
