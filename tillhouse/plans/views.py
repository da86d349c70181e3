"""Expose the stored tables as temporary views for ad-hoc SQL."""

from tillhouse.marts.store import Marts
from tillhouse.warehouse.facts import DATE_BLOCK
from tillhouse.warehouse.store import Warehouse


def register_views(warehouse: Warehouse, marts: Marts) -> list[str]:
    """Register a temporary view of each table's current snapshot, and return the view names.

    Views are prefixed with ``stg_`` for staging, ``dds_`` for the star schema and ``dm_`` for the marts.
    """
    staging = warehouse.staging
    views = {
        **{
            table.layout.name: table.read()
            for table in (*staging.tables, *staging.quarantines.values())
        },
        **{
            f"dds_{name}": df.drop(DATE_BLOCK)
            for name, df in warehouse.star()._asdict().items()
        },
        **marts.published(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
